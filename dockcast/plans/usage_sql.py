"""DuckDB SQL for the expected results of the usage jobs."""

from dockcast.plans.feeds_sql import STATION_AVAILABILITY
from dockcast.plans.trips_sql import CLEAN_TRIPS
from dockcast.plans.usage import BINNED_READINGS
from dockcast.plans.weather_sql import with_main_site, with_nearest_weather

_BIN_EXPRS = {
    "condition": "condition",
    **{name: f"(floor({name} / 10) * 10)::BIGINT::VARCHAR" for name in BINNED_READINGS},
    "precip": "CASE WHEN precip > 0 THEN 'wet' WHEN precip <= 0 THEN 'dry' END",
}
_BINNED_HOURS = " UNION ALL ".join(
    f"SELECT '{factor}' AS factor, coalesce({bin_expr}, 'unknown') AS band, * FROM observed"
    for factor, bin_expr in _BIN_EXPRS.items()
)

WEATHER_USAGE_REPORT = f"""
WITH busy AS (
    SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS n, sum(duration) AS minutes
    FROM ({CLEAN_TRIPS}) GROUP BY ALL
),
all_hours AS (
    SELECT hour_start + INTERVAL 30 MINUTE AS started_at, coalesce(n, 0) AS starts, minutes,
           avg(coalesce(n, 0)) OVER (PARTITION BY weekday(hour_start), hour(hour_start)) AS usual
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                 AS hour_start FROM busy)
    LEFT JOIN busy USING (hour_start)
),
observed AS MATERIALIZED ({with_nearest_weather(with_main_site("FROM all_hours"))})
SELECT factor, band, count(*) AS hours, sum(starts)::BIGINT AS rides, avg(starts) AS rides_per_hour,
       sum(minutes) / sum(starts) AS mean_duration,
       sum(starts) / nullif(sum(usual), 0) AS usage_index
FROM ({_BINNED_HOURS}) GROUP BY factor, band"""


def _ride_count_sql(station_column: str, time_column: str) -> str:
    return f"""CASE WHEN short_name IS NOT NULL THEN (
        SELECT count(*) FROM rides
        WHERE {station_column} = short_name AND date_trunc('hour', {time_column}) = hour_start) END"""


def _shortfall(expr: str) -> str:
    return f"CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END"


AVAILABILITY_VS_DEMAND = f"""
WITH rides AS MATERIALIZED ({CLEAN_TRIPS}),
stock AS (
    SELECT system_id, station_id, date_trunc('hour', snapshot_ts) AS hour_start,
           min(short_name) AS short_name, min(num_bikes_available) AS num_bikes_available,
           min(num_docks_available) AS num_docks_available
    FROM ({STATION_AVAILABILITY}) GROUP BY system_id, station_id, snapshot_ts
    QUALIFY snapshot_ts = min(snapshot_ts) OVER (PARTITION BY system_id, station_id, hour_start)
)
SELECT *, {_shortfall("departures - arrivals - num_bikes_available")} AS bike_shortfall,
       {_shortfall("arrivals - departures - num_docks_available")} AS dock_shortfall
FROM (SELECT *, {_ride_count_sql("start_station_id", "started_at")} AS departures,
             {_ride_count_sql("end_station_id", "ended_at")} AS arrivals
      FROM stock)"""
