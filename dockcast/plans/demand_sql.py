"""DuckDB SQL for the results of the demand jobs."""

from dockcast.plans.trips_sql import (
    IS_VALID,
    finite_or_null,
    measured,
    select_nan_as_null,
)
from dockcast.plans.weather_sql import (
    TRIPS_WITH_WEATHER,
    with_main_site,
    with_nearest_weather,
)
from dockcast.schemas import TRAINER_FIELDS

TRAINER_COLUMNS = ", ".join(TRAINER_FIELDS)
_DOUBLE_COLUMNS = [name for name, dtype in TRAINER_FIELDS.items() if dtype == "double"]


def first_value(column: str, order_by: str) -> str:
    """Build a SQL aggregate that returns a column's first non-null value."""
    return (
        f"first({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"
    )


def _aggregations_sql(order_by: str) -> str:
    return f"""
    {first_value("month", order_by)}, {first_value("hour", order_by)}, {first_value("day_name", order_by)},
    coalesce(sum(duration), 0) AS duration, coalesce(sum(distance_km), 0) AS distance_km,
    avg(temperature_f) AS temperature_f, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
    coalesce(sum(precip), 0) AS precip, {first_value("condition", order_by)},
    coalesce(sum(bike_undocked), 0)::BIGINT AS bike_undocked"""


def _station_hours_sql(rides_sql: str, aggregations: str) -> str:
    return f"""
    WITH rides AS (SELECT *, date_trunc('hour', started_at) AS hour_start FROM ({rides_sql})),
    grid AS (
        SELECT start_station_name,
               unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                   AS hour_start
        FROM rides GROUP BY start_station_name
    )
    SELECT start_station_name, hour_start, {aggregations}
    FROM grid LEFT JOIN rides USING (start_station_name, hour_start)
    GROUP BY start_station_name, hour_start"""


def calendar_demand(rides_sql: str) -> str:
    """Build a query for hourly, weekly and monthly demand from rides joined with weather."""
    hourly_sql = _station_hours_sql(
        rides_sql, _aggregations_sql("started_at, year_month")
    )
    return f"""
    SELECT frequency, start_station_name,
           date_trunc(frequency, hour_start)::TIMESTAMP AS period_start, {_aggregations_sql("hour_start")}
    FROM ({hourly_sql}), unnest(['hour', 'week', 'month']) AS each_of(frequency)
    GROUP BY frequency, start_station_name, period_start"""


STATION_HOUR_DEMAND = _station_hours_sql(
    TRIPS_WITH_WEATHER, _aggregations_sql("started_at")
)

INCREMENTAL_DEMAND_MERGE = f"""
SELECT start_station_name, hour_start, bike_undocked, duration, distance_km, temperature_f,
       condition
FROM ({STATION_HOUR_DEMAND})"""

TRIPS_WITH_GROUP_SIZE = """
SELECT *, CASE WHEN started_at IS NOT NULL AND start_station_name IS NOT NULL
               THEN count(*) OVER (PARTITION BY started_at, start_station_name) END AS bike_undocked
FROM trips_raw"""

BUILD_TRAINING_INPUT = f"""
SELECT {TRAINER_COLUMNS}
FROM (SELECT *, month(started_at)::INT AS month, hour(started_at)::INT AS hour,
             dayname(started_at) AS day_name
      FROM ({with_nearest_weather(with_main_site(measured(TRIPS_WITH_GROUP_SIZE)))})
      WHERE {IS_VALID})"""

UNION_PERIODS = f"""
SELECT dataset AS period, line_no, NULL::VARCHAR AS ride_id, {TRAINER_COLUMNS},
       NULL::DOUBLE AS pressure
FROM (SELECT {select_nan_as_null(_DOUBLE_COLUMNS)} FROM training_input)
UNION ALL
SELECT year_month, NULL, ride_id, {TRAINER_COLUMNS}, pressure FROM ({TRIPS_WITH_WEATHER})"""

FINITE_TRAINER_RIDES = f"""
SELECT * REPLACE ({", ".join(f"{finite_or_null(c)} AS {c}" for c in _DOUBLE_COLUMNS)}) FROM training_input"""

KEYED_TRAINER_RIDES = f"""
{FINITE_TRAINER_RIDES} WHERE started_at IS NOT NULL AND start_station_name IS NOT NULL"""

TRAINING_STATION_HOURS = _station_hours_sql(
    KEYED_TRAINER_RIDES,
    f"{_aggregations_sql('started_at, line_no')}, {first_value('rideable_type', 'started_at, line_no')}",
)

RESAMPLE_FREQUENCY = f"WITH hours AS ({TRAINING_STATION_HOURS})" + " UNION ALL ".join(
    f"""
    SELECT '{frequency}' AS frequency, start_station_name,
           time_bucket(INTERVAL {bucket_hours} HOUR, hour_start) AS period_start, {_aggregations_sql("hour_start")}
    FROM hours GROUP BY start_station_name, period_start"""
    for frequency, bucket_hours in (("6h", 6), ("day", 24))
)

FREQUENCY_COHORTS = f"""
WITH activity AS (
    SELECT start_station_name,
           date_diff('hour', min(started_at), max(started_at)) + 1 AS station_freq,
           count(*) AS rides
    FROM ({KEYED_TRAINER_RIDES}) GROUP BY start_station_name
)
SELECT 'most' AS cohort,
       (row_number() OVER (ORDER BY station_freq DESC, start_station_name))::INT AS rank, *
FROM activity QUALIFY rank <= 100
UNION ALL
SELECT 'least', (row_number() OVER (ORDER BY station_freq, start_station_name))::INT AS rank, *
FROM activity QUALIFY rank <= 100"""

COHORT_MEMBERS = f"""
SELECT start_station_name, bool_or(cohort = 'most') AS in_most,
       bool_or(cohort = 'least') AS in_least
FROM ({FREQUENCY_COHORTS}) WHERE rank <= 10 GROUP BY start_station_name"""

COHORT_SEMI_JOIN = f"""
SELECT start_station_name, hour_start, in_most, in_least,
       h.* EXCLUDE (start_station_name, hour_start, rideable_type)
FROM ({TRAINING_STATION_HOURS}) h JOIN ({COHORT_MEMBERS}) USING (start_station_name)"""
