"""DuckDB reference queries for the weather jobs."""

from dockcast.operators.weather import READING_SOURCE_COLUMNS
from dockcast.plans.trips_sql import (
    CLEAN_TRIPS,
    IS_COMPLETE,
    RAW_TRIPS,
    haversine,
    is_valid_month_sql,
    seconds,
    parse_time_sql,
)

READING_COLUMNS = ", ".join(READING_SOURCE_COLUMNS)


def _extract_number(column: str) -> str:
    return rf"try_cast(regexp_extract(w.{column}, '-?\d+(\.\d+)?') AS DOUBLE)"


def _normalize_name(column: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"lower(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'))"


WEATHER_OBSERVATIONS = rf"""
SELECT line_no, site_id,
       try_strptime(obs_date || ' ' || upper(obs_time), '%Y-%m-%d %I:%M %p') AS observed_at,
       {_extract_number("temperature")} AS temperature_f, {_extract_number("dew_point")} AS dew_point_f,
       {_extract_number("humidity")} AS humidity, wind AS wind_dir, {_extract_number("wind_speed")} AS wind_speed,
       {_extract_number("wind_gust")} AS wind_gust, {_extract_number("pressure")} AS pressure,
       {_extract_number("precip")} AS precip, condition
FROM weather_raw w
WHERE regexp_full_match(obs_date, '\d{{4}}-\d\d-\d\d')
  AND regexp_full_match(obs_time, '(0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]')
  AND observed_at IS NOT NULL"""

COMPLETE_OBSERVATIONS = (
    f"SELECT * FROM ({WEATHER_OBSERVATIONS}) WHERE COLUMNS(*) IS NOT NULL"
)


def with_nearest_weather(rides_sql: str) -> str:
    """Build SQL that joins each ride, by site_id, to the observation nearest its start time."""
    return f"""
    WITH observations AS ({WEATHER_OBSERVATIONS}),
    instants AS (SELECT site_id, observed_at AS t, min(line_no) AS n FROM observations GROUP BY ALL)
    SELECT r.*, o.line_no AS weather_line_no, o.* EXCLUDE (line_no, site_id)
    FROM ({rides_sql}) r
    ASOF LEFT JOIN instants b ON r.site_id = b.site_id AND r.started_at >= b.t
    ASOF LEFT JOIN instants a ON r.site_id = a.site_id AND r.started_at <= a.t
    LEFT JOIN observations o ON o.line_no = CASE
        WHEN r.started_at - b.t < a.t - r.started_at THEN b.n
        WHEN r.started_at - b.t > a.t - r.started_at THEN a.n
        ELSE least(a.n, b.n) END"""


def with_last_weather(rides_sql: str, observations_sql: str) -> str:
    """Build SQL that joins each ride, by site_id, to the latest observation as of its start."""
    return f"""
    SELECT r.*, o.line_no AS weather_line_no, o.* EXCLUDE (line_no, site_id)
    FROM ({rides_sql}) r
    ASOF LEFT JOIN (
        SELECT * FROM ({observations_sql})
        QUALIFY line_no = max(line_no) OVER (PARTITION BY site_id, observed_at)
    ) o ON r.site_id = o.site_id AND r.started_at >= o.observed_at"""


def with_main_site(rides_sql: str) -> str:
    """Build SQL that assigns every ride to the main weather site."""
    return f"SELECT *, 'WS01' AS site_id FROM ({rides_sql})"


def _with_parsed_start(trips_sql: str) -> str:
    return f"SELECT * REPLACE ({parse_time_sql('started_at')} AS started_at) FROM ({trips_sql})"


TRIPS_WITH_WEATHER = f"""
SELECT * EXCLUDE (site_id, weather_line_no), 1::BIGINT AS bike_undocked
FROM ({with_nearest_weather(with_main_site(CLEAN_TRIPS))})"""

NEAREST_TIME_JOIN = f"""
SELECT ride_id, start_station_name, started_at, weather_line_no, observed_at,
       {seconds("observed_at", "started_at")} AS gap_seconds, {READING_COLUMNS}
FROM ({with_nearest_weather(with_main_site(_with_parsed_start(RAW_TRIPS)))})"""

ASOF_JOIN_BACKWARD = f"""
SELECT ride_id, started_at, weather_line_no, observed_at,
       {seconds("observed_at", "started_at")} AS age_seconds, {READING_COLUMNS}
FROM ({with_last_weather(with_main_site(_with_parsed_start(RAW_TRIPS)), WEATHER_OBSERVATIONS)})
WHERE started_at IS NOT NULL"""

NEAREST_SITE_JOIN = f"""
SELECT d.line_no, d.station_id, d.name, site_id, site_name, distance_km
FROM stations d LEFT JOIN LATERAL (
    SELECT s.site_id, s.name AS site_name,
           {haversine("d.lat", "d.lng", "s.lat", "s.lng")} AS distance_km
    FROM weather_stations s
    WHERE distance_km IS NOT NULL
    ORDER BY distance_km, s.line_no LIMIT 1
) ON true"""

TRIPS_WITH_DOCK_SITE = f"""
SELECT t.*, d.line_no AS station_line_no, site_id, site_name
FROM (SELECT *, {_normalize_name("start_station_name")} AS station_key FROM trips_raw) t
LEFT JOIN ({NEAREST_SITE_JOIN}) d ON station_key = {_normalize_name("d.name")}"""

NORMALIZED_NAME_JOIN = f"""
SELECT ride_id, started_at, station_key, station_line_no, site_id, site_name
FROM ({TRIPS_WITH_DOCK_SITE})"""

TRIPS_WITH_DOCK_WEATHER = with_last_weather(
    _with_parsed_start(TRIPS_WITH_DOCK_SITE), COMPLETE_OBSERVATIONS
)

TRIPS_WITH_LOCAL_WEATHER = f"""
SELECT ride_id, started_at, ended_at, station_key, station_line_no, site_id, site_name,
       observed_at, {READING_COLUMNS}
FROM (SELECT * REPLACE ({parse_time_sql("ended_at")} AS ended_at) FROM ({TRIPS_WITH_DOCK_WEATHER}))
WHERE {IS_COMPLETE} AND observed_at IS NOT NULL"""

RIDES_WITH_REPORTING_SITE = f"""
SELECT year_month, ride_id, started_at, site_id, site_km
FROM ({CLEAN_TRIPS}) c LEFT JOIN LATERAL (
    SELECT s.site_id, {haversine("c.start_lat", "c.start_lng", "s.lat", "s.lng")} AS site_km
    FROM weather_stations s
    WHERE site_km IS NOT NULL AND s.site_id IN (SELECT site_id FROM ({WEATHER_OBSERVATIONS}))
    ORDER BY site_km, s.line_no LIMIT 1
) ON true"""

NEAREST_LOCAL_WEATHER = f"""
SELECT * EXCLUDE (weather_line_no) FROM ({with_nearest_weather(RIDES_WITH_REPORTING_SITE)})"""

JOIN_COVERAGE_AUDIT = f"WITH matched AS ({TRIPS_WITH_DOCK_WEATHER})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, (SELECT count(*) FROM trips_raw) AS trip_rows,
           count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count
    FROM matched"""
    for name in (
        "ride_id",
        "started_at",
        "station_key",
        "station_line_no",
        "site_id",
        "observed_at",
        "condition",
    )
)

WEATHER_DAY_COVERAGE = f"""
WITH months AS (
    SELECT DISTINCT year_month, try_strptime(year_month, '%Y%m') AS first_day
    FROM ({RAW_TRIPS}) WHERE {is_valid_month_sql("year_month")}
), days AS (
    SELECT site_id, year_month,
           unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS obs_date
    FROM months, (SELECT DISTINCT site_id FROM weather_stations WHERE site_id IS NOT NULL)
)
SELECT d.site_id, obs_date, year_month, count(observed_at) AS observations,
       count(DISTINCT hour(observed_at))::INT AS hours_covered, count(observed_at) = 0 AS missing
FROM days d LEFT JOIN ({WEATHER_OBSERVATIONS}) o
    ON d.site_id = o.site_id AND obs_date = observed_at::DATE
GROUP BY ALL"""
