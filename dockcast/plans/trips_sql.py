"""DuckDB SQL for the expected results of the trip jobs, plus shared SQL expressions."""

from collections.abc import Iterable

from dockcast.schemas import TRIP_COORDINATES, TRIP_FIELDS, TRIP_STRING_COLUMNS


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def select_nan_as_null(columns: Iterable[str]) -> str:
    """Build a select list of all columns, replacing NaN with null in ``columns``."""
    return (
        f"* REPLACE ({', '.join(f'if(isnan({c}), NULL, {c}) AS {c}' for c in columns)})"
    )


def parse_time_sql(
    expr: str, separator: str = " ", fraction: str = r"(\.\d{1,6})?"
) -> str:
    """Build an expression that strictly parses a timestamp string, yielding null if invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction}"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND left({expr}, 4) <> '0000'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


def is_valid_month_sql(expr: str) -> str:
    """Build a predicate that checks for a valid month in yyyyMM format."""
    return rf"(regexp_full_match({expr}, '\d{{4}}(0[1-9]|1[0-2])') AND {expr} > '0001')"


def seconds(start: str, end: str) -> str:
    """Build an expression for the elapsed seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Build an expression for the haversine distance in km, or null for non-finite coordinates."""
    term = f"""least(1, greatest(0, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
          * pow(sin(radians({lng2} - {lng1}) / 2), 2)))"""
    return f"""CASE WHEN isfinite({lat1} + {lng1} + {lat2} + {lng2})
        THEN 2 * 6371 * atan2(sqrt({term}), sqrt(1 - {term})) END"""


def measured(trips_query: str) -> str:
    """Build a query that parses trip timestamps and adds duration and distance."""
    return f"""
    SELECT *, round_even({seconds("started_at", "ended_at")} / 60, 0) AS duration,
           {haversine(*TRIP_COORDINATES)} AS distance_km
    FROM (SELECT * REPLACE ({parse_time_sql("started_at")} AS started_at,
                            {parse_time_sql("ended_at")} AS ended_at)
          FROM ({trips_query}))"""


TRIP_COLUMNS = ", ".join(TRIP_FIELDS)
IS_COMPLETE = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in TRIP_STRING_COLUMNS),
        *(f"coalesce(isfinite({name}), false)" for name in TRIP_COORDINATES),
    ]
)
IS_VALID = "duration > 5 AND duration < 1440 AND distance_km > 0"

RAW_TRIPS = "SELECT *, left(source_file, 6) AS year_month FROM trips_raw"

TRIPS_WITHOUT_NAN = f"SELECT {select_nan_as_null(TRIP_COORDINATES)} FROM ({RAW_TRIPS})"

MEASURED_DISTINCT_TRIPS = measured(
    f"SELECT DISTINCT year_month, {TRIP_COLUMNS} FROM ({RAW_TRIPS}) WHERE {IS_COMPLETE}"
)

CLEAN_TRIPS = f"""
SELECT year_month, {TRIP_COLUMNS},
       year(started_at)::INT AS year, month(started_at)::INT AS month, day(started_at)::INT AS day,
       hour(started_at)::INT AS hour, dayname(started_at) AS day_name, duration, distance_km
FROM ({MEASURED_DISTINCT_TRIPS})
WHERE {IS_VALID}"""

CLEANING_FUNNEL = f"""
WITH delivered AS (
    SELECT year_month, count(*) AS raw_rows, count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete
    FROM ({RAW_TRIPS}) GROUP BY year_month
)
SELECT year_month, raw_rows, incomplete,
       raw_rows - incomplete - count(ride_id) AS repeated,
       count(ride_id) FILTER (duration IS NULL) AS bad_time,
       count(ride_id) FILTER (duration <= 5) AS too_short,
       count(ride_id) FILTER (duration >= 1440) AS too_long,
       count(ride_id) FILTER (duration > 5 AND duration < 1440 AND distance_km = 0) AS no_distance,
       count(ride_id) FILTER ({IS_VALID}) AS kept
FROM delivered LEFT JOIN ({MEASURED_DISTINCT_TRIPS}) USING (year_month)
GROUP BY year_month, raw_rows, incomplete"""


def _parse_multi_format_time(expr: str) -> str:
    is_month_first = rf"regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')"
    return f"""coalesce({parse_time_sql(expr, separator="[ T]")},
        CASE WHEN {is_month_first} THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END)"""


PARSE_TRIP_TIMES = f"""
SELECT *, {seconds("started_at", "ended_at")} AS duration_seconds,
       round_even(duration_seconds / 60, 0) AS duration
FROM (SELECT ride_id, t.started_at AS started_text,
             {parse_time_sql("t.started_at", fraction="")} AS started_strict,
             {_parse_multi_format_time("t.started_at")} AS started_at, {_parse_multi_format_time("t.ended_at")} AS ended_at
      FROM trips_raw t)"""

SIMULTANEOUS_STARTS = """
SELECT started_at, start_station_name, count(*) AS bike_undocked
FROM trips_raw
WHERE started_at IS NOT NULL AND start_station_name IS NOT NULL
GROUP BY ALL"""

STATION_MAPPING_EXPORT = f"""
SELECT DISTINCT year_month, start_station_name, start_station_id, start_lat, start_lng
FROM ({TRIPS_WITHOUT_NAN})"""

MONTH_RANGE_SCAN = f"""
SELECT year_month, {TRIP_COLUMNS}
FROM ({TRIPS_WITHOUT_NAN})
WHERE {is_valid_month_sql("year_month")} AND year_month BETWEEN '202401' AND '202409'"""

LATEST_MONTH_SCAN = f"""
SELECT * FROM ({RAW_TRIPS})
WHERE year_month = (SELECT max(year_month) FROM ({RAW_TRIPS}) WHERE {is_valid_month_sql("year_month")})"""
