"""DuckDB SQL for the expected results of the data quality jobs."""

from dockcast.plans.demand_sql import FINITE_TRAINER_RIDES
from dockcast.plans.profiles_sql import UNPIVOTED_STRINGS, cells
from dockcast.plans.trips_sql import (
    TRIP_COLUMNS,
    RAW_TRIPS,
    TRIPS_WITHOUT_NAN,
    finite_or_null,
    is_valid_month_sql,
    parse_time_sql,
)
from dockcast.schemas import (
    DAY_NAMES,
    TRAINER_FIELDS,
    TRIP_COORDINATES,
    TRIP_STRING_COLUMNS,
)

_IS_UNEXPECTED = """(
    column_name = 'member_casual' AND value NOT IN ('member', 'casual')
    OR column_name = 'rideable_type' AND value NOT IN ('classic_bike', 'electric_bike'))"""

_DOMAIN = """CASE WHEN count(DISTINCT value) BETWEEN 1 AND 100
    THEN list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL) END"""

MONTHLY_QUALITY_REPORT = f"""
SELECT year_month, column_name, row_count, missing, failed, failed = 0 AS passed,
       missing = 0 AS required, inferred_type, mean, stddev, min_value, max_value,
       distinct_values, domain
FROM (
    SELECT year_month, column_name, count(*) AS row_count, count(*) - count(value) AS missing,
           count(*) FILTER (value IS NULL OR {_IS_UNEXPECTED}) AS failed,
           'string' AS inferred_type, count(DISTINCT value) AS distinct_values, {_DOMAIN} AS domain
    FROM ({UNPIVOTED_STRINGS}) GROUP BY year_month, column_name
    UNION ALL BY NAME
    SELECT year_month, column_name, count(*) AS row_count, count(*) - count(v) AS missing,
           count(*) - count(v) AS failed, 'double' AS inferred_type, avg(v) AS mean,
           stddev_pop(v) AS stddev, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT *, {finite_or_null("value")} AS v
          FROM ({cells(RAW_TRIPS, "year_month", TRIP_COORDINATES, "DOUBLE")}))
    GROUP BY year_month, column_name
)"""

_TIMESTAMP_PATTERN = r"'^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'"
_PASS_COUNT_EXPRS = {
    "end_name_budget": "count(end_station_name)",
    "started_format": f"count(*) FILTER (regexp_matches(started_at, {_TIMESTAMP_PATTERN}))",
    "ended_format": f"count(*) FILTER (regexp_matches(ended_at, {_TIMESTAMP_PATTERN}))",
    "non_negative_duration": (
        f"count(*) FILTER ({parse_time_sql('ended_at')} >= {parse_time_sql('started_at')})"
    ),
    "start_lat_range": "count(*) FILTER (isfinite(start_lat) AND abs(start_lat) <= 90)",
    "start_lng_range": "count(*) FILTER (isfinite(start_lng) AND abs(start_lng) <= 180)",
    "end_lat_range": "count(*) FILTER (end_lat IS NULL OR isnan(end_lat) OR abs(end_lat) <= 90)",
    "end_lng_range": "count(*) FILTER (end_lng IS NULL OR isnan(end_lng) OR abs(end_lng) <= 180)",
    "unique_ride_id": "count(DISTINCT [ride_id])",
    "membership": "count(*) FILTER (member_casual IN ('member', 'casual'))",
}

LATEST_MONTH_CHECKS = f"""
SELECT *, if(rule = 'end_name_budget', 1000, 0)::BIGINT AS allowed, failed <= allowed AS passed
FROM (
    SELECT year_month, unnest({list(_PASS_COUNT_EXPRS)}) AS rule, count(*) AS checked,
           count(*) - unnest([{", ".join(_PASS_COUNT_EXPRS.values())}]) AS failed
    FROM ({RAW_TRIPS})
    WHERE year_month = (SELECT max(year_month) FROM ({RAW_TRIPS})
                        WHERE {is_valid_month_sql("year_month")} AND year_month <= '202406')
    GROUP BY year_month
)"""

_TRIP_RULES = {
    **{name: f"{name} IS NOT NULL" for name in TRIP_STRING_COLUMNS},
    **{name: f"isfinite({name})" for name in TRIP_COORDINATES},
    "member_casual": "member_casual IN ('member', 'casual')",
    "rideable_type": "rideable_type IN ('classic_bike', 'electric_bike')",
}
_FAILED_COLUMN_EXPRS = ", ".join(
    f"if({rule}, NULL, '{name}')" for name, rule in _TRIP_RULES.items()
)

RAW_TRIP_CONTRACT = f"""
SELECT source_file, ride_id, started_at, list_sort(list_distinct([{_FAILED_COLUMN_EXPRS}])) AS failed_columns,
       len(failed_columns)::INT AS failures
FROM trips_raw WHERE failures > 0"""

_FEATURE_RULES = {
    **dict.fromkeys(list(TRAINER_FIELDS)[:14], "true"),
    "month": "month BETWEEN 1 AND 12",
    "hour": "hour BETWEEN 0 AND 23",
    "humidity": "humidity BETWEEN 0 AND 100",
    "day_name": f"day_name IN {DAY_NAMES}",
    **{name: f"{name} > 0" for name in ("duration", "distance_km")},
    **{name: f"{name} >= 0" for name in ("wind_speed", "precip", "bike_undocked")},
}

FEATURE_CONTRACT = f"WITH rides AS ({FINITE_TRAINER_RIDES})" + " UNION ALL ".join(f"""
    SELECT dataset, '{name}' AS column_name, count(*) AS checked,
           count(*) - count({name}) AS missing, count({name}) FILTER (NOT ({rule})) AS invalid,
           missing + invalid = 0 AS passed
    FROM rides GROUP BY dataset""" for name, rule in _FEATURE_RULES.items())

UNEXPECTED_VALUES = f"""
SELECT year_month, column_name, value, count(*) AS row_count
FROM ({cells(RAW_TRIPS, "year_month", ["member_casual", "rideable_type"])})
WHERE value IS NULL OR {_IS_UNEXPECTED}
GROUP BY ALL"""

REPEATED_RIDE_IDS = f"""
SELECT ride_id, count(*) AS row_count, count(DISTINCT row({TRIP_COLUMNS})) AS variants,
       count(DISTINCT source_file) AS files, min(source_file) AS first_file,
       max(source_file) AS last_file
FROM ({TRIPS_WITHOUT_NAN}) WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1"""

HEAD_PER_GROUP = """
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY line_no))::INT AS row_no,
       line_no, name, lat, lng, count(*) OVER (PARTITION BY station_id) AS group_rows,
       (SELECT count(DISTINCT station_id) FROM stations) AS distinct_ids
FROM stations WHERE station_id IS NOT NULL QUALIFY row_no <= 5"""

UNPIVOTED_TRAINER_RIDES = cells(FINITE_TRAINER_RIDES, "dataset", TRAINER_FIELDS)

INFER_CONTRACT = f"""
SELECT column_name,
       CASE WHEN column_name = 'started_at' THEN 'timestamp'
            WHEN column_name IN ('month', 'hour', 'bike_undocked') THEN 'integer'
            ELSE (MAP {TRAINER_FIELDS})[column_name] END AS inferred_type,
       count(value) / count(*) AS presence, count(value) = count(*) AS required,
       CASE WHEN inferred_type = 'string' THEN {_DOMAIN} END AS domain
FROM ({UNPIVOTED_TRAINER_RIDES}) WHERE dataset = 'training' GROUP BY column_name"""

INFERRED_CONTRACT_ANOMALIES = f"""
SELECT column_name, if(value IS NULL, 'missing', 'unexpected') AS anomaly, value,
       count(*) AS row_count,
       count(*) / (SELECT count(*) FROM training_input WHERE dataset = 'incoming') AS share
FROM ({UNPIVOTED_TRAINER_RIDES}) JOIN ({INFER_CONTRACT}) USING (column_name)
WHERE dataset = 'incoming' AND (required AND value IS NULL OR NOT list_contains(domain, value))
GROUP BY column_name, value"""
