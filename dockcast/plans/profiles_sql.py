"""DuckDB SQL equivalents of the exact profiling jobs."""

from collections.abc import Iterable

from dockcast.plans.demand_sql import FINITE_TRAINER_RIDES
from dockcast.plans.trips_sql import RAW_TRIPS
from dockcast.schemas import TRAINER_NUMERIC_COLUMNS, TRIP_STRING_COLUMNS


def cells(
    source_sql: str, key: str, columns: Iterable[str], sql_type: str = "VARCHAR"
) -> str:
    """Build SQL that unpivots ``columns`` into (key, column_name, value) rows."""
    return " UNION ALL ".join(
        f"SELECT {key}, '{name}' AS column_name, {name}::{sql_type} AS value FROM ({source_sql})"
        for name in columns
    )


UNPIVOTED_NUMBERS = cells(
    FINITE_TRAINER_RIDES, "dataset", TRAINER_NUMERIC_COLUMNS, "DOUBLE"
)
UNPIVOTED_STRINGS = cells(RAW_TRIPS, "year_month", TRIP_STRING_COLUMNS)

NUMERIC_PROFILE = f"""
SELECT dataset, column_name, count(value) AS present, count(*) - count(value) AS missing,
       count(*) FILTER (value = 0) AS zeros, avg(value) AS mean, stddev_pop(value) AS stddev,
       min(value) AS min_value, median(value) AS median, max(value) AS max_value
FROM ({UNPIVOTED_NUMBERS}) GROUP BY dataset, column_name"""

NUMERIC_HISTOGRAMS = f"""
WITH placed AS (
    SELECT *, min(value) OVER one_column AS lo, max(value) OVER one_column AS hi,
           if(lo = hi, 0, least(9, floor((value - lo) * 10 / (hi - lo)))) AS bucket
    FROM ({UNPIVOTED_NUMBERS}) WHERE value IS NOT NULL
    WINDOW one_column AS (PARTITION BY dataset, column_name)
), buckets AS (
    SELECT *, unnest(range(if(lo = hi, 1, 10)))::INT AS bucket
    FROM (SELECT DISTINCT dataset, column_name, lo, hi FROM placed)
)
SELECT dataset, column_name, bucket, lo + bucket * (hi - lo) / 10 AS low_edge,
       lo + (bucket + 1) * (hi - lo) / 10 AS high_edge, count(value) AS row_count
FROM buckets LEFT JOIN placed USING (dataset, column_name, lo, hi, bucket)
GROUP BY ALL"""

STRING_PROFILE = f"""
WITH present AS (SELECT * FROM ({UNPIVOTED_STRINGS}) WHERE value IS NOT NULL),
frequent AS (
    SELECT year_month, column_name,
           (row_number() OVER (PARTITION BY year_month, column_name
                               ORDER BY count(*) DESC, value))::INT AS rank,
           value, count(*) AS row_count
    FROM present GROUP BY year_month, column_name, value QUALIFY rank <= 20
), totals AS (
    SELECT year_month, column_name, count(*) AS present, count(DISTINCT value) AS distinct_values,
           avg(length(value)) AS mean_length
    FROM present GROUP BY year_month, column_name
)
SELECT * FROM frequent JOIN totals USING (year_month, column_name)"""
