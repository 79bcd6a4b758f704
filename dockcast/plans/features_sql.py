"""DuckDB SQL equivalents of the feature engineering jobs."""

from dockcast.models.features import NUMERIC_FEATURES
from dockcast.plans.demand_sql import TRAINING_STATION_HOURS

_MEASURE_COLUMNS = NUMERIC_FEATURES[1:]


def _split_by(order_by: str) -> str:
    return f"""
    SELECT *, CASE WHEN position < floor(0.7e0 * n) THEN 'train'
                   WHEN position < floor(0.7e0 * n) + floor(0.15e0 * n) THEN 'validation'
                   ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS position, count(*) OVER () AS n
          FROM ({TRAINING_STATION_HOURS}))"""


def _one_hot_sql(column: str, fit_source: str, start_index: int) -> str:
    vocabulary = f"""(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), [])[{start_index}:]
        FROM {fit_source} AND {column} IS NOT NULL)"""
    return f"list_transform({vocabulary}, lambda known: (known IS NOT DISTINCT FROM {column})::INT)"


HOURS_IN_STATION_ORDER = _split_by("start_station_name, hour_start")

DEMAND_FEATURES = f"""
WITH hours AS ({HOURS_IN_STATION_ORDER})
SELECT start_station_name, hour_start, position, split,
       count(*) OVER (PARTITION BY start_station_name) AS station_freq,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in _MEASURE_COLUMNS)},
       {_one_hot_sql("day_name", "hours WHERE true", 2)} AS day_flags,
       {_one_hot_sql("condition", "hours WHERE true", 2)} AS condition_flags,
       bike_undocked AS label
FROM hours"""

FORECAST_FEATURES = f"""
SELECT start_station_name, hour_start, position, split,
       count(*) FILTER (split = 'train') OVER (PARTITION BY start_station_name) AS station_freq,
       month(hour_start)::INT AS month, hour(hour_start)::INT AS hour,
       dayname(hour_start) AS day_name, bike_undocked AS label
FROM ({_split_by("hour_start, start_station_name")})"""

RANDOM_SPLIT = f"""
SELECT start_station_name, hour_start,
       CASE WHEN ('0x' || left(digest, 8))::BIGINT < 0.2 * 4294967296 THEN 'test' ELSE 'train' END
           AS split,
       bike_undocked AS label
FROM (SELECT *, md5('42|' || start_station_name || strftime(hour_start, '|%Y-%m-%d %H:%M:%S'))
             AS digest
      FROM ({TRAINING_STATION_HOURS}))"""

OVERSAMPLE_RARE = f"""
WITH hours AS ({RANDOM_SPLIT}),
sizes AS (SELECT start_station_name, count(*) AS c FROM hours WHERE split = 'train' GROUP BY ALL),
middle AS (SELECT list(c ORDER BY c)[(count(*) + 1) // 2] AS m FROM sizes)
SELECT start_station_name, hour_start,
       unnest(generate_series(1, if(split = 'test', 1, ceil((FROM middle) / c))::BIGINT))::INT
           AS copy_no,
       split, label
FROM hours LEFT JOIN sizes USING (start_station_name)"""


def _z_score_sql(name: str) -> str:
    mean = f"(SELECT coalesce(avg({name}), 0) FROM train)"
    stddev = f"""(SELECT if(min({name}) < max({name}), stddev_pop(coalesce({name}, {mean})), 1)
        FROM train)"""
    return f"coalesce(({name} - {mean}) / {stddev}, 0) AS {name}_z"


IMPUTE_AND_SCALE = f"""
WITH hours AS ({HOURS_IN_STATION_ORDER}), train AS (SELECT * FROM hours WHERE split = 'train')
SELECT start_station_name, hour_start, split, {", ".join(map(_z_score_sql, _MEASURE_COLUMNS))} FROM hours"""

IMPUTE_AND_ENCODE = f"""
WITH hours AS (
    SELECT start_station_name, hour_start, split, coalesce(day_name, 'missing') AS day_name,
           coalesce(condition, 'missing') AS condition
    FROM ({HOURS_IN_STATION_ORDER})
)
SELECT *, {_one_hot_sql("day_name", "hours WHERE split = 'train'", 1)} AS day_flags,
       {_one_hot_sql("condition", "hours WHERE split = 'train'", 1)} AS condition_flags
FROM hours"""
