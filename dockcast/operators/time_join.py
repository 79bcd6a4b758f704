"""Nearest and backward as-of joins between rows and timestamped observations.

Observations are converted to validity intervals, each of which maps to one observation. Rows are
matched to intervals by an equi-join on a time bucket with a range predicate. The input rows are
never sorted or grouped, and are not shuffled if the interval index is small enough to broadcast.

Consecutive observations are paired within 32-day blocks and then across block boundaries, so no
task sorts more than one block. Short intervals are indexed by fine-grained buckets. The few long or
open-ended ones are indexed by century, so an outlier date cannot inflate the index. They get a
separate broadcast size check, so a large index shuffles the rows only once, by fine-grained bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from dockcast.frames import broadcast_if_small, fits_broadcast, materialize
from dockcast.functions.times import to_epoch_hours

BLOCK_HOURS = 32 * 24
BUCKET_HOURS = 3
LAST_CENTURY = 99

# Offset century buckets beyond all fine-grained buckets so that both can share one index.
_FIRST_CENTURY_BUCKET = 2**40


def join_nearest(
    rows: DataFrame,
    observations: DataFrame,
    *,
    row_time: str,
    observed: str,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the observation nearest in time with matching ``by`` keys.

    There is no maximum distance, and ties resolve to the first observation by ``order``.
    Each row appears exactly once; the added columns are null if it has no timestamp or no match.
    """
    # Division rounds up to a microsecond; adding one gives the midpoint to the earlier observation.
    tiebreak_sql = "int(before.place < after.place) * INTERVAL '0.000001' SECOND"
    midpoint_sql = f"before.at + (after.at - before.at + {tiebreak_sql}) / 2"
    pairs_df = _pair_consecutive_observations(observations, observed, order, by, F.min)
    intervals_df = _periods(
        pairs_df,
        by,
        ("before", "before.at", midpoint_sql),
        ("after", midpoint_sql, "after.at"),
    )
    return _look_up(rows, row_time, intervals_df, by)


def join_backward(
    rows: DataFrame,
    observations: DataFrame,
    *,
    row_time: str,
    observed: str,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the latest observation at or before its timestamp.

    Timestamp ties resolve to the last observation by ``order``. Each row appears exactly once.
    """
    pairs_df = _pair_consecutive_observations(observations, observed, order, by, F.max)
    return _look_up(
        rows, row_time, _periods(pairs_df, by, ("before", "before.at", "after.at")), by
    )


def _pair_consecutive_observations(
    observations: DataFrame,
    observed: str,
    order: Sequence[str],
    by: Sequence[str],
    dedup_agg: Callable[[Column], Column],
) -> DataFrame:
    """Pair consecutive distinct timestamps as ``before``/``after``, null-padded at both ends."""
    observation_struct = struct(
        col(observed).alias("at"),
        struct(*order).alias("place"),
        struct(*[name for name in observations.columns if name not in by]).alias(
            "readings"
        ),
    )
    block_window = Window.partitionBy(*by, "block").orderBy("before.at")
    block_pairs_df = (
        observations.dropna(subset=[*by, observed])
        .groupBy(*by, observed)
        .agg(dedup_agg(observation_struct).alias("before"))
        .select(
            *by, "before", floor(to_epoch_hours(observed) / BLOCK_HOURS).alias("block")
        )
        .withColumn("after", lead("before").over(block_window))
    )
    cross_block_window = Window.partitionBy(*by).orderBy("block")
    cross_block_pairs_df = (
        block_pairs_df.groupBy(*by, "block")
        .agg(F.min("before").alias("head"), F.max("before").alias("tail"))
        .withColumns(
            {
                "next": lead("head").over(cross_block_window),
                "n": row_number().over(cross_block_window),
            }
        )
        .selectExpr(
            *by, "stack(2, tail, next, NULL, if(n = 1, head, NULL)) AS (before, after)"
        )
    )
    return (
        block_pairs_df.filter("after IS NOT NULL")
        .drop("block")
        .unionByName(cross_block_pairs_df)
    )


def _periods(
    pairs_df: DataFrame, by: Sequence[str], *interval_specs: tuple[str, str, str]
) -> DataFrame:
    """Build validity intervals for each pair from (observation, start, end) SQL expressions."""
    stack_args = ", ".join(
        f"{observation}.readings, {start}, {end}"
        for observation, start, end in interval_specs
    )
    intervals_df = pairs_df.selectExpr(
        *by, f"stack({len(interval_specs)}, {stack_args}) AS (_readings, _start, _end)"
    )
    return intervals_df.filter("_readings IS NOT NULL")


def _look_up(
    rows: DataFrame, row_time: str, intervals_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    is_short = expr(f"_end - _start <= INTERVAL {BLOCK_HOURS} HOURS")
    buckets = when(
        is_short, sequence(_fine_bucket("_start"), _fine_bucket("_end"))
    ).otherwise(
        sequence(
            _century_bucket("_start"), _century_bucket("_end", if_null=LAST_CENTURY)
        )
    )
    key_aliases = {name: f"_by_{name}" for name in by}
    index_df = materialize(
        intervals_df.withColumn("_bucket", explode(buckets)).withColumnsRenamed(
            key_aliases
        )
    )
    short_df = long_df = broadcast(index_df)
    if not fits_broadcast(index_df):
        is_fine = col("_bucket") < _FIRST_CENTURY_BUCKET
        short_df, long_df = (
            broadcast_if_small(index_df.filter(predicate))
            for predicate in (is_fine, ~is_fine)
        )
    predicates = [
        *(f"{name} = {alias}" for name, alias in key_aliases.items()),
        f"(_start IS NULL OR _start <= {row_time})",
        f"(_end IS NULL OR {row_time} < _end)",
    ]
    join_condition = expr(" AND ".join(predicates))
    result_df = rows
    fine_bucket = _fine_bucket(row_time)
    # Matched rows keep their fine-grained bucket, which avoids skew and adds no new matches.
    fallback_bucket = when(isnull("_short"), _century_bucket(row_time)).otherwise(
        fine_bucket
    )
    for name, lookup_df, bucket in (
        ("_short", short_df, fine_bucket),
        ("_long", long_df, fallback_bucket),
    ):
        joined_df = result_df.join(
            lookup_df, (bucket == col("_bucket")) & join_condition, "left"
        )
        result_df = joined_df.withColumnRenamed("_readings", name).drop(
            *index_df.columns
        )
    result_df = result_df.withColumn("_readings", coalesce("_short", "_long"))
    return result_df.select(*rows.columns, "_readings.*")


def _fine_bucket(time_col: str) -> Column:
    return floor(to_epoch_hours(time_col) / BUCKET_HOURS)


def _century_bucket(time_col: str, if_null: int = 0) -> Column:
    century_sql = f"least(greatest(coalesce(year({time_col}) div 100, {if_null}), 0), {LAST_CENTURY})"
    return expr(f"{_FIRST_CENTURY_BUCKET} + {century_sql}")
