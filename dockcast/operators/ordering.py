"""Row positions, running totals and rankings that avoid a single-partition global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from dockcast.frames import constant, prepare_lookup, materialize

COHORTS = ("most", "least")


def with_position(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` ordered by a unique sort key; also return the row count."""
    partitioned = _partition_by_range(
        df, order_by, position=monotonically_increasing_id()
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(count("*"), F.min("position")).collect()
    )
    offsets, total = {}, 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = total - first_id
        total += row_count
    position = col("position") + _lookup_by_partition(offsets)
    return partitioned.withColumn("position", position).drop("_range"), total


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add an exclusive running sum of ``value_col`` by a unique sort key; also return the total."""
    partitioned = _partition_by_range(df, order_by)
    offsets, total = {}, 0
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").agg(F.sum(value_col)).collect()
    ):
        offsets[partition_id] = total
        total += subtotal
    running_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    preceding_sum = _lookup_by_partition(offsets) + running_sum - col(value_col)
    # Hash partitioning the range IDs would cause skew: several ranges in one task, others idle.
    repartitioned = partitioned.repartitionById(max(offsets, default=0) + 1, "_range")
    return repartitioned.withColumn(output_col, preceding_sum).drop("_range"), total


def _partition_by_range(
    df: DataFrame, order_by: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Sort rows into balanced range partitions, materialized because the boundaries are sampled."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns({"_range": spark_partition_id(), **extra_columns})
    )


def _lookup_by_partition(values: dict[int, int]) -> Column:
    dense_values = [
        values.get(partition_id) for partition_id in range(max(values, default=0) + 1)
    ]
    return get(constant(dense_values, "array<bigint>"), "_range")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    For limits up to 1,000, Spark applies the limit within each input partition before the shuffle,
    so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def rank_cohorts(df: DataFrame, key: str, frequency_col: str, size: int) -> DataFrame:
    """Return the ``size`` most and least frequent keys with ``cohort`` and ``rank``.

    A key may appear in both cohorts.
    """
    candidates = df.withColumn("cohort", explode(lit(list(COHORTS))))
    sort_key = when(col("cohort") == "most", -col(frequency_col)).otherwise(
        col(frequency_col)
    )
    return top_n_per_group(candidates, ["cohort"], [sort_key, key], size)


def get_cohort_members(
    df: DataFrame, key: str, frequency_col: str, size: int
) -> DataFrame:
    """Return both cohorts' keys with ``in_most`` and ``in_least``: at most ``2 * size`` rows."""
    flags = [
        bool_or(col("cohort") == cohort).alias(f"in_{cohort}") for cohort in COHORTS
    ]
    return broadcast(
        rank_cohorts(df, key, frequency_col, size).groupBy(key).agg(*flags)
    )


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``lower_middle`` and ``upper_middle`` of each group's non-null values.

    ``percentile`` would hold all of a group's distinct values in one task. Instead, a running total
    of value counts over sorted range partitions locates the values at the two middle positions.
    """
    non_null = df.filter(col(value_col).isNotNull())
    value_counts = non_null.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    cumulative_counts, _ = with_running_total(
        value_counts, [*keys, value_col], "copies", "start"
    )
    cumulative_counts = cumulative_counts.withColumn("group", struct(*keys))
    median_position = F.min("start") + (F.sum("copies") - 1) / 2
    median_positions = cumulative_counts.groupBy("group").agg(
        median_position.alias("middle")
    )
    return (
        cumulative_counts.join(prepare_lookup(median_positions), "group")
        .groupBy(*keys)
        .agg(
            F.max(when(col("start") <= floor("middle"), col(value_col))).alias(
                "lower_middle"
            ),
            F.max(when(col("start") <= ceil("middle"), col(value_col))).alias(
                "upper_middle"
            ),
        )
    )
