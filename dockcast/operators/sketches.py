"""Approximate column profiles. Each scans its input once and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from dockcast.operators.profiling import melt

OVERALL = "all"

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers estimate distinct counts with a standard error of about 0.8 percent.
DISTINCT_REGISTER_BITS = 14
# With this many counters, a frequent value's count error is below 0.05 percent of all rows.
MAX_TRACKED_VALUES = 6000


def estimate_deciles(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate deciles 0 to 10 of each column, per period and overall. Min and max are exact."""
    inner_deciles = percentile_approx(
        "value", [i / 10 for i in range(1, 10)], QUANTILE_ACCURACY
    )
    deciles = concat(array(F.min("value")), inner_deciles, array(F.max("value")))
    return (
        _with_overall_period(melt(df, [period_col], columns), period_col)
        .groupBy("period", "column_name")
        .agg(deciles.alias("values"), count("value").alias("row_count"))
        .select(
            "period",
            "column_name",
            posexplode("values").alias("decile", "value"),
            "row_count",
        )
    )


def estimate_distinct_counts(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count per period, and overall by merging the HLL sketches."""
    # Hash the values first because the sketch ignores empty strings.
    value_hash = when(col("value").isNotNull(), xxhash64("value"))
    sketches_df = (
        melt(df, [period_col], columns)
        .groupBy(period_col, "column_name")
        .agg(
            count("value").alias("present"),
            hll_sketch_agg(value_hash, DISTINCT_REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        _with_overall_period(sketches_df, period_col)
        .groupBy("period", "column_name")
        .agg(
            F.sum("present").alias("present"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find all values reaching ``min_share`` of a column, none below ``min_share - tolerance``."""
    top_k = math.ceil(1 / (min_share - tolerance))
    max_tracked = max(MAX_TRACKED_VALUES, math.ceil(6 / tolerance))
    return (
        melt(df, [], columns)
        .filter(col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k(value, {top_k}, {max_tracked})").alias("top"),
            count("*").alias("present"),
        )
        .select(
            "column_name", inline("top").alias("value", "count_estimate"), "present"
        )
        .filter(col("count_estimate") >= col("present") * (min_share - tolerance / 2))
    )


def _with_overall_period(df: DataFrame, period_col: str) -> DataFrame:
    return df.withColumn("period", explode(array(period_col, lit(OVERALL))))
