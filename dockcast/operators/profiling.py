"""Exact column statistics per group. Results are in long format with a ``column_name`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline_outer,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from dockcast.frames import prepare_lookup
from dockcast.functions.numbers import deviation, non_finite_to_null
from dockcast.operators.ordering import compute_median_bounds, top_n_per_group

MAX_DOMAIN_SIZE = 100


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all double columns."""
    return df.withColumns(
        {
            name: non_finite_to_null(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def melt(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to long format: the keys, ``column_name`` and ``value``."""
    return df.unpivot(list(keys), list(columns), "column_name", "value")


def melt_numbers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns as doubles, replacing non-finite values with null."""
    return melt(df, keys, columns).withColumn(
        "value", non_finite_to_null("value").cast("double")
    )


def aggregate_by_name(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    aggregations: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Compute named sets of aggregates in one pass, returning one row per group and name."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *[expr.alias(metric) for metric, expr in metrics.items()],
        )
        for name, metrics in aggregations.items()
    ]
    aggregated_df = df.groupBy(*keys).agg(array(*structs).alias("entries"))
    return aggregated_df.select(*keys, inline_outer("entries"))


def summarize_numeric_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute counts, mean, population standard deviation, min and max of numeric columns."""
    return (
        melt_numbers(df, keys, columns)
        .groupBy(*keys, "column_name")
        .agg(
            count("value").alias("present"),
            count_if(isnull("value")).alias("missing"),
            count_if(col("value") == 0).alias("zeros"),
            avg("value").alias("mean"),
            deviation("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of numeric columns."""
    group_cols = [*keys, "column_name"]
    bounds_df = compute_median_bounds(
        melt_numbers(df, keys, columns), group_cols, "value"
    )
    return bounds_df.selectExpr(
        *group_cols, "(lower_middle + upper_middle) / 2 AS median"
    )


def compute_histograms(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], num_buckets: int = 10
) -> DataFrame:
    """Compute equal-width histograms, including empty buckets. A constant column has one bucket."""
    group_cols = [*keys, "column_name"]
    values_df = melt_numbers(df, keys, columns).filter(col("value").isNotNull())
    ranges_df = values_df.groupBy(*group_cols).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    bucket_sql = f"if(lo = hi, 0, least({num_buckets - 1}, floor((value - lo) * {num_buckets} / (hi - lo))))"
    bucket_counts = array(
        *[F.expr(f"count_if(bucket = {i})") for i in range(num_buckets)]
    )
    return (
        values_df.join(prepare_lookup(ranges_df), group_cols)
        .withColumn("bucket", F.expr(bucket_sql))
        .groupBy(*group_cols, "lo", "hi")
        .agg(bucket_counts.alias("counts"))
        .select(
            *group_cols, "lo", "hi", posexplode("counts").alias("bucket", "row_count")
        )
        .filter("lo < hi OR bucket = 0")
        .selectExpr(
            *group_cols,
            "bucket",
            f"lo + bucket * (hi - lo) / {num_buckets} AS low_edge",
            f"lo + (bucket + 1) * (hi - lo) / {num_buckets} AS high_edge",
            "row_count",
        )
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], with_nulls: bool = False
) -> DataFrame:
    """Count the occurrences of each ``value`` in the string columns as ``row_count``."""
    melted_df = melt(df, keys, columns)
    if not with_nulls:
        melted_df = melted_df.filter(col("value").isNotNull())
    return melted_df.groupBy(*keys, "column_name", "value").agg(
        count("*").alias("row_count")
    )


def summarize_string_columns(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``present``, ``distinct_values`` and ``mean_length`` from ``value_counts`` output."""
    non_null_count = F.sum("row_count")
    return counts_df.groupBy(*keys, "column_name").agg(
        non_null_count.alias("present"),
        count("*").alias("distinct_values"),
        (F.sum(length("value") * col("row_count")) / non_null_count).alias(
            "mean_length"
        ),
    )


def get_top_values(counts_df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return each column's ``n`` most frequent values in ``value_counts`` output, with ``rank``."""
    return top_n_per_group(
        counts_df, [*keys, "column_name"], [desc("row_count"), "value"], n
    )


def infer_domains(
    counts_df: DataFrame, keys: Sequence[str], max_size: int = MAX_DOMAIN_SIZE
) -> DataFrame:
    """Infer each column's sorted ``domain`` from ``value_counts``, or null if over ``max_size``."""
    group_cols = [*keys, "column_name"]
    # Collect at most max_size + 1 values, which is enough to identify a free-text column.
    limited_df = top_n_per_group(counts_df, group_cols, ["value"], max_size + 1)
    domain = when(count("*") <= max_size, sort_array(collect_list("value")))
    return limited_df.groupBy(*group_cols).agg(domain.alias("domain"))


def compute_column_coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and exact ``distinct_count`` per column of any type."""
    row_count = count("*")
    aggregations = {
        name: {
            "row_count": row_count,
            "null_count": row_count - count(name),
            "distinct_count": count_distinct(name),
        }
        for name in columns
    }
    return aggregate_by_name(df, [], "column_name", aggregations)
