"""Detect feature drift between new rides and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
)

from dockcast.functions.numbers import deviation, percent_change
from dockcast.operators.ordering import top_n_per_group
from dockcast.operators.profiling import aggregate_by_name, melt, nullify_non_finite

DRIFT_THRESHOLD_PERCENT = 40.0

# Drift in these features signals that the model needs retraining.
MONITORED_FEATURES = ("duration", "temperature_f")


def compute_feature_moments(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and ``std`` of finite values per group and ``feature``."""
    aggregations = {
        name: {"value_count": count(name), "mean": avg(name), "std": deviation(name)}
        for name in features
    }
    return aggregate_by_name(
        nullify_non_finite(df.select(*keys, *features)), keys, "feature", aggregations
    )


def compare_moments(
    baseline: DataFrame, current: DataFrame, threshold: float = DRIFT_THRESHOLD_PERCENT
) -> DataFrame:
    """Compare current moments with a baseline that has one row per feature.

    ``mean_drift`` is null where the change is undefined. ``moment_drift`` also checks the standard
    deviation and treats an undefined change as zero.
    """
    baseline_moments = baseline.selectExpr(
        "feature", "mean AS old_mean", "std AS old_std"
    )
    current_moments = current.withColumnsRenamed({"mean": "new_mean", "std": "new_std"})
    changes = current_moments.join(
        broadcast(baseline_moments), "feature", "left"
    ).withColumns(
        {
            "mean_change_pct": percent_change(col("old_mean"), col("new_mean")),
            "std_change_pct": percent_change(col("old_std"), col("new_std")),
        }
    )
    return changes.withColumns(
        {
            "mean_drift": col("mean_change_pct") > threshold,
            "moment_drift": greatest("mean_change_pct", "std_change_pct", lit(0.0))
            > threshold,
        }
    )


def needs_retraining() -> Column:
    """Return whether mean duration, or temperature's mean or standard deviation, has drifted."""
    duration_drift = (col("feature") == "duration") & col("mean_drift")
    temperature_drift = (col("feature") == "temperature_f") & col("moment_drift")
    return duration_drift | temperature_drift


def largest_count_changes(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each categorical feature's values whose raw counts differ most between datasets."""
    combined = baseline.select(*features, lit(False).alias("is_new")).union(
        current.select(*features, lit(True))
    )
    counts = (
        melt(combined, ["is_new"], features)
        .filter(col("value").isNotNull())
        .groupBy(col("column_name").alias("feature"), "value")
        .agg(
            count_if(~col("is_new")).alias("old_count"),
            count_if("is_new").alias("new_count"),
        )
        .withColumn("count_change", F.abs(col("new_count") - col("old_count")))
    )
    ranked = top_n_per_group(
        counts, ["feature"], [desc("count_change"), "value"], top_n
    )
    return ranked.select(
        "feature", "rank", "value", "old_count", "new_count", "count_change"
    )
