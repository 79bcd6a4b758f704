"""Jobs that detect data drift between training and new rides and decide whether to retrain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from dockcast.frames import run_concurrently, materialize
from dockcast.operators import drift, validation
from dockcast.operators.drift import DRIFT_THRESHOLD_PERCENT, MONITORED_FEATURES
from dockcast.plans.weather import trips_with_weather
from dockcast.schemas import TRAINER_STRING_COLUMNS, YEAR_MONTH
from dockcast.session import resolve_output_dir
from dockcast.sources.store import report, save_table
from dockcast.sources.tables import INCOMING, TRAINING, read_dataset

REPORTED_FEATURES = (
    "duration",
    "distance_km",
    "temperature_f",
    "humidity",
    "wind_speed",
    "precip",
    "bike_undocked",
)


@dataclass(frozen=True)
class DriftCheckResult:
    """The saved drift report (one row per feature) and whether retraining is needed."""

    report: DataFrame
    retrain: bool


def check_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    output_dir: str,
    threshold: float = DRIFT_THRESHOLD_PERCENT,
) -> DriftCheckResult:
    """Check two ``training_input`` datasets for drift and save the reports.

    Data contract failures and the stations with the largest count changes are reported without
    failing the check. The ``retrain_requests`` report lists the drifted features that trigger
    retraining; it is empty if there are none.
    """
    combined_df = old_df.withColumn("side", lit("old")).unionByName(
        new_df.withColumn("side", lit("new"))
    )
    checks_df = validation.check_contract(
        combined_df, ["side"], validation.trainer_contract()
    )
    station_changes_df = drift.largest_count_changes(
        old_df, new_df, ["start_station_id"]
    )
    moments = (
        drift.compute_feature_moments(df, [], REPORTED_FEATURES)
        for df in (old_df, new_df)
    )
    comparison_df = drift.compare_moments(*moments, threshold).select(
        "feature",
        "old_mean",
        "new_mean",
        "old_std",
        "new_std",
        "mean_change_pct",
        "std_change_pct",
        "mean_drift",
        "moment_drift",
    )

    def save_drift_report() -> DriftCheckResult:
        changes_df = materialize(comparison_df)
        requests_df = changes_df.filter(drift.needs_retraining())
        should_retrain = report(requests_df, output_dir, "retrain_requests") > 0
        report_df = changes_df.withColumn("retrain", lit(should_retrain))
        return DriftCheckResult(
            save_table(report_df, f"{output_dir}/drift_report"), should_retrain
        )

    tasks = [
        save_drift_report,
        lambda: report(
            checks_df.filter(~col("passed")), output_dir, "contract_failures"
        ),
        lambda: save_table(station_changes_df, f"{output_dir}/reports/station_changes"),
    ]
    return run_concurrently(old_df.sparkSession, tasks)[0]


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_dataset: str = TRAINING,
    new_dataset: str = INCOMING,
    threshold: float = DRIFT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Flag features whose mean or standard deviation changed by more than ``threshold`` percent."""
    old_df, new_df = (
        read_dataset(spark, data_dir, name) for name in (old_dataset, new_dataset)
    )
    return check_drift(
        old_df, new_df, resolve_output_dir(spark, output_dir), threshold
    ).report


def category_drift(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find the values of each categorical feature whose counts changed most since training."""
    old_df, new_df = (
        read_dataset(spark, data_dir, name) for name in (TRAINING, INCOMING)
    )
    return drift.largest_count_changes(old_df, new_df, TRAINER_STRING_COLUMNS, top)


def retrain_signal(
    spark: SparkSession, data_dir: str, threshold: float = DRIFT_THRESHOLD_PERCENT
) -> DataFrame:
    """Flag newly merged months whose drift from the training rides requires retraining."""
    old_df = read_dataset(spark, data_dir, TRAINING)
    new_df = trips_with_weather(spark, data_dir)
    comparison_df = drift.compare_moments(
        drift.compute_feature_moments(old_df, [], MONITORED_FEATURES),
        drift.compute_feature_moments(new_df, [YEAR_MONTH], MONITORED_FEATURES),
        threshold,
    )

    def get_feature_metric(feature: str, metric: str) -> Column:
        return F.max(when(col("feature") == feature, col(metric)))

    return comparison_df.groupBy(YEAR_MONTH).agg(
        get_feature_metric("duration", "value_count").alias("rides"),
        get_feature_metric("duration", "mean_change_pct").alias("duration_mean_pct"),
        get_feature_metric("temperature_f", "mean_change_pct").alias(
            "temperature_mean_pct"
        ),
        get_feature_metric("temperature_f", "std_change_pct").alias(
            "temperature_std_pct"
        ),
        (count_if(drift.needs_retraining()) > 0).alias("retrain"),
    )
