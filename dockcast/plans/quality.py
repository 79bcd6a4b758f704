"""Data quality jobs for the trip files, the station list and the training input."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from dockcast.frames import run_concurrently, prepare_lookup, materialize
from dockcast.functions.numbers import deviation
from dockcast.functions.times import file_month_between
from dockcast.operators import profiling, validation
from dockcast.operators.ordering import top_n_per_group
from dockcast.plans.trips import latest_month_scan, read_trips_without_nan
from dockcast.schemas import (
    TRAINER_FIELDS,
    TRIP_COORDINATES,
    TRIP_FIELDS,
    TRIP_STRING_COLUMNS,
    YEAR_MONTH,
)
from dockcast.session import resolve_output_dir
from dockcast.sources.store import PartitionedTable, save_table
from dockcast.sources.tables import (
    INCOMING,
    TRAINING,
    find_schema_mismatches,
    read_dataset,
    read_raw_trips,
    read_table,
)

log = logging.getLogger(__name__)

CHECK_DATE = date(2024, 6, 15)

_MONTH_KEY = [YEAR_MONTH, "column_name"]
_SCHEMA_COLUMNS = ("required", "inferred_type", "domain")
_NUMBER_FIGURES = {
    "mean": avg,
    "stddev": deviation,
    "min_value": F.min,
    "max_value": F.max,
}


def monthly_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Validate each month of raw trips against the trip contract, profile it and infer its schema.

    Failing months are logged without stopping the job. Statistics and schemas are written
    partitioned by month. All months are processed unless a range is given.
    """
    output_path = resolve_output_dir(spark, output_dir)
    in_range = file_month_between("source_file", first_month, last_month)
    trips_df = read_raw_trips(spark, data_dir).filter(in_range)
    quality_df = materialize(_compute_monthly_quality(trips_df))

    def overwrite_partitions(df: DataFrame, table_name: str) -> None:
        PartitionedTable.shaped_like(
            df, f"{output_path}/{table_name}", YEAR_MONTH
        ).replace(df)

    def log_failures() -> None:
        failed_df = (
            quality_df.filter("NOT passed")
            .groupBy(YEAR_MONTH)
            .agg(collect_list("column_name"))
        )
        for month, columns in sorted(failed_df.collect()):
            log.warning(
                "%s breaks the trip contract in %s", month, ", ".join(sorted(columns))
            )

    tasks = [
        lambda: overwrite_partitions(quality_df.drop(*_SCHEMA_COLUMNS), "statistics"),
        lambda: overwrite_partitions(
            quality_df.select(*_MONTH_KEY, *_SCHEMA_COLUMNS), "schemas"
        ),
        log_failures,
    ]
    run_concurrently(spark, tasks)
    return quality_df


def _compute_monthly_quality(trips_df: DataFrame) -> DataFrame:
    """Compute contract checks and numeric stats in one scan, and distinct strings in a second."""

    def build_numeric_aggs(name: str) -> dict[str, Column]:
        if name in TRIP_COORDINATES:
            return {stat: agg_func(name) for stat, agg_func in _NUMBER_FIGURES.items()}
        return dict.fromkeys(_NUMBER_FIGURES, lit(None).cast("double"))

    values_df = materialize(
        profiling.value_counts(trips_df, [YEAR_MONTH], TRIP_STRING_COLUMNS).drop(
            "row_count"
        )
    )
    distinct_counts_df = values_df.groupBy(*_MONTH_KEY).agg(
        count("*").alias("distinct_values")
    )
    is_numeric = col("column_name").isin(*TRIP_COORDINATES)
    return (
        validation.check_contract(
            trips_df, [YEAR_MONTH], validation.trip_contract(), build_numeric_aggs
        )
        .join(distinct_counts_df, _MONTH_KEY, "left")
        .join(profiling.infer_domains(values_df, [YEAR_MONTH]), _MONTH_KEY, "left")
        .select(
            *_MONTH_KEY,
            col("checked").alias("row_count"),
            "missing",
            (col("missing") + col("invalid")).alias("failed"),
            "passed",
            (col("missing") == 0).alias("required"),
            when(is_numeric, "double").otherwise("string").alias("inferred_type"),
            *_NUMBER_FIGURES,
            when(~is_numeric, coalesce("distinct_values", lit(0))).alias(
                "distinct_values"
            ),
            "domain",
        )
    )


@dataclass(frozen=True)
class MonthCheckResult:
    """Result of the data quality suite: one row per rule, type mismatches and overall status."""

    rules: DataFrame
    type_problems: list[str]
    passed: bool


def check_latest_month(
    spark: SparkSession, data_dir: str, run_date: date
) -> MonthCheckResult:
    """Run the data quality suite on the latest month as of ``run_date``; fail if there is none."""
    mismatches = find_schema_mismatches(spark, data_dir, "trips_raw")
    trips_df = latest_month_scan(spark, data_dir, run_date)
    # Columns of the wrong type cannot be read with the declared schema, so no rules are evaluated.
    readable_df = trips_df.limit(0) if mismatches else trips_df
    rule_results_df = materialize(validation.run_trip_checks(readable_df, [YEAR_MONTH]))
    pass_flags = [rule.passed for rule in rule_results_df.collect()]
    return MonthCheckResult(
        rule_results_df, mismatches, bool(pass_flags) and all(pass_flags)
    )


def latest_month_checks(
    spark: SparkSession,
    data_dir: str,
    run_date: date = CHECK_DATE,
    strict: bool = False,
) -> DataFrame:
    """Run the data quality suite on the latest month available as of ``run_date``.

    A failure logs a warning, or raises ``ValueError`` with ``strict`` to gate a scheduled pipeline.
    """
    result = check_latest_month(spark, data_dir, run_date)
    if not result.passed:
        message = "; ".join(
            [f"The trip checks for {run_date} failed", *result.type_problems]
        )
        if strict:
            raise ValueError(message)
        log.warning(message)
    return result.rules


def raw_trip_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw trip that violates the trip contract, with its failing columns."""
    trips_df = read_table(spark, data_dir, "trips_raw")
    return validation.find_contract_violations(
        trips_df, validation.trip_contract()
    ).selectExpr(
        "source_file",
        "ride_id",
        "started_at",
        "failed_columns",
        "size(failed_columns) AS failures",
    )


def feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values in each dataset of the training input."""
    rides_df = read_table(spark, data_dir, "training_input")
    return validation.check_contract(
        rides_df, ["dataset"], validation.trainer_contract()
    )


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the rider and bike types outside the allowed values."""
    trips_df = read_raw_trips(spark, data_dir)
    return validation.count_out_of_domain_values(
        trips_df, [YEAR_MONTH], validation.TRIP_DOMAINS
    )


def repeated_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride IDs; ``variants > 1`` indicates conflicting rows."""
    trips_df = read_trips_without_nan(spark, data_dir).filter(
        col("ride_id").isNotNull()
    )
    # Find duplicate IDs first so the many unique rides skip the full-row comparison.
    duplicate_ids_df = (
        trips_df.groupBy("ride_id").count().filter("count > 1").select("ride_id")
    )
    return (
        trips_df.join(prepare_lookup(duplicate_ids_df), "ride_id", "semi")
        .groupBy("ride_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*TRIP_FIELDS)).alias("variants"),
            count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
    )


def head_per_group(
    spark: SparkSession, data_dir: str, rows_per_id: int = 5
) -> DataFrame:
    """Return the first ``rows_per_id`` rows for each station ID, along with its group size."""
    stations_df = read_table(spark, data_dir, "stations").filter(
        col("station_id").isNotNull()
    )
    group_sizes_df = stations_df.groupBy("station_id").agg(
        count("*").alias("group_rows")
    )
    first_rows_df = top_n_per_group(
        stations_df, ["station_id"], ["line_no"], rows_per_id, "row_no"
    )
    return first_rows_df.join(group_sizes_df, "station_id").select(
        "station_id",
        "row_no",
        "line_no",
        "name",
        "lat",
        "lng",
        "group_rows",
        group_sizes_df.agg(count("*")).scalar().alias("distinct_ids"),
    )


def infer_contract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer and save types, required columns and small string domains from the training rides."""
    rides_df = read_dataset(spark, data_dir, TRAINING).select(*TRAINER_FIELDS)
    path = f"{resolve_output_dir(spark, output_dir)}/contract"
    return save_table(validation.derive_contract(rides_df), path)


def inferred_contract_anomalies(
    spark: SparkSession, data_dir: str, contract_path: str | None = None
) -> DataFrame:
    """Find contract anomalies in the incoming rides, such as unseen or newly missing values.

    The contract is read from ``contract_path`` if set, otherwise inferred from the training rides.
    """
    incoming_df = read_dataset(spark, data_dir, INCOMING).select(*TRAINER_FIELDS)
    if contract_path:
        return validation.find_anomalies(incoming_df, spark.read.parquet(contract_path))
    return validation.find_anomalies(incoming_df, infer_contract(spark, data_dir))
