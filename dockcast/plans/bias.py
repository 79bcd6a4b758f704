"""Jobs that audit model bias across stations, bike types and rider types."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from dockcast.frames import run_concurrently, create_small_df
from dockcast.models.dataset import DemandSeries, TrainingSet
from dockcast.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from dockcast.models.linear import fit_linear, tune_linear
from dockcast.models.metrics import (
    confusion_by_level,
    aggregate_errors,
    compute_regression_metrics,
    explode_slices,
)
from dockcast.models.model import LINEAR, save_model
from dockcast.models.moments import pooled_moments
from dockcast.models.splits import (
    NUM_FOLDS,
    TEST,
    TRAIN,
    oversampling_factors,
    with_sample_weights,
)
from dockcast.operators.ordering import COHORTS, get_cohort_members, rank_cohorts
from dockcast.plans.features import demand_series
from dockcast.schemas import BIKE_TYPES, STATION
from dockcast.session import resolve_output_dir
from dockcast.sources.store import save_table
from dockcast.sources.tables import read_table

FAIRNESS_LEVELS = {
    "overall": (),
    "rider": ("member_casual",),
    "bike": ("rideable_type",),
    "both": ("member_casual", "rideable_type"),
}


def group_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a binary classifier's accuracy, precision and recall across rider and bike types."""
    return confusion_by_level(
        read_table(spark, data_dir, "classifier_output"), FAIRNESS_LEVELS
    )


def _split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def slice_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model and compare its test error across data slices.

    The slices are all rows, the most and least frequent station, and each bike type.
    """
    series = demand_series(spark, data_dir)
    tasks = [
        partial(series.encoder, [*CATEGORICAL_FEATURES, "rideable_type"]),
        rank_cohorts(series.stations(), STATION, "station_freq", 1).collect,
        series.split_at_random,
    ]
    encoder, cohort_rows, intervals_df = run_concurrently(spark, tasks)
    station_by_slice = dict.fromkeys(f"{cohort}_frequent_station" for cohort in COHORTS)
    station_by_slice |= {
        f"{row.cohort}_frequent_station": row[STATION] for row in cohort_rows
    }
    slices = {
        "overall": lit(True),
        **{
            name: col(STATION) == lit(station)
            for name, station in station_by_slice.items()
        },
        **{bike_type: col("rideable_type") == bike_type for bike_type in BIKE_TYPES},
    }
    train_df, test_df = _split_train_test(encoder.encode(intervals_df))
    moments = pooled_moments(train_df, encoder)
    model = moments and fit_linear(moments, encoder.features)
    errors_df = aggregate_errors(
        test_df, [STATION, "rideable_type"], {LINEAR: model}, encoder.inputs
    )
    metrics_df = compute_regression_metrics(
        explode_slices(errors_df, slices), ["slice"]
    )
    metrics = {row.slice: row.asDict() for row in metrics_df.collect()}
    rows = [
        {"slice": name, "station": station_by_slice.get(name), "row_count": 0}
        | metrics.get(name, {})
        for name in slices
    ]
    schema = "slice string, station string, row_count bigint, mse double, r2 double"
    return create_small_df(spark, rows, schema)


def rare_station_retrain(
    spark: SparkSession, data_dir: str, cohort_size: int = 10
) -> DataFrame:
    """Compare overall and per-cohort test metrics with and without oversampling rare stations.

    Oversampling uses sample weights instead of duplicating rows, which gives the same fit.
    """
    series = demand_series(spark, data_dir)
    encoder, intervals_df = run_concurrently(
        spark, [series.encoder, series.split_at_random]
    )
    train_df, test_df = _split_train_test(encoder.encode(intervals_df))
    train_df = with_sample_weights(train_df, oversampling_factors(train_df))
    weight_exprs = {"plain": "hours", "oversampled": "hours * copies"}
    tasks = [
        partial(pooled_moments, train_df, encoder, weight)
        for weight in weight_exprs.values()
    ]
    moments_by_variant = dict(zip(weight_exprs, run_concurrently(spark, tasks)))
    models = {
        name: moments and fit_linear(moments, encoder.features)
        for name, moments in moments_by_variant.items()
    }

    cohorts_df = get_cohort_members(
        series.stations(), STATION, "station_freq", cohort_size
    )
    errors_df = aggregate_errors(test_df, [STATION], models, encoder.inputs).join(
        cohorts_df, STATION, "left"
    )
    slices = {"overall": lit(True), **{name: col(f"in_{name}") for name in COHORTS}}
    metrics_df = compute_regression_metrics(
        explode_slices(errors_df, slices), ["slice"]
    )
    metrics_df = metrics_df.withColumnRenamed("row_count", "test_rows")
    metrics = {(row.model, row.slice): row.asDict() for row in metrics_df.collect()}
    rows = [
        {
            "variant": variant,
            "slice": name,
            "train_rows": int(moments.count) if moments else 0,
        }
        | metrics.get((variant, name), {"test_rows": 0})
        for variant, moments in moments_by_variant.items()
        for name in slices
    ]
    schema = "variant string, slice string, train_rows bigint, test_rows bigint, mse double, r2 double"
    return create_small_df(spark, rows, schema)


def cohort_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort_size: int = 100,
) -> DataFrame:
    """Tune, evaluate and save a linear model per station cohort: all, most and least frequent.

    Each cohort has its own features and train/test split. Returns the saved runs.
    """
    output_root = resolve_output_dir(spark, output_dir)
    series = demand_series(spark, data_dir)
    ranked_df = rank_cohorts(series.stations(), STATION, "station_freq", cohort_size)

    def train_cohort(cohort: str) -> dict[str, Any]:
        members_df = broadcast(ranked_df.filter(col("cohort") == cohort))
        cohort_series = (
            series.restricted_to(members_df) if cohort in COHORTS else series
        )
        return {
            "cohort": cohort,
            **_tune_cohort(cohort_series, f"{output_root}/cohorts/{cohort}"),
        }

    runs = run_concurrently(
        spark, [partial(train_cohort, cohort) for cohort in ("all", *COHORTS)]
    )
    schema = (
        "cohort string, station_count bigint, train_rows bigint, test_rows bigint, "
        "fit_intercept boolean, positive boolean, mse double, r2 double"
    )
    return save_table(
        create_small_df(spark, runs, schema), f"{output_root}/cohort_runs"
    )


def _tune_cohort(series: DemandSeries, cohort_dir: str) -> dict[str, Any]:
    spark = series.busy.sparkSession
    totals_df = series.stations().selectExpr(
        "count(*)", "coalesce(sum(station_freq), 0)"
    )
    tasks = [series.encoder, series.split_at_random, totals_df.first]
    encoder, intervals_df, (station_count, total_hours) = run_concurrently(spark, tasks)
    train_df, test_df = _split_train_test(intervals_df)
    dataset = TrainingSet.from_train_stretches(train_df, encoder)
    test_size = total_hours - dataset.train_size
    counts = {
        "station_count": station_count,
        "train_rows": dataset.train_size,
        "test_rows": test_size,
    }
    if dataset.train_size < NUM_FOLDS or not test_size:
        return counts
    search = tune_linear(dataset)
    errors_df = aggregate_errors(
        encoder.encode(test_df), [], {LINEAR: search.model}, encoder.inputs
    )
    example_df = train_df.select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES).limit(1)
    tasks = [
        compute_regression_metrics(errors_df, []).first,
        partial(save_model, spark, search.model, f"{cohort_dir}/model"),
        partial(save_table, example_df, f"{cohort_dir}/example_input"),
    ]
    metrics = run_concurrently(spark, tasks)[0]
    return {**counts, **search.best.params, "mse": metrics.mse, "r2": metrics.r2}
