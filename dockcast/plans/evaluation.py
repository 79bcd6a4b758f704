"""Jobs that evaluate the saved demand models on the current station-hour data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bround, col, concat_ws, lit, when

from dockcast.frames import run_concurrently, constant, create_small_df
from dockcast.functions.numbers import non_finite_to_null
from dockcast.models.dataset import DemandSeries
from dockcast.models.metrics import (
    SCORE_PLACES,
    aggregate_errors,
    compute_regression_metrics,
)
from dockcast.models.model import Model, model_from_row
from dockcast.models.registry import newest_runs, get_registered_runs
from dockcast.models.selection import (
    BIAS_COHORT_SIZE,
    choose_algorithm,
    compute_scorecards,
)
from dockcast.models.splits import TEST, VALIDATION
from dockcast.operators.ordering import get_cohort_members
from dockcast.plans.features import demand_series
from dockcast.schemas import STATION
from dockcast.session import resolve_output_dir
from dockcast.sources.store import append_new, read_or_empty
from dockcast.sources.tables import read_table, table_digest

LOGGED_METRICS = ("val_mse", "val_r2", "test_mse", "test_r2")
RUN_LOG_SCHEMA = (
    "run_id string, metric string, model_version int, algorithm string, params string, "
    "value double, logged_value double, rides_digest string"
)
MODELS_PER_PASS = 16


def _load_series_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DemandSeries, dict[str, Row]]:
    runs_df = read_table(spark, data_dir, "model_runs")
    tasks = [partial(demand_series, spark, data_dir), partial(newest_runs, runs_df)]
    series, latest_runs = run_concurrently(spark, tasks)
    return series, latest_runs


def _load_models(runs: Mapping[str, Row]) -> dict[str, Model]:
    return {name: model_from_row(run) for name, run in runs.items()}


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest linear and tree models on the train, validation and test splits."""
    series, runs = _load_series_and_runs(spark, data_dir)
    dataset = series.training_set(_load_models(runs).values())
    run_ids = constant(
        {name: run.run_id for name, run in runs.items()}, "map<string,string>"
    )
    errors_df = aggregate_errors(
        dataset.stretches, ["split"], _load_models(runs), dataset.encoder.inputs
    )
    return compute_regression_metrics(errors_df, ["split"]).select(
        col("model").alias("algorithm"),
        "split",
        run_ids[col("model")].alias("run_id"),
        "row_count",
        "mse",
        "rmse",
        "r2",
    )


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest models' error metrics by station cohort, bike type and station."""
    series, runs = _load_series_and_runs(spark, data_dir)
    encoder = series.encoder_for(_load_models(runs).values())
    encoded_df = encoder.encode(series.stretches())
    errors_df = aggregate_errors(
        encoded_df, [STATION, "rideable_type"], _load_models(runs), encoder.inputs
    )
    cohorts_df = get_cohort_members(
        series.stations(), STATION, "station_freq", BIAS_COHORT_SIZE
    )
    slices_expr = f"""stack(5,
        'overall', 'all',
        'cohort', if(in_most, 'most', NULL),
        'cohort', if(in_least, 'least', NULL),
        'rideable_type', rideable_type,
        'station', {STATION}) AS (dimension, slice)"""
    sliced_df = (
        errors_df.join(cohorts_df, STATION, "left")
        .selectExpr("*", slices_expr)
        .dropna(subset="slice")
    )
    return compute_regression_metrics(sliced_df, ["dimension", "slice"]).selectExpr(
        "model AS algorithm", "dimension", "slice", "row_count", "mse", "r2"
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between the latest linear and tree models by station bias, then test performance."""
    series, runs = _load_series_and_runs(spark, data_dir)
    dataset = series.training_set(_load_models(runs).values())
    scorecards = {}
    if len(runs) == 2:
        scorecards = compute_scorecards(
            dataset.split(TEST), _load_models(runs), dataset.encoder.inputs
        )
    rows = [
        {
            "algorithm": algorithm,
            "run_id": runs[algorithm].run_id,
            **asdict(scorecard),
            "gap": scorecard.gap,
            "selected": algorithm == choose_algorithm(scorecards),
        }
        for algorithm, scorecard in sorted(scorecards.items())
    ]
    schema = (
        "algorithm string, run_id string, test_r2 double, r2_most double, r2_least double, "
        "gap double, selected boolean"
    )
    return create_small_df(spark, rows, schema)


def run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-evaluate every registered model version and append the results to the run log.

    Each metric is stored alongside the value logged at training time. Entries include a digest of
    the input rides, so the same evaluation is never recorded twice.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/run_log"
    tasks = [
        partial(demand_series, spark, data_dir),
        partial(table_digest, spark, data_dir, "training_input"),
    ]
    series, digest = run_concurrently(spark, tasks)
    runs_df = get_registered_runs(read_table(spark, data_dir, "model_runs"))
    id_columns = ["run_id", "model_version", "algorithm", "params"]
    logged_metrics_df = runs_df.unpivot(
        id_columns, list(LOGGED_METRICS), "metric", "logged_value"
    ).withColumns(
        {
            "logged_value": non_finite_to_null("logged_value"),
            "rides_digest": lit(digest),
        }
    )
    for batch in batched(runs_df.toLocalIterator(), MODELS_PER_PASS):
        models = _load_models({run.run_id: run for run in batch})
        entries_df = logged_metrics_df.filter(col("run_id").isin(list(models))).join(
            _compute_holdout_scores(series, models), ["run_id", "metric"], "left"
        )
        append_new(entries_df, path, ["run_id", "metric", "rides_digest"])
    log_df = read_or_empty(spark, path, RUN_LOG_SCHEMA)
    return log_df.filter(col("rides_digest") == digest).drop("rides_digest")


def _compute_holdout_scores(
    series: DemandSeries, models: Mapping[str, Model]
) -> DataFrame:
    dataset = series.training_set(models.values())
    errors_df = aggregate_errors(
        dataset.split(VALIDATION, TEST), ["split"], models, dataset.encoder.inputs
    )
    metrics_df = compute_regression_metrics(errors_df, ["split"]).unpivot(
        ["model", "split"], ["mse", "r2"], "name", "value"
    )
    prefix = when(col("split") == TEST, "test").otherwise("val")
    return metrics_df.select(
        col("model").alias("run_id"),
        concat_ws("_", prefix, "name").alias("metric"),
        bround("value", SCORE_PLACES).alias("value"),
    )
