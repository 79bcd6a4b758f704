"""Model selection and promotion jobs. They modify only a copy of the registry."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from dockcast.frames import run_concurrently, materialize, create_small_df
from dockcast.models import registry
from dockcast.models.dataset import TrainingSet
from dockcast.models.linear import tune_linear
from dockcast.models.model import LINEAR, TREE, save_model
from dockcast.models.registry import RUN_SCHEMA, SERVED_MODEL, Registry
from dockcast.models.search import SearchResult
from dockcast.models.selection import Scorecard, choose_algorithm, compute_scorecards
from dockcast.models.splits import NUM_FOLDS
from dockcast.models.tree import tune_tree
from dockcast.operators.drift import DRIFT_THRESHOLD_PERCENT
from dockcast.plans.drift import check_drift
from dockcast.plans.features import training_set
from dockcast.session import resolve_output_dir
from dockcast.sources.store import append_new, read_or_empty
from dockcast.sources.tables import (
    INCOMING,
    TRAINING,
    read_dataset,
    read_table,
    table_digest,
    get_table_path,
)

_OUTCOME_SCHEMA = (
    "algorithm string, params string, train_mse double, val_mse double, val_r2 double, "
    "test_mse double, test_r2 double, r2_most double, r2_least double, selected boolean, "
    "incumbent_r2 double, promoted boolean, model_version int"
)


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training job. ``runs`` is empty if there were too few rows to train on."""

    incumbent: Row | None
    data: TrainingSet | None = None
    runs: Mapping[str, dict[str, Any]] = field(default_factory=dict)
    selected: str | None = None
    new_version: int | None = None

    def outcome(self, spark: SparkSession) -> DataFrame:
        """Return one row per algorithm with its metrics and its selection and promotion status."""
        rows = []
        for algorithm, run in self.runs.items():
            version = self.new_version if algorithm == self.selected else None
            promotion_status = {
                "selected": algorithm == self.selected,
                "incumbent_r2": self.incumbent and self.incumbent.val_r2,
                "promoted": version is not None,
                "model_version": version,
            }
            rows.append(run | promotion_status)
        return create_small_df(spark, rows, _OUTCOME_SCHEMA)


def open_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    registry_path: str | None = None,
) -> Registry:
    """Open the registry copy in the output directory and sync previous runs into it.

    Runs come from ``registry_path`` if set, otherwise from the input ``model_runs`` table, if any.
    """
    registry_copy = Registry(spark, f"{output_dir}/registry")
    if registry_path:
        registry_copy.add(Registry(spark, registry_path).runs())
    else:
        registry_copy.add(
            read_or_empty(spark, get_table_path(data_dir, "model_runs"), RUN_SCHEMA)
        )
    return registry_copy


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered version of each model."""
    return registry.get_latest_versions(read_table(spark, data_dir, "model_runs"))


def promotion_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate pending runs in completion order and register each that beats the incumbent."""
    registry_copy = open_registry(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    runs_df = registry_copy.runs()
    decisions_df = materialize(registry.evaluate_pending_runs(runs_df))
    versions_df = decisions_df.filter("promoted").selectExpr(
        "run_id", "new_version AS model_version"
    )
    registry_copy.add(runs_df.drop("model_version").join(versions_df, "run_id"))
    return decisions_df


def run_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_name: str | None = None,
    registry_path: str | None = None,
) -> TrainingResult:
    """Tune and log both algorithms, then register the selected model if it beats the incumbent.

    Registration happens last. Run IDs are derived from ``run_name`` (default: a digest of the
    training input), so a restarted job detects its existing records and writes no duplicates.
    """
    tasks = [
        partial(training_set, spark, data_dir),
        partial(open_registry, spark, data_dir, output_dir, registry_path),
        lambda: run_name or table_digest(spark, data_dir, "training_input"),
    ]
    dataset, registry_copy, run_prefix = run_concurrently(spark, tasks)
    run_ids = {algorithm: f"{run_prefix}-{algorithm}" for algorithm in (LINEAR, TREE)}
    if dataset.train_size < NUM_FOLDS:
        return TrainingResult(registry.served_run(registry_copy.runs()), dataset)

    tasks = [
        partial(tune_linear, dataset),
        partial(tune_tree, dataset),
        partial(registry.incumbent_for, registry_copy.runs(), list(run_ids.values())),
    ]
    linear_search, tree_search, incumbent = run_concurrently(spark, tasks)
    searches = {LINEAR: linear_search, TREE: tree_search}
    scorecards = compute_scorecards(
        dataset.stretches,
        {LINEAR: linear_search.model, TREE: tree_search.model},
        dataset.encoder.inputs,
    )
    runs = {
        key: _build_run_record(run_ids[key], searches[key], scorecards[key])
        for key in searches
    }
    selected = choose_algorithm(scorecards)

    runs_df = create_small_df(spark, list(runs.values()), RUN_SCHEMA)
    selected_run_df = runs_df.filter(col("algorithm") == selected)
    write_tasks = [
        partial(
            save_model,
            spark,
            linear_search.model,
            f"{output_dir}/models/{run_ids[LINEAR]}",
        ),
        partial(
            save_model, spark, tree_search.model, f"{output_dir}/models/{run_ids[TREE]}"
        ),
        partial(append_new, runs_df, f"{output_dir}/runs", ["run_id"]),
        partial(
            append_new,
            _to_metric_points(selected_run_df),
            f"{output_dir}/metric_points",
            ["point_id"],
        ),
    ]
    run_concurrently(spark, write_tasks)
    if not registry.should_promote(scorecards[selected].val_r2, incumbent):
        return TrainingResult(incumbent, dataset, runs, selected)
    version = incumbent.model_version + 1 if incumbent else 1
    registry_copy.add(selected_run_df.withColumn("model_version", lit(version)))
    return TrainingResult(incumbent, dataset, runs, selected, version)


def _build_run_record(
    run_id: str, search: SearchResult, scorecard: Scorecard
) -> dict[str, Any]:
    return {
        "run_id": run_id,
        "model_name": SERVED_MODEL,
        "finished_at": datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        "params": json.dumps(search.best.params),
        **asdict(scorecard),
        **search.model.as_row(),
    }


def _to_metric_points(run_df: DataFrame) -> DataFrame:
    metrics_df = run_df.selectExpr(
        "*", "stack(2, 'r2', val_r2, 'mse', val_mse) AS (metric, value)"
    )
    return metrics_df.selectExpr(
        "xxhash64(run_id, metric) AS point_id",
        "model_name AS deployment",
        "metric",
        "finished_at AS ts",
        "value",
        "finished_at AS received_at",
    )


def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Tune a linear and a tree model, select one, and register it if it beats the incumbent.

    Selection is by the R-squared gap between frequent and rare stations, then by test fit. The
    selected model is promoted if its validation R-squared exceeds that of the served model.
    """
    output_path = resolve_output_dir(spark, output_dir)
    return run_training(spark, data_dir, output_path, run_name, registry_path).outcome(
        spark
    )


def drift_triggered_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DRIFT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Retrain only if incoming rides show drift, and promote the new model only if it is better."""
    output_path = resolve_output_dir(spark, output_dir)
    reference_df, incoming_df = (
        read_dataset(spark, data_dir, name) for name in (TRAINING, INCOMING)
    )
    should_retrain = check_drift(
        reference_df, incoming_df, output_path, threshold
    ).retrain
    if should_retrain:
        result = run_training(spark, data_dir, output_path)
    else:
        result = TrainingResult(
            registry.served_run(open_registry(spark, data_dir, output_path).runs())
        )
    old_version = result.incumbent and result.incumbent.model_version
    promoted = result.new_version is not None
    outcome = {
        "retrained": should_retrain,
        "old_version": old_version,
        "old_r2": result.incumbent and result.incumbent.val_r2,
        "algorithm": result.selected,
        "new_r2": result.selected and result.runs[result.selected]["val_r2"],
        "promoted": promoted,
        "served_version": result.new_version if promoted else old_version,
    }
    schema = (
        "retrained boolean, old_version int, old_r2 double, algorithm string, new_r2 double, "
        "promoted boolean, served_version int"
    )
    return create_small_df(spark, [outcome], schema)
