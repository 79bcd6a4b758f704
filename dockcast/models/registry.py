"""The model registry: a table of training runs in which registered runs have a model version."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    last,
    lit,
    max_by,
    struct,
    when,
)

from dockcast.functions.numbers import non_finite_to_null
from dockcast.models.model import LINEAR, TREE
from dockcast.schemas import TABLES, to_ddl
from dockcast.sources.store import append_new

SERVED_MODEL = "station_demand"
RUN_SCHEMA = to_ddl(TABLES["model_runs"])


@dataclass(frozen=True)
class Registry:
    """A persistent, append-only model registry.

    Registering appends a row, so an interrupted job leaves the served model unchanged.
    """

    spark: SparkSession
    path: str

    def add(self, runs: DataFrame) -> None:
        """Idempotently append new runs or new versions of existing runs."""
        append_new(
            runs.select(*TABLES["model_runs"]), self.path, ["run_id", "model_version"]
        )

    def runs(self) -> DataFrame:
        """Return one row per run, keeping the highest version if the run is registered."""
        records = self.spark.read.schema(RUN_SCHEMA).parquet(self.path)
        latest_record = max_by(struct("*"), struct("model_version"))
        return records.groupBy("run_id").agg(latest_record.alias("run")).select("run.*")


def get_registered_runs(runs: DataFrame, model_name: str = SERVED_MODEL) -> DataFrame:
    """Return the model's runs that have a version."""
    return runs.filter(
        (col("model_name") == model_name) & col("model_version").isNotNull()
    )


def get_served_run(runs: DataFrame, model_name: str = SERVED_MODEL) -> DataFrame:
    """Return the model's highest-version run, if any, with non-finite ``val_r2`` set to null."""
    versions = get_registered_runs(runs, model_name).withColumn(
        "val_r2", non_finite_to_null("val_r2")
    )
    return versions.orderBy(desc("model_version"), desc("run_id")).limit(1)


def served_run(runs: DataFrame, model_name: str = SERVED_MODEL) -> Row | None:
    """Collect the result of ``get_served_run`` as a Row, or None if it is empty."""
    return get_served_run(runs, model_name).first()


def incumbent_for(runs: DataFrame, run_ids: Sequence[str]) -> Row | None:
    """Return the baseline for ``run_ids``: the served run, or the run they already replaced."""
    cutoff = (
        runs.filter(col("run_id").isin(list(run_ids)))
        .agg(F.min("model_version"))
        .scalar()
    )
    return served_run(runs.filter(coalesce(col("model_version") < cutoff, lit(True))))


def newest_runs(runs: DataFrame, model_name: str = SERVED_MODEL) -> dict[str, Row]:
    """Return the model's most recently finished run per algorithm, registered or not."""
    model_runs = runs.filter(
        (col("model_name") == model_name) & col("algorithm").isin(LINEAR, TREE)
    )
    latest_run = max_by(struct("*"), struct("finished_at", "run_id"))
    return dict(sorted(model_runs.groupBy("algorithm").agg(latest_run).collect()))


def get_latest_versions(runs: DataFrame) -> DataFrame:
    """Return the highest-version run and the number of registered runs for each model."""
    run = struct(
        "model_version",
        "run_id",
        "algorithm",
        "finished_at",
        non_finite_to_null("val_mse").alias("val_mse"),
        non_finite_to_null("val_r2").alias("val_r2"),
    )
    return (
        runs.filter(col("model_version").isNotNull())
        .groupBy("model_name")
        .agg(F.max(run).alias("run"), count("*").alias("registered_runs"))
        .select("model_name", "run.*", "registered_runs")
    )


def should_promote(val_r2: float | None, incumbent: Row | None) -> bool:
    """Return whether to promote a new model. An incumbent is kept on a tie or a null score."""
    if incumbent is None:
        return True
    return (
        val_r2 is not None
        and incumbent.val_r2 is not None
        and val_r2 > incumbent.val_r2
    )


def evaluate_pending_runs(runs: DataFrame) -> DataFrame:
    """Evaluate runs that finished after a model's latest version for promotion, in finish order.

    Each run is compared with the best of the initial incumbent and all earlier candidates, so
    window aggregates replace a sequential loop. Each window partition holds only the IDs and
    scores of one model's runs since its last promotion.
    """
    incumbents = get_latest_versions(runs).select(
        "model_name", struct("*").alias("held")
    )
    pending_runs = (
        runs.filter(col("model_version").isNull())
        .select(
            "run_id",
            "model_name",
            "finished_at",
            non_finite_to_null("val_r2").alias("val_r2"),
        )
        .join(incumbents, "model_name", "left")
        .filter("held IS NULL OR finished_at > held.finished_at")
    )
    window = Window.partitionBy("model_name").orderBy("finished_at", "run_id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    promotion_condition = (
        "(val_r2 IS NOT NULL AND (held IS NULL OR val_r2 > held.val_r2)"
        " AND (best_earlier IS NULL OR val_r2 > best_earlier)) IS TRUE"
    )
    promoted = when(col("promoted"), struct("run_id", "val_r2"))
    incumbent = coalesce(
        last(promoted, ignorenulls=True).over(preceding),
        struct("held.run_id", "held.val_r2"),
    )
    version = coalesce("held.model_version", lit(0)) + count_if("promoted").over(window)
    return (
        pending_runs.withColumn("best_earlier", F.max("val_r2").over(preceding))
        .withColumn("promoted", expr(promotion_condition))
        .withColumns({"incumbent": incumbent, "version": version})
        .selectExpr(
            "run_id",
            "model_name",
            "val_r2",
            "incumbent.run_id AS incumbent_run_id",
            "incumbent.val_r2 AS incumbent_r2",
            "promoted",
            "if(promoted, int(version), NULL) AS new_version",
        )
    )
