"""Jobs that score requests with the latest registered model and monitor its performance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from math import isfinite

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    lit,
    localtimestamp,
    to_date,
    xxhash64,
)

from dockcast.frames import empty_table, materialize
from dockcast.models.metrics import aggregate_errors, compute_regression_metrics
from dockcast.models.model import model_from_row
from dockcast.models.registry import Registry, served_run
from dockcast.models.scoring import score_forms, score_requests
from dockcast.operators.monitoring import ABOVE, AlertPolicy, with_streaks
from dockcast.plans.features import demand_series
from dockcast.schemas import HOUR_START, to_ddl
from dockcast.session import resolve_output_dir
from dockcast.sources.store import PartitionedTable, append_new, save_table
from dockcast.sources.tables import read_table

DECAY_POLICIES = (
    AlertPolicy(),
    AlertPolicy("mse", ABOVE, threshold=None, hold=2, name="mse_rise"),
)

_DAILY_METRICS = ("r2", "mse")
_POLICY_RESULT_FIELDS = {
    "policy": "string",
    "ride_date": "date",
    "model_version": "int",
    "row_count": "bigint",
    "value": "double",
    "threshold": "double",
    "streak": "int",
    "firing": "boolean",
}


def _load_served_run(
    spark: SparkSession, data_dir: str, registry_path: str | None
) -> Row | None:
    if registry_path:
        return served_run(Registry(spark, registry_path).runs())
    return served_run(read_table(spark, data_dir, "model_runs"))


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Score all JSON requests and write the predictions, with errors for invalid requests.

    The model is loaded from ``registry_path`` if set, otherwise from the input ``model_runs`` table.
    """
    requests = read_table(spark, data_dir, "score_requests")
    predictions = score_requests(
        requests, _load_served_run(spark, data_dir, registry_path)
    ).drop("received_at")
    return save_table(
        predictions, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )


def form_predictions(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> DataFrame:
    """Validate form submissions and predict an integer bike count for each valid one."""
    requests = read_table(spark, data_dir, "score_requests")
    return score_forms(requests, _load_served_run(spark, data_dir, registry_path))


def model_decay_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_path: str | None = None,
    policies: Sequence[AlertPolicy] = DECAY_POLICIES,
) -> DataFrame:
    """Evaluate the served model against each day's actual demand and report which alerts fire.

    Policies use the format ``NAME:METRIC:COMPARISON:THRESHOLD:HOLD``, e.g. ``mse_rise:mse:above::2``.
    The threshold defaults to the model's logged validation score. A day without rows resets the
    breach streak. Daily scores are appended as metric points and policy results are upserted, so
    reruns create no duplicates.
    """
    if unknown_metrics := {policy.metric for policy in policies} - set(_DAILY_METRICS):
        raise ValueError(
            f"Unknown metrics {sorted(unknown_metrics)}; known are {_DAILY_METRICS}"
        )
    output_path = resolve_output_dir(spark, output_dir)
    run = _load_served_run(spark, data_dir, registry_path)
    if run is None or not policies:
        return empty_table(spark, to_ddl(_POLICY_RESULT_FIELDS))
    daily_scores = materialize(_compute_daily_scores(spark, data_dir, run))
    metric_points = daily_scores.select(
        xxhash64("model", "metric", "ride_date").alias("point_id"),
        lit(run.model_name).alias("deployment"),
        "metric",
        col("ride_date").cast("timestamp_ntz").alias("ts"),
        "value",
        localtimestamp().alias("received_at"),
    )
    append_new(metric_points, f"{output_path}/metric_points", ["point_id"])

    policy_dfs = [_evaluate_policy(daily_scores, policy, run) for policy in policies]
    results = materialize(reduce(DataFrame.union, policy_dfs))
    merge_keys = ["policy", "ride_date"]
    table = PartitionedTable(
        spark, f"{output_path}/decay_verdicts", to_ddl(_POLICY_RESULT_FIELDS), "policy"
    )
    table.merge(
        results,
        lambda existing: existing.join(results, merge_keys, "anti").unionByName(
            results
        ),
    )
    return results


def _compute_daily_scores(spark: SparkSession, data_dir: str, run: Row) -> DataFrame:
    series = demand_series(spark, data_dir)
    model = model_from_row(run)
    encoder = series.encoder_for([model])
    # A zero-demand interval can span several days, so split its hours at day boundaries.
    start_hour = f"hour({HOUR_START})"
    end_hour = f"hour({HOUR_START}) + hours"
    daily_intervals = encoder.encode(series.stretches()).withColumn(
        "day_no", expr(f"explode(sequence(0, int(({end_hour} - 1) div 24)))")
    )
    daily_intervals = daily_intervals.withColumns(
        {
            "ride_date": date_add(to_date(HOUR_START), "day_no"),
            "hours": expr(
                f"least({end_hour}, 24 * day_no + 24) - greatest({start_hour}, 24 * day_no)"
            ),
        }
    )
    error_sums = aggregate_errors(
        daily_intervals, ["ride_date"], {run.run_id: model}, encoder.inputs
    )
    return compute_regression_metrics(error_sums, ["ride_date"]).unpivot(
        ["model", "ride_date", "row_count"], _DAILY_METRICS, "metric", "value"
    )


def _evaluate_policy(
    daily_scores: DataFrame, policy: AlertPolicy, run: Row
) -> DataFrame:
    validation_score = run[f"val_{policy.metric}"]
    if (
        policy.threshold is None
        and validation_score is not None
        and isfinite(validation_score)
    ):
        policy = replace(policy, threshold=validation_score)
    policy_scores = daily_scores.filter(col("metric") == policy.metric).withColumns(
        {
            "policy": lit(policy.name),
            "model_version": lit(run.model_version),
            "threshold": lit(policy.threshold).cast("double"),
        }
    )
    return with_streaks(policy_scores, "ride_date", policy).select(
        *_POLICY_RESULT_FIELDS
    )
