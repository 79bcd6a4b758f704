"""Tests for model training, the promotion gate and the persisted model registry."""

from __future__ import annotations

import json
import math

import pytest

from dockcast.models.model import load_model
from dockcast.models.registry import Registry, served_run
from dockcast.plans import promotion, serving
from tests import odd_tables
from tests import plain_models as plain
from tests.support import assert_same_rows, add_row_numbers, records, write_tables


def get_served_run(spark, output_dir):
    return served_run(Registry(spark, f"{output_dir}/registry").runs())


def write_tables_with_champion(folder, *val_r2, rides=None):
    runs = [
        odd_tables.make_linear_run("old", model_version=7, val_r2=score)
        for score in val_r2
    ]
    return write_tables(
        folder,
        training_input=add_row_numbers(rides or odd_tables.rides()),
        model_runs=runs,
        score_requests=odd_tables.make_score_requests(),
    )


def test_saved_models_reproduce_the_reported_scores(spark, filled_dir, tmp_path):
    runs_by_algorithm = {
        r["algorithm"]: r
        for r in records(
            promotion.train_and_promote(spark, filled_dir, str(tmp_path), "a")
        )
    }
    hourly_pdf = plain.station_hours(filled_dir)
    x = plain.build_feature_matrix(hourly_pdf)
    train_mask = hourly_pdf.split == "train"
    for algorithm, row in runs_by_algorithm.items():
        model = load_model(spark, f"{tmp_path}/models/a-{algorithm}").as_row()
        assert (
            plain.compute_scorecard(hourly_pdf, plain.predict(model, x)).items()
            <= row.items()
        )
        assert row["selected"] == (
            algorithm == plain.select_best_algorithm(runs_by_algorithm)
        )
        assert row["incumbent_r2"] == plain.served_run(filled_dir)["val_r2"]
        assert row["promoted"] == (
            row["selected"] and row["val_r2"] > row["incumbent_r2"]
        )
    best_params = plain.select_best_params(
        plain.cross_validate_linear(x[train_mask], hourly_pdf.label[train_mask])
    )
    assert (
        tuple(json.loads(runs_by_algorithm["linear"]["params"]).values()) == best_params
    )

    best_run = runs_by_algorithm[plain.select_best_algorithm(runs_by_algorithm)]
    metrics = dict(
        spark.read.parquet(f"{tmp_path}/metric_points")
        .select("metric", "value")
        .collect()
    )
    assert metrics == {"r2": best_run["val_r2"], "mse": best_run["val_mse"]}
    assert spark.read.parquet(f"{tmp_path}/runs").count() == 2


@pytest.mark.parametrize(
    ("scores", "version"), [((), 1), ((-5.0,), 8), ((2.0,), None), ((math.nan,), None)]
)
def test_only_a_better_model_is_registered_and_served(spark, tmp_path, scores, version):
    input_dir = write_tables_with_champion(tmp_path, *scores)
    output_dir = f"{tmp_path}/out"
    best_run = (
        promotion.train_and_promote(spark, input_dir, output_dir)
        .filter("selected")
        .first()
    )
    assert (best_run.promoted, best_run.model_version) == (version is not None, version)
    predictions_df = serving.batch_score(
        spark, input_dir, registry_path=f"{output_dir}/registry"
    )
    assert {row.model_version for row in predictions_df.collect()} == {version or 7}


def test_interrupted_retrain_keeps_served_model_and_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables_with_champion(tmp_path, -5.0)
    output_dir = f"{tmp_path}/out"

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(promotion, "save_model", raise_interrupted)
        promotion.drift_triggered_retrain(spark, input_dir, output_dir)
    assert get_served_run(spark, output_dir).run_id == "old"

    first_retry, second_retry = (
        records(promotion.drift_triggered_retrain(spark, input_dir, output_dir))
        for _ in range(2)
    )
    assert first_retry == second_retry
    expected = {
        "retrained": True,
        "old_version": 7,
        "promoted": True,
        "served_version": 8,
    }
    assert expected.items() <= first_retry[0].items()
    registry_df = spark.read.parquet(f"{output_dir}/registry")
    assert sorted(row.model_version for row in registry_df.collect()) == [7, 8]
    assert spark.read.parquet(f"{output_dir}/runs").count() == 2


def test_retraining_is_skipped_without_drift(spark, tmp_path):
    no_drift_rides = [
        ride | {"dataset": name}
        for ride in odd_tables.rides()
        for name in ("training", "incoming")
    ]
    input_dir = write_tables_with_champion(tmp_path, 0.25, rides=no_drift_rides)
    output_dir = tmp_path / "out"
    expected = {
        "retrained": False,
        "old_version": 7,
        "old_r2": 0.25,
        "algorithm": None,
        "new_r2": None,
    }
    result_df = promotion.drift_triggered_retrain(spark, input_dir, str(output_dir))
    assert_same_rows(result_df, [expected | {"promoted": False, "served_version": 7}])
    assert not (output_dir / "models").exists()
    assert spark.read.parquet(f"{output_dir}/drift_report").count() == 7
    assert spark.read.parquet(f"{output_dir}/reports/retrain_requests").isEmpty()


def test_promotion_gate_rerun_promotes_nothing(spark, filled_dir, tmp_path):
    promoted_df = promotion.promotion_gate(spark, filled_dir, str(tmp_path)).filter(
        "promoted"
    )
    versions = dict(promoted_df.select("run_id", "new_version").collect())
    registry_df = (
        Registry(spark, f"{tmp_path}/registry").runs().select("run_id", "model_version")
    )
    assert versions and versions.items() <= dict(registry_df.collect()).items()
    assert (
        promotion.promotion_gate(spark, filled_dir, str(tmp_path))
        .filter("promoted")
        .isEmpty()
    )
