"""Tests for the served model's daily metrics and breach streaks against an hourly reference."""

from __future__ import annotations

from datetime import timedelta

import pytest

from dockcast import cli
from dockcast.operators.monitoring import AlertPolicy, with_streaks
from dockcast.plans.serving import model_decay_monitor
from tests import plain_models as plain
from tests.support import assert_same_rows, at, read_rows


def reference_decay_results(data_dir: str) -> list[dict]:
    runs = [
        r
        for r in read_rows(data_dir, "model_runs")
        if r["model_name"] == "station_demand"
    ]
    latest_run = max(runs, key=lambda run: (run["model_version"] or 0, run["run_id"]))
    hourly_pdf = plain.station_hours(data_dir)
    predictions = plain.predict(latest_run, plain.build_feature_matrix(hourly_pdf))
    policies = [
        ("r2_floor", "r2", -1, 0.5, 1),
        ("mse_rise", "mse", 1, latest_run["val_mse"], 2),
    ]
    results, streaks = [], {}
    for day, labels in hourly_pdf.label.groupby(hourly_pdf.hour_start.dt.date):
        for name, metric, direction, threshold, min_streak in policies:
            value = float(plain.scores(labels, predictions)[metric])
            is_breach = (
                threshold is not None and direction * (round(value, 9) - threshold) > 0
            )
            streak = streaks[name, day] = is_breach * (
                streaks.get((name, day - timedelta(1)), 0) + 1
            )
            results.append(
                {
                    "policy": name,
                    "ride_date": day,
                    "model_version": latest_run["model_version"],
                }
                | {"row_count": len(labels), "value": value, "threshold": threshold}
                | {"streak": streak, "firing": streak >= min_streak}
            )
    return results


def test_monitor_writes_results_and_metric_points_idempotently(
    spark, filled_dir, tmp_path
):
    expected = reference_decay_results(filled_dir)
    for _ in range(2):
        assert_same_rows(
            model_decay_monitor(spark, filled_dir, str(tmp_path)), expected
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/decay_verdicts"), expected)
    points_df = spark.read.parquet(f"{tmp_path}/metric_points").select("value")
    assert_same_rows(points_df, [{"value": row["value"]} for row in expected])


def test_streak_resets_on_passing_or_missing_day(spark):
    values = {1: 3.0, 2: 3.0, 3: 2.0000000001, 4: 3.0, 6: 3.0, 7: 3.0, 8: 3.0, 9: 0.0}
    rows = [("p", at(f"2024-01-0{day}").date(), value) for day, value in values.items()]
    daily_df = spark.createDataFrame(rows, "policy string, day date, value double")
    policy = AlertPolicy.parse("p:mse:above:2:3")
    results = with_streaks(daily_df, "day", policy).orderBy("day").collect()
    assert [row.streak for row in results] == [1, 2, 0, 1, 1, 2, 3, 0]
    assert [row.day.day for row in results if row.firing] == [8]


def test_alert_policies_are_parsed_from_cli_and_validated(spark, empty_dir):
    options = cli.build_parser().parse_args(
        [
            "model_decay_monitor",
            "--data-dir",
            empty_dir,
            "--policies",
            "rise:mse:above::2",
        ]
    )
    assert options.policies == [AlertPolicy("mse", "above", None, 2, "rise")]
    assert cli.run(spark, options).isEmpty()
    with pytest.raises(ValueError, match="below or above"):
        AlertPolicy(comparison="near")
