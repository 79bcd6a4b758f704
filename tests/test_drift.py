"""Tests for drift detection on hand-computed cases and for the drift job's reports."""

from __future__ import annotations

import pytest

from dockcast.frames import create_small_df
from dockcast.operators.drift import compare_moments, compute_feature_moments
from dockcast.plans import drift, quality
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("old", "new", "mean_drift", "moment_drift"),
    [
        ([9, 11], [13, 15], False, False),
        ([9, 11], [14, 16], True, True),
        ([9, 11], [8, 12], False, True),
        ([-1, 1], [4, 6], None, False),
        ([0.1] * 7, [0.1, 0.11], False, False),
        ([9, 11], [float("nan")], None, False),
    ],
    ids=["at the threshold", "mean", "deviation", "zero mean", "constant", "no values"],
)
def test_compare_moments_flags_drift(spark, old, new, mean_drift, moment_drift):
    def compute_moments(values):
        df = create_small_df(spark, [{"x": value} for value in values], "x double")
        return compute_feature_moments(df.repartition(3), [], ["x"])

    result = compare_moments(compute_moments(old), compute_moments(new)).first()
    assert (result.mean_drift, result.moment_drift) == (mean_drift, moment_drift)


def test_drift_and_contract_violations_are_reported_without_failing_job(
    spark, odd_dir, tmp_path
):
    assert drift.drift_report(spark, odd_dir, str(tmp_path)).first().retrain
    requests_df, failures_df, station_changes_df = (
        spark.read.parquet(f"{tmp_path}/reports/{name}")
        for name in ("retrain_requests", "contract_failures", "station_changes")
    )
    assert [row.feature for row in requests_df.collect()] == ["temperature_f"]
    assert {row.side for row in failures_df.collect()} == {"old", "new"}
    assert_same_rows(
        station_changes_df,
        drift.category_drift(spark, odd_dir).filter("feature = 'start_station_id'"),
    )
    assert not drift.drift_report(spark, odd_dir, threshold=1000).first().retrain


def test_saved_contract_detects_anomalies(spark, odd_dir, tmp_path):
    quality.infer_contract(spark, odd_dir, str(tmp_path))
    anomalies_df = quality.inferred_contract_anomalies(
        spark, odd_dir, f"{tmp_path}/contract"
    )
    assert ("member_casual", "unexpected", "guest", 1) in anomalies_df.drop(
        "share"
    ).collect()
