"""Test the alert event log against a reference that recomputes all alerts at every check."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from operator import itemgetter
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.operators import alerting, monitoring
from dockcast.streaming.alert_events import AlertEventStream
from tests.metric_feeds import (
    START,
    write_landing_batches,
    make_point,
    generate_noisy_points,
    run_with_injected_failure,
)
from tests.support import assert_same_rows
from tests.test_streams import reference_alerts


def group_breaches_into_alerts(breaching_windows, period) -> dict:
    alerts = {}
    for start in breaching_windows - {
        window_start + period for window_start in breaching_windows
    }:
        alerts[start] = start
        while alerts[start] in breaching_windows:
            alerts[start] += period
    return alerts


def diff_alerts(old_alerts: dict, new_alerts: dict, check_time, period):
    for start in old_alerts.keys() - new_alerts.keys():
        yield start, check_time, "cancelled", old_alerts[start]
    for start, end in new_alerts.items():
        if start not in old_alerts:
            yield start, check_time, "opened", end
        elif end != old_alerts[start]:
            yield start, check_time, (
                "extended" if end > old_alerts[start] else "shortened"
            ), end
        if (
            end != check_time
            and old_alerts.get(start, check_time - period) == check_time - period
        ):
            yield start, check_time, "closed", end


def reference_events(points, periods=(30, 60)) -> list[dict]:
    series, events = defaultdict(lambda: defaultdict(list)), []
    for point in {point["point_id"]: point for point in points}.values():
        if (
            point["metric"] == "r2"
            and point["value"] is not None
            and math.isfinite(point["value"])
        ):
            for seconds in periods:
                start = point["ts"] - (point["ts"] - datetime.min) % timedelta(
                    seconds=seconds
                )
                series[seconds, point["deployment"]][start].append(point)
    for (seconds, deployment), windows in series.items():
        period, affected_windows = timedelta(seconds=seconds), defaultdict(set)
        # Alerts can only change at the two window boundaries after a point's event or arrival time.
        for start, window_points in windows.items():
            for time in (start, *map(itemgetter("received_at"), window_points)):
                for step in (1, 2):
                    affected_windows[
                        time - (time - datetime.min) % period + step * period
                    ].add(start)
        breaching_windows, old_alerts = set(), {}
        for check_time in sorted(affected_windows):
            for start in affected_windows[check_time]:
                values = [
                    point["value"]
                    for point in windows[start]
                    if point["received_at"] < check_time
                ]
                breaching_windows.discard(start)
                if (
                    start + period <= check_time
                    and values
                    and round(fmean(values), 9) < 0.5
                ):
                    breaching_windows.add(start)
            new_alerts = group_breaches_into_alerts(breaching_windows, period)
            events += [
                (seconds, deployment, *event)
                for event in diff_alerts(old_alerts, new_alerts, check_time, period)
            ]
            old_alerts = new_alerts
    return [dict(zip(alerting.EVENT_FIELDS, event)) for event in events]


@settings(max_examples=400)
@given(
    st.lists(st.sets(st.integers(1, 6), max_size=4), max_size=12), st.integers(0, 12)
)
def test_restored_state_machine_emits_changes_between_checks(
    toggle_offsets, restart_time
):
    breaching_windows = set()
    old_alerts = {}
    expected = []
    steps = []
    for check_time, offsets in enumerate([*toggle_offsets, set(), set()], start=1):
        breaching_windows ^= {check_time - offset for offset in offsets}
        new_alerts = group_breaches_into_alerts(breaching_windows, 1)
        if check_time == restart_time:
            steps += [
                {"check": None, "start": start, "end": end}
                for start, end in new_alerts.items()
            ]
        elif check_time > restart_time:
            steps += [
                {"check": check_time, "start": check_time - offset}
                for offset in offsets
            ]
            expected += diff_alerts(old_alerts, new_alerts, check_time, 1)
        old_alerts = new_alerts
    assert sorted(
        alerting.generate_series_events(1, steps, restart_time, check_time)
    ) == sorted(expected)


def test_appends_events_exactly_once_across_failures(spark, tmp_path):
    points = generate_noisy_points(3, 600)
    output_dir = f"{tmp_path}/out"
    expected = reference_events(points)
    assert len({event["event"] for event in expected}) == 5
    landing_dir = write_landing_batches(
        tmp_path / "landing", points[:200], points[200:400] + points[:30]
    )
    run_with_injected_failure(
        AlertEventStream(spark, output_dir), landing_dir, "advance", batch_id=1
    )
    run_with_injected_failure(
        AlertEventStream(spark, output_dir), landing_dir, "apply", batch_id=1
    )
    job = AlertEventStream(spark, output_dir)
    written_files = set(tmp_path.glob("out/*/events/**/*.parquet"))
    expected_partial = [
        event for event in expected if event["checked_at"] <= points[399]["received_at"]
    ]
    assert_same_rows(job.result(), expected_partial)

    write_landing_batches(tmp_path / "landing", points[400:] + points[20:400:3])
    assert_same_rows(job.run(landing_dir, files_per_batch=1, final=True), expected)
    assert written_files and all(path.exists() for path in written_files)
    assert not list(tmp_path.glob("out/checkpoints/*/state"))


def test_out_of_order_files_replay_to_correct_alerts(spark, tmp_path):
    points = generate_noisy_points(4, 300)
    landing_dir = write_landing_batches(tmp_path / "landing", points[::2], points[1::2])
    events_df = AlertEventStream(spark).run(landing_dir, files_per_batch=1, final=True)
    replayed_df = alerting.replay_alert_events(events_df)
    means_df = monitoring.window_means(spark.read.parquet(landing_dir)).filter(
        "metric = 'r2'"
    )
    expected_alerts = reference_alerts(means_df, lambda mean: mean < 0.5)
    assert_same_rows(
        replayed_df,
        [
            {name: alert[name] for name in replayed_df.columns}
            for alert in expected_alerts
        ],
    )
    assert events_df.drop("alert_end").distinct().count() == events_df.count()


def test_shares_clock_across_deployments_and_rejects_policy_change(spark, tmp_path):
    points = [
        make_point(1, 5, 9.0, metric="mse"),
        make_point(2, 500, None, deployment="b"),
    ]
    policy = {"metric": "mse", "comparison": "above", "threshold": 2, "periods": [120]}
    job = AlertEventStream(spark, f"{tmp_path}/out", **policy)
    events_df = job.run(write_landing_batches(tmp_path / "landing", points)).select(
        "checked_at", "event"
    )
    assert sorted(events_df.collect()) == [
        (START + timedelta(minutes=2), "opened"),
        (START + timedelta(minutes=4), "closed"),
    ]
    with pytest.raises(ValueError, match="new output folder"):
        AlertEventStream(spark, f"{tmp_path}/out", **policy | {"threshold": 3})
