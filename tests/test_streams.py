"""Verify that streaming results match batch results regardless of arrival order and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from dockcast.models.registry import Registry
from dockcast.operators import availability, drift, monitoring
from dockcast.plans import demand, feeds, trips
from dockcast.sources import store
from dockcast.sources.feeds import parse_fetches
from dockcast.sources.tables import read_dataset, read_table, get_table_path
from dockcast.streaming.availability import (
    AvailabilityStream,
    CurrentAvailabilityStream,
)
from dockcast.streaming.demand import HourlyDemandStream
from dockcast.streaming.drift import DriftMonitorStream
from dockcast.streaming.metrics import MetricAlertStream, MetricWindowStream
from dockcast.streaming.scoring import ScoringStream
from dockcast.streaming.trips import CleanTripsStream
from tests import odd_tables, plain_models
from tests.support import (
    assert_same_rows,
    at,
    make_fetch,
    add_row_numbers,
    read_rows,
    records,
    write_rows,
)


@pytest.fixture
def run_shuffled(spark, odd_dir, tmp_path):
    """Run a job on randomly ordered input, inject a failure after a batch write, then restart."""

    def run(job_type, *args):
        rows = read_rows(odd_dir, job_type.source_table)
        random.Random(1).shuffle(rows)
        for part in range(3):
            write_rows(
                tmp_path / f"landing/{part}.parquet",
                job_type.source_table,
                rows[part::3],
            )
        job, restarted_job = (
            job_type(spark, *args, f"{tmp_path}/out") for _ in range(2)
        )
        original_apply = job.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.run(f"{tmp_path}/landing", files_per_batch=1)
        return restarted_job.run(f"{tmp_path}/landing", files_per_batch=1)

    return run


def test_clean_trips(spark, odd_dir, run_shuffled):
    assert_same_rows(run_shuffled(CleanTripsStream), trips.clean_rides(spark, odd_dir))


def test_availability_history(spark, odd_dir, run_shuffled):
    expected_df = feeds.station_availability(spark, odd_dir).drop("stamp")
    assert_same_rows(run_shuffled(AvailabilityStream), expected_df)


def test_current_availability(spark, odd_dir, run_shuffled):
    readings_df = availability.extract_status_readings(
        parse_fetches(read_table(spark, odd_dir, "station_feeds"))
    )
    latest_df = availability.get_latest_readings(readings_df).drop("element_no")
    expected_df = latest_df.withColumn(
        "num_cl_bikes_available", availability.classic_bike_count()
    )
    assert_same_rows(run_shuffled(CurrentAvailabilityStream), expected_df)


def test_hourly_demand(spark, odd_dir, run_shuffled):
    result_df = run_shuffled(HourlyDemandStream)
    station_hours_df = demand.training_station_hours(spark, odd_dir).filter(
        "month IS NOT NULL"
    )
    assert_same_rows(
        result_df.drop("rides"),
        station_hours_df.select(result_df.drop("rides").columns),
    )
    valid_rides_df = read_table(spark, odd_dir, "training_input").dropna(
        subset=["started_at", "start_station_name"]
    )
    assert result_df.agg(F.sum("rides")).first()[0] == valid_rides_df.count()


def test_daily_drift(spark, odd_dir, run_shuffled):
    result_df = run_shuffled(DriftMonitorStream, odd_dir)
    training_df, incoming_df = (
        read_dataset(spark, odd_dir, name) for name in ("training", "incoming")
    )
    dated_df = incoming_df.withColumn("ride_date", to_date("started_at")).dropna(
        subset="ride_date"
    )
    drift_df = drift.compare_moments(
        drift.compute_feature_moments(training_df, [], drift.MONITORED_FEATURES),
        drift.compute_feature_moments(
            dated_df, ["ride_date"], drift.MONITORED_FEATURES
        ),
    )
    assert_same_rows(
        result_df,
        drift_df.withColumnRenamed("moment_drift", "drifted").select(result_df.columns),
    )


def test_metric_windows(spark, odd_dir, run_shuffled):
    expected_df = monitoring.window_means(read_table(spark, odd_dir, "metric_points"))
    assert_same_rows(run_shuffled(MetricWindowStream), expected_df)


def reference_alerts(means_df, is_breach, min_periods=1, extreme_fn=min):
    alerts = []
    for window in records(
        means_df.orderBy("period_seconds", "deployment", "window_start")
    ):
        if not is_breach(round(window["mean_value"], 9)):
            continue
        series_key = {name: window[name] for name in ("period_seconds", "deployment")}
        start = window["window_start"]
        extreme_col = "lowest_mean" if extreme_fn is min else "highest_mean"
        if not (
            alerts and alerts[-1] == alerts[-1] | series_key | {"alert_end": start}
        ):
            alerts.append(
                series_key
                | {
                    "alert_start": start,
                    "periods": 0,
                    extreme_col: window["mean_value"],
                }
            )
        alerts[-1]["alert_end"] = start + timedelta(seconds=window["period_seconds"])
        alerts[-1]["periods"] += 1
        alerts[-1][extreme_col] = extreme_fn(
            alerts[-1][extreme_col], window["mean_value"]
        )
    return [alert for alert in alerts if alert["periods"] >= min_periods]


def test_metric_alerts(spark, odd_dir, run_shuffled):
    means_df = monitoring.window_means(read_table(spark, odd_dir, "metric_points"))
    expected = reference_alerts(
        means_df.filter("metric = 'r2'"), lambda mean: mean < 0.5
    )
    assert_same_rows(run_shuffled(MetricAlertStream), expected)


def test_alert_requires_metric_above_threshold_for_hold_periods(spark, tmp_path):
    values = [9, 9, 1, 9, 8, 7, 9, 2, 9, 2]
    points = [
        {"deployment": "a", "metric": "mse", "value": float(value)}
        | {"ts": at("2024-03-31 23:57:40") + timedelta(seconds=30 * step)}
        for step, value in enumerate(values)
    ]
    write_rows(
        tmp_path / "landing/a.parquet",
        "metric_points",
        add_row_numbers(points, "point_id"),
    )
    job = MetricAlertStream(
        spark, metric="mse", comparison="above", threshold=2.0, hold=3
    )
    alerts_df = job.run(f"{tmp_path}/landing").filter("period_seconds = 30")
    assert alerts_df.select("alert_start", "periods", "highest_mean").collect() == [
        (at("2024-03-31 23:59:00"), 4, 9.0)
    ]


def test_restart_after_promotion_keeps_original_model_version(spark, odd_dir, tmp_path):
    requests = [
        row for row in read_rows(odd_dir, "score_requests") if row["channel"] == "api"
    ]
    for version in (7, 8):
        run = odd_tables.make_linear_run(f"run {version}", model_version=version)
        write_rows(tmp_path / f"registry/{version}.parquet", "model_runs", [run])
        batch_requests = [
            row for row in requests if row["request_id"] % 2 == version % 2
        ]
        write_rows(
            tmp_path / f"landing/{version}.parquet", "score_requests", batch_requests
        )
        job = ScoringStream(spark, f"{tmp_path}/registry", f"{tmp_path}/out")
        responses = job.run(f"{tmp_path}/landing").collect()
    assert Registry(spark, f"{tmp_path}/registry").runs().count() == 2
    assert {response.request_id for response in responses} == {
        row["request_id"] for row in requests
    }
    assert {response.model_version for response in responses} == {7}


@pytest.mark.parametrize(
    "job_type",
    [
        CleanTripsStream,
        CurrentAvailabilityStream,
        HourlyDemandStream,
        MetricAlertStream,
        MetricWindowStream,
    ],
)
def test_micro_batch_does_not_read_list_or_rewrite_existing_output(
    spark, odd_dir, tmp_path, monkeypatch, job_type
):
    rows = read_rows(odd_dir, job_type.source_table)
    for part in range(2):
        write_rows(
            tmp_path / f"landing/{part}.parquet", job_type.source_table, rows[part::2]
        )
    job = job_type(spark, f"{tmp_path}/out")
    files_after_batch = []
    original_apply = job.apply
    original_list_names = store.list_names

    def list_staging_only(session, directory):
        assert "/_aside-" in directory
        return original_list_names(session, directory)

    def apply_without_reads(batch_df, batch_id):
        with monkeypatch.context() as patch:
            patch.setattr(store, "list_names", list_staging_only)
            patch.delattr(DataFrameReader, "parquet")
            original_apply(batch_df, batch_id)
        files_after_batch.append(set(Path(job.output_dir).rglob("*.parquet")))

    job.apply = apply_without_reads
    job.run(f"{tmp_path}/landing", files_per_batch=1)
    assert files_after_batch[0] and files_after_batch[0] < files_after_batch[1]


def test_scoring(odd_dir, run_shuffled):
    responses_df = run_shuffled(ScoringStream, get_table_path(odd_dir, "model_runs"))
    assert_same_rows(responses_df, plain_models.reference_api_responses(odd_dir))


def test_late_points_merge_split_and_retract_alerts_across_midnight(spark, tmp_path):
    job = MetricAlertStream(spark, f"{tmp_path}/out")
    first_ts = "2024-03-31 23:59:40"
    middle_ts = "2024-04-01 00:00:10"
    last_ts = "2024-04-01 00:00:40"
    steps = [
        ({first_ts: 0.1, last_ts: 0.1}, [1, 1]),
        ({middle_ts: 0.1}, [3]),
        ({middle_ts: 1.0}, [1, 1]),
        ({first_ts: 1.0, last_ts: 1.0}, []),
    ]
    for step, (values_by_ts, expected_periods) in enumerate(steps):
        points = [
            {
                "point_id": 10 * step + i,
                "deployment": "a",
                "metric": "r2",
                "ts": at(ts),
                "value": value,
            }
            for i, (ts, value) in enumerate(values_by_ts.items())
        ]
        write_rows(tmp_path / f"landing/{step}.parquet", "metric_points", points)
        alerts_df = job.run(f"{tmp_path}/landing").filter("period_seconds = 30")
        assert [alert.periods for alert in alerts_df.collect()] == expected_periods


def test_newer_empty_fetch_retracts_snapshot(spark, tmp_path):
    job = AvailabilityStream(spark, f"{tmp_path}/out")
    stations = [{"station_id": "a"}]
    steps = [
        (make_fetch("status", stations), 0),
        (make_fetch("information", stations), 1),
        (make_fetch("status", []), 0),
    ]
    for step, (row, expected_count) in enumerate(steps):
        write_rows(
            tmp_path / f"landing/{step}.parquet",
            "station_feeds",
            [row | {"fetch_id": step}],
        )
        assert job.run(f"{tmp_path}/landing").count() == expected_count


def test_feed_join_is_stateless_and_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    job = AvailabilityStream(spark, f"{tmp_path}/out")
    read_paths = []
    original_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths)
        or original_parquet(reader, *paths),
    )
    stations = [{"station_id": str(i)} for i in range(500)]
    batches = [
        [make_fetch("status", stations, f"2024-05-0{day} 10:00") for day in (1, 2, 3)],
        [
            make_fetch(
                "information",
                stations,
                "2024-05-02 10:00",
                received_at=at("2025-01-01"),
            )
        ],
    ]
    for step, rows in enumerate(batches):
        read_paths.clear()
        fetches = [row | {"fetch_id": 10 * step + i} for i, row in enumerate(rows)]
        write_rows(tmp_path / f"landing/{step}.parquet", "station_feeds", fetches)
        query = job.start(f"{tmp_path}/landing")
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    assert {Path(path).parent.name for path in read_paths if "/out/" in path} == {
        "day=2024-05-02"
    }
    assert job.result().count() == len(stations)
