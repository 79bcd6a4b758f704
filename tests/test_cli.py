"""Tests for the CLI and for job behavior on minimal input."""

from __future__ import annotations

import inspect
from datetime import date

import pyarrow.parquet as pq
import pytest

from dockcast import cli
from dockcast.plans import demand, explain, quality
from tests.support import add_row_numbers, make_ride, trip, write_rows, write_tables


def test_options_are_parsed_using_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        ["incremental_month_load", "--data-dir", "d", "--run-dates", "2024-02-15"]
    )
    assert options.run_dates == [date(2024, 2, 15)]
    assert (
        parse_args(["drift_report", "--data-dir", "d", "--threshold", "12.5"]).threshold
        == 12.5
    )
    assert (
        parse_args(["weather_observations", "--data-dir", "d", "--no-signed"]).signed
        is False
    )
    with pytest.raises(SystemExit):
        parse_args(["clean_trips"])


def test_batch_job_saves_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "latest_month_scan",
            "--data-dir",
            odd_dir,
            "--run-date",
            "2024-04-30",
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert {
        row.year_month for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {"202403"}


def test_streaming_job_prints_result(spark, tmp_path, capsys):
    write_rows(tmp_path / "landing/a.parquet", "trips_raw", [trip("from the landing")])
    cli.main(
        [
            "clean_trips_stream",
            "--landing-dir",
            f"{tmp_path}/landing",
            "--output-dir",
            f"{tmp_path}/out",
        ]
    )
    assert "from the landing" in capsys.readouterr().out


def test_strict_mode_raises_on_failed_quality_checks(spark, odd_dir, tmp_path):
    valid_dir = write_tables(
        tmp_path, trips_raw=[trip(end_station_name=None, end_lat=None)]
    )
    assert quality.check_latest_month(spark, valid_dir, date(2024, 3, 1)).passed
    assert not quality.check_latest_month(spark, valid_dir, date(2023, 12, 31)).passed
    with pytest.raises(ValueError, match="failed"):
        cli.main(
            [
                "latest_month_checks",
                "--data-dir",
                odd_dir,
                "--run-date",
                "2024-01-31",
                "--strict",
            ]
        )


def test_schema_validation_reports_mistyped_and_missing_columns(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, trips_raw=[trip()], training_input=add_row_numbers([make_ride()])
    )
    trips_path, rides_path = (
        tmp_path / f"{name}.parquet" for name in ("trips_raw", "training_input")
    )
    pq.write_table(
        pq.read_table(trips_path)
        .drop_columns("end_lat")
        .append_column("end_lat", [["north"]]),
        trips_path,
    )
    pq.write_table(pq.read_table(rides_path).drop_columns("precip"), rides_path)
    result = quality.check_latest_month(spark, input_dir, date(2024, 3, 1))
    assert (result.passed, result.type_problems) == (
        False,
        ["end_lat is string, not double"],
    )
    with pytest.raises(ValueError, match="lacks the required columns precip"):
        demand.training_station_hours(spark, input_dir)


@pytest.mark.parametrize(
    ("name", "hours", "rows"),
    [
        ("model_sensitivity", 2, 9),
        ("train_and_promote", 7, 0),
        ("train_and_promote", 8, 2),
    ],
)
def test_model_jobs_handle_small_constant_datasets(spark, tmp_path, name, hours, rows):
    rides = add_row_numbers(
        make_ride(f"2023-02-01 0{hour}:10") for hour in range(hours)
    )
    result_df = cli.JOBS[name](spark, write_tables(tmp_path, training_input=rides))
    assert len(result_df.collect()) == rows
