"""Tests for hourly demand on hand-computed cases and for incremental demand table merges."""

from __future__ import annotations

import pytest

from dockcast.operators.demand import aggregate_station_hours, fill_missing_hours
from dockcast.operators.demand_table import DemandTable
from dockcast.plans import demand
from dockcast.plans.weather import trips_with_weather
from dockcast.sources.store import PartitionedTable
from tests.support import (
    assert_same_rows,
    at,
    add_row_numbers,
    make_ride,
    trip,
    make_weather_report,
    write_tables,
)


def test_hourly_demand_fills_gaps_and_includes_weather(spark, tmp_path):
    start_times = ["08:10", "08:50", "11:05"]
    trips = [
        trip(start, started_at=f"2024-01-10 {start}:00", ended_at="2024-01-10 12:00:00")
        for start in start_times
    ]
    reports = [
        make_weather_report(
            "2024-01-10", "8:00 AM", temperature="-4 °F", condition=None
        ),
        make_weather_report(
            "2024-01-10", "9:00 AM", temperature="10 °F", condition="Fog"
        ),
    ]
    input_dir = write_tables(
        tmp_path, trips_raw=trips, weather_raw=add_row_numbers(reports)
    )
    hourly_df = demand.station_hour_demand(spark, input_dir).orderBy("hour_start")
    actual_df = hourly_df.select(
        "hour", "bike_undocked", "temperature_f", "precip", "condition"
    )
    assert actual_df.collect() == [
        (8, 2, 3.0, 0.2, "Fog"),
        (None, 0, None, 0.0, None),
        (None, 0, None, 0.0, None),
        (11, 1, 10.0, 0.1, "Fog"),
    ]


def test_downsampling_averages_hourly_means(spark, tmp_path):
    readings = [("01:10", 10.0), ("01:20", 20.0), ("02:00", 45.0), ("07:00", None)]
    rides = [
        make_ride(f"2023-02-01 {time}", temperature_f=value) for time, value in readings
    ]
    input_dir = write_tables(tmp_path, training_input=add_row_numbers(rides))
    resampled_df = demand.resample_frequency(spark, input_dir, ["3h"]).orderBy(
        "period_start"
    )
    assert resampled_df.select(
        "period_start", "bike_undocked", "temperature_f"
    ).collect() == [
        (at("2023-02-01 00:00"), 3, 30.0),
        (at("2023-02-01 03:00"), 0, None),
        (at("2023-02-01 06:00"), 1, None),
    ]
    with pytest.raises(ValueError, match="does not divide"):
        demand.resample_frequency(spark, input_dir, ["5h"])


def test_resampling_starts_weeks_on_monday_and_preserves_totals(spark, tmp_path):
    rides = [
        make_ride(f"2023-{time}")
        for time in ("01-29 23:59", "01-30 00:00", "03-12 02:30")
    ]
    input_dir = write_tables(tmp_path, training_input=add_row_numbers(rides))
    periods = demand.resample_frequency(spark, input_dir, ["week", "month"]).collect()
    actual = {
        (p.frequency, f"{p.period_start:%m-%d %H}"): p.bike_undocked for p in periods
    }
    weekly_counts = {
        "01-23": 1,
        "01-30": 1,
        "02-06": 0,
        "02-13": 0,
        "02-20": 0,
        "02-27": 0,
        "03-06": 1,
    }
    monthly_counts = {"01-01": 2, "02-01": 0, "03-01": 1}
    assert actual == {
        (frequency, f"{day} 00"): count
        for frequency, counts in (("week", weekly_counts), ("month", monthly_counts))
        for day, count in counts.items()
    }
    with pytest.raises(ValueError, match="Unknown frequency"):
        demand.resample_frequency(spark, input_dir, ["fortnight"])


def test_incremental_merge_processes_only_new_changed_or_requested_months(
    spark, tmp_path, monkeypatch
):
    def make_trips(month: str, count: int) -> list[dict]:
        times = {
            "started_at": f"2024-{month}-10 08:10:00",
            "ended_at": f"2024-{month}-10 08:20:00",
        }
        return [trip(str(i), source_file=f"2024{month}", **times) for i in range(count)]

    merged_months = []
    original_merge = DemandTable.merge
    monkeypatch.setattr(
        DemandTable,
        "merge",
        lambda *args: merged_months.append(args[-1]) or original_merge(*args),
    )
    jan_feb_trips = make_trips("01", 5) + make_trips("02", 3)
    runs = [
        (make_trips("01", 2), None, ["202401"]),
        (jan_feb_trips, None, ["202401", "202402"]),
        (jan_feb_trips + make_trips("03", 1), None, ["202403"]),
        (jan_feb_trips + make_trips("03", 1), None, []),
        (jan_feb_trips + make_trips("03", 1), ["202403"], ["202403"]),
    ]
    january_files = []
    for run_no, (rows, requested_months, expected) in enumerate(runs):
        merged_months.clear()
        input_dir = write_tables(tmp_path / str(run_no), trips_raw=rows)
        stored_df = demand.incremental_demand_merge(
            spark, input_dir, f"{tmp_path}/out", requested_months
        )
        assert merged_months == expected
        assert sum(row.bike_undocked for row in stored_df.collect()) == len(rows)
        january_files.append(
            {path for path in stored_df.inputFiles() if "2024-01-01" in path}
        )
    assert january_files[0] != january_files[1] == january_files[-1]


def test_retried_out_of_order_merges_match_full_recompute(
    spark, odd_dir, tmp_path, monkeypatch
):
    rides_df = trips_with_weather(spark, odd_dir).checkpoint()
    table = DemandTable(spark, str(tmp_path))
    original_replace = PartitionedTable.replace

    def fail_on_demand_write(target, *args):
        if target.path.endswith("/demand"):
            raise InterruptedError
        original_replace(target, *args)

    months = ["202405", "202403", "202401"]
    for count, month in enumerate(months, start=1):
        summaries = table.summarize(rides_df.filter(rides_df.year_month == month))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, "replace", fail_on_demand_write)
            table.merge(summaries, month)
        table.merge(summaries, month)
        expected_df = fill_missing_hours(
            aggregate_station_hours(
                rides_df.filter(rides_df.year_month.isin(months[:count]))
            )
        )
        assert_same_rows(table.read(), expected_df.select(table.read().columns))


def test_corrected_batch_removes_deleted_rides_and_stale_gap_rows(
    spark, odd_dir, tmp_path
):
    rides_df = trips_with_weather(spark, odd_dir).filter(
        "year_month IN ('202401', '202403')"
    )
    rides_df = rides_df.checkpoint()
    table = DemandTable(spark, str(tmp_path))
    corrected_df = rides_df.filter("year = 2024")
    assert corrected_df.count() < rides_df.count()
    for source_df, month in [
        (rides_df, "202401"),
        (rides_df, "202403"),
        (corrected_df, "202403"),
    ]:
        table.merge(
            table.summarize(source_df.filter(source_df.year_month == month)), month
        )
    expected_df = fill_missing_hours(aggregate_station_hours(corrected_df))
    assert_same_rows(table.read(), expected_df.select(table.read().columns))
