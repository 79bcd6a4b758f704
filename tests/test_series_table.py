"""Tests that incremental series merges match a full rebuild and rewrite only affected partitions."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from dockcast.frames import create_small_df
from dockcast.operators import series_table
from dockcast.operators.demand import (
    RIDE_AGGREGATIONS,
    aggregate_station_hours,
    resample_to_periods,
)
from dockcast.operators.demand_table import DemandTable
from dockcast.operators.series_table import compute_hourly_summaries
from dockcast.plans.stages import demand_table
from dockcast.schemas import STATION, TRAINER_FIELDS, to_ddl
from dockcast.sources.store import BATCH, PartitionedTable
from tests.support import assert_same_rows, at


def make_departure(station: str, start, batch: str) -> dict:
    start = at(start) if isinstance(start, str) else start
    readings = {
        "duration": 7.0,
        "temperature_f": float(start.minute),
        "condition": f"{start:%M}",
    }
    return {
        STATION: station,
        "started_at": start,
        BATCH: batch,
        "bike_undocked": 1,
        **readings,
    }


def make_rides_df(spark, rows):
    return create_small_df(spark, rows, f"{to_ddl(TRAINER_FIELDS)}, {BATCH} string")


def merge(table, rows, batches, frequencies=("hour",)) -> list[str]:
    rides_df = make_rides_df(
        table.spark, [row for row in rows if row[BATCH] in batches]
    )
    summaries_df = compute_hourly_summaries(
        rides_df, RIDE_AGGREGATIONS, [BATCH], ["started_at"]
    )
    return table.merge(summaries_df, batches, frequencies)


def assert_matches_full_rebuild(table, rows, frequencies=("hour",)) -> None:
    expected_df = resample_to_periods(
        aggregate_station_hours(make_rides_df(table.spark, rows)), frequencies
    )
    assert_same_rows(table.read(frequencies), expected_df)


def test_batch_inserts_updates_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(5)
    frequencies = ("hour", "6h", "week", "month")

    def make_batch(batch_id: str, midpoint: str) -> list[dict]:
        start_times = [
            at(midpoint) + timedelta(minutes=rng.randint(-9000, 9000))
            for _ in range(12)
        ]
        return [
            make_departure(rng.choice("ABC"), start, batch_id) for start in start_times
        ]

    table = demand_table(spark, str(tmp_path), buckets=2)
    unchanged_batch = make_batch("b", "2024-03-01")
    rows = (
        make_batch("a", "2023-12-01") + unchanged_batch + make_batch("c", "2024-04-01")
    )
    merge(table, rows, ["a", "b", "c"], frequencies)
    assert_matches_full_rebuild(table, rows, frequencies)
    rows = make_batch("a", "2024-02-01") + unchanged_batch
    merge(table, rows, ["a", "c"], frequencies)
    assert_matches_full_rebuild(table, rows, frequencies)


def test_late_arriving_ride_rewrites_one_partition_per_frequency_and_rerun_is_noop(
    spark, tmp_path
):
    table = demand_table(spark, str(tmp_path), buckets=3)
    frequencies = ("hour", "week")
    time_bounds = "2024-01-10 08:00", "2024-03-20 08:00"
    rows = [
        make_departure(station, start, "a")
        for station in "ABCDEF"
        for start in time_bounds
    ]
    assert len(merge(table, rows, ["a"], frequencies)) > 6
    files_before = set(table.read(frequencies).inputFiles())

    # 2024-02-02 is a Friday, so its week starts in January.
    rows.append(make_departure("A", "2024-02-02 09:30", "a"))
    changed_partitions = merge(table, rows, ["a"], frequencies)
    assert [partition[:-2] for partition in changed_partitions] == [
        "hour_2024-02-01",
        "week_2024-01-01",
    ]
    assert merge(table, rows[::-1], ["a"], frequencies) == []
    replaced_files = files_before - set(table.read(frequencies).inputFiles())
    assert {path.split("/")[-2] for path in replaced_files} == {
        f"cell={partition}" for partition in changed_partitions
    }
    assert_matches_full_rebuild(table, rows, frequencies)


def test_next_merge_recovers_interrupted_merge_with_different_bucket_count(
    spark, tmp_path, monkeypatch
):
    table = demand_table(spark, str(tmp_path), buckets=4)
    original_replace = PartitionedTable.replace

    def interrupt_before_ledger_write(target, *args):
        if target.path.endswith("_ledger"):
            raise InterruptedError
        original_replace(target, *args)

    merge(
        table,
        [make_departure(station, "2024-01-30 08:00", "a") for station in "ABCD"],
        ["a"],
    )
    rows = [make_departure(station, "2024-01-31 20:00", "a") for station in "ABC"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", interrupt_before_ledger_write)
        merge(table, rows, ["a"])
    rows.append(make_departure("A", "2024-02-01 03:00", "b"))
    table = demand_table(spark, str(tmp_path))
    monkeypatch.setattr(series_table, "BUCKET_STATIONS", 2)
    monkeypatch.setattr(series_table, "TASK_STATIONS", 1)
    merge(table, rows, ["b"])
    assert_matches_full_rebuild(table, rows)


def test_write_does_not_sort_after_gap_filling(spark, tmp_path):
    table = DemandTable(spark, str(tmp_path), buckets=2)
    time_bounds = "2024-01-30 08:00", "2024-02-02 08:00"
    rides_df = make_rides_df(
        spark,
        [
            make_departure(station, start, "a")
            for station in "ABC"
            for start in time_bounds
        ],
    )
    table.merge(table.summarize(rides_df), "a")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    downstream_plan, generate_node, _ = (
        write_execution.physicalPlanDescription().partition("Generate")
    )
    assert (
        generate_node
        and "WriteFiles" in downstream_plan
        and "Sort " not in downstream_plan
    )
    assert table.read().count() == 3 * 73
