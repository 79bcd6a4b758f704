"""Tests for query plan scalability: scan pruning, shuffle counts and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, expr, lit, sha2, spark_partition_id

from dockcast import frames
from dockcast.functions.times import date_in_months
from dockcast.operators import cleaning, demand, weather
from dockcast.operators.availability import join_station_feeds
from dockcast.plans import profiles, quality, trips
from dockcast.plans.demand import frequency_cohorts
from dockcast.plans.ingest import zip_csv_scan
from dockcast.plans.weather import (
    asof_join_backward,
    get_site_rides_and_observations,
    trips_with_weather,
)
from dockcast.sources.feeds import parse_fetches
from dockcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    configured,
    make_archive_record,
    add_row_numbers,
    trip,
    write_tables,
)

# Low thresholds make a few thousand rows behave like a table that is too large for one task.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(rows) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def test_hourly_demand_uses_three_shuffles_and_no_python_udfs(spark, sample_dir):
    hourly_df = demand.fill_missing_hours(
        demand.aggregate_station_hours(trips_with_weather(spark, sample_dir))
    )
    plan = get_executed_plan(hourly_df)
    assert plan.count("Exchange hashpartitioning") == 3
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_weather_join_does_not_shuffle_trips(spark, sample_dir):
    plan = get_executed_plan(asof_join_backward(spark, sample_dir))
    assert "ShuffleQueryStage" not in plan
    assert "ReadSchema: struct<ride_id:string,started_at:string>" in plan


def test_timestamps_are_parsed_once_and_filters_are_pushed_down(spark, sample_dir):
    plan = get_executed_plan(trips.clean_rides(spark, sample_dir))
    assert plan.count("RLIKE") == 2 and "PushedFilters: [IsNotNull" in plan
    assert "StringStartsWith(source_file" in get_executed_plan(
        trips.latest_month_scan(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [quality.head_per_group, profiles.string_profile, frequency_cohorts]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, job):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(job(spark, sample_dir))
    )


def test_large_archive_is_parsed_in_parallel(spark, tmp_path, many_partitions):
    large_archive = make_archive_record(
        "202401-a.zip", "2024-02-01", *map(trip, range(80_000))
    )
    input_dir = write_tables(
        tmp_path, trip_archives=add_row_numbers([large_archive], "archive_id")
    )
    rows_per_task = (
        zip_csv_scan(spark, input_dir)
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert rows_per_task.sum() == 80_000 and rows_per_task.max() < 40_000


def test_month_filter_is_pushed_down_to_trip_and_page_scans(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        rides = get_executed_plan(trips.clean_rides(spark, sample_dir, ["202402"]))
        pages = read_table(spark, sample_dir, "weather_pages").select("page_date")
        pages = get_executed_plan(pages.where(date_in_months("page_date", ["202402"])))
    assert "GreaterThanOrEqual(source_file,202402)" in rides
    assert (
        "Or(LessThan(source_file,202402),StringStartsWith(source_file,202402))" in rides
    )
    assert "GreaterThanOrEqual(page_date,2024-02-01)" in pages
    assert "LessThanOrEqual(page_date,2024-02-29)" in pages


def test_quality_report_scans_selected_months_twice(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda rows: plans.append(get_executed_plan(rows)) or rows.checkpoint(),
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        quality.monthly_quality_report(
            spark, sample_dir, first_month="202402", last_month="202402"
        )
    scans = re.findall("FileScan.*", "\n".join(plans))
    assert len(scans) == 2 and all(
        "StringStartsWith(source_file,202402)" in s for s in scans
    )


def test_station_feed_join_uses_one_shuffle(spark, odd_dir):
    joined_df = join_station_feeds(
        parse_fetches(read_table(spark, odd_dir, "station_feeds"))
    )
    assert get_executed_plan(joined_df).count("Exchange ") == 1


def test_clean_trips_writes_one_file_per_month(spark, sample_dir, many_partitions):
    stored_df = trips.clean_trips(spark, sample_dir)
    assert (
        len(stored_df.inputFiles()) == stored_df.select("year_month").distinct().count()
    )


def test_large_weather_index_join_shuffles_rides_once_without_skew(
    spark, sample_dir, monkeypatch, many_partitions
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100_000)
    with configured(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        matched_df = asof_join_backward(spark, sample_dir).withColumn(
            "task", spark_partition_id()
        )
        plan = get_executed_plan(matched_df)
        rows_per_task = matched_df.toPandas().task.value_counts()
    assert plan.count("SortMergeJoin") == plan.count("BroadcastHashJoin") == 1
    assert len(rows_per_task) == 8 and rows_per_task.max() < 1.5 * rows_per_task.mean()


def label_groups(rows, _):
    return cleaning.with_start_group_size(rows)


def tag_docks(rows, data_dir):
    lookup_dfs = [
        read_table(rows.sparkSession, data_dir, n)
        for n in ("stations", "weather_stations")
    ]
    return weather.with_dock_site(rows, *lookup_dfs)


def match_weather(rows, data_dir):
    return weather.with_nearest_weather(
        *get_site_rides_and_observations(
            cleaning.with_parsed_times(rows), data_dir, "WS01"
        )
    )


@pytest.mark.parametrize("join", [label_groups, tag_docks, match_weather])
def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, join
):
    unique_key_exprs = {
        "started_at": "string(timestamp_ntz'2024-01-01' + id * INTERVAL 5 MINUTES)",
        "start_station_name": "string(id)",
    }
    skewed_df = (
        spark.range(15_000, numPartitions=8)
        .withColumns({name: lit(value) for name, value in trip().items()})
        .withColumns(
            {
                n: expr(f"if(id % 3 = 0, {n}, {sql})")
                for n, sql in unique_key_exprs.items()
            }
        )
        .withColumn("ride_id", sha2(col("id").cast("string"), 256))
    )
    broadcast_join_df = join(skewed_df, odd_dir)
    assert "SortMergeJoin" not in get_executed_plan(broadcast_join_df)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with configured(spark, SMALL_PARTITION_CONF):
        shuffle_join_df = join(skewed_df, odd_dir)
        plan = get_executed_plan(shuffle_join_df)
        assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan
        assert_same_rows(shuffle_join_df, broadcast_join_df)
