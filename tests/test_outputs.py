"""Tests for the exports, reports and other side outputs that jobs write."""

from __future__ import annotations

import pytest

from dockcast.plans import features, feeds, quality, trips, weather
from dockcast.sources.feeds import parse_fetches
from dockcast.sources.tables import read_table
from tests import plain_models
from tests.support import assert_same_rows, trip, write_tables


def read_export(spark, path, reference_df):
    reader = spark.read.schema(reference_df.schema).options(
        header=True, escape='"', multiLine=True
    )
    return reader.csv(str(path))


def assert_export_matches(spark, path, expected_df):
    """Compare an export with the expected rows, ignoring null vs. empty string, which CSV loses."""
    assert_same_rows(
        read_export(spark, path, expected_df).fillna(""), expected_df.fillna("")
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (weather.nearest_time_join, "matched_trips"),
        (weather.normalized_name_join, "tagged_trips"),
        (trips.station_mapping_export, "station_mapping"),
    ],
)
def test_export_matches_job_result(spark, sample_dir, tmp_path, job, name):
    assert_export_matches(spark, tmp_path / name, job(spark, sample_dir, str(tmp_path)))


def test_station_mapping_rerun_overwrites_only_input_months(spark, tmp_path):
    runs = {"first": {"202401": "Old", "202402": "Old"}, "second": {"202402": "New"}}
    for run, station_by_month in runs.items():
        rows = [
            trip(source_file=month, start_station_name=name)
            for month, name in station_by_month.items()
        ]
        input_dir = write_tables(tmp_path / run, trips_raw=rows)
        mapping_df = trips.station_mapping_export(spark, input_dir, f"{tmp_path}/out")
    stored_df = read_export(spark, tmp_path / "out/station_mapping", mapping_df)
    assert sorted(stored_df.select("year_month", "start_station_name").collect()) == [
        ("202401", "Old"),
        ("202402", "New"),
    ]


def test_unmatched_and_dropped_trips_are_counted(spark, odd_dir, tmp_path, caplog):
    tagged_df = weather.normalized_name_join(spark, odd_dir)
    unmatched_count = tagged_df.filter("site_id IS NULL").count()
    assert f"{unmatched_count} trips have no weather site" in caplog.messages
    matched_df = weather.trips_with_local_weather(spark, odd_dir, str(tmp_path))
    counts_df = spark.read.parquet(f"{tmp_path}/reports/dropped_trips")
    assert_same_rows(
        counts_df,
        [{"rows_before": tagged_df.count(), "rows_after": matched_df.count()}],
    )
    complete_df = weather.weather_observations(spark, odd_dir).dropna()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/complete_observations"), complete_df
    )


def test_statistics_and_schemas_are_written_for_selected_months(
    spark, sample_dir, tmp_path
):
    report_df = quality.monthly_quality_report(
        spark, sample_dir, str(tmp_path), "202401", "202402"
    )
    assert {row.year_month for row in report_df.collect()} == {"202401", "202402"}
    schema_columns = ["required", "inferred_type", "domain"]
    expected_outputs = {
        "statistics": report_df.drop(*schema_columns),
        "schemas": report_df.select("year_month", "column_name", *schema_columns),
    }
    for name, expected in expected_outputs.items():
        assert_same_rows(
            spark.read.schema(expected.schema).parquet(f"{tmp_path}/{name}"), expected
        )


def test_unusable_fetches_are_reported(spark, odd_dir, tmp_path):
    feeds.station_availability(spark, odd_dir, str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/reports/unusable_fetches").select(
        "fetch_id"
    )
    fetches_df = parse_fetches(read_table(spark, odd_dir, "station_feeds"))
    assert not report_df.isEmpty()
    assert_same_rows(
        report_df, fetches_df.filter("stations IS NULL").select("fetch_id")
    )


def test_feature_names_and_station_counts_are_saved(spark, odd_dir, tmp_path):
    features.demand_features(spark, odd_dir, str(tmp_path))
    hourly_pdf = plain_models.station_hours(odd_dir)
    feature_rows = sorted(spark.read.parquet(f"{tmp_path}/feature_names").collect())
    assert [row.feature for row in feature_rows] == list(
        plain_models.build_feature_matrix(hourly_pdf)
    )
    station_counts = dict(spark.read.parquet(f"{tmp_path}/station_counts").collect())
    assert station_counts == hourly_pdf.start_station_name.value_counts().to_dict()
