"""Tests for parsing weather history HTML pages and for the monthly merge job that uses them."""

from __future__ import annotations

from datetime import date

import pytest

from dockcast.plans import weather
from dockcast.plans.trips_sql import CLEAN_TRIPS
from dockcast.plans.weather_sql import with_nearest_weather
from dockcast.sources.pages import extract_observation_rows
from tests import plain_readers as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    add_row_numbers,
    read_rows,
    write_tables,
)

MERGED_BY_MONTH = f"""
SELECT * EXCLUDE (site_id, weather_line_no), 1::BIGINT AS bike_undocked
FROM ({with_nearest_weather(f"SELECT *, year_month AS site_id FROM ({CLEAN_TRIPS})")})
WHERE observed_at IS NOT NULL"""


def test_extracted_rows_match_reference_html_parser(spark, data_dir):
    expected = [
        row
        for page in read_rows(data_dir, "weather_pages")
        for row in plain.parse_page_rows(page)
    ]
    assert_same_rows(weather.html_table_rows(spark, data_dir), expected)


def test_summary_is_attached_to_each_row_of_its_page(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "weather_pages"):
        summary = plain.parse_page_summary(page)
        for row in plain.parse_page_rows(page):
            observation = {
                name: row[name]
                for name in ("page_id", "row_no", "obs_time", "temperature")
            }
            expected.append(observation | summary)
    assert_same_rows(weather.html_summary_pivot(spark, data_dir), expected)


def test_parses_large_page_with_omitted_end_tags(spark):
    rows_html = "".join(f"<tr><td>{number}<td><i>x</i>" for number in range(30_000))
    page = f"<table aria-labelledby='History observation'><tr><th>Time{rows_html}"
    result_df = extract_observation_rows(
        spark.createDataFrame([(page,)], "html string")
    )
    assert (
        result_df.filter("obs_time = row_no - 1 AND temperature = 'x'").count()
        == 30_000
    )


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<table></table>", "ab"),
        ("<TABLE><tr><td>1</td><td><table><tr><th>2</table></td></tr></TABLE>", "a12b"),
    ],
)
def test_nested_table_is_flattened_into_cell_text(spark, inner, text):
    rows_html = f"<tr><th>Time<tr><td>1<td>a{inner}b<td>c<tr><td>2<tr><td>3</tr>"
    page = f"<table><tr><td><table aria-labelledby='History observation'>{rows_html}</table><tr><td>4"
    result_df = extract_observation_rows(
        spark.createDataFrame([(page,)], "html string")
    )
    assert result_df.select("obs_time", "temperature", "dew_point").collect() == [
        ("1", text, "c"),
        ("2", None, None),
        ("3", None, None),
    ]


def read_page_weather_reports(data_dir):
    """Parse the main site's pages into raw weather rows, using the month as the site ID."""
    pages = [
        page
        for page in read_rows(data_dir, "weather_pages")
        if page["site_id"] == "WP00001"
    ]
    return add_row_numbers(
        row | {"site_id": f"{row['page_date']:%Y%m}", "obs_date": str(row["page_date"])}
        for page in sorted(pages, key=lambda page: (page["page_date"], page["page_id"]))
        for row in plain.parse_page_rows(page)
    )


def test_rides_join_only_to_pages_from_same_month(spark, data_dir, tmp_path):
    tables = {
        "trips_raw": read_rows(data_dir, "trips_raw"),
        "weather_raw": read_page_weather_reports(data_dir),
    }
    merged_df = weather.monthly_weather_merge(spark, data_dir)
    assert_matches_sql(merged_df, write_tables(tmp_path, **tables), MERGED_BY_MONTH)


def test_scheduled_runs_load_previous_month_and_report_missing_weather(
    spark, odd_dir, tmp_path, caplog
):
    for run_date in (
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 3, 1),
        date(2024, 6, 1),
    ):
        weather.previous_month_weather_merge(
            spark, odd_dir, str(tmp_path), run_date=run_date
        )
    expected_df = weather.monthly_weather_merge(
        spark, odd_dir, months=["202402", "202403"]
    )
    stored_df = spark.read.schema(expected_df.schema).parquet(
        f"{tmp_path}/trips_with_weather"
    )
    assert_same_rows(stored_df, expected_df)
    assert "No weather was collected for 202405" in caplog.text
    assert (
        spark.read.parquet(f"{tmp_path}/reports/pages_without_observations").count()
        == 3
    )
