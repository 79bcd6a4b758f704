"""Parsing weather reports into typed observations and joining them to trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from dockcast.frames import with_columns_no_pushdown, prepare_lookup
from dockcast.functions.text import extract_first_number, normalize_station_name
from dockcast.functions.times import parse_clock_time
from dockcast.operators.nearest_site import with_nearest_site
from dockcast.operators.time_join import join_backward, join_nearest
from dockcast.schemas import STATION, RAW_WEATHER_COLUMNS

# Maps each of the nine readings to its raw source column.
READING_SOURCE_COLUMNS = {
    "temperature_f": "temperature",
    "dew_point_f": "dew_point",
    "humidity": "humidity",
    "wind_dir": "wind",
    "wind_speed": "wind_speed",
    "wind_gust": "wind_gust",
    "pressure": "pressure",
    "precip": "precip",
    "condition": "condition",
}
TEXT_READINGS = ("wind_dir", "condition")

_SITE_JOIN_ARGS = {
    "row_time": "started_at",
    "observed": "observed_at",
    "order": ["weather_line_no"],
    "by": ["site_id"],
}


def parse_reports(
    reports_df: DataFrame, report_date: Column, signed: bool = True
) -> DataFrame:
    """Replace the ten raw string columns with ``observed_at`` and the nine parsed readings.

    Reports without a valid time are dropped. If ``signed`` is false, minus signs are ignored.
    """
    passthrough_cols = [
        name for name in reports_df.columns if name not in RAW_WEATHER_COLUMNS
    ]
    timestamped_df = with_columns_no_pushdown(
        reports_df, observed_at=parse_clock_time(report_date, col("obs_time"))
    )
    return timestamped_df.filter(col("observed_at").isNotNull()).select(
        *passthrough_cols,
        "observed_at",
        *[
            (
                col(source_col)
                if name in TEXT_READINGS
                else extract_first_number(source_col, signed)
            ).alias(name)
            for name, source_col in READING_SOURCE_COLUMNS.items()
        ],
    )


def with_nearest_weather(rides_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Join each ride to the observation for its ``site_id`` nearest to its start time."""
    weather_df = observations_df.withColumnRenamed("line_no", "weather_line_no")
    return join_nearest(rides_df, weather_df, **_SITE_JOIN_ARGS)


def with_last_weather(rides_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Join each ride to the latest observation for its ``site_id`` at or before its start time."""
    weather_df = observations_df.withColumnRenamed("line_no", "weather_line_no")
    return join_backward(rides_df, weather_df, **_SITE_JOIN_ARGS)


def with_unit_demand(rides_df: DataFrame) -> DataFrame:
    """Count every ride as one undocked bike."""
    return rides_df.withColumn("bike_undocked", lit(1).cast("bigint"))


def with_dock_site(
    trips_df: DataFrame, docks_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Left-join trips to docks on normalized station name and add each dock's nearest weather site.

    Duplicate dock names duplicate the matching trips; unmatched trips are kept with nulls.
    """
    dock_lookup_df = with_nearest_site(docks_df, sites_df).select(
        normalize_station_name("name").alias("station_key"),
        col("line_no").alias("station_line_no"),
        "site_id",
        "site_name",
    )
    keyed_trips_df = with_columns_no_pushdown(
        trips_df, station_key=normalize_station_name(STATION)
    )
    return keyed_trips_df.join(prepare_lookup(dock_lookup_df), "station_key", "left")
