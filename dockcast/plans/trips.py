"""Jobs on the raw trips table: cleaning, exports and monthly partition scans."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from dockcast.frames import with_columns_no_pushdown, materialize
from dockcast.functions.numbers import nan_to_null, round_half_even
from dockcast.functions.times import (
    month_start,
    parse_time_mixed,
    parse_time_strict,
    seconds_between,
)
from dockcast.months import month_of, month_range
from dockcast.operators import cleaning
from dockcast.schemas import (
    CLEAN_TRIP_FIELDS,
    STATION,
    TABLES,
    TRIP_COORDINATES,
    TRIP_FIELDS,
    TRIP_TIMES,
    YEAR_MONTH,
    to_ddl,
)
from dockcast.session import resolve_output_dir
from dockcast.sources.csv_files import (
    parse_ragged_csv,
    read_csv,
    read_ragged_csv,
    write_csv,
)
from dockcast.sources.published import PublishedTable
from dockcast.sources.store import PartitionedTable
from dockcast.sources.tables import read_raw_trips, read_table

log = logging.getLogger(__name__)


def clean_rides(
    spark: SparkSession, data_dir: str, months: Collection[str] | None = None
) -> DataFrame:
    """Return the valid, typed rides from the raw trips table without writing them."""
    return cleaning.clean(read_raw_trips(spark, data_dir, months))


def clean_trips_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Return the published table of clean rides, partitioned by month."""
    return PublishedTable(
        spark, f"{output_dir}/clean_trips", to_ddl(CLEAN_TRIP_FIELDS), YEAR_MONTH
    )


def read_trips_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips, replacing NaN coordinates with null."""
    trips = read_raw_trips(spark, data_dir)
    return trips.withColumns({name: nan_to_null(name) for name in TRIP_COORDINATES})


def clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid rides with calendar fields, duration and distance, partitioned by month.

    A ride is valid if it has no missing values, parseable timestamps, a duration over five minutes
    and under a day, and a nonzero distance. Rides are deduplicated within each month. A rerun
    overwrites only the month partitions present in its input.
    """
    table = clean_trips_table(spark, resolve_output_dir(spark, output_dir))
    trips = read_raw_trips(spark, data_dir)
    table.replace(table.clustered(cleaning.clean(trips)), table.overlap(trips))
    return table.read()


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per month, how many raw trips each cleaning rule drops and how many remain."""
    return cleaning.compute_cleaning_funnel(read_raw_trips(spark, data_dir))


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trip timestamps with the strict and mixed-format parsers, and compute durations.

    Comparing the two results shows how many rides strict parsing would drop.
    """
    parsed = with_columns_no_pushdown(
        read_table(spark, data_dir, "trips_raw").select("ride_id", *TRIP_TIMES),
        started_text=col("started_at"),
        started_strict=parse_time_strict(col("started_at")),
        **{name: parse_time_mixed(col(name)) for name in TRIP_TIMES},
    )
    with_duration = parsed.withColumn(
        "duration_seconds", seconds_between(*map(col, TRIP_TIMES))
    )
    return with_duration.withColumn(
        "duration", round_half_even(col("duration_seconds") / 60)
    )


def simultaneous_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and start time, grouping on the raw string values."""
    return cleaning.count_simultaneous_starts(read_table(spark, data_dir, "trips_raw"))


def export_complete_trips(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read trip CSV files, drop rows with missing values and export the rest as CSV.

    A rerun overwrites the previous export. Returns the rows read back from the exported files.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/complete_trips"
    write_csv(read_csv(spark, input_dir, TABLES["trips_raw"]).dropna(), path)
    return read_csv(spark, path, TABLES["trips_raw"])


def scan_ragged_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of ragged trip CSV files as raw trips, matching columns by header name.

    Rows with too many fields are skipped, and rows with too few are padded.
    """
    return read_ragged_csv(spark, input_dir, TRIP_FIELDS)


def csv_scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV content of the ``trip_files`` table with the rules of ``scan_ragged_trips``."""
    return parse_ragged_csv(read_table(spark, data_dir, "trip_files"), TRIP_FIELDS)


def station_mapping_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the distinct start station names, IDs and coordinates as CSV, partitioned by month."""
    columns = [YEAR_MONTH, STATION, "start_station_id", "start_lat", "start_lng"]
    stations = read_trips_without_nan(spark, data_dir).select(*columns).distinct()
    mapping = materialize(stations.hint("rebalance", YEAR_MONTH))
    path = f"{resolve_output_dir(spark, output_dir)}/station_mapping"
    write_csv(mapping, path, partition_by=YEAR_MONTH)
    return mapping


def month_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str = "202401",
    last_month: str = "202409",
) -> DataFrame:
    """Write the raw trips by month and read an inclusive range, skipping missing partitions."""
    fields = {YEAR_MONTH: "string", **TRIP_FIELDS}
    path = f"{resolve_output_dir(spark, output_dir)}/raw_trips"
    table = PartitionedTable(spark, path, to_ddl(fields), YEAR_MONTH)
    table.replace(
        table.clustered(read_trips_without_nan(spark, data_dir).select(*fields))
    )
    months = month_range(first_month, last_month)
    if missing_months := sorted(set(months) - set(table.partitions())):
        log.warning("No trips are stored for %s", ", ".join(missing_months))
    return table.read(months)


def latest_month_scan(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the raw trips for the latest valid month, no later than ``run_date`` if given."""
    trips = read_raw_trips(spark, data_dir)
    month = col(YEAR_MONTH)
    is_eligible = month_start(month).isNotNull() & (
        month <= month_of(run_date or date.max)
    )
    latest_month = (
        trips.select(YEAR_MONTH)
        .distinct()
        .agg(F.max(when(is_eligible, month)))
        .first()[0]
    )
    # A prefix filter is pushed down to the Parquet scan; a filter on the derived month is not.
    return trips.filter(
        col("source_file").startswith(latest_month) if latest_month else lit(False)
    )
