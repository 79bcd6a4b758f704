"""Pipeline stages that turn landed ZIP files into demand tables and a trained model.

Each stage reads the previous stage's output from a shared directory, the store, which
``ingest.load_landed_archives`` populates with clean rides. Downstream stages can run individually or
through the two jobs at the end of this module, which propagate only the months whose archives or
weather pages have changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dockcast.functions.times import calendar_fields
from dockcast.operators import demand
from dockcast.operators.demand import (
    CALENDAR_COLUMNS,
    HOURLY_VALUE_COLUMNS,
    RIDE_AGGREGATIONS,
)
from dockcast.operators.series_table import (
    SERIES,
    SeriesTable,
    compute_hourly_summaries,
)
from dockcast.plans import ingest, weather
from dockcast.plans.demand import store_trainer_rides
from dockcast.plans.promotion import open_registry, run_training
from dockcast.plans.trips import clean_trips_table
from dockcast.plans.weather import MAIN_PAGE_SITE, merged_rides_table
from dockcast.schemas import HOUR_START, STATION, TRAINER_FIELDS, YEAR_MONTH, to_ddl
from dockcast.session import resolve_output_dir
from dockcast.sources.archives import read_landed_archives
from dockcast.sources.digests import (
    combine_digests,
    outdated,
    compute_partition_digests,
)
from dockcast.sources.store import BATCH

FREQUENCIES = ("hour", "week", "month")


def demand_table(
    spark: SparkSession, store_dir: str, buckets: int | None = None
) -> SeriesTable:
    """Return the per-period station demand table, partitioned by frequency, month and station bucket."""
    keys = {"frequency": "string", STATION: "string", "period_start": "timestamp_ntz"}
    fields = keys | {name: TRAINER_FIELDS[name] for name in HOURLY_VALUE_COLUMNS}
    return SeriesTable(
        spark,
        store_dir,
        "station_demand",
        to_ddl(fields),
        RIDE_AGGREGATIONS,
        _in_periods,
        buckets,
    )


def stored_weather_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    months: Sequence[str] | None = None,
    site_id: str = MAIN_PAGE_SITE,
) -> DataFrame:
    """Join the stored clean rides with weather from the pages in ``data_dir`` and publish by month."""
    rides_table = clean_trips_table(spark, store_dir)
    months = list(rides_table.partitions(months))
    pages = weather.read_site_pages(spark, data_dir, site_id)
    return weather.publish_with_weather(
        rides_table.read(months), pages, store_dir, months
    )


def stored_demand(
    spark: SparkSession,
    store_dir: str,
    frequencies: Sequence[str] = FREQUENCIES,
    months: Sequence[str] | None = None,
    station_buckets: int | None = None,
) -> DataFrame:
    """Aggregate the stored weather-enriched rides into gap-filled demand per station and save it.

    Each month's rides are first aggregated into stored hourly summaries. If ``months`` is given,
    only those months' rides are read and re-aggregated. Only the months and ``station_buckets``
    that a changed ride can affect are rewritten in the demand table.
    """
    rides_table = merged_rides_table(spark, store_dir)
    months = list(rides_table.partitions(months))
    sort_columns = ["started_at", YEAR_MONTH]
    hourly = compute_hourly_summaries(
        rides_table.read(months), RIDE_AGGREGATIONS, [YEAR_MONTH], sort_columns
    )
    table = demand_table(spark, store_dir, station_buckets)
    table.merge(hourly.withColumnRenamed(YEAR_MONTH, BATCH), months, frequencies)
    return table.read(frequencies)


def stored_training_input(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write the stored weather-enriched rides to the trainer's input file, ordered by month."""
    rides = merged_rides_table(spark, store_dir).read()
    return store_trainer_rides(rides, store_dir, first_by=[YEAR_MONTH])


def archives_to_demand(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date | None = None,
    frequencies: Sequence[str] = FREQUENCIES,
    station_buckets: int | None = None,
) -> DataFrame:
    """Incrementally refresh hourly, weekly and monthly demand from landed ZIPs and weather pages.

    New months and corrected deliveries propagate through every stage, so rides omitted from a
    correction are deleted. The result matches a full refresh over all files, and nothing is written
    if the inputs are unchanged.
    """
    store = resolve_output_dir(spark, store_dir)
    versions = _refresh_rides(
        spark, landing_dir, data_dir, store, run_date or date.today()
    )
    series_versions = dict.fromkeys(
        frequencies, f"{combine_digests(versions)} {station_buckets}"
    )
    with outdated(spark, store, "station_demand", series_versions) as stale_frequencies:
        if stale_frequencies:
            with outdated(
                spark, store, "station_demand_summaries", versions
            ) as stale_months:
                stored_demand(
                    spark, store, stale_frequencies, stale_months, station_buckets
                )
    return demand_table(spark, store).read(frequencies)


def archives_to_model(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Train and tune a model from landed ZIP files and weather pages, and register it if promoted.

    Return the same result as ``train_and_promote``, plus the row count stored by each stage.
    """
    store = resolve_output_dir(spark, store_dir)
    _refresh_rides(spark, landing_dir, data_dir, store, run_date or date.today())
    rides = stored_training_input(spark, store)
    open_registry(spark, data_dir, store, registry_path)
    training = run_training(spark, store, store)
    row_counts = {
        "clean_rides": clean_trips_table(spark, store).read().count(),
        "merged_rides": rides.count(),
        "station_hours": training.data.size,
        "train_rows": training.data.train_size,
    }
    outcome = training.outcome(spark)
    count_columns = [
        lit(count).cast("bigint").alias(name) for name, count in row_counts.items()
    ]
    return outcome.select(
        "algorithm", *count_columns, *outcome.drop("algorithm").columns
    )


def _in_periods(hours: DataFrame, frequency: str) -> DataFrame:
    """Resample each series to ``frequency``. As in every series, only hours with rides get calendar fields."""
    has_rides = col("bike_undocked") > 0
    calendar = calendar_fields(HOUR_START, *CALENDAR_COLUMNS)
    with_calendar = hours.withColumns(
        {name: when(has_rides, field) for name, field in calendar.items()}
    )
    return demand.resample_to_periods(with_calendar, [frequency], SERIES)


def _refresh_rides(
    spark: SparkSession, landing_dir: str, data_dir: str, store: str, run_date: date
) -> dict[str, str]:
    """Refresh stale months in both ride tables and return the version of each month's merged rides."""
    due_deliveries = ingest.filter_due_deliveries(
        read_landed_archives(spark, landing_dir), run_date
    )
    delivery_digests = ingest.compute_delivery_digests(due_deliveries)
    with outdated(spark, store, "clean_trips", delivery_digests) as stale_months:
        if stale_months:
            ingest.load_landed_archives(
                spark, landing_dir, store, run_date, stale_months
            )

    site_pages = weather.read_site_pages(spark, data_dir, MAIN_PAGE_SITE)
    page_digests = compute_partition_digests(
        site_pages, YEAR_MONTH, "page_id", "fetched_at"
    )
    versions = {
        month: f"{digest} {page_digests.get(month)}"
        for month, digest in delivery_digests.items()
    }
    with outdated(spark, store, "trips_with_weather", versions) as stale_months:
        if stale_months:
            stored_weather_merge(spark, data_dir, store, stale_months)
    return versions
