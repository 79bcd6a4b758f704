"""Jobs that parse weather observations and join them to trips by time and location."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_format,
    explode,
    expr,
    lit,
    to_date,
)

from dockcast.frames import (
    with_columns_no_pushdown,
    run_concurrently,
    materialize,
    create_small_df,
    spread,
)
from dockcast.functions.times import (
    date_in_months,
    month_start,
    parse_date,
    parse_time,
    seconds_between,
)
from dockcast.months import month_of
from dockcast.operators import cleaning, weather
from dockcast.operators.nearest_site import with_nearest_site
from dockcast.operators.profiling import compute_column_coverage
from dockcast.operators.time_join import join_nearest
from dockcast.operators.weather import READING_SOURCE_COLUMNS, TEXT_READINGS
from dockcast.plans.trips import clean_rides
from dockcast.schemas import (
    CLEAN_TRIP_FIELDS,
    STATION,
    RAW_WEATHER_COLUMNS,
    YEAR_MONTH,
    to_ddl,
)
from dockcast.session import resolve_output_dir
from dockcast.sources import pages
from dockcast.sources.csv_files import write_csv
from dockcast.sources.published import PublishedTable
from dockcast.sources.store import (
    PartitionedTable,
    get_partition_values,
    report,
    save_table,
)
from dockcast.sources.tables import read_raw_trips, read_table

log = logging.getLogger(__name__)

# Default site IDs for the raw weather reports and the stored history pages, respectively.
MAIN_SITE = "WS01"
MAIN_PAGE_SITE = "WP00001"

MERGED_FIELDS = {
    **CLEAN_TRIP_FIELDS,
    "observed_at": "timestamp_ntz",
    **{
        name: "string" if name in TEXT_READINGS else "double"
        for name in READING_SOURCE_COLUMNS
    },
    "bike_undocked": "bigint",
}

_DOCK_COLUMNS = ("station_key", "station_line_no", "site_id", "site_name")


def weather_observations(
    spark: SparkSession, data_dir: str, signed: bool = True
) -> DataFrame:
    """Parse raw weather reports into timestamped observations with numeric readings."""
    reports = read_table(spark, data_dir, "weather_raw")
    return weather.parse_reports(reports, parse_date(col("obs_date")), signed).drop(
        "obs_date"
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the observation table of every stored history page as rows of text cells."""
    rows = pages.extract_observation_rows(
        spread(read_table(spark, data_dir, "weather_pages"))
    )
    return rows.select(
        "page_id", "row_no", "site_id", "page_date", *RAW_WEATHER_COLUMNS
    )


def html_summary_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each page's daily high, low and average temperatures to its observation rows."""
    weather_pages = spread(read_table(spark, data_dir, "weather_pages"))
    return pages.extract_observation_rows(weather_pages, with_summary=True).select(
        "page_id", "row_no", "obs_time", "temperature", *pages.SUMMARY_COLUMNS
    )


def get_site_rides_and_observations(
    rides: DataFrame, data_dir: str, site_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rides tagged with ``site_id`` and the observations for that site."""
    site = lit(site_id)
    observations = weather_observations(rides.sparkSession, data_dir)
    return rides.withColumn("site_id", site), observations.filter(
        col("site_id") == site
    )


def _with_parsed_start(trips: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(trips, started_at=parse_time(col("started_at")))


def trips_with_weather(
    spark: SparkSession,
    data_dir: str,
    site_id: str = MAIN_SITE,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Join each clean ride to the site's nearest observation and add a demand count of one."""
    rides = clean_rides(spark, data_dir, months)
    joined = weather.with_nearest_weather(
        *get_site_rides_and_observations(rides, data_dir, site_id)
    )
    return weather.with_unit_demand(
        joined.select(*CLEAN_TRIP_FIELDS, "observed_at", *READING_SOURCE_COLUMNS)
    )


def nearest_time_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site_id: str = MAIN_SITE,
) -> DataFrame:
    """Export every raw trip, uncleaned, with its nearest observation and the gap in seconds."""
    trips = _with_parsed_start(read_table(spark, data_dir, "trips_raw"))
    joined = weather.with_nearest_weather(
        *get_site_rides_and_observations(trips, data_dir, site_id)
    ).select(
        "ride_id",
        STATION,
        "started_at",
        "weather_line_no",
        "observed_at",
        seconds_between(col("observed_at"), col("started_at")).alias("gap_seconds"),
        *READING_SOURCE_COLUMNS,
    )
    joined = materialize(joined)
    write_csv(joined, f"{resolve_output_dir(spark, output_dir)}/matched_trips")
    return joined


def asof_join_backward(
    spark: SparkSession, data_dir: str, site_id: str = MAIN_SITE
) -> DataFrame:
    """Join each trip to the latest observation at or before its start, to avoid data leakage."""
    trips = _with_parsed_start(read_table(spark, data_dir, "trips_raw")).dropna(
        subset="started_at"
    )
    return weather.with_last_weather(
        *get_site_rides_and_observations(trips, data_dir, site_id)
    ).select(
        "ride_id",
        "started_at",
        "weather_line_no",
        "observed_at",
        seconds_between(col("observed_at"), col("started_at")).alias("age_seconds"),
        *READING_SOURCE_COLUMNS,
    )


def merged_rides_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Return the published table of clean rides with weather, partitioned by month."""
    path = f"{output_dir}/trips_with_weather"
    return PublishedTable(spark, path, to_ddl(MERGED_FIELDS), YEAR_MONTH)


def monthly_weather_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    site_id: str = MAIN_PAGE_SITE,
) -> DataFrame:
    """Publish clean rides joined to the nearest observation from the same month's history pages.

    Processes the given months (default: all months with trips) and overwrites only those partitions.
    Also saves the observations, and reports pages without observations and months without weather.
    """
    months = months or get_partition_values(read_raw_trips(spark, data_dir), YEAR_MONTH)
    rides = clean_rides(spark, data_dir, months)
    output_root = resolve_output_dir(spark, output_dir)
    return publish_with_weather(
        rides, read_site_pages(spark, data_dir, site_id), output_root, months
    )


def read_site_pages(spark: SparkSession, data_dir: str, site_id: str) -> DataFrame:
    """Read one site's history pages and add a ``year_month`` column."""
    site_pages = read_table(spark, data_dir, "weather_pages").filter(
        col("site_id") == site_id
    )
    return site_pages.withColumn(YEAR_MONTH, date_format("page_date", "yyyyMM"))


def publish_with_weather(
    rides: DataFrame, site_pages: DataFrame, output_root: str, months: Sequence[str]
) -> DataFrame:
    """Run the ``monthly_weather_merge`` steps on the given months' clean rides, from any source."""
    spark = rides.sparkSession
    site_pages = site_pages.filter(date_in_months("page_date", months))
    site_pages = site_pages.select(YEAR_MONTH, "page_date", "page_id", "html")
    raw_observations = materialize(
        pages.extract_observation_rows(site_pages, keep_empty=True)
    )
    empty_pages = raw_observations.filter(col("row_no").isNull()).select(
        "page_id", "page_date"
    )
    observations = weather.parse_reports(raw_observations, col("page_date"))
    joined = join_nearest(
        rides,
        observations,
        row_time="started_at",
        observed="observed_at",
        order=["page_date", "page_id", "row_no"],
        by=[YEAR_MONTH],
    ).dropna(subset="observed_at")
    merged = weather.with_unit_demand(joined).select(*MERGED_FIELDS)
    path = f"{output_root}/collected_weather"
    observations_table = PartitionedTable.shaped_like(observations, path, YEAR_MONTH)

    def publish(df: DataFrame, table: PartitionedTable) -> DataFrame:
        table.replace(table.clustered(df), months)
        return table.read(months)

    def report_missing_weather() -> None:
        report(empty_pages, output_root, "pages_without_observations")
        if missing_months := sorted(
            set(months) - set(get_partition_values(observations, YEAR_MONTH))
        ):
            log.warning("No weather was collected for %s", ", ".join(missing_months))

    steps = [
        lambda: publish(merged, merged_rides_table(spark, output_root)),
        lambda: publish(observations, observations_table),
        report_missing_weather,
    ]
    return run_concurrently(spark, steps)[0]


def previous_month_weather_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the scheduled weather merge, defaulting to the month before the run date."""
    months = months or [month_of(run_date or date.today(), months_back=1)]
    return monthly_weather_merge(spark, data_dir, output_dir, months)


def nearest_site_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather site for every dock in the stations table."""
    docks = read_table(spark, data_dir, "stations")
    return with_nearest_site(
        docks, read_table(spark, data_dir, "weather_stations")
    ).selectExpr(
        "line_no",
        "station_id",
        "name",
        "site_id",
        "site_name",
        "site_km AS distance_km",
    )


def _read_trips_with_dock_site(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("trips_raw", "stations", "weather_stations")
    return weather.with_dock_site(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def normalized_name_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every raw trip with its dock's weather site, joining on normalized station names."""
    tagged = _read_trips_with_dock_site(spark, data_dir).select(
        "ride_id", "started_at", *_DOCK_COLUMNS
    )
    tagged, path = (
        materialize(tagged),
        f"{resolve_output_dir(spark, output_dir)}/tagged_trips",
    )
    steps = [
        tagged.filter(col("site_id").isNull()).count,
        lambda: write_csv(tagged, path),
    ]
    if unmatched_count := run_concurrently(spark, steps)[0]:
        log.warning("%d trips have no weather site", unmatched_count)
    return tagged


def trips_with_local_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """As-of join each complete trip to the latest complete observation at its dock's nearest site.

    Also saves the complete observations and the trip counts before and after filtering.
    """
    output_root = resolve_output_dir(spark, output_dir)
    complete_observations = weather_observations(spark, data_dir).dropna()
    observations = save_table(
        complete_observations, f"{output_root}/complete_observations"
    )
    tagged = materialize(_read_trips_with_dock_site(spark, data_dir))
    trips = cleaning.with_parsed_times(tagged.filter(cleaning.is_complete()))
    joined = (
        weather.with_last_weather(trips, observations)
        .dropna(subset=["ended_at", "observed_at"])
        .select(
            "ride_id",
            "started_at",
            "ended_at",
            *_DOCK_COLUMNS,
            "observed_at",
            *READING_SOURCE_COLUMNS,
        )
    )
    steps = [
        tagged.count,
        lambda: save_table(joined, f"{output_root}/trips_with_local_weather"),
    ]
    input_count, saved_trips = run_concurrently(spark, steps)
    counts = {"rows_before": input_count, "rows_after": saved_trips.count()}
    schema = to_ddl(dict.fromkeys(counts, "bigint"))
    save_table(
        create_small_df(spark, [counts], schema), f"{output_root}/reports/dropped_trips"
    )
    return saved_trips


def nearest_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean ride to the reporting site nearest its start, then to the nearest observation."""
    observations = weather_observations(spark, data_dir)
    reporting_sites = observations.select("site_id").distinct()
    sites = read_table(spark, data_dir, "weather_stations").join(
        reporting_sites, "site_id", "semi"
    )
    rides = with_nearest_site(
        clean_rides(spark, data_dir), sites, "start_lat", "start_lng"
    )
    return weather.with_nearest_weather(rides, observations).select(
        YEAR_MONTH,
        "ride_id",
        "started_at",
        "site_id",
        "site_km",
        "observed_at",
        *READING_SOURCE_COLUMNS,
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and distinct values after the dock, site and weather joins."""
    joined = weather.with_last_weather(
        _with_parsed_start(_read_trips_with_dock_site(spark, data_dir)),
        weather_observations(spark, data_dir).dropna(),
    )
    audit_columns = (
        "ride_id",
        "started_at",
        "station_key",
        "station_line_no",
        "site_id",
        "observed_at",
        "condition",
    )
    trip_count = read_table(spark, data_dir, "trips_raw").agg(count("*")).scalar()
    return compute_column_coverage(joined, audit_columns).select(
        "column_name",
        trip_count.alias("trip_rows"),
        "row_count",
        "null_count",
        "distinct_count",
    )


def weather_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and hours covered per site and day, for every month that has trips."""
    months = read_raw_trips(spark, data_dir).select(YEAR_MONTH).distinct()
    # The collected list stays small: at most twelve entries per year of trips.
    first_days = months.agg(collect_list(month_start(col(YEAR_MONTH)))).scalar()
    sites = (
        read_table(spark, data_dir, "weather_stations")
        .select("site_id")
        .dropna()
        .distinct()
    )
    date_spine = (
        sites.withColumn("first_days", first_days)
        .withColumn("first_day", explode("first_days"))
        .selectExpr(
            "site_id",
            "explode(sequence(first_day, last_day(first_day))) AS obs_date",
            f"date_format(first_day, 'yyyyMM') AS {YEAR_MONTH}",
        )
    )
    daily_counts = (
        weather_observations(spark, data_dir)
        .groupBy("site_id", to_date("observed_at").alias("obs_date"))
        .agg(
            count("*").alias("observations"),
            expr("bit_count(bit_or(shiftleft(1, hour(observed_at))))").alias(
                "hours_covered"
            ),
        )
    )
    coverage = date_spine.join(daily_counts, ["site_id", "obs_date"], "left").fillna(0)
    return coverage.withColumn("missing", col("observations") == 0)
