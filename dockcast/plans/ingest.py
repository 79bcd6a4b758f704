"""Jobs that read, audit and load downloaded trip archives."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, count, expr, lit, size, sort_array

from dockcast.frames import materialize, scratch_tables
from dockcast.functions.text import parse_decimal
from dockcast.functions.times import (
    file_month,
    file_month_between,
    file_month_in,
    month_start,
    parse_time,
    period_label,
)
from dockcast.months import month_of
from dockcast.operators.cleaning import clean
from dockcast.operators.delivered_trips import RawTripStore
from dockcast.operators.profiling import aggregate_by_name
from dockcast.plans.trips import clean_trips_table
from dockcast.schemas import (
    TRIP_COORDINATES,
    TRIP_FIELDS,
    TRIP_TIMES,
    YEAR_MONTH,
    to_ddl,
)
from dockcast.session import resolve_output_dir
from dockcast.sources import archives
from dockcast.sources.digests import (
    combine_digests,
    outdated,
    compute_partition_digests,
)
from dockcast.sources.folders import scratch_folder
from dockcast.sources.store import (
    PartitionedTable,
    get_partition_values,
    report,
    report_by_partition,
)
from dockcast.sources.tables import read_table

log = logging.getLogger(__name__)

# Skip the current and previous month because their data may still change.
HELD_BACK_MONTHS = 2

SCHEDULED_RUNS = (
    date(2024, 1, 15),
    date(2024, 2, 15),
    date(2024, 4, 15),
    date(2024, 4, 15),
    date(2024, 7, 15),
)

LEDGER_FIELDS = {
    "year_month": "string",
    "run_no": "int",
    "run_date": "date",
    "files": "bigint",
    "raw_rows": "bigint",
    "clean_rows": "bigint",
}


def filter_due_deliveries(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Keep deliveries for valid months past the holdback period and add ``year_month``."""
    month = file_month("file_name")
    is_due = file_month_between("file_name", None, month_of(run_date, HELD_BACK_MONTHS))
    return deliveries.filter(is_due & month_start(month).isNotNull()).withColumn(
        YEAR_MONTH, month
    )


def zip_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read trip rows from every CSV member of every archive, and report unreadable archives."""
    output_path = resolve_output_dir(spark, output_dir)
    unpacked = archives.Unpacked.of(
        read_table(spark, data_dir, "trip_archives"), output_path
    )
    report(
        unpacked.inspected.dropna(subset="problem"), output_path, "unreadable_archives"
    )
    return unpacked.trip_rows(unpacked.readable()).drop("file_name", "fetched_at")


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archive for readability, contents and lines with the wrong field count."""
    deliveries = read_table(spark, data_dir, "trip_archives")
    return archives.count_lines(deliveries.drop("fetched_at"))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered CSV header for missing or unexpected trip columns."""
    expected_columns = lit(list(TRIP_FIELDS))
    headers_df = archives.read_member_headers(
        read_table(spark, data_dir, "trip_archives")
    )
    return headers_df.select(
        "archive_id",
        "member_no",
        "member_name",
        sort_array(array_except(expected_columns, "columns")).alias("missing_columns"),
        sort_array(array_except("columns", expected_columns)).alias("extra_columns"),
    ).withColumn("passed", size("missing_columns") == 0)


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the timestamps and coordinates that do not parse as their expected type."""
    parsers = {
        **dict.fromkeys(TRIP_TIMES, ("timestamp", parse_time)),
        **dict.fromkeys(TRIP_COORDINATES, ("double", parse_decimal)),
    }
    aggregations = {
        name: {
            "expected_type": lit(expected_type),
            "checked": count(name),
            "failed": count(name) - count(parse(col(name))),
        }
        for name, (expected_type, parse) in parsers.items()
    }
    with scratch_folder(spark) as temp_dir:
        unpacked = archives.Unpacked.of(
            read_table(spark, data_dir, "trip_archives"), temp_dir
        )
        unparsed_df = unpacked.trip_texts(unpacked.readable())
        with_month_df = unparsed_df.withColumn(YEAR_MONTH, file_month("file_name"))
        counts_df = materialize(
            aggregate_by_name(with_month_df, [YEAR_MONTH], "column_name", aggregations)
        )
    return counts_df.withColumn("passed", col("failed") == 0)


def load_landed_archives(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    months: Sequence[str] | None = None,
    whole_bytes: int = archives.WHOLE_BYTES,
) -> DataFrame:
    """Load monthly ZIP archives from the landing directory into the published clean trips table.

    Months within the holdback period at ``run_date`` (default: today) are skipped. The latest
    readable delivery of each file is used, and unreadable ones are reported. Month partitions are
    fully overwritten, so the job is idempotent. If ``months`` is set, files for other months are
    not opened. Archives over ``whole_bytes`` are read member by member and may be of any size.
    """
    output_path = resolve_output_dir(spark, output_dir)
    landed_df = archives.read_landed_archives(spark, landing_dir, whole_bytes)
    if months is not None:
        landed_df = landed_df.filter(file_month_in("file_name", months))
    table = clean_trips_table(spark, output_path)
    with _clean_deliveries(
        filter_due_deliveries(landed_df, run_date or date.today()), output_path
    ) as (rides_df, latest_archives_df):
        table.replace(table.clustered(rides_df), table.overlap(latest_archives_df))
    return table.read()


def republish_months(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    run_date: date | None = None,
    whole_bytes: int = archives.WHOLE_BYTES,
    retire: bool = False,
) -> DataFrame:
    """Republish the months affected by new or corrected deliveries and return the change log.

    Produces the same rides as ``load_landed_archives``. A month is read only if its deliveries
    changed since the last run, and rewritten only if its rides differ. The stored change log has
    one row per ride added or removed by this publication. The publication ID is derived from the
    deliveries, so a rerun or a retry after an interruption gives the same rides and the same log.

    Old versions are retained for in-progress scans, so read the rides through
    ``clean_trips_table``. Set ``retire`` to hide them from plain Parquet readers after publishing.
    """
    store_path = resolve_output_dir(spark, store_dir)
    landed_df = archives.read_landed_archives(spark, landing_dir, whole_bytes)
    landed_df = filter_due_deliveries(landed_df, run_date or date.today())
    table = clean_trips_table(spark, store_path)
    digests = compute_delivery_digests(landed_df)
    publication_id = combine_digests(digests)
    with outdated(spark, store_path, "clean_trips", digests) as stale_months:
        if stale_months:
            changed_df = landed_df.filter(file_month_in("file_name", stale_months))
            with _clean_deliveries(changed_df, store_path) as (
                rides_df,
                latest_archives_df,
            ):
                revised_months = table.revise(
                    table.clustered(rides_df),
                    table.overlap(latest_archives_df),
                    publication_id,
                )
            log.info("Published anew: %s", ", ".join(revised_months) or "no month")
    if retire:
        table.retire()
    return table.changes(publication_id)


def compute_delivery_digests(deliveries: DataFrame) -> dict[str, str]:
    """Compute a digest of each month's delivery metadata without reading archive contents."""
    return compute_partition_digests(
        deliveries, YEAR_MONTH, "archive_id", "file_name", "fetched_at"
    )


@contextmanager
def _clean_deliveries(
    deliveries: DataFrame, store: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the cleaned rides from due deliveries, along with their source deliveries.

    The unreadable archive report is partitioned by month, so other months' entries are preserved.
    """
    with scratch_folder(deliveries.sparkSession) as temp_dir:
        unpacked = archives.Unpacked.of(deliveries, temp_dir)
        unreadable_df = unpacked.inspected.dropna(subset="problem")
        report_by_partition(
            unreadable_df,
            store,
            "unreadable_archives",
            YEAR_MONTH,
            examined=unpacked.inspected,
        )
        latest_archives_df = materialize(
            archives.get_latest_per_file(unpacked.readable())
        )
        yield clean(unpacked.trip_rows(latest_archives_df)), latest_archives_df


def ledger_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the ledger table, which has one row per loaded month."""
    return PartitionedTable(
        spark, f"{output_dir}/ledger", to_ddl(LEDGER_FIELDS), YEAR_MONTH
    )


def load_pending_months(
    deliveries: DataFrame, output_dir: str, run_no: int, run_date: date
) -> None:
    """Load the due months missing from the ledger, using deliveries fetched before ``run_date``.

    The ledger is written last, so a month left incomplete by an interrupted run is reloaded.
    """
    spark = deliveries.sparkSession
    ledger = ledger_table(spark, output_dir)
    trips_table = clean_trips_table(spark, output_dir)
    fetched_df = deliveries.filter(
        col("fetched_at") < lit(run_date).cast("timestamp_ntz")
    )
    due_df = filter_due_deliveries(fetched_df, run_date)
    if not (
        pending_months := set(get_partition_values(due_df, YEAR_MONTH))
        - set(ledger.partitions())
    ):
        return
    with scratch_folder(spark) as temp_dir, scratch_tables(spark) as save_temp_table:
        unpacked = archives.Unpacked.of(
            due_df.filter(file_month_in("file_name", pending_months)), temp_dir
        )
        latest_archives_df = materialize(
            archives.get_latest_per_file(unpacked.readable())
        )
        months = get_partition_values(latest_archives_df, YEAR_MONTH)
        raw_df = save_temp_table(
            unpacked.trip_rows(latest_archives_df).select(YEAR_MONTH, *TRIP_FIELDS)
        )
        trips_table.replace(trips_table.clustered(clean(raw_df)), months)
        stages = {
            "files": latest_archives_df,
            "raw_rows": raw_df,
            "clean_rows": trips_table.read(months),
        }
        file_counts_df, raw_counts_df, clean_counts_df = (
            df.groupBy(YEAR_MONTH).agg(count("*").alias(name))
            for name, df in stages.items()
        )
        counts_df = file_counts_df.join(raw_counts_df, YEAR_MONTH, "left").join(
            clean_counts_df, YEAR_MONTH, "left"
        )
        entries_df = materialize(counts_df.fillna(0))
    ledger.replace(
        entries_df.withColumns({"run_no": lit(run_no), "run_date": lit(run_date)})
    )


def incremental_month_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = SCHEDULED_RUNS,
) -> DataFrame:
    """Backfill the scheduled monthly runs, loading each month once, and return the ledger."""
    output_path = resolve_output_dir(spark, output_dir)
    deliveries = read_table(spark, data_dir, "trip_archives")
    for run_no, run_date in enumerate(run_dates, start=1):
        load_pending_months(deliveries, output_path, run_no, run_date)
    return ledger_table(spark, output_path).read()


def redelivered_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected deliveries into the raw trip table, batched by fetch month."""
    table = RawTripStore(spark, resolve_output_dir(spark, output_dir))
    fetch_month = period_label("fetched_at", "month")
    deliveries = read_table(spark, data_dir, "trip_archives").withColumn(
        "batch", fetch_month
    )
    for batch in get_partition_values(deliveries, "batch"):
        batch_start = lit(batch).cast("timestamp_ntz")
        fetched_at = col("fetched_at")
        batch_end = batch_start + expr("INTERVAL 1 MONTH")
        table.apply(
            deliveries.filter((fetched_at >= batch_start) & (fetched_at < batch_end))
        )
    return table.read()
