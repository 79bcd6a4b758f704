"""Jobs that process the hourly station feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from dockcast.frames import materialize, spread
from dockcast.functions.times import format_minute_timestamp
from dockcast.operators.availability import (
    JOINED_FIELDS,
    SNAPSHOT_FIELDS,
    SNAPSHOT_KEY,
    join_station_feeds,
)
from dockcast.schemas import to_ddl
from dockcast.session import resolve_output_dir
from dockcast.sources.feeds import ELEMENT_FIELDS, parse_fetches, explode_stations
from dockcast.sources.store import PartitionedTable, report
from dockcast.sources.tables import read_table

STAMPED_FIELDS = {
    "system_id": "string",
    "snapshot_ts": "timestamp_ntz",
    "stamp": "string",
    **SNAPSHOT_FIELDS,
}


def station_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid fetch of either feed into one typed row per station element."""
    parsed_df = parse_fetches(spread(read_table(spark, data_dir, "station_feeds")))
    return explode_stations(parsed_df).select(
        "fetch_id", "element_no", *SNAPSHOT_KEY, "feed", *ELEMENT_FIELDS
    )


def station_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both feeds per hourly snapshot and write the result partitioned by minute timestamp.

    Invalid fetches are reported. A rerun overwrites the snapshots for which it has both feeds and
    preserves all others, including those of other systems in the same partition. Partitions are
    nested by day, and only the days present in the input are listed.
    """
    output_path = resolve_output_dir(spark, output_dir)
    fetches_df = spread(read_table(spark, data_dir, "station_feeds"))
    minute_timestamp = format_minute_timestamp("snapshot_ts")
    parsed_df = materialize(
        parse_fetches(fetches_df, JOINED_FIELDS).withColumn("stamp", minute_timestamp)
    )
    is_valid = col("stations").isNotNull()
    report(
        parsed_df.filter(~is_valid).drop("stations"), output_path, "unusable_fetches"
    )

    snapshots_df = join_station_feeds(parsed_df).withColumn("stamp", minute_timestamp)
    feed_counts_df = (
        parsed_df.filter(is_valid)
        .groupBy(*SNAPSHOT_KEY)
        .agg(count_distinct("feed").alias("feeds"))
    )
    upsert_keys_df = feed_counts_df.filter("feeds > 1")
    path = f"{output_path}/availability"
    table = PartitionedTable(
        spark, path, to_ddl(STAMPED_FIELDS), "stamp", len("yyyyMMdd")
    )
    table.merge(
        parsed_df,
        lambda existing_df: existing_df.join(
            upsert_keys_df, list(SNAPSHOT_KEY), "anti"
        ).unionByName(snapshots_df),
    )
    return table.read()
