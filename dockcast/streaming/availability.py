"""Streaming jobs that update station availability as feed fetches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockcast.functions.times import period_label
from dockcast.operators.availability import (
    JOINED_FIELDS,
    READING_FIELDS,
    SNAPSHOT_FIELDS,
    SNAPSHOT_KEY,
    STATUS_FIELDS,
    classic_bike_count,
    get_latest_readings,
    get_latest_feeds,
    match_feed_elements,
    extract_status_readings,
)
from dockcast.schemas import to_ddl
from dockcast.sources.append_log import AppendLog
from dockcast.sources.feeds import build_element_type, parse_fetches
from dockcast.sources.store import UpsertTable
from dockcast.streaming.job import StreamJob

_FETCH_FIELDS = {
    "system_id": "string",
    "snapshot_ts": "timestamp_ntz",
    "feed": "string",
    "fetch_id": "bigint",
    "stations": f"array<{build_element_type(JOINED_FIELDS)}>",
    "day": "string",
}


class AvailabilityStream(StreamJob):
    """Maintain the history of joined snapshots, regardless of feed arrival order or lateness.

    Spark keeps no state. Valid fetches are stored partitioned by snapshot day, and each batch
    rejoins its affected snapshots from that log, so a newer fetch replaces an older one.
    """

    source_table = "station_feeds"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = to_ddl({**SNAPSHOT_FIELDS, "paired": "boolean"})
        self._snapshots = UpsertTable(
            spark, f"{self.output_dir}/snapshots", schema, SNAPSHOT_KEY
        )
        self._fetches = AppendLog(
            spark, f"{self.output_dir}/fetches", to_ddl(_FETCH_FIELDS), "day"
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        valid_fetches = parse_fetches(arrivals, JOINED_FIELDS).dropna(subset="stations")
        return valid_fetches.withColumn(
            "day", period_label("snapshot_ts", "day")
        ).select(*_FETCH_FIELDS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self._fetches.append(batch, batch_id)
        affected_keys = self._fetches.read(days, since=batch_id).select(*SNAPSHOT_KEY)
        # Use the earliest snapshot time as a literal so predicate pushdown can skip earlier hours.
        min_snapshot_ts = affected_keys.agg(
            F.min("snapshot_ts").cast("string")
        ).first()[0]
        is_recent = col("snapshot_ts") >= lit(min_snapshot_ts).cast("timestamp_ntz")
        fetches = (
            self._fetches.read(days)
            .filter(is_recent)
            .join(affected_keys, affected_keys.columns, "semi")
        )
        # Store unmatched rows too, so a snapshot with no matches still replaces its old version.
        self._snapshots.upsert(match_feed_elements(get_latest_feeds(fetches)), batch_id)

    def result(self) -> DataFrame:
        return self._snapshots.read().filter("paired").drop("paired")


class CurrentAvailabilityStream(StreamJob):
    """Maintain the latest row per station; late fetches of older snapshots never overwrite it."""

    source_table = "station_feeds"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        path = f"{self.output_dir}/current"
        key = ["system_id", "station_id"]
        self._current = UpsertTable(spark, path, to_ddl(READING_FIELDS), key)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        parsed = parse_fetches(arrivals, ("station_id", *STATUS_FIELDS))
        return get_latest_readings(extract_status_readings(parsed))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._current.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        current = self._current.read()
        leading_columns = current.drop("element_no", "last_reported").columns
        return current.select(
            *leading_columns,
            classic_bike_count().alias("num_cl_bikes_available"),
            "last_reported",
        )
