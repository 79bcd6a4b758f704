"""A persisted table of raw rows from each trip file's latest readable delivery."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from dockcast.frames import prepare_lookup, materialize
from dockcast.schemas import TRIP_FIELDS, to_ddl
from dockcast.sources import archives
from dockcast.sources.folders import scratch_folder
from dockcast.sources.store import PartitionedTable, read_or_empty

LINE_FIELDS = {
    "file_name": "string",
    "archive_id": "bigint",
    "member_no": "int",
    "line_no": "bigint",
    **TRIP_FIELDS,
}
_APPLIED_LOG_SCHEMA = (
    "archive_id bigint, file_name string, fetched_at timestamp_ntz, load string"
)


class RawTripStore:
    """Append-only store of raw trips, where a corrected delivery supersedes a file's earlier rows.

    Each batch writes its rows to a new partition, then commits its deliveries to a log. Readers see
    the rows of each file's latest committed delivery. Existing data is never rewritten, and a batch
    that fails before committing has no visible effect.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        path = f"{output_dir}/delivered_trips"
        fields = {**LINE_FIELDS, "load": "string"}
        self._spark = spark
        self._list = f"{path}/deliveries"
        self._lines = PartitionedTable(spark, f"{path}/lines", to_ddl(fields), "load")

    def apply(self, deliveries: DataFrame) -> None:
        """Merge a batch of deliveries. This is idempotent, and batches may arrive in any order."""
        with scratch_folder(self._spark) as scratch_dir:
            self._merge(
                archives.Unpacked.of(
                    deliveries.select(*archives.DELIVERY_COLUMNS), scratch_dir
                )
            )

    def _merge(self, unpacked: archives.Unpacked) -> None:
        version = struct("fetched_at", "archive_id")
        load_id = lit(uuid.uuid4().hex).alias("load")
        current_versions = self._current().select("file_name", version.alias("held"))
        newer_deliveries = materialize(
            archives.get_latest_per_file(unpacked.readable())
            .join(current_versions, "file_name", "left")
            .filter(isnull("held") | (version > col("held")))
            .select("archive_id", "file_name", "fetched_at", load_id)
        )
        self._lines.replace(
            unpacked.trip_rows(newer_deliveries).select(*LINE_FIELDS, load_id)
        )
        newer_deliveries.write.mode("append").parquet(self._list)

    def read(self) -> DataFrame:
        """Return the rows of each file's latest committed delivery."""
        current = prepare_lookup(self._current().select("archive_id", "load"))
        return (
            self._lines.read()
            .join(current, current.columns, "semi")
            .select(*LINE_FIELDS)
        )

    def _current(self) -> DataFrame:
        return archives.get_latest_per_file(
            read_or_empty(self._spark, self._list, _APPLIED_LOG_SCHEMA)
        )
