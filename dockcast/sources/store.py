"""Parquet table writers that let a job be interrupted at any point and safely rerun.

All writes are idempotent. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank, substring
from pyspark.sql.types import StructType

from dockcast.frames import empty_table, prepare_lookup
from dockcast.sources.folders import (
    ManagedFolders,
    list_names,
    read_text_file,
    scratch_folder,
    write_text_atomic,
)

log = logging.getLogger(__name__)

BATCH = "batch"

# Spark's folder name for a null or empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PUBLISHING = "publishing"
_PREFIX = "prefix"


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    if not list_names(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, folders: Collection[str]
) -> DataFrame:
    """Read the given partition folders of a table partitioned by a string column."""
    struct_type = StructType.fromDDL(schema)
    if not folders:
        return empty_table(spark, struct_type)
    rows = spark.read.schema(struct_type).option("basePath", path).parquet(*folders)
    return rows.fillna({column: ""}).selectExpr(*struct_type.names)


def append_new(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append only rows whose key is not already in the table, making retries idempotent."""
    existing = read_or_empty(rows.sparkSession, path, rows.schema)
    new_rows = rows.join(
        existing, [rows[name].eqNullSafe(existing[name]) for name in key], "anti"
    )
    new_rows.write.mode("append").parquet(path)


def report(findings: DataFrame, output_dir: str, name: str) -> int:
    """Write findings to ``reports/NAME``, log a warning if there are any, and return the count."""
    path = f"{output_dir}/reports/{name}"
    count = save_table(findings, path).count()
    if count:
        log.warning("%s: %d, listed in %s", name.replace("_", " "), count, path)
    return count


def report_by_partition(
    findings: DataFrame, output_dir: str, name: str, column: str, examined: DataFrame
) -> None:
    """Write findings like ``report``, preserving those in partitions that were not ``examined``."""
    table = PartitionedTable.shaped_like(
        findings, f"{output_dir}/reports/{name}", column
    )
    table.replace(findings, table.overlap(examined))
    if count := findings.count():
        log.warning("%s: %d, listed in %s", name.replace("_", " "), count, table.path)
    elif not table.partitions():
        save_table(findings.drop(column), f"{table.path}/{column}={_EMPTY_PARTITION}")


def get_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct partition values, collecting one short string per partition."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by one string column and updated by partition overwrite.

    With ``prefix_length``, partitions are nested under one folder per value prefix, such as the
    date part of a timestamp, so an update only lists the folders of the affected prefixes.
    """

    spark: SparkSession
    path: str
    schema: str
    column: str
    prefix_length: int = 0

    @classmethod
    def shaped_like(cls, rows: DataFrame, path: str, column: str) -> PartitionedTable:
        """Return a table with the same schema as ``rows``."""
        return cls(rows.sparkSession, path, rows.schema.toDDL(), column)

    def partitions(self, values: Collection[str] | None = None) -> dict[str, str]:
        """Map existing partition values to their folders, optionally limited to ``values``."""
        parents = [self.path]
        if self.prefix_length:
            prefixes = values and {value[: self.prefix_length] for value in values}
            parents = list_partition_folders(
                self.spark, self.path, _PREFIX, prefixes
            ).values()
        listings = [
            list_partition_folders(self.spark, parent, self.column, values)
            for parent in parents
        ]
        return {
            value: folder for listing in listings for value, folder in listing.items()
        }

    def read(self, values: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing other folders."""
        folders = (
            self._top_folders() if values is None else self.partitions(values).values()
        )
        return self._scan(folders)

    def overlap(self, source: DataFrame) -> list[str]:
        """Return existing partitions that also occur in ``source``; a rerun must overwrite them."""
        if not self._top_folders():
            return []
        return list(self.partitions(get_partition_values(source, self.column)))

    def replace(self, rows: DataFrame, values: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``values``.

        Spark stages the new files and, once all are written, moves each partition in as a whole.
        """
        columns = [self.column]
        if self.prefix_length:
            rows = rows.withColumn(
                _PREFIX, substring(self.column, 1, self.prefix_length)
            )
            columns.insert(0, _PREFIX)
        _overwrite_partitions(
            rows, self.path, columns, self.partitions(values).values()
        )

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions in ``updates`` by applying ``merge_fn`` to their existing rows.

        These partitions cannot be rebuilt from the input, so the merged rows are staged next to
        the table first. If a run is interrupted while publishing them, the next merge finishes it.
        ``merge_fn`` must be idempotent.
        """
        staging_path = f"{self.path}_staging/rows"
        state_path = f"{self.path}_staging/state"

        def publish_staged(to_truncate: Collection[str]) -> None:
            self.replace(
                self.spark.read.schema(self.schema).parquet(staging_path), to_truncate
            )
            write_text_atomic(self.spark, state_path, "done")

        if read_text_file(self.spark, state_path) == _PUBLISHING:
            publish_staged(())
        existing = self._stored_beside(updates)
        merged = self.clustered(merge_fn(existing))
        if existing.isEmpty():
            self.replace(merged)
        else:
            old_partitions, new_partitions = (
                rows.select(self.column).distinct()
                for rows in (existing, save_table(merged, staging_path))
            )
            to_truncate = get_partition_values(
                old_partitions.subtract(new_partitions), self.column
            )
            write_text_atomic(self.spark, state_path, _PUBLISHING)
            publish_staged(to_truncate)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to write fewer, evenly sized files; large partitions are still split."""
        return rows.hint("rebalance", self.column)

    def _stored_beside(self, updates: DataFrame) -> DataFrame:
        """Read the partitions affected by ``updates``. Nested tables collect only the prefixes."""
        if not (self.prefix_length and self._top_folders()):
            return self.read(self.overlap(updates))
        affected_partitions = prepare_lookup(updates.select(self.column).distinct())
        prefix = substring(self.column, 1, self.prefix_length).alias(_PREFIX)
        prefixes = get_partition_values(updates.select(prefix), _PREFIX)
        existing = self._scan(
            list_partition_folders(self.spark, self.path, _PREFIX, prefixes).values()
        )
        return existing.join(affected_partitions, self.column, "semi").select(
            existing.columns
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return read_partitions(self.spark, self.path, self.schema, self.column, folders)

    def _top_folders(self) -> Collection[str]:
        top_level_column = _PREFIX if self.prefix_length else self.column
        return list_partition_folders(self.spark, self.path, top_level_column).values()


class UpsertTable:
    """A merge-on-read table in which each numbered micro-batch upserts rows by key.

    Each batch stages only its own rows, then renames the folder to the batch count. Readers take
    each key from the latest folder that contains it. Once ``fan_in`` folders at the same level
    accumulate, the batch that completes the group compacts them into one. The active folders are
    therefore determined by the batch count alone, and a year of one batch per minute still leaves
    fewer than 70.

    Compacted folders are deleted at the next compaction if this instance wrote them; those from
    earlier runs are retained and listed by ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fan_in: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.fan_in = fan_in
        self._own = ManagedFolders(spark)

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert the next batch, numbered from 0. The most recent batch can safely be retried."""
        count = batch + 1
        updates = rows.select(StructType.fromDDL(self.schema).names).withColumn(
            BATCH, lit(batch).cast("bigint")
        )
        if folders_to_compact := self._folders(
            batch, down_to=count - self._batches_in(count)
        ):
            updates = self._newest(
                self._stored(folders_to_compact).unionByName(updates)
            )
        with scratch_folder(self.spark, inside=self.path) as staging_dir:
            updates.write.parquet(f"{staging_dir}/rows")
            self._own.place(f"{staging_dir}/rows", f"{self.path}/{count}")
        if folders_to_compact:
            self._own.retire(folders_to_compact)

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        folders = self._folders(max(self._counts(), default=0))
        if not folders:
            return empty_table(self.spark, self.schema)
        return self._newest(self._stored(folders)).drop(BATCH)

    def superseded(self) -> list[str]:
        """List the folders made obsolete by compaction, which new readers never open."""
        counts = self._counts()
        all_folders = {f"{self.path}/{count}" for count in counts}
        return sorted(all_folders.difference(self._folders(max(counts, default=0))))

    def _counts(self) -> list[int]:
        return [
            int(name) for name in list_names(self.spark, self.path) if name.isdecimal()
        ]

    def _batches_in(self, folder: int) -> int:
        return (
            1
            if folder % self.fan_in
            else self.fan_in * self._batches_in(folder // self.fan_in)
        )

    def _folders(self, count: int, down_to: int = 0) -> list[str]:
        folders = []
        while count > down_to:
            folders.append(f"{self.path}/{count}")
            count -= self._batches_in(count)
        return folders

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {BATCH} bigint").parquet(
            *folders
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc(BATCH)))
        return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def list_partition_folders(
    spark: SparkSession, folder: str, column: str, values: Collection[str] | None = None
) -> dict[str, str]:
    """Map each partition value of ``column`` under ``folder`` to its partition folder."""
    if values is not None and not values:
        return {}
    prefix = f"{column}="
    partitions = {
        unquote(name.removeprefix(prefix)).replace(
            _EMPTY_PARTITION, ""
        ): f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    }
    return (
        partitions
        if values is None
        else {v: partitions[v] for v in values if v in partitions}
    )


def _overwrite_partitions(
    rows: DataFrame, path: str, columns: Sequence[str], target_folders: Collection[str]
) -> None:
    """Overwrite partitions dynamically, truncating target folders Spark skips for lack of rows."""
    spark = rows.sparkSession
    files_before = {folder: list_names(spark, folder) for folder in target_folders}
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)
    for folder, files in files_before.items():
        if list_names(spark, folder) == files:
            save_table(empty_table(spark, rows.drop(*columns).schema), folder)
