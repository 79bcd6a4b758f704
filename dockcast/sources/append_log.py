"""An append-only partitioned table for long-running streams, with small-file compaction."""

from __future__ import annotations

from collections.abc import Callable, Collection
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dockcast.sources.folders import ManagedFolders, get_folder_size, scratch_folder
from dockcast.sources.store import read_partitions, list_partition_folders

_BATCHES = "batches"


class LogSegment(NamedTuple):
    """A folder holding one partition's rows for batches ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class AppendLog:
    """A log in which each batch appends one segment to every partition it has rows for.

    Segments are staged and then renamed into place, e.g. ``day=2024-05-01/batches=7_7``, so each
    write is atomic and idempotent. Before every ``fan_in``-th batch, each partition's trailing run
    of segments under ``small_bytes`` is compacted. A partition that stops receiving rows therefore
    ends up as a few large segments, which are never rewritten.

    Readers skip segments whose batch range is contained in another's, so compaction is atomic per
    partition and safe to interrupt. The next compaction deletes superseded segments written by this
    instance; those from earlier runs are retained and listed by ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        fan_in: int = 16,
        small_bytes: int = 128 * 2**20,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = partition_column
        self._fan_in = fan_in
        self._small_bytes = small_bytes
        self._own = ManagedFolders(spark)

    def append(self, df: DataFrame, batch_id: int) -> list[str]:
        """Append the next batch, or retry the last one, and return its partition values."""
        if batch_id and batch_id % self._fan_in == 0:
            self.compact(before=batch_id)
        return self._place(df, lambda value: (batch_id, batch_id))

    def compact(self, before: int) -> None:
        """Merge small segments of the batches preceding ``before``, which will not be replayed."""
        groups = {}
        for value, segments in self.pieces().items():
            committed = [
                segment for segment in reversed(segments) if segment.last < before
            ]
            if (
                len(committed) > 1
                and len(small_segments := list(takewhile(self._is_small, committed)))
                > 1
            ):
                groups[value] = small_segments
        source_folders = [
            segment.folder for group in groups.values() for segment in group
        ]
        if source_folders:
            batch_ranges = {
                value: (group[-1].first, group[0].last)
                for value, group in groups.items()
            }
            self._place(self._scan(source_folders), batch_ranges.get)
        self._own.retire(source_folders)

    def values(self) -> list[str]:
        """Return the partition values without listing the contents of any partition."""
        return list(list_partition_folders(self._spark, self._path, self._column))

    def pieces(
        self, partition_values: Collection[str] | None = None
    ) -> dict[str, list[LogSegment]]:
        """Return the active segments of the given partitions (default: all), oldest first."""
        active_by_partition = {}
        for value, segments in self._stored(partition_values).items():
            for segment in sorted(
                segments, key=lambda segment: (segment.first, -segment.last)
            ):
                active = active_by_partition.setdefault(value, [])
                if not active or segment.first > active[-1].last:
                    active.append(segment)
        return active_by_partition

    def superseded(self) -> list[str]:
        """Return the segment folders superseded by compaction, which new readers skip."""
        active = {
            segment for segments in self.pieces().values() for segment in segments
        }
        stored = {
            segment for segments in self._stored().values() for segment in segments
        }
        return sorted(segment.folder for segment in stored - active)

    def read(
        self, partition_values: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read the given partitions (default: all), skipping segments ending before batch ``since``."""
        segments = (
            segment
            for active in self.pieces(partition_values).values()
            for segment in active
        )
        return self._scan(
            [segment.folder for segment in segments if segment.last >= since]
        )

    def _stored(
        self, partition_values: Collection[str] | None = None
    ) -> dict[str, list[LogSegment]]:
        partitions = list_partition_folders(
            self._spark, self._path, self._column, partition_values
        )
        return {
            value: [
                LogSegment(*map(int, batch_range.split("_")), folder)
                for batch_range, folder in list_partition_folders(
                    self._spark, partition, _BATCHES
                ).items()
            ]
            for value, partition in partitions.items()
        }

    def _is_small(self, segment: LogSegment) -> bool:
        return get_folder_size(self._spark, segment.folder) < self._small_bytes

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return read_partitions(
            self._spark, self._path, self._schema, self._column, folders
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Repartition to limit the file count without sending a large partition to a single task.

        Splitting partitions by size requires AQE, which stateful streaming queries disable.
        """
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", self._column)
        return df.repartition(self._spark.sparkContext.defaultParallelism)

    def _place(
        self, df: DataFrame, get_batch_range: Callable[[str], tuple[int, int]]
    ) -> list[str]:
        with scratch_folder(self._spark, inside=self._path) as staging_dir:
            self._clustered(df).write.partitionBy(self._column).parquet(
                f"{staging_dir}/rows"
            )
            staged_partitions = list_partition_folders(
                self._spark, f"{staging_dir}/rows", self._column
            )
            for value, folder in staged_partitions.items():
                (first, last), partition = (
                    get_batch_range(value),
                    folder.rpartition("/")[2],
                )
                self._own.place(
                    folder, f"{self._path}/{partition}/{_BATCHES}={first}_{last}"
                )
        return list(staged_partitions)
