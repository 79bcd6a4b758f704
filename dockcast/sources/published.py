"""Partitioned tables that support concurrent reads while a job replaces their partitions."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from dockcast.sources.folders import (
    list_names,
    ensure_folder,
    place_folder,
    scratch_folder,
)
from dockcast.sources.store import PartitionedTable, list_partition_folders

ADDED, REMOVED = "added", "removed"

_CHANGES = "_changes"
_RETIRED = "_retired"


class PublishedTable(PartitionedTable):
    """A table with versioned partitions, so ``read`` never sees a partially replaced partition.

    A partition is written to a staging folder, which is then renamed to the next version number,
    e.g. ``year_month=202401/v2``. The highest version is current. That atomic rename is the only
    step that changes the table, so a crash before or after it leaves the partition consistent.

    In-flight scans of an older version can finish as long as it stays in place. Once it is retired,
    any Parquet reader sees only the current rows. Versions are never deleted.
    """

    def versions(self) -> dict[str, dict[int, str]]:
        """Return each partition's folders by version number, including retired versions."""
        return {
            value: self._numbered(f"{partition_path}/{_RETIRED}")
            | self._numbered(partition_path)
            for value, partition_path in list_partition_folders(
                self.spark, self.path, self.column
            ).items()
        }

    def partitions(self, values: Collection[str] | None = None) -> dict[str, str]:
        partition_paths = list_partition_folders(
            self.spark, self.path, self.column, values
        )
        partition_versions = {
            value: self._numbered(path) for value, path in partition_paths.items()
        }
        return {
            value: versions[max(versions)]
            for value, versions in partition_versions.items()
            if versions
        }

    def superseded(self) -> list[str]:
        """Return the version folders ``read`` no longer uses. Each retains its change log."""
        return [
            versions[version]
            for versions in self.versions().values()
            for version in sorted(versions)[:-1]
        ]

    def retire(self, values: Collection[str] | None = None) -> None:
        """Hide older versions of the given partitions (default: all) from plain Parquet readers."""
        for partition_path in list_partition_folders(
            self.spark, self.path, self.column, values
        ).values():
            self._retire(partition_path)

    def replace(self, df: DataFrame, values: Collection[str] = ()) -> None:
        """Publish the partitions in ``df`` and empty any other existing partitions in ``values``.

        Superseded versions are retired immediately.
        """
        with self._draft(df, values) as staging_table:
            for folder in staging_table.partitions().values():
                self._retire(self._publish(folder))

    def revise(
        self, df: DataFrame, values: Collection[str], publication: str
    ) -> list[str]:
        """Like ``replace``, but publish only changed partitions and log their row-level changes.

        The change log is stored inside the new version, so one rename commits both. Retrying or
        resuming a publication under the same name therefore records each change exactly once. No
        versions are retired. Returns the values of the changed partitions.
        """
        with self._draft(df, values) as staging_table:
            staged_paths = staging_table.partitions()
            existing_values = list(self.partitions(staged_paths))
            log_root = f"{staging_table.path}_changes"
            if existing_values:
                changes_df = diff_rows(
                    self.read(existing_values), staging_table.read(existing_values)
                )
                log_df = self.clustered(changes_df).withColumn(
                    "filed", col(self.column)
                )
                log_df.write.partitionBy("filed").parquet(log_root)
            staged_logs = list_partition_folders(self.spark, log_root, "filed")
            changed_values = [
                value
                for value in staged_paths
                if value in staged_logs or value not in existing_values
            ]
            for value in changed_values:
                log_path = f"{staged_paths[value]}/{_CHANGES}/{publication}"
                if value in staged_logs:
                    place_folder(self.spark, staged_logs[value], log_path)
                else:
                    # Every row in a first version is an insert, so avoid storing them twice.
                    ensure_folder(self.spark, log_path)
                self._publish(staged_paths[value])
        return changed_values

    def changes(self, publication: str | None = None) -> DataFrame:
        """Return the rows added or removed by one or all publications, labeled in ``change``."""
        log_paths, first_version_paths = [], []
        for versions in self.versions().values():
            for version, folder in versions.items():
                for name in list_names(self.spark, f"{folder}/{_CHANGES}"):
                    if publication not in (None, name):
                        continue
                    if version == 1:
                        first_version_paths.append(folder)
                    else:
                        log_paths.append(f"{folder}/{_CHANGES}/{name}")
        added_df = self._scan(first_version_paths).select(
            lit(ADDED).alias("change"), "*"
        )
        if not log_paths:
            return added_df
        reader = self.spark.read.schema(added_df.schema).option(
            "recursiveFileLookup", True
        )
        return added_df.union(reader.parquet(*log_paths))

    @contextmanager
    def _draft(
        self, df: DataFrame, values: Collection[str]
    ) -> Iterator[PartitionedTable]:
        with scratch_folder(self.spark, inside=self.path) as staging_root:
            staging_table = PartitionedTable(
                self.spark, f"{staging_root}/rows", self.schema, self.column
            )
            df.write.partitionBy(self.column).parquet(staging_table.path)
            for partition_path in list_partition_folders(
                self.spark, self.path, self.column, values
            ).values():
                ensure_folder(
                    self.spark,
                    f"{staging_table.path}/{partition_path.rpartition('/')[2]}",
                )
            yield staging_table

    def _publish(self, staged_path: str) -> str:
        """Commit a staged folder as the current version and return the partition's path."""
        partition_path = f"{self.path}/{staged_path.rpartition('/')[2]}"
        next_version = max(self._numbered(partition_path), default=0) + 1
        if not place_folder(
            self.spark, staged_path, f"{partition_path}/v{next_version}"
        ):
            raise RuntimeError(f"Another job is publishing to {partition_path}")
        return partition_path

    def _retire(self, partition_path: str) -> None:
        for version, folder in sorted(self._numbered(partition_path).items())[:-1]:
            place_folder(self.spark, folder, f"{partition_path}/{_RETIRED}/v{version}")

    def _numbered(self, folder: str) -> dict[int, str]:
        names = filter(re.compile(r"v\d+").fullmatch, list_names(self.spark, folder))
        return {int(name[1:]): f"{folder}/{name}" for name in names}

    def _top_folders(self) -> Collection[str]:
        return self.partitions().values()


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added and removed rows, preserving duplicates and labeling each in ``change``.

    Both directions are computed in a single shuffle, whereas ``exceptAll`` would need one each.
    """
    signed_df = old.withColumn("gain", lit(-1)).unionByName(
        new.withColumn("gain", lit(1))
    )
    net_counts_df = (
        signed_df.groupBy(old.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )
    change_type = when(col("gain") > 0, ADDED).otherwise(REMOVED)
    exploded_changes = explode(array_repeat(change_type, F.abs("gain").cast("int")))
    return net_counts_df.select(exploded_changes.alias("change"), *old.columns)
