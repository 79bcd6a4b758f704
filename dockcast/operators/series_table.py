"""Persisted, gap-filled station time series, refreshed incrementally when rides change.

A table is partitioned by ``CELL``. A partition such as ``week_2024-01-01_3`` holds the periods of
one frequency that start in one month, for one hash bucket of stations.

Each batch of rides writes its hourly summaries under its batch name, plus a ledger with one row per
station and month: the first and last hour, and a digest of the rides. The ledger captures every
partition's dependencies, so change detection reads neither historical rides nor their summaries. A
merge never reads the data it overwrites, and is safe to retry after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    concat,
    expr,
    lit,
    pmod,
)

from dockcast.frames import rebind_to_session
from dockcast.operators.demand import HOUR_KEY, with_hour_start
from dockcast.operators.resample import AggregationSpec
from dockcast.schemas import HOUR_START, STATION
from dockcast.session import clone_session
from dockcast.sources.digests import outdated, hash_row
from dockcast.sources.folders import read_text_file, write_text_atomic
from dockcast.sources.store import BATCH, PartitionedTable

CELL = "cell"
# Station comes first: Spark sorts faster on a selective leading key, and a task's rows share CELL.
SERIES = (STATION, CELL)
BUCKET_STATIONS, MAX_BUCKETS = 512, 256
# A partition with up to this many stations (about three million hourly rows) is built by one task.
TASK_STATIONS = 4_096
# Without concurrent file writers, Spark sorts all gap-filled rows by partition before writing.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": 16}

_MONTH = "ride_month"
_DIGEST = "ride_digest"

# Takes hourly aggregates and a frequency, and returns gap-filled periods per ``CELL`` and station.
GapFiller = Callable[[DataFrame, str], DataFrame]


def compute_hourly_summaries(
    rides: DataFrame,
    measures: AggregationSpec,
    extra_keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Compute partial aggregates and a ride digest per station, hour and any extra keys."""
    # Unlike a sum of doubles, the digest does not depend on the order in which rides are added.
    digest = hash_row(
        STATION, *order, *measures.firsts, *measures.sums, *measures.means
    )
    measures_with_digest = replace(measures, sums=(*measures.sums, _DIGEST))
    hashed_df = with_hour_start(rides).withColumn(_DIGEST, digest)
    summaries_df = measures_with_digest.partial(
        hashed_df, [HOUR_START, STATION, *extra_keys], order
    )
    return summaries_df.withColumn(
        _MONTH, expr(f"string(trunc(date({HOUR_START}), 'month'))")
    )


@dataclass(frozen=True)
class SeriesTable:
    """A partitioned time series table at ``store_dir/name``, with the columns in ``schema``.

    More ``buckets`` mean cheaper updates for late-arriving rides and smaller files. By default,
    the bucket count doubles whenever buckets exceed ``BUCKET_STATIONS`` stations each. Merging
    with a different bucket count than the previous merge rebuckets the stations.
    """

    spark: SparkSession
    store_dir: str
    name: str
    schema: str
    measures: AggregationSpec
    fill: GapFiller
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.buckets is not None and self.buckets < 1:
            raise ValueError("The stations need at least one bucket")

    def merge(
        self,
        summaries_df: DataFrame,
        batches: Collection[str],
        frequencies: Sequence[str],
    ) -> list[str]:
        """Overwrite ``batches`` with ``compute_hourly_summaries`` rows; return changed partitions.

        The ``BATCH`` column identifies each summary's batch. A batch with no summaries is deleted.
        """
        summary_table, ledger_df = self._record(summaries_df, batches)
        bucketed_table = replace(
            self, buckets=self.buckets or _choose_bucket_count(ledger_df)
        )
        return bucketed_table._refresh(
            summary_table, ledger_df, list(dict.fromkeys(frequencies))
        )

    def read(self, frequencies: Collection[str]) -> DataFrame:
        """Read all periods for the given frequencies."""
        return self._cells.read(self._stored_cells(frequencies)).drop(CELL)

    def _refresh(
        self,
        summary_table: PartitionedTable,
        ledger_df: DataFrame,
        frequencies: Sequence[str],
    ) -> list[str]:
        sources = {row[CELL]: row for row in self._sources(ledger_df, frequencies)}
        digests = dict.fromkeys(self._stored_cells(frequencies), "")
        digests |= {partition: row.digest for partition, row in sources.items()}
        with outdated(
            self.spark, self.store_dir, f"{self.name}_cells", digests
        ) as stale_partitions:
            if stale_partitions:
                stale_sources = [
                    sources[partition]
                    for partition in stale_partitions
                    if partition in sources
                ]
                rebuilt_dfs = [
                    self._build(summary_table, ledger_df, stale_sources, freq)
                    for freq in frequencies
                ]
                write_session = clone_session(self.spark, UNSORTED_WRITES)
                self._cells.replace(
                    rebind_to_session(
                        write_session, reduce(DataFrame.unionByName, rebuilt_dfs)
                    ),
                    stale_partitions,
                )
        return stale_partitions

    @property
    def _cells(self) -> PartitionedTable:
        path = f"{self.store_dir}/{self.name}"
        return PartitionedTable(self.spark, path, f"{self.schema}, {CELL} string", CELL)

    def _stored_cells(self, frequencies: Collection[str]) -> list[str]:
        return [
            partition
            for partition in self._cells.partitions()
            if _partition_frequency(partition) in frequencies
        ]

    def _record(
        self, summaries_df: DataFrame, batches: Collection[str]
    ) -> tuple[PartitionedTable, DataFrame]:
        """Write the summaries and update the ledger, including batches from interrupted merges."""
        path = self._cells.path
        pending_path = f"{path}_unrecorded"
        pending_batches = {
            *read_text_file(self.spark, pending_path).splitlines(),
            *batches,
        }
        write_text_atomic(
            self.spark, pending_path, "".join(f"{batch}\n" for batch in pending_batches)
        )
        summary_table = PartitionedTable.shaped_like(
            summaries_df, f"{path}_summaries", BATCH
        )
        # Salt by station: a batch is skewed to one month, which a single task would write and read.
        salt = pmod(F.hash(STATION), lit(self.spark.sparkContext.defaultParallelism))
        salted_df = summaries_df.withColumn("_share", salt).hint(
            "rebalance", BATCH, _MONTH, "_share"
        )
        summary_table.replace(salted_df.drop("_share"), batches)
        entries_df = (
            summary_table.read(pending_batches)
            .groupBy(BATCH, STATION, _MONTH)
            .agg(
                F.min(HOUR_START).alias("first_hour"),
                F.max(HOUR_START).alias("last_hour"),
                F.sum(_DIGEST).alias(_DIGEST),
            )
        )
        ledger_table = PartitionedTable.shaped_like(entries_df, f"{path}_ledger", BATCH)
        ledger_table.replace(entries_df, pending_batches)
        write_text_atomic(self.spark, pending_path, "")
        return summary_table, ledger_table.read()

    def _sources(self, ledger_df: DataFrame, frequencies: Sequence[str]) -> list[Row]:
        """Collect each partition's input digest, station count, and source batches and months."""
        dependency_dfs = []
        for freq in frequencies:
            entries_df = _explode_partition_months(ledger_df, freq).withColumn(
                CELL, self._cell(freq, "cell_month")
            )
            endpoints_df = self._ends(ledger_df, freq).withColumn(
                _DIGEST, hash_row(*HOUR_KEY)
            )
            dependency_dfs.append(
                entries_df.unionByName(endpoints_df, allowMissingColumns=True)
            )
        by_partition = reduce(DataFrame.unionByName, dependency_dfs).groupBy(CELL)
        # Collects only one row per partition. Null-batch rows are each station's two endpoints.
        return by_partition.agg(
            F.sum(_DIGEST).cast("string").alias("digest"),
            expr(f"count_if({BATCH} IS NULL) div 2").alias("stations"),
            collect_set(BATCH).alias("batches"),
            collect_set(_MONTH).alias("months"),
        ).collect()

    def _build(
        self,
        summary_table: PartitionedTable,
        ledger_df: DataFrame,
        stale_sources: Sequence[Row],
        frequency: str,
    ) -> DataFrame:
        """Rebuild one frequency's stale partitions from only their source batches and months."""
        sources = [
            row for row in stale_sources if _partition_frequency(row[CELL]) == frequency
        ]
        summaries_df = (
            summary_table.read({batch for row in sources for batch in row.batches})
            .filter(
                col(_MONTH).isin({month for row in sources for month in row.months})
            )
            .withColumn(
                CELL, self._cell(frequency, _partition_month_sql(HOUR_START, frequency))
            )
            .unionByName(self._ends(ledger_df, frequency), allowMissingColumns=True)
            .filter(col(CELL).isin([row[CELL] for row in sources]))
        )
        if sources and max(row.stations for row in sources) <= TASK_STATIONS:
            # All downstream steps reuse this shuffle, and it yields one file per table partition.
            summaries_df = summaries_df.repartition(len(sources), CELL)
        return self.fill(
            self.measures.combine(summaries_df, [*SERIES, HOUR_START]), frequency
        )

    def _ends(self, ledger_df: DataFrame, frequency: str) -> DataFrame:
        """Return each station's first and last hour per partition, to bound gap filling."""
        ranges_df = ledger_df.groupBy(STATION).agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
        )
        next_start_sql = _partition_start_sql("add_months(cell_month, 1)", frequency)
        start_sql = (
            f"greatest(first_hour, {_partition_start_sql('cell_month', frequency)})"
        )
        end_sql = f"least(last_hour, {next_start_sql} - INTERVAL 1 HOUR)"
        return _explode_partition_months(ranges_df, frequency).select(
            STATION,
            self._cell(frequency, "cell_month").alias(CELL),
            expr(f"explode(array({start_sql}, {end_sql}))").alias(HOUR_START),
        )

    def _cell(self, frequency: str, month: str) -> Column:
        bucket_sql = f"pmod(hash({STATION}), {self.buckets})"
        return concat(lit(frequency), expr(f"concat('_', {month}, '_', {bucket_sql})"))


def _choose_bucket_count(ledger_df: DataFrame) -> int:
    station_count = ledger_df.agg(approx_count_distinct(STATION)).first()[0]
    return min(2 ** (station_count // BUCKET_STATIONS).bit_length(), MAX_BUCKETS)


def _partition_frequency(partition_name: str) -> str:
    return partition_name.partition("_")[0]


def _partition_month_sql(hour: str, frequency: str) -> str:
    """Return SQL for the month in which an hour's period starts. Only weeks can span two months."""
    day_sql = f"trunc(date({hour}), 'week')" if frequency == "week" else f"date({hour})"
    return f"trunc({day_sql}, 'month')"


def _partition_start_sql(month: str, frequency: str) -> str:
    """Return SQL for the start timestamp of the first period that begins in a month."""
    day_sql = (
        f"next_day(date_sub({month}, 1), 'Monday')" if frequency == "week" else month
    )
    return f"cast({day_sql} AS timestamp_ntz)"


def _explode_partition_months(ranges_df: DataFrame, frequency: str) -> DataFrame:
    """Explode each ``first_hour`` to ``last_hour`` range into one row per ``cell_month``."""
    first_month, last_month = (
        _partition_month_sql(name, frequency) for name in ("first_hour", "last_hour")
    )
    months_sql = f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH)) AS cell_month"
    return ranges_df.selectExpr("*", months_sql)
