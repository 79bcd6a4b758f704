"""Support for metric streams driven by a logical clock: the latest arrival time seen so far."""

from __future__ import annotations

import json
from abc import abstractmethod
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockcast.frames import scratch_tables
from dockcast.functions.times import from_epoch_seconds
from dockcast.sources.folders import ensure_folder, read_text_file, write_text_atomic
from dockcast.streaming.job import StreamJob

# Sentinel timestamp in epoch seconds, earlier than year 1.
MIN_EPOCH_SECONDS = -(10**11)


@dataclass(frozen=True)
class StreamClock:
    """A stream's logical time after a batch, in whole epoch seconds.

    ``now`` is the latest arrival time. ``waiting`` maps each day of points with pending work to
    the latest due time of that work.
    """

    now: int = MIN_EPOCH_SECONDS
    waiting: dict[str, int] = field(default_factory=dict)

    def advanced(self, arrivals: DataFrame, due: str) -> StreamClock:
        """Return a clock advanced by ``arrived``, tracking pending ``due`` times per ``day``."""
        now, pending = self.now, dict(self.waiting)
        max_times_by_day = arrivals.groupBy("day").agg(F.max("arrived"), F.max(due))
        for day, max_arrival, due_time in max_times_by_day.collect():
            now = max(now, max_arrival)
            if due_time is not None:
                pending[day] = max(due_time, pending.get(day, due_time))
        return StreamClock(
            now, {day: due_time for day, due_time in pending.items() if due_time > now}
        )


@dataclass(frozen=True)
class BatchProgress:
    """A stream's last completed batch, with the clock before and after it."""

    batch: int = -1
    before: StreamClock = StreamClock()
    after: StreamClock = StreamClock()

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> BatchProgress:
        """Load the progress file in ``folder``, or return the initial state if there is none."""
        if not (progress_json := read_text_file(spark, f"{folder}/progress")):
            return cls()
        state = json.loads(progress_json)
        return cls(
            state["batch"],
            StreamClock(**state["before"]),
            StreamClock(**state["after"]),
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Atomically overwrite the progress file in ``folder``."""
        write_text_atomic(spark, f"{folder}/progress", json.dumps(asdict(self)))


class ArrivalTimeJob(StreamJob):
    """A job whose results depend only on ``received_at``, not on when or how often it runs.

    Files should land in ``received_at`` order. Points in out-of-order files are still processed,
    as if they had arrived at the current clock time. Tables and metadata are stored in ``folder``.
    """

    source_table = "metric_points"

    def __init__(
        self, spark: SparkSession, output_dir: str | None, name: str, **settings: Any
    ):
        super().__init__(spark, output_dir)
        self.folder = f"{self.output_dir}/{name}"
        self._ticks = f"{self.folder}/ticks"
        settings_path = f"{self.folder}/settings"
        settings_json = json.dumps(settings, sort_keys=True)
        if not (saved_json := read_text_file(spark, settings_path)):
            write_text_atomic(spark, settings_path, settings_json)
        elif saved_json != settings_json:
            raise ValueError(
                f"{self.folder} was begun with {saved_json}; use a new output folder"
            )

    @abstractmethod
    def advance(
        self, batch: DataFrame, batch_id: int, clock: StreamClock
    ) -> StreamClock:
        """Write a prepared batch and any results that become due, and return the updated clock."""

    def arrivals(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        source_stream = super().arrivals(landing_dir, files_per_batch)
        reader = self.spark.readStream.schema(source_stream.schema)
        ticks = reader.parquet(ensure_folder(self.spark, self._ticks))
        return source_stream.union(ticks).filter(col("received_at").isNotNull())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        progress = BatchProgress.read(self.spark, self.folder)
        clock = progress.before if progress.batch == batch_id else progress.after
        # Repartition because a batch has one partition per state partition, however small it is.
        repartitioned = batch.repartition(self.spark.sparkContext.defaultParallelism)
        with scratch_tables(self.spark) as materialize:
            next_clock = self.advance(materialize(repartitioned), batch_id, clock)
        BatchProgress(batch_id, clock, next_clock).write(self.spark, self.folder)

    def run(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        final: bool = False,
    ) -> DataFrame:
        """Process the landed files. If ``final``, advance the clock to flush all pending work."""
        self.start(landing_dir, files_per_batch, interval).awaitTermination()
        if final and (
            pending := BatchProgress.read(self.spark, self.folder).after.waiting
        ):
            tick = from_epoch_seconds(lit(max(pending.values()))).alias("received_at")
            self.spark.range(1, numPartitions=1).select(tick).write.parquet(
                self._ticks, "append"
            )
            self.start(landing_dir).awaitTermination()
        return self.result()
