"""Base class for streaming jobs: file ingestion, checkpointing and recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.schemas import TABLES, to_ddl
from dockcast.session import resolve_output_dir


class StreamJob(ABC):
    """Ingest files from a landing directory into output tables in micro-batches.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. ``apply`` is
    idempotent, so no rows are lost or duplicated.
    """

    source_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = resolve_output_dir(spark, output_dir)

    def arrivals(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        """Read the landing directory as a stream, using the source table's declared schema."""
        reader = self.spark.readStream.schema(to_ddl(TABLES[self.source_table]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches the ``foreachBatch`` sink."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. A trigger ``interval`` such as ``1 minute`` keeps it running."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(self.arrivals(landing_dir, files_per_batch))
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.output_dir}/checkpoints/{type(self).__name__}",
            )
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(landing_dir, files_per_batch, interval).awaitTermination()
        return self.result()
