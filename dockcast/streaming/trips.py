"""Streaming ingestion and cleaning of raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.times import file_month
from dockcast.operators.cleaning import clean
from dockcast.schemas import CLEAN_TRIP_FIELDS, YEAR_MONTH, to_ddl
from dockcast.sources.append_log import AppendLog
from dockcast.streaming.job import StreamJob


class CleanTripsStream(StreamJob):
    """Append cleaned rides to a table partitioned by month, deduplicating across all batches."""

    source_table = "trips_raw"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = to_ddl(CLEAN_TRIP_FIELDS)
        self._rides = AppendLog(
            spark, f"{self.output_dir}/streamed_trips", schema, YEAR_MONTH
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean(stream_df.withColumn(YEAR_MONTH, file_month("source_file")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rides.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._rides.read()
