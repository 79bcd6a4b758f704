"""A persisted, gap-free station-hour table that merges ride batches, including late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockcast.operators.resample import AggregationSpec, fill_gaps
from dockcast.operators.series_table import (
    CELL,
    SERIES,
    SeriesTable,
    compute_hourly_summaries,
)
from dockcast.schemas import HOUR_START, STATION, to_ddl
from dockcast.sources.store import BATCH

AGGREGATIONS = AggregationSpec(
    firsts=("condition",),
    sums=("bike_undocked", "duration", "distance_km"),
    means=("temperature_f",),
)

HOUR_FIELDS = {
    STATION: "string",
    HOUR_START: "timestamp_ntz",
    "bike_undocked": "bigint",
    "duration": "double",
    "distance_km": "double",
    "temperature_f": "double",
    "condition": "string",
}


class DemandTable:
    """Hourly station demand, partitioned by month and station bucket.

    A merge rewrites only the partitions where a ride or the end of a station's series has changed.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int | None = None
    ):
        self._series = SeriesTable(
            spark,
            output_dir,
            "demand",
            to_ddl(HOUR_FIELDS),
            AGGREGATIONS,
            _fill_missing_hours,
            buckets,
        )

    @staticmethod
    def summarize(rides: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute mergeable partial aggregates of rides by station, hour and any extra keys."""
        return compute_hourly_summaries(rides, AGGREGATIONS, extra_keys, ["started_at"])

    def merge(self, summaries: DataFrame, batch_id: str) -> list[str]:
        """Upsert one batch of ``summarize`` output and return the partitions that changed."""
        return self._series.merge(
            summaries.withColumn(BATCH, lit(batch_id)), [batch_id], ["hour"]
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._series.read(["hour"])


def _fill_missing_hours(hours: DataFrame, frequency: str) -> DataFrame:
    return fill_gaps(hours, SERIES, HOUR_START, AGGREGATIONS).select(*HOUR_FIELDS, CELL)
