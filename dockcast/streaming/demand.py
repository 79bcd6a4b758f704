"""Hourly departures per station from a stream of prepared rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockcast.operators.demand import HOUR_KEY, with_hour_start
from dockcast.operators.resample import AggregationSpec
from dockcast.schemas import HOUR_START, STATION, to_ddl
from dockcast.sources.store import UpsertTable
from dockcast.streaming.job import StreamJob

MEASURES = AggregationSpec(
    firsts=("condition",),
    sums=("rides", "bike_undocked", "duration", "distance_km"),
    means=("temperature_f",),
)

_HOUR_FIELDS = {
    STATION: "string",
    HOUR_START: "timestamp_ntz",
    "rides": "bigint",
    "bike_undocked": "bigint",
    "duration": "double",
    "distance_km": "double",
    "temperature_f": "double",
    "condition": "string",
}


class HourlyDemandStream(StreamJob):
    """Maintain aggregates for hours with rides; late rides still count in their event-time hour.

    State is a few running aggregates per station-hour, and each batch upserts the hours it changes.
    """

    source_table = "training_input"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        path = f"{self.output_dir}/hourly_demand"
        self._hours = UpsertTable(spark, path, to_ddl(_HOUR_FIELDS), HOUR_KEY)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        rides = with_hour_start(arrivals).withColumn("rides", lit(1))
        return MEASURES.aggregate(rides, HOUR_KEY, ["started_at", "line_no"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()
