"""Daily feature drift monitoring for incoming rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from dockcast.frames import materialize
from dockcast.operators.drift import (
    DRIFT_THRESHOLD_PERCENT,
    MONITORED_FEATURES,
    compare_moments,
    compute_feature_moments,
)
from dockcast.schemas import to_ddl
from dockcast.sources.store import read_or_empty, save_table
from dockcast.sources.tables import INCOMING, TRAINING, read_dataset
from dockcast.streaming.job import StreamJob

STATE_PARTITIONS = 4

_DRIFT_RESULT_FIELDS = {
    "ride_date": "date",
    "feature": "string",
    "value_count": "bigint",
    "new_mean": "double",
    "new_std": "double",
    "mean_change_pct": "double",
    "std_change_pct": "double",
    "drifted": "boolean",
}


class DriftMonitorStream(StreamJob):
    """Flag daily feature drift against a baseline computed from the training set in ``data_dir``.

    The streaming state holds only a few running aggregates per day, so it never needs eviction.
    """

    source_table = "training_input"
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        threshold: float = DRIFT_THRESHOLD_PERCENT,
    ):
        super().__init__(spark, output_dir)
        training_df = read_dataset(spark, data_dir, TRAINING)
        self._baseline = materialize(
            compute_feature_moments(training_df, [], MONITORED_FEATURES)
        )
        self._threshold = threshold
        self._path = f"{self.output_dir}/daily_drift"

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        # A query copies the session config at startup and keeps a state store per shuffle partition.
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = self.spark.conf.get(conf_key)
        self.spark.conf.set(conf_key, STATE_PARTITIONS)
        try:
            return super().start(landing_dir, files_per_batch, interval)
        finally:
            self.spark.conf.set(conf_key, original_partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rides_df = stream_df.filter(
            (col("dataset") == INCOMING) & col("started_at").isNotNull()
        )
        with_date_df = rides_df.withColumn("ride_date", to_date("started_at"))
        return compute_feature_moments(with_date_df, ["ride_date"], MONITORED_FEATURES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        comparison_df = compare_moments(
            self._baseline, batch_df.filter("value_count > 0"), self._threshold
        )
        drift_df = comparison_df.withColumnRenamed("moment_drift", "drifted").select(
            *_DRIFT_RESULT_FIELDS
        )
        save_table(drift_df, self._path)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self._path, to_ddl(_DRIFT_RESULT_FIELDS))
