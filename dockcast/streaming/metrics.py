"""Monitoring model quality from a stream of metric points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.operators import monitoring
from dockcast.operators.monitoring import (
    ALERT_FIELDS,
    BLOCK_KEY,
    MEAN_FIELDS,
    AlertPolicy,
)
from dockcast.schemas import to_ddl
from dockcast.sources.store import UpsertTable
from dockcast.streaming.job import StreamJob


class MetricWindowStream(StreamJob):
    """Upsert 30- and 60-second window means per metric and deployment, including late data."""

    source_table = "metric_points"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        key_columns = ["period_seconds", "deployment", "metric", "window_start"]
        self._means = UpsertTable(
            spark, f"{self.output_dir}/window_means", to_ddl(MEAN_FIELDS), key_columns
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return monitoring.window_means(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._means.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._means.read()


class MetricAlertStream(StreamJob):
    """Maintain one alert per run of consecutive windows in which a metric breaches its threshold.

    ``comparison`` is ``below`` or ``above``, and a breach must last at least ``hold`` windows. Late
    data may extend, merge, split or retract alerts. Alerts are stored per ten-minute block, and
    those that span multiple blocks are merged on read.
    """

    source_table = "metric_points"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        metric: str = AlertPolicy.metric,
        comparison: str = AlertPolicy.comparison,
        threshold: float = AlertPolicy.threshold,
        hold: int = AlertPolicy.hold,
    ):
        super().__init__(spark, output_dir)
        schema = to_ddl({**ALERT_FIELDS, "block_start": "timestamp_ntz"})
        self._policy = AlertPolicy(metric, comparison, threshold, hold)
        self._alerts = UpsertTable(
            spark, f"{self.output_dir}/alerts", schema, BLOCK_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return monitoring.compute_block_means(
            stream_df.filter(col("metric") == self._policy.metric)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(
            monitoring.find_block_alerts(batch_df, self._policy), batch_id
        )

    def result(self) -> DataFrame:
        return monitoring.merge_block_alerts(self._alerts.read(), self._policy)
