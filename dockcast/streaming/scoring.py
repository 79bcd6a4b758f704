"""Streaming inference for prediction requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.times import period_label
from dockcast.models.registry import RUN_SCHEMA, Registry, get_served_run
from dockcast.models.scoring import RESPONSE_SCHEMA, score_requests
from dockcast.sources.append_log import AppendLog
from dockcast.sources.store import read_or_empty, save_table
from dockcast.streaming.job import StreamJob

log = logging.getLogger(__name__)

_MONTH_COLUMN = "received_month"


class ScoringStream(StreamJob):
    """Score each request exactly once, using the model served when the stream first started.

    The model is pinned alongside the responses, so a restart after a promotion still uses it. To
    switch to a newer model, start a stream with a new output directory.
    """

    source_table = "score_requests"

    def __init__(
        self, spark: SparkSession, registry_path: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        pinned_run_path = f"{self.output_dir}/served_run"
        schema = f"{RESPONSE_SCHEMA}, {_MONTH_COLUMN} string"
        self._run = (
            read_or_empty(spark, pinned_run_path, RUN_SCHEMA).first()
            or save_table(
                get_served_run(Registry(spark, registry_path).runs()), pinned_run_path
            ).first()
        )
        self._answers = AppendLog(
            spark, f"{self.output_dir}/answers", schema, _MONTH_COLUMN
        )

    def run(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        if self._run is None:
            log.warning(
                "No model is registered, so the requests in %s keep waiting",
                landing_dir,
            )
            return self.result()
        return super().run(landing_dir, files_per_batch, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self._run is None:
            raise ValueError("No model is registered")
        return score_requests(stream_df, self._run)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with_month_df = batch_df.withColumn(
            _MONTH_COLUMN, period_label("received_at", "month")
        )
        self._answers.append(with_month_df, batch_id)

    def result(self) -> DataFrame:
        return self._answers.read().drop(_MONTH_COLUMN)
