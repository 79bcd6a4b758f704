"""Streaming job that fires alerts as metric points arrive."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, isnotnull, lit, when

from dockcast.frames import run_concurrently
from dockcast.functions.numbers import is_finite
from dockcast.functions.times import period_label, to_epoch_seconds, from_epoch_seconds
from dockcast.operators import alerting
from dockcast.operators.alerting import EVENT_FIELDS, SUM_FIELDS
from dockcast.operators.monitoring import PERIOD_SECONDS, AlertPolicy
from dockcast.schemas import to_ddl
from dockcast.sources.append_log import AppendLog
from dockcast.streaming.clock import StreamClock, ArrivalTimeJob

log = logging.getLogger(__name__)

_ID_FIELDS = {"point_id": "bigint", "arrived": "bigint", "batch": "bigint"}


class AlertEventStream(ArrivalTimeJob):
    """Log an event whenever a metric alert is opened, extended, shortened, closed or cancelled.

    Each duration in ``periods`` is a separate policy, evaluated at every period boundary once a
    later point has arrived. Events are immutable and appended to ``alert_events/events``,
    partitioned by evaluation day. Late points are never dropped; they produce new events.

    The stream keeps no Spark state, so it can run indefinitely. Each batch reads the stored sums
    for its points' event-time days and rebuilds the alerts it may affect from the event log.
    Previously seen point IDs are only read when a point may be a redelivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        metric: str = AlertPolicy.metric,
        comparison: str = AlertPolicy.comparison,
        threshold: float = AlertPolicy.threshold,
        periods: Sequence[int] = PERIOD_SECONDS,
    ):
        self._policy = AlertPolicy(metric, comparison, float(threshold))
        self._periods = sorted(set(periods))
        settings = {"policy": asdict(self._policy), "periods": self._periods}
        super().__init__(spark, output_dir, "alert_events", **settings)
        schemas = {"point_ids": _ID_FIELDS, "sums": SUM_FIELDS, "events": EVENT_FIELDS}
        self._ids, self._sums, self._events = (
            AppendLog(
                spark,
                f"{self.folder}/{name}",
                to_ddl({**fields, "day": "string"}),
                "day",
            )
            for name, fields in schemas.items()
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        is_monitored = (col("metric") == self._policy.metric) & is_finite("value")
        # Other rows get a null event time, so they only advance the clock.
        time_columns = {
            "ts": when(is_monitored, col("ts")),
            "arrived": to_epoch_seconds("received_at"),
        }
        return arrivals.withColumns(time_columns).select(
            "point_id", "deployment", "value", *time_columns
        )

    def advance(
        self, batch: DataFrame, batch_id: int, clock: StreamClock
    ) -> StreamClock:
        arrival_day = period_label(from_epoch_seconds(col("arrived")), "day")
        metadata_columns = {"batch": lit(batch_id).cast("bigint"), "day": arrival_day}
        points = batch.dropna(subset="ts").withColumns(metadata_columns)
        new_points, batch = (
            rows.withColumn("arrived", greatest("arrived", lit(clock.now)))
            for rows in (self._unseen(points, batch_id, clock), batch)
        )
        sums = alerting.aggregate_points_by_check(new_points, self._periods)
        sums = sums.withColumn(
            "day", period_label(from_epoch_seconds(col("start")), "day")
        )
        # A point is evaluated within one period, and any alert it extends closes in the next.
        due_time = greatest("arrived", to_epoch_seconds("ts")) + 2 * self._periods[-1]
        with_due_times = batch.withColumns(
            {
                "day": period_label("ts", "day"),
                "settles": when(isnotnull("ts"), due_time),
            }
        )
        tasks = [
            partial(clock.advanced, with_due_times, due="settles"),
            partial(self._sums.append, sums, batch_id),
            partial(self._ids.append, points.select(*_ID_FIELDS, "day"), batch_id),
        ]
        next_clock, days, _ = run_concurrently(self.spark, tasks)

        days = {*days, *clock.waiting}
        transitions = alerting.find_breach_transitions(
            self._sums.read(days), self._policy, clock.now, next_clock.now
        )
        events = alerting.alert_events(
            transitions, self._standing(days, clock), clock.now, next_clock.now
        )
        events_with_day = events.withColumn("day", period_label("checked_at", "day"))
        if updated_days := self._events.append(events_with_day, batch_id):
            log.warning(
                "Alerts on %s have changed up to %s",
                self._policy.metric,
                max(updated_days),
            )
        return next_clock

    def result(self) -> DataFrame:
        return self._events.read().drop("day")

    def _unseen(
        self, points: DataFrame, batch_id: int, clock: StreamClock
    ) -> DataFrame:
        """Deduplicate points within this batch and against earlier batches.

        A redelivery keeps its original arrival time, so it can never be later than the clock.
        """
        possible_duplicates = points.filter(col("arrived") <= clock.now)
        scan_bounds = possible_duplicates.agg(
            collect_set("day"), F.min("arrived"), F.max("arrived")
        )
        days, min_arrival, max_arrival = scan_bounds.first()
        if days:
            history_filter = col("arrived").between(min_arrival, max_arrival) & (
                col("batch") < batch_id
            )
            points = points.join(
                self._ids.read(days).filter(history_filter), "point_id", "anti"
            )
        return points.select(
            "point_id", "deployment", "ts", "value", "arrived"
        ).distinct()

    def _standing(self, days: Collection[str], clock: StreamClock) -> DataFrame:
        """Replay the log to rebuild at least the alerts that overlap ``days`` or any later day.

        An event never precedes its alert's end time, so older log partitions can be skipped.
        """
        first_day = min(days, default=None)
        events = self._events.read(
            [day for day in self._events.values() if first_day and day >= first_day]
        )
        prior_events = events.filter(
            col("checked_at") <= from_epoch_seconds(lit(clock.now))
        )
        return alerting.replay_alert_events(prior_events)
