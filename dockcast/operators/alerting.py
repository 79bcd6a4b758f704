"""Alert lifecycle events: opened, extended, shortened, closed, or cancelled by late data.

A policy is checked at every period boundary. A check sees the points that arrived before it, in
the periods that have ended by then. An alert is a maximal run of consecutive breaching periods.
Spark reduces the points to transitions, the checks at which a period starts or stops breaching.
Only transitions are fed to each deployment's state machine. Times are integer epoch seconds.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lag, max_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.functions.times import to_epoch_seconds, from_epoch_seconds
from dockcast.operators.monitoring import AlertPolicy, tumbling_windows

OPENED = "opened"
EXTENDED = "extended"
SHORTENED = "shortened"
CLOSED, CANCELLED = "closed", "cancelled"

SERIES_KEY = ["period_seconds", "deployment"]
SUM_FIELDS = {
    "period_seconds": "int",
    "deployment": "string",
    "start": "bigint",
    "check": "bigint",
    "points": "bigint",
    "total": "double",
}
EVENT_FIELDS = {
    "period_seconds": "int",
    "deployment": "string",
    "alert_start": "timestamp_ntz",
    "checked_at": "timestamp_ntz",
    "event": "string",
    "alert_end": "timestamp_ntz",
}

_TIMESTAMP_COLUMNS = ("alert_start", "checked_at", "alert_end")
_EVENT_ARROW_SCHEMA = pa.schema(
    {
        name: pa.int64() if name in _TIMESTAMP_COLUMNS else pa.string()
        for name in EVENT_FIELDS
    }
    | {"period_seconds": pa.int32()}
)


class AlertStateMachine:
    """Tracks the alert intervals for one deployment and policy."""

    def __init__(self, period_seconds: int):
        self._period = period_seconds
        self._starts: list[int] = []
        self._ends: dict[int, int] = {}
        self._before: dict[int, int | None] = {}

    def restore(self, start: int, end: int) -> None:
        """Restore an alert reported by an earlier check."""
        self._set(start, end)

    def check(
        self, check_time: int, transitions: Iterable[int] = ()
    ) -> Iterator[tuple[int, int, str, int]]:
        """Apply transitions, given as period starts, and yield (start, check time, event, end)."""
        previous_check, self._before = check_time - self._period, {}
        if (active_start := self._alert_at(previous_check - self._period)) is not None:
            self._before[active_start] = self._ends[active_start]
        for start in transitions:
            self._flip(start, start + self._period)
        for start, old_end in self._before.items():
            new_end = self._ends.get(start)
            if new_end is None:
                if old_end is not None:
                    yield start, check_time, CANCELLED, old_end
                continue
            if old_end is None:
                yield start, check_time, OPENED, new_end
            elif old_end != new_end:
                yield start, check_time, (
                    EXTENDED if new_end > old_end else SHORTENED
                ), new_end
            if new_end != check_time and old_end in (None, previous_check):
                yield start, check_time, CLOSED, new_end

    def _flip(self, start: int, end: int) -> None:
        if (enclosing_start := self._alert_at(start)) is not None:
            if end < self._ends[enclosing_start]:
                self._set(end, self._ends[enclosing_start])
            self._set(enclosing_start, start if enclosing_start < start else None)
        else:
            left_start = self._alert_at(start - self._period)
            merged_end = self._ends.get(end, end)
            if end in self._ends:
                self._set(end, None)
            self._set(start if left_start is None else left_start, merged_end)

    def _alert_at(self, time: int) -> int | None:
        index = bisect_right(self._starts, time)
        if index and time < self._ends[self._starts[index - 1]]:
            return self._starts[index - 1]
        return None

    def _set(self, start: int, end: int | None) -> None:
        self._before.setdefault(start, self._ends.get(start))
        if end is None:
            del self._ends[start], self._starts[bisect_right(self._starts, start) - 1]
            return
        if start not in self._ends:
            insort(self._starts, start)
        self._ends[start] = end


def aggregate_points_by_check(points: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Count and sum points by period and by the first ``check`` that sees them.

    The points must be deduplicated and have an ``arrived`` column in epoch seconds.
    """
    windowed = points.select(
        "deployment", "value", "arrived", inline(tumbling_windows("ts", periods))
    )
    check_expr = (
        "greatest(start, arrived - pmod(arrived, period_seconds)) + period_seconds"
    )
    return (
        windowed.withColumn("start", to_epoch_seconds("window_start"))
        .groupBy(*SERIES_KEY, "start", expr(check_expr).alias("check"))
        .agg(count("*").alias("points"), F.sum("value").alias("total"))
    )


def find_breach_transitions(
    sums: DataFrame, policy: AlertPolicy, since: int, until: int
) -> DataFrame:
    """Return the checks in ``(since, until]`` at which a period's breach status changes."""
    keys = [*SERIES_KEY, "start"]
    visible = sums.where(col("check") <= until)
    affected = visible.join(
        visible.where(col("check") > since).select(keys), keys, "semi"
    )
    running_window = Window.partitionBy(keys).orderBy("check")
    running_mean = F.sum("total").over(running_window) / F.sum("points").over(
        running_window
    )
    evaluated = affected.withColumn("breaches", policy.breached_by(running_mean))
    is_transition = col("breaches") != lag("breaches", default=False).over(
        running_window
    )
    transitions = evaluated.withColumn("flips", is_transition).where(
        col("flips") & (col("check") > since)
    )
    return transitions.select(*keys, "check")


def replay_alert_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the latest state of each alert that is not cancelled."""
    latest_event = max_by(struct("event", "alert_end"), "checked_at").alias("last")
    alerts = events.groupBy(*SERIES_KEY, "alert_start").agg(latest_event)
    remaining_alerts = alerts.where(col("last.event") != CANCELLED)
    return remaining_alerts.select(*SERIES_KEY, "alert_start", "last.alert_end")


def alert_events(
    transitions: DataFrame, existing_alerts: DataFrame, since: int, until: int
) -> DataFrame:
    """Return the alert events for all checks in ``(since, until]``.

    ``existing_alerts`` must include the alerts active at ``since`` and those that overlap or adjoin
    a period with a transition. A task holds one deployment's alerts in memory, at most one for
    every two periods, and streams its transitions.
    """
    bounds = [
        to_epoch_seconds(f"alert_{bound}").alias(bound) for bound in ("start", "end")
    ]
    initial_state = existing_alerts.select(*SERIES_KEY, *bounds)
    records = transitions.unionByName(initial_state, allowMissingColumns=True)
    sorted_records = records.repartition(*SERIES_KEY).sortWithinPartitions(
        *SERIES_KEY, "check", "start"
    )
    process_partition = partial(_run_state_machines, since=since, until=until)
    events = sorted_records.mapInArrow(
        process_partition, from_arrow_schema(_EVENT_ARROW_SCHEMA)
    )
    return events.withColumns(
        {name: from_epoch_seconds(col(name)) for name in _TIMESTAMP_COLUMNS}
    )


def generate_series_events(
    period_seconds: int, records: Iterable[dict], since: int, until: int
) -> Iterator[tuple]:
    """Yield one series' events by restoring its alerts (null ``check``), then applying transitions.

    A check without transitions can only close the active alert, so only the first of consecutive
    idle checks is run.
    """
    state_machine = AlertStateMachine(period_seconds)
    next_check = since - since % period_seconds + period_seconds
    for check_time, check_records in groupby(records, itemgetter("check")):
        if check_time is None:
            for alert in check_records:
                state_machine.restore(alert["start"], alert["end"])
            continue
        if next_check < check_time:
            yield from state_machine.check(next_check)
        yield from state_machine.check(
            check_time, map(itemgetter("start"), check_records)
        )
        next_check = check_time + period_seconds
    if next_check <= until:
        yield from state_machine.check(next_check)


def _run_state_machines(
    batches: Iterator[pa.RecordBatch], since: int, until: int
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    events = (
        (period_seconds, deployment, *event)
        for (period_seconds, deployment), series_records in groupby(
            records, itemgetter(*SERIES_KEY)
        )
        for event in generate_series_events(
            period_seconds, series_records, since, until
        )
    )
    for rows in batched(events, 10_000):
        yield pa.record_batch(list(zip(*rows)), _EVENT_ARROW_SCHEMA)
