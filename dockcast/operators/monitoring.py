"""Windowed means of model-quality metrics, and alerts on consecutive threshold breaches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    lag,
    lit,
    minute,
    second,
    struct,
    unix_date,
)

from dockcast.functions.numbers import is_finite
from dockcast.functions.times import period_start

PERIOD_SECONDS = (30, 60)
# Alerts are first computed per block of this length, so a late point affects only its own block.
BLOCK_SECONDS = 600
BLOCK_KEY = ("deployment", "block_start")

BELOW, ABOVE = "below", "above"

POINT_FIELDS = {
    "point_id": "bigint",
    "deployment": "string",
    "metric": "string",
    "ts": "timestamp_ntz",
    "value": "double",
}
WINDOW_FIELDS = {
    "period_seconds": "int",
    "deployment": "string",
    "metric": "string",
    "window_start": "timestamp_ntz",
}
MEAN_FIELDS = {**WINDOW_FIELDS, "points": "bigint", "mean_value": "double"}
ALERT_FIELDS = {
    "period_seconds": "int",
    "deployment": "string",
    "alert_start": "timestamp_ntz",
    "alert_end": "timestamp_ntz",
    "periods": "bigint",
    "lowest_mean": "double",
    "highest_mean": "double",
}


@dataclass(frozen=True)
class AlertPolicy:
    """Fires once ``metric`` has been strictly below or above ``threshold`` for ``hold`` periods."""

    metric: str = "r2"
    comparison: str = BELOW
    threshold: float | None = 0.5
    hold: int = 1
    name: str = "r2_floor"

    def __post_init__(self) -> None:
        if self.comparison not in (BELOW, ABOVE) or self.hold < 1:
            raise ValueError(
                f"A policy compares {BELOW} or {ABOVE}, for at least one period"
            )

    @classmethod
    def parse(cls, spec: str) -> AlertPolicy:
        """Parse ``NAME:METRIC:COMPARISON:THRESHOLD:HOLD``. The threshold may be empty."""
        name, metric, comparison, threshold, hold = spec.split(":")
        return cls(
            metric, comparison, float(threshold) if threshold else None, int(hold), name
        )

    def breached_by(self, value: Column | str) -> Column:
        """Return whether ``value``, rounded to nine decimal places, breaches the threshold.

        Always false if the policy has no threshold.
        """
        rounded = F.round(value, 9)
        threshold = lit(self.threshold)
        is_breach = (
            rounded < threshold if self.comparison == BELOW else rounded > threshold
        )
        return coalesce(is_breach, lit(False))


def filter_finite_points(points: DataFrame) -> DataFrame:
    """Return the points that have a finite value."""
    return points.filter(is_finite("value")).select(*POINT_FIELDS)


def tumbling_windows(time_col: str, periods: Sequence[int]) -> Column:
    """Return ``period_seconds`` and ``window_start`` of each tumbling window a timestamp is in."""
    windows = [
        struct(
            lit(seconds).alias("period_seconds"),
            period_start(time_col, seconds).alias("window_start"),
        )
        for seconds in periods
    ]
    return array(*windows)


def window_means(
    points: DataFrame, periods: Sequence[int] = PERIOD_SECONDS
) -> DataFrame:
    """Deduplicate points and compute the mean per deployment, metric and tumbling window."""
    return (
        filter_finite_points(points)
        .dropDuplicates(["point_id"])
        .select(
            "deployment", "metric", "value", inline(tumbling_windows("ts", periods))
        )
        .groupBy(*WINDOW_FIELDS)
        .agg(count("*").alias("points"), avg("value").alias("mean_value"))
    )


def compute_block_means(
    points: DataFrame, periods: Sequence[int] = PERIOD_SECONDS
) -> DataFrame:
    """Aggregate one metric's points into a ``windows`` array of means per deployment and block."""
    offset_seconds = (minute("ts") * 60 + second("ts")) % BLOCK_SECONDS
    window_exprs = [
        f"struct({seconds} AS period_seconds, {start} AS start, avg(value) "
        f"FILTER (WHERE second >= {start} AND second < {start + seconds}) AS mean_value)"
        for seconds in periods
        for start in range(0, BLOCK_SECONDS, seconds)
    ]
    return (
        filter_finite_points(points)
        .dropDuplicates(["point_id"])
        .withColumns(
            {"block_start": period_start("ts", BLOCK_SECONDS), "second": offset_seconds}
        )
        .groupBy(*BLOCK_KEY)
        .agg(expr(f"array({', '.join(window_exprs)}) AS windows"))
    )


def find_block_alerts(blocks: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Find runs of breaching windows per block. A block with none gets one row of null values."""
    breaches = F.filter("windows", lambda window: policy.breached_by(window.mean_value))
    windows = blocks.select(*BLOCK_KEY, inline_outer(breaches)).selectExpr(
        *BLOCK_KEY,
        "period_seconds",
        "block_start + start * INTERVAL 1 SECOND AS alert_start",
        "block_start + (start + period_seconds) * INTERVAL 1 SECOND AS alert_end",
        "1L AS periods",
        "mean_value AS lowest_mean",
        "mean_value AS highest_mean",
    )
    return merge_adjacent_alerts(windows, "block_start")


def merge_block_alerts(block_alerts: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Merge ``find_block_alerts`` output across block boundaries.

    Alerts shorter than ``policy.hold`` periods are dropped. The result has ``lowest_mean`` for a
    ``BELOW`` policy and ``highest_mean`` otherwise.
    """
    block_alerts = block_alerts.dropna(subset="alert_start")
    block_end = f"block_start + INTERVAL {BLOCK_SECONDS} SECONDS"
    at_boundary = expr(f"alert_start = block_start OR alert_end = {block_end}")
    interior_alerts = block_alerts.filter(~at_boundary).drop("block_start")
    alerts = merge_adjacent_alerts(block_alerts.filter(at_boundary)).unionByName(
        interior_alerts
    )
    unused_col = "highest_mean" if policy.comparison == BELOW else "lowest_mean"
    return alerts.filter(col("periods") >= policy.hold).drop(unused_col)


def merge_adjacent_alerts(alerts: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge contiguous alerts that share a deployment, period length and any extra keys."""
    keys = ["period_seconds", "deployment", *extra_keys]
    window = Window.partitionBy(*keys).orderBy("alert_start")
    is_run_start = ~col("alert_start").eqNullSafe(lag("alert_end").over(window))
    return (
        alerts.withColumn("begins", is_run_start.cast("int"))
        .withColumn("run", F.sum("begins").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("alert_start").alias("alert_start"),
            F.max("alert_end").alias("alert_end"),
            F.sum("periods").alias("periods"),
            F.min("lowest_mean").alias("lowest_mean"),
            F.max("highest_mean").alias("highest_mean"),
        )
        .select(*ALERT_FIELDS, *extra_keys)
    )


def with_streaks(
    daily_metrics: DataFrame, date_col: str, policy: AlertPolicy
) -> DataFrame:
    """Add ``streak`` (consecutive calendar days on which ``value`` breaches) and ``firing``.

    The input has one row per ``policy`` and day, so the number of days bounds each window's size.
    """
    is_breach = policy.breached_by("value")
    breach_count = count_if(is_breach).over(
        Window.partitionBy("policy").orderBy(date_col)
    )
    # Gaps and islands: the date minus the running breach count is constant within a streak.
    streaks = daily_metrics.withColumn("run", unix_date(date_col) - breach_count)
    streak = (
        count_if(is_breach)
        .over(Window.partitionBy("policy", "run").orderBy(date_col))
        .cast("int")
    )
    return streaks.withColumns(
        {"streak": streak, "firing": streak >= policy.hold}
    ).drop("run")
