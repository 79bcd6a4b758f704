"""Windowed means of model-quality metrics, published once and repaired in batch for late data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    inline_outer,
    lit,
    timestamp_seconds,
    when,
)

from dockcast.frames import run_concurrently
from dockcast.functions.numbers import is_finite
from dockcast.functions.times import period_label, to_epoch_seconds
from dockcast.operators.monitoring import (
    PERIOD_SECONDS,
    WINDOW_FIELDS,
    tumbling_windows,
)
from dockcast.schemas import to_ddl
from dockcast.sources.append_log import AppendLog
from dockcast.sources.digests import outdated
from dockcast.sources.published import PublishedTable
from dockcast.streaming.clock import StreamClock, ArrivalTimeJob, BatchProgress

ALLOWED_LATENESS_SECONDS = 300

_STREAM_NAME = "closed_periods"
_PERIOD_FIELDS = {**WINDOW_FIELDS, "day": "string"}
_PERIOD = list(_PERIOD_FIELDS)
_POINT = [*_PERIOD_FIELDS, "point_id"]
_PUBLISHED_FIELDS = {
    **_PERIOD_FIELDS,
    "timely_points": "bigint",
    "published_mean": "double",
}
_CORRECTED_FIELDS = {
    **_PUBLISHED_FIELDS,
    "late_points": "bigint",
    "mean_value": "double",
}


class PeriodTables:
    """The output tables of ``ClosedPeriodStream``, each partitioned by day.

    ``published`` holds the closed periods, ``late`` the late-arriving points, and ``counted`` the
    point IDs included in each published mean. ``repaired`` holds only periods with late points.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = f"{output_dir}/{_STREAM_NAME}"
        point_fields = {**_PERIOD_FIELDS, "point_id": "bigint"}
        late_fields = {
            **point_fields,
            "value": "double",
            "overtaken": "boolean",
            "batch": "bigint",
        }
        self.published = AppendLog(
            spark, f"{self._folder}/published", to_ddl(_PUBLISHED_FIELDS), "day"
        )
        self.counted = AppendLog(
            spark, f"{self._folder}/counted", to_ddl(point_fields), "day"
        )
        self.late = AppendLog(
            spark, f"{self._folder}/late_points", to_ddl(late_fields), "day"
        )
        self.repaired = PublishedTable(
            spark, f"{self._folder}/repaired", to_ddl(_CORRECTED_FIELDS), "day"
        )

    def repair(self) -> list[str]:
        """Recompute the means for days with new late points, and return those days.

        This is idempotent and safe to run at any time, including while the stream is running.
        """
        progress = BatchProgress.read(self._spark, self._folder)
        # Periods closed by a batch are published by the next one, so defer its late points too.
        cutoff_batch = progress.batch - (progress.after.now > progress.before.now)
        versions = {
            day: str(min(segments[-1].last, cutoff_batch))
            for day, segments in self.late.pieces().items()
        }
        with outdated(self._spark, self._folder, "repaired", versions) as stale_days:
            if stale_days:
                late_points = self._uncounted(
                    self.late.read(stale_days).filter(col("batch") <= cutoff_batch)
                )
                repaired = _merge_late_points(
                    self.published.read(stale_days), late_points
                )
                self.repaired.replace(self.repaired.clustered(repaired))
        return stale_days

    def means(self) -> DataFrame:
        """Return every period as published, with repaired ``late_points`` and ``mean_value``."""
        repaired = self.repaired.read()
        unchanged = self.published.read().join(repaired, _PERIOD, "anti")
        unchanged = unchanged.selectExpr(
            "*", "0L AS late_points", "published_mean AS mean_value"
        )
        return unchanged.unionByName(repaired).drop("day")

    def _uncounted(self, late_points: DataFrame) -> DataFrame:
        """Deduplicate late points and drop redeliveries of points that arrived on time."""
        out_of_order = late_points.filter("overtaken")
        if days := [row.day for row in out_of_order.select("day").distinct().collect()]:
            uncounted = out_of_order.join(self.counted.read(days), _POINT, "anti")
            late_points = late_points.filter("NOT overtaken").unionByName(uncounted)
        return late_points.dropDuplicates(_POINT)


class ClosedPeriodStream(ArrivalTimeJob):
    """Publish each metric's mean per period once, after the allowed lateness, then evict its state.

    A period closes when a point arrives ``lateness_seconds`` or more after its end. Spark keeps
    state only for points in open periods, and a watermark on arrival time triggers their emission.
    Points that arrive later are stored for ``repair_metric_means``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        periods: Sequence[int] = PERIOD_SECONDS,
    ):
        if lateness_seconds < 0:
            raise ValueError("The allowed lateness cannot be negative")
        self._lateness = lateness_seconds
        self._periods = sorted(set(periods))
        super().__init__(
            spark,
            output_dir,
            _STREAM_NAME,
            lateness=self._lateness,
            periods=self._periods,
        )
        self.tables = PeriodTables(spark, self.output_dir)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        points = arrivals.withColumn("arrived", to_epoch_seconds("received_at"))
        watermarked = points.withColumn("clock", timestamp_seconds("arrived"))
        watermarked = watermarked.withWatermark("clock", "0 seconds")
        # Copy the watermark column's metadata to the grouping key, as a time window does. Spark
        # then emits and evicts a key as soon as the watermark reaches its closing time.
        closes_at = timestamp_seconds("closes").alias(
            "closes_at", metadata=watermarked.schema["clock"].metadata
        )
        on_time = self._in_periods(watermarked).filter("arrived < closes")
        grouped = on_time.select(closes_at, *_POINT, "value").groupBy(
            "closes_at", *_POINT
        )
        finalized = grouped.agg(F.max("value").alias("value")).drop("closes_at")
        passthrough = self._in_periods(points).select(
            *_POINT, "value", "arrived", "closes"
        )
        return passthrough.unionByName(finalized, allowMissingColumns=True)

    def advance(
        self, batch: DataFrame, batch_id: int, clock: StreamClock
    ) -> StreamClock:
        finalized = batch.filter("arrived IS NULL")
        passthrough = batch.filter("arrived IS NOT NULL")
        closed_periods = finalized.groupBy(_PERIOD).agg(
            count("*").alias("timely_points"), avg("value").alias("published_mean")
        )
        # The watermark starts at epoch 0 and never passes the clock, so this captures all it drops.
        late_points = passthrough.filter(
            col("closes") <= greatest("arrived", lit(max(clock.now, 0)))
        )
        late_points = late_points.selectExpr(
            *_POINT, "value", "arrived < closes AS overtaken", f"{batch_id}L AS batch"
        )
        tasks = [
            partial(clock.advanced, passthrough, due="closes"),
            partial(self.tables.published.append, closed_periods, batch_id),
            partial(self.tables.counted.append, finalized.select(_POINT), batch_id),
            partial(self.tables.late.append, late_points, batch_id),
        ]
        return run_concurrently(self.spark, tasks)[0]

    def result(self) -> DataFrame:
        return self.tables.means()

    def _in_periods(self, points: DataFrame) -> DataFrame:
        """Explode valid points by period. Other rows get null windows and only advance the clock."""
        windows = when(is_finite("value"), tumbling_windows("ts", self._periods))
        close_time = (
            to_epoch_seconds("window_start") + col("period_seconds") + self._lateness
        )
        return points.select("*", inline_outer(windows)).withColumns(
            {"closes": close_time, "day": period_label("window_start", "day")}
        )


def repair_metric_means(spark: SparkSession, output_dir: str) -> DataFrame:
    """Merge in the late points stored by ``closed_metric_periods``, and return all means."""
    tables = PeriodTables(spark, output_dir.rstrip("/"))
    tables.repair()
    return tables.means()


def _merge_late_points(published: DataFrame, late_points: DataFrame) -> DataFrame:
    late_sums = late_points.groupBy(_PERIOD).agg(
        count("*").alias("late_points"), F.sum("value").alias("sum")
    )
    periods = late_sums.join(published, _PERIOD, "left").fillna({"timely_points": 0})
    mean = expr(
        "(nvl(timely_points * published_mean, 0) + sum) / (timely_points + late_points)"
    )
    return periods.withColumn("mean_value", mean).select(*_CORRECTED_FIELDS)
