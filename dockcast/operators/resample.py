"""Resampling and hourly gap filling for keyed time series.

The series are sparse, and consecutive empty hours have identical values. They are therefore
run-length encoded as intervals: each row represents ``hours`` identical hours from its timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, try_divide

from dockcast.functions.times import add_hours, to_epoch_hours

# Split long gaps into multiple intervals so that an outlier date cannot create a huge array.
MAX_INTERVAL_HOURS = 4096


@dataclass(frozen=True)
class AggregationSpec:
    """How each column is aggregated over a period. Nulls are ignored, and an empty sum is 0."""

    firsts: tuple[str, ...] = ()
    sums: tuple[str, ...] = ()
    means: tuple[str, ...] = ()

    def aggregate(
        self, df: DataFrame, keys: Sequence[str | Column], order: Sequence[str]
    ) -> DataFrame:
        """Aggregate to one row per key, using ``order`` to determine first values."""
        return self._finish(self.partial(df, keys, order))

    def partial(
        self, df: DataFrame, keys: Sequence[str | Column], order: Sequence[str]
    ) -> DataFrame:
        """Compute partial aggregates per key, which ``combine`` can merge across batches."""
        order_sql = ", ".join(order)
        agg_exprs = [
            *[
                f"min(if({c} IS NULL, NULL, struct({order_sql}, {c} AS value))) AS {c}"
                for c in self.firsts
            ],
            *[f"sum({c}) AS {c}" for c in self.sums + self.means],
            *[f"count({c}) AS {c}_count" for c in self.means],
        ]
        return df.groupBy(*keys).agg(*map(expr, agg_exprs))

    def combine(self, partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial aggregates. Equivalent to calling ``aggregate`` on all their input rows."""
        additive_cols = [*self.sums, *self.means, *self._counts]
        merged_df = partials_df.groupBy(*keys).agg(
            *[F.min(name).alias(name) for name in self.firsts],
            *[F.sum(name).alias(name) for name in additive_cols],
        )
        return self._finish(merged_df)

    @property
    def _counts(self) -> list[str]:
        return [f"{name}_count" for name in self.means]

    def _finish(self, partials_df: DataFrame) -> DataFrame:
        firsts = {name: col(f"{name}.value") for name in self.firsts}
        sums = {name: expr(f"coalesce({name}, 0)") for name in self.sums}
        means = {name: try_divide(name, f"{name}_count") for name in self.means}
        return partials_df.withColumns(firsts | sums | means).drop(*self._counts)


def with_spans(hourly_df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``span``: the number of hours until the key's next row, or 1 for its last row.

    The window runs over hourly aggregates, so each window partition has at most one row per
    calendar hour, regardless of the key's ride count.
    """
    epoch_hour = to_epoch_hours(time_col)
    next_hour = lead(epoch_hour).over(Window.partitionBy(*keys).orderBy(time_col))
    return hourly_df.withColumn("span", coalesce(next_hour - epoch_hour, lit(1)))


def to_intervals(
    spans_df: DataFrame,
    time_col: str,
    measures: AggregationSpec,
    counters: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into a one-hour interval, plus empty intervals for the rest of its span.

    In an empty interval, sums are 0, firsts and means are null, and other columns are
    forward-filled. ``counters`` increase by one per hour, along with the timestamp.
    """
    # The first edge is negative so that the row's own hour becomes a separate interval.
    edges_sql = f"explode(sequence({1 - MAX_INTERVAL_HOURS}, span - 1, {MAX_INTERVAL_HOURS})) AS edge"
    measure_exprs = {
        **{
            name: f"if(edge < 0, {name}, NULL)"
            for name in measures.firsts + measures.means
        },
        **{name: f"if(edge < 0, {name}, 0)" for name in measures.sums},
    }
    intervals_df = spans_df.selectExpr("*", edges_sql).selectExpr(
        *[
            f"{measure_exprs.get(name, name)} AS {name}"
            for name in spans_df.columns
            if name != "span"
        ],
        "greatest(edge, 0) AS skip",
        f"least(edge + {MAX_INTERVAL_HOURS}, span) - greatest(edge, 0) AS hours",
    )
    return _apply_offset(intervals_df, time_col, counters)


def split_intervals_at(
    intervals_df: DataFrame,
    time_col: str,
    counter_col: str,
    split_points: Sequence[int],
) -> DataFrame:
    """Split intervals, starting a new one wherever ``counter_col`` reaches a split point."""
    bounds = [0, *sorted(set(split_points)), 2**62]
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in bounds)})"

    def section_index_sql(counter_sql: str) -> str:
        return " + ".join(f"int({counter_sql} >= {bound})" for bound in bounds[1:])

    sections_sql = f"sequence({section_index_sql(counter_col)}, {section_index_sql(f'{counter_col} + hours - 1')})"
    offset_sql = f"greatest({bounds_sql}[section] - {counter_col}, 0)"
    hours_sql = (
        f"least({bounds_sql}[section + 1] - {counter_col}, hours) - {offset_sql}"
    )
    split_df = intervals_df.selectExpr("*", f"explode({sections_sql}) AS section")
    split_df = split_df.withColumns(
        {"skip": expr(offset_sql), "hours": expr(hours_sql)}
    ).drop("section")
    return _apply_offset(split_df, time_col, [counter_col])


def explode_intervals(
    intervals_df: DataFrame, time_col: str, counters: Sequence[str] = ()
) -> DataFrame:
    """Explode each interval into one row per hour, without a join or a shuffle."""
    exploded_df = intervals_df.selectExpr(
        "*", "explode(sequence(0, hours - 1)) AS skip"
    ).drop("hours")
    return _apply_offset(exploded_df, time_col, counters)


def _apply_offset(
    intervals_df: DataFrame, time_col: str, counters: Sequence[str]
) -> DataFrame:
    offset = col("skip")
    shifted_cols = {
        time_col: add_hours(col(time_col), offset),
        **{name: col(name) + offset for name in counters},
    }
    return intervals_df.withColumns(shifted_cols).drop("skip")


def fill_gaps(
    hourly_df: DataFrame, keys: Sequence[str], time_col: str, measures: AggregationSpec
) -> DataFrame:
    """Add a row for every missing hour between each key's first and last hour."""
    return explode_intervals(
        to_intervals(with_spans(hourly_df, keys, time_col), time_col, measures),
        time_col,
    )
