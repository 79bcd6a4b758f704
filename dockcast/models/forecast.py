"""Day-ahead forecasting of each station's hourly departures.

Several base forecasts are blended with non-negative least-squares weights. Each uses only the
station, the calendar and labels that are at least a day old, which prevents target leakage.
Those based on a station's moving averages also cover stations that opened after training.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    hour,
    least,
    lit,
    nvl,
    try_divide,
    weekday,
    when,
)

from dockcast.frames import broadcast_if_small, constant, materialize, create_small_df
from dockcast.functions.times import to_epoch_hours
from dockcast.models.linear import solve_nonnegative
from dockcast.schemas import HOUR_START, STATION
from dockcast.sources.store import save_table

HORIZON = 24
HOURS_PER_WEEK = 168

# Moving-average windows in hours, ending a day before the forecast hour. None means all history.
LEVELS = {"day_level": 24, "week_level": HOURS_PER_WEEK, "lifetime_level": None}
LAGS = {"day_before": HORIZON, "week_before": HOURS_PER_WEEK}
FEATURES = ("usual", "station_hour_mean", *LEVELS, *LAGS)

_PROFILE_KEY = [STATION, "hour"]
_MODEL_SCHEMA = (
    "features array<string>, weights array<double>, usual array<double>, "
    "hour_means array<double>, mean double, low double, high double"
)


@dataclass(frozen=True)
class Forecaster:
    """Blended forecaster; ``profiles`` holds training hour and ride totals by station and hour of day.

    ``model`` holds the blend's ``features`` and ``weights``, and the training labels' range and means:
    overall, by hour of day, and by hour of day for weekdays and weekends separately (``usual``).
    """

    profiles: DataFrame
    model: Row

    @classmethod
    def fit(cls, train_df: DataFrame) -> Forecaster | None:
        """Fit on training rows from ``with_history_features``, or return None if there are none."""
        label_aggs = map(
            expr, ("count(*)", "sum(double(label))", "min(label)", "max(label)")
        )
        # Collects one row per hour of day and day type (weekday or weekend).
        if not (
            hourly_stats := train_df.groupBy(_hour_by_day_type())
            .agg(*label_aggs)
            .collect()
        ):
            return None
        hours, rides = np.zeros((2, 2 * 24))
        for bucket, count, total, _, _ in hourly_stats:
            hours[bucket], rides[bucket] = count, total
        mean = rides.sum() / hours.sum()
        hour_means = _means(
            rides.reshape(2, 24).sum(axis=0), hours.reshape(2, 24).sum(axis=0), mean
        )
        model_params = {
            "features": list(FEATURES),
            "usual": _means(rides, hours, np.tile(hour_means, 2)).tolist(),
            "hour_means": hour_means.tolist(),
            "mean": float(mean),
            "low": float(min(row[3] for row in hourly_stats)),
            "high": float(max(row[4] for row in hourly_stats)),
        }
        profile_aggs = expr("count(*) AS train_hours"), expr(
            "sum(double(label)) AS train_rides"
        )
        profiles_df = materialize(train_df.groupBy(_PROFILE_KEY).agg(*profile_aggs))
        # Use a leave-one-out mean, since target leakage would otherwise inflate its weight.
        leave_one_out_mean = expr("try_divide(train_rides - label, train_hours - 1)")
        features_df = cls(profiles_df, Row(**model_params))._with_features(
            train_df, leave_one_out_mean
        )
        return cls(
            profiles_df, Row(**model_params, weights=_fit_blend_weights(features_df))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``baseline`` (the station's training mean for that hour of day)."""
        features_df = self._with_features(df, expr("train_rides / train_hours"))
        terms = zip(self.model.features, self.model.weights)
        blend = sum(col(name) * weight for name, weight in terms)
        prediction = least(greatest(blend, lit(self.model.low)), lit(self.model.high))
        baseline = col("station_hour_mean").alias("baseline")
        return features_df.select(*df.columns, prediction.alias("prediction"), baseline)

    def save(self, path: str) -> None:
        """Save the blend model, including its feature names, and the station profiles."""
        spark = self.profiles.sparkSession
        save_table(
            create_small_df(spark, [self.model.asDict()], _MODEL_SCHEMA),
            f"{path}/blend",
        )
        save_table(self.profiles, f"{path}/profiles")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        """Load a forecaster written by ``save``."""
        read_parquet = spark.read.parquet
        return cls(
            read_parquet(f"{path}/profiles"), read_parquet(f"{path}/blend").first()
        )

    def _with_features(self, df: DataFrame, station_mean: Column) -> DataFrame:
        seasonal_mean = constant(self.model.usual, "array<double>")[_hour_by_day_type()]
        hour_mean = constant(self.model.hour_means, "array<double>")[col("hour")]
        # Scale each level by the global hourly seasonality; without history, use the seasonal mean.
        levels = {
            name: seasonal_mean * nvl(try_divide(name, lit(self.model.mean)), lit(1.0))
            for name in LEVELS
        }
        return df.join(
            broadcast_if_small(self.profiles), _PROFILE_KEY, "left"
        ).withColumns(
            {
                "usual": seasonal_mean,
                "station_hour_mean": nvl(station_mean, hour_mean),
                **levels,
            }
        )


def with_history_features(hourly_df: DataFrame) -> DataFrame:
    """Add the ``hour`` of day, and the ``LAGS`` and ``LEVELS`` of each station's ``label``.

    Expects at most one row per station-hour. Levels are differences of cumulative sums, so their
    cost is independent of window size. Hours after a station's last row count as zero demand.
    """
    epoch_hour = to_epoch_hours(HOUR_START)
    station_window = Window.partitionBy(STATION).orderBy(epoch_hour)
    label = col("label").cast("double")

    def sum_labels(start: int, end: int) -> Column:
        return nvl(F.sum(label).over(station_window.rangeBetween(start, end)), lit(0.0))

    history_hours = epoch_hour - F.min(epoch_hour).over(station_window) - HORIZON + 1

    def moving_average(span: int | None) -> Column:
        cumulative_sum = sum_labels(Window.unboundedPreceding, -HORIZON)
        if span is None:
            return cumulative_sum / history_hours
        sum_before_window = sum_labels(Window.unboundedPreceding, -HORIZON - span)
        return (cumulative_sum - sum_before_window) / least(history_hours, lit(span))

    return hourly_df.withColumns(
        {"hour": hour(HOUR_START)}
        | {name: sum_labels(-lag, -lag) for name, lag in LAGS.items()}
        | {
            name: when(history_hours > 0, moving_average(span))
            for name, span in LEVELS.items()
        }
    )


def _hour_by_day_type() -> Column:
    return (weekday(HOUR_START) >= 5).cast("int") * 24 + col("hour")


def _means(
    totals: np.ndarray, counts: np.ndarray, fallback: np.ndarray | float
) -> np.ndarray:
    return np.where(counts > 0, totals / np.maximum(counts, 1), fallback)


def _fit_blend_weights(features_df: DataFrame) -> list[float]:
    """Fit non-negative least-squares weights in a single pass over the data."""
    columns = [*FEATURES, "double(label)"]
    products = [
        expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(columns, 2)
    ]
    gram = np.zeros((len(columns), len(columns)))
    gram[np.triu_indices(len(columns))] = features_df.agg(*products).first()
    gram += np.triu(gram, 1).T
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))[:-1]
    weights = solve_nonnegative(
        gram[:-1, :-1] / np.outer(scale, scale), gram[-1, :-1] / scale
    )
    return (weights / scale).tolist()
