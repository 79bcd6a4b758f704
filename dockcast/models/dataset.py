"""Station-hour demand, prepared once and reused across modelling passes.

Models operate on run-length encoded intervals (``stretches``), each representing ``hours`` identical
station-hours. Fitting, scoring and explanation therefore scale with the hours that have rides, not
the empty hours between them. Only hourly outputs are expanded, by ``explode_hours``, as a last step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockcast.frames import run_concurrently, prepare_lookup, materialize
from dockcast.models import splits
from dockcast.models.features import CATEGORICAL_FEATURES, FeatureEncoder
from dockcast.models.model import Model
from dockcast.operators.demand import HOUR_KEY, TRAINER_AGGREGATIONS
from dockcast.operators.ordering import with_running_total
from dockcast.operators.resample import (
    to_intervals,
    split_intervals_at,
    explode_intervals,
    with_spans,
)
from dockcast.schemas import HOUR_START, STATION


@dataclass(frozen=True)
class TrainingSet:
    """Encoded intervals with ``label``, ``split`` and ``position``; none crosses a fold boundary."""

    stretches: DataFrame
    encoder: FeatureEncoder
    train_size: int
    size: int

    @classmethod
    def from_train_stretches(
        cls, intervals_df: DataFrame, encoder: FeatureEncoder
    ) -> TrainingSet:
        """Build a training set from unencoded intervals, indexing hours by station, then time."""
        indexed_df, n_hours = with_running_total(
            intervals_df, HOUR_KEY, "hours", "position"
        )
        split_df = split_intervals_at(
            indexed_df, HOUR_START, "position", splits.fold_boundaries(n_hours)
        )
        return cls(encoder.encode(split_df), encoder, n_hours, n_hours)

    def split(self, *names: str) -> DataFrame:
        """Return the intervals in the named splits."""
        return self.stretches.filter(col("split").isin(*names))

    def train(self) -> DataFrame:
        """Return the training intervals with their cross-validation ``fold``."""
        return self.split(splits.TRAIN).withColumn(
            "fold", splits.fold_number(self.train_size)
        )


@dataclass(frozen=True)
class DemandSeries:
    """Continuous hourly series, stored sparsely as only the hours that have rides."""

    busy: DataFrame

    @classmethod
    def from_busy_hours(cls, hourly_df: DataFrame) -> DemandSeries:
        """Materialize the hours that have rides, adding ``station_freq`` and series ``position``."""
        station_window = Window.partitionBy(STATION).orderBy(HOUR_START)
        full_window = station_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        indexed_df = with_spans(hourly_df, [STATION], HOUR_START).withColumns(
            {
                "station_freq": F.sum("span").over(full_window),
                "position": F.sum("span").over(station_window) - col("span"),
            }
        )
        return cls(materialize(indexed_df))

    def stations(self) -> DataFrame:
        """Return one row per station with ``station_freq``, the number of hours in its series."""
        return self.busy.filter("position = 0").select(STATION, "station_freq")

    def restricted_to(self, stations_df: DataFrame) -> DemandSeries:
        """Filter the series to the given stations."""
        return DemandSeries(materialize(self.busy.join(stations_df, STATION, "semi")))

    def encoder(
        self, categorical_cols: Sequence[str] = CATEGORICAL_FEATURES
    ) -> FeatureEncoder:
        """Fit a one-hot encoder on the categorical values of all hours."""
        return FeatureEncoder.fit(self.busy, categorical_cols)

    def encoder_for(self, models: Iterable[Model]) -> FeatureEncoder:
        """Like ``encoder``, but limited to the one-hot features that the saved models use."""
        min_values = self.busy.select(
            [F.min(name) for name in CATEGORICAL_FEATURES]
        ).first()
        dropped = {
            f"{name}_{value}" for name, value in zip(CATEGORICAL_FEATURES, min_values)
        }
        model_features = (feature for model in models for feature in model.features)
        return FeatureEncoder.for_features(
            name for name in model_features if name not in dropped
        )

    def stretches(self) -> DataFrame:
        """Return all hours as intervals, with demand as the ``label``."""
        return _build_stretches(self.busy).drop("position")

    def split_at_random(self) -> DataFrame:
        """Randomly split each interval into train and test parts, sampling each hour only once."""
        return splits.split_intervals(
            materialize(splits.with_test_hours(self.stretches()))
        )

    def split_in_order(self) -> tuple[DataFrame, int]:
        """Return intervals with ``position`` and ``split``, and the total number of hours.

        Positions are ordered by station, then time. Each is the station's offset plus the index
        within its series, so only stations are sorted, never hours.
        """
        offsets_df, n_hours = with_running_total(
            self.stations(), [STATION], "station_freq", "start"
        )
        indexed_df = (
            self.busy.join(prepare_lookup(offsets_df.select(STATION, "start")), STATION)
            .withColumn("position", col("position") + col("start"))
            .drop("start")
        )
        intervals_df = split_intervals_at(
            _build_stretches(indexed_df),
            HOUR_START,
            "position",
            splits.ordered_split_boundaries(n_hours),
        )
        return intervals_df.withColumn("split", splits.ordered_split(n_hours)), n_hours

    def training_set(self, models: Iterable[Model] | None = None) -> TrainingSet:
        """Encode the ``split_in_order`` intervals for fitting, or for saved ``models`` if given."""
        build_encoder = (
            self.encoder if models is None else partial(self.encoder_for, models)
        )
        steps = [self.split_in_order, build_encoder]
        (intervals_df, n_hours), encoder = run_concurrently(
            self.busy.sparkSession, steps
        )
        return TrainingSet(
            encoder.encode(intervals_df), encoder, splits.train_size(n_hours), n_hours
        )


def explode_hours(intervals_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode intervals to one row per station-hour, evaluating ``columns`` once per interval."""
    selected_df = intervals_df.select(*HOUR_KEY, *columns, "hours")
    return explode_intervals(
        selected_df, HOUR_START, [c for c in selected_df.columns if c == "position"]
    )


def _build_stretches(busy_hours_df: DataFrame) -> DataFrame:
    intervals_df = to_intervals(
        busy_hours_df, HOUR_START, TRAINER_AGGREGATIONS, counters=["position"]
    )
    return intervals_df.withColumnRenamed("bike_undocked", "label")
