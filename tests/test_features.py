"""Tests that fitted transformers apply to new data without leakage from held-out rows."""

from __future__ import annotations

import pytest

from dockcast.frames import create_small_df
from dockcast.models.features import FeatureEncoder, Standardizer
from dockcast.operators.resample import split_intervals_at, explode_intervals
from dockcast.plans import features
from dockcast.plans.demand import training_station_hours
from tests import plain_models as plain
from tests.support import assert_same_rows, at


def test_saved_standardizer_reproduces_scaled_features(spark, odd_dir, tmp_path):
    scaled_df = features.impute_and_scale(spark, odd_dir, str(tmp_path)).drop("split")
    columns = Standardizer.load(spark, f"{tmp_path}/scaling").columns()
    assert_same_rows(
        training_station_hours(spark, odd_dir).select(*plain.KEY_COLUMNS, *columns),
        scaled_df,
    )


def test_saved_encoder_ignores_unseen_categories(spark, tmp_path):
    def make_conditions_df(*values):
        return create_small_df(
            spark, [{"condition": v} for v in values], "condition string"
        )

    FeatureEncoder.fit(make_conditions_df("b", "B", "a", None), ["condition"]).save(
        spark, f"{tmp_path}/v"
    )
    encoder = FeatureEncoder.load(spark, f"{tmp_path}/v")
    expected = {"B": [0, 0], "a": [1, 0], "b": [0, 1], "new": [0, 0], None: [0, 0]}
    encoded_df = encoder.encode(make_conditions_df(*expected)).select(
        "condition", encoder.flags("condition")
    )
    assert dict(encoded_df.collect()) == expected


def test_intervals_are_split_exactly_at_boundaries(spark):
    rows = [{"time": at("2024-03-10"), "position": 2, "hours": 8}]
    interval_df = create_small_df(
        spark, rows, "time timestamp_ntz, position bigint, hours bigint"
    )
    split_df = split_intervals_at(interval_df, "time", "position", [0, 2, 5, 5, 6, 10])
    assert sorted(split_df.select("position", "hours").collect()) == [
        (2, 3),
        (5, 1),
        (6, 4),
    ]
    assert_same_rows(
        *(explode_intervals(df, "time", ["position"]) for df in (split_df, interval_df))
    )
