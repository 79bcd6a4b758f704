"""Tests that the day-ahead forecast outperforms its baseline without target leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from dockcast.models.forecast import FEATURES, Forecaster, with_history_features
from dockcast.plans.features_sql import FORECAST_FEATURES
from dockcast.plans.forecasting import demand_forecast
from tests.plain_models import KEY_COLUMNS
from tests.support import add_row_numbers, make_ride, run_sql, write_tables


def test_forecast_rows_baselines_and_mse_match_reference(spark, filled_dir, tmp_path):
    history_pdf = (
        run_sql(filled_dir, FORECAST_FEATURES)
        .to_pandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    forecast_df = demand_forecast(spark, filled_dir, str(tmp_path))
    result_pdf = forecast_df.toArrow().to_pandas().set_index(KEY_COLUMNS).sort_index()
    future_pdf, labeled_pdf = (
        result_pdf[(result_pdf.split == "future") == is_future]
        for is_future in (True, False)
    )
    assert labeled_pdf.index.equals(history_pdf.index) and labeled_pdf.split.equals(
        history_pdf.split
    )
    assert (labeled_pdf.label == history_pdf.label).all() and future_pdf[
        ["label", "mse"]
    ].isna().all(axis=None)
    stations, hours = history_pdf.index.levels
    forecast_hours = pd.date_range(hours.max(), periods=25, freq="h")[1:]
    assert set(future_pdf.index) == {
        (station, hour) for station in stations for hour in forecast_hours
    }

    train_pdf = history_pdf[history_pdf.split == "train"]
    flat_pdf = result_pdf.reset_index()
    hour = flat_pdf.hour_start.dt.hour
    station_means = (
        train_pdf.groupby([KEY_COLUMNS[0], "hour"])
        .label.mean()
        .reindex(zip(flat_pdf[KEY_COLUMNS[0]], hour))
    )
    fallback_means = hour.map(train_pdf.groupby("hour").label.mean()).fillna(
        train_pdf.label.mean()
    )
    np.testing.assert_allclose(
        flat_pdf.baseline, np.where(station_means.isna(), fallback_means, station_means)
    )
    assert result_pdf.prediction.between(
        train_pdf.label.min(), train_pdf.label.max()
    ).all()
    for metric, predictions in ("mse", labeled_pdf.prediction), (
        "baseline_mse",
        labeled_pdf.baseline,
    ):
        squared_errors = (labeled_pdf.label - predictions) ** 2
        np.testing.assert_allclose(
            labeled_pdf[metric],
            squared_errors.groupby(labeled_pdf.split).transform("mean"),
        )
    if len(train_pdf) >= 10_000:
        holdout_pdf = labeled_pdf[labeled_pdf.split != "train"]
        assert (holdout_pdf.mse < holdout_pdf.baseline_mse).all()
    assert Forecaster.load(spark, f"{tmp_path}/model").model.features == list(FEATURES)


def test_reloaded_model_predictions_diverge_only_24_hours_after_label_change(
    spark, tmp_path
):
    hourly_df = spark.range(1_200).selectExpr(
        "string(id % 2) AS start_station_name",
        "id div 2 AS step",
        "timestamp_ntz'2024-03-01' + step * INTERVAL 1 HOUR AS hour_start",
        "(1 + step div 100 % 2 + 2 * (id % 2)) * (step % 24) + pmod(hash(id), 3) AS label",
    )
    forecaster = Forecaster.fit(with_history_features(hourly_df).where("step < 400"))
    forecaster.save(str(tmp_path))
    modified_df = hourly_df.withColumn("label", expr("if(step >= 490, 0, label)"))
    before, after = (
        model.predict(with_history_features(df))
        .toPandas()
        .groupby("step")
        .prediction.sum()
        for model, df in (
            (forecaster, hourly_df),
            (Forecaster.load(spark, str(tmp_path)), modified_df),
        )
    )
    assert before.index[before != after].min() == 490 + 24


@pytest.mark.parametrize(("hours", "rows"), [(0, 0), (1, 0), (2, 2 + 24)])
def test_forecast_requires_at_least_one_training_row(spark, tmp_path, hours, rows):
    rides = add_row_numbers(
        make_ride(f"2023-02-01 0{hour}:10", bike_undocked=0) for hour in range(hours)
    )
    forecast_df = demand_forecast(spark, write_tables(tmp_path, training_input=rides))
    assert [row.prediction for row in forecast_df.collect()] == [0] * rows
