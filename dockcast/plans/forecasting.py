"""Day-ahead demand forecasting job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence

from dockcast.frames import empty_table, scratch_tables
from dockcast.functions.times import to_epoch_hours, from_epoch_seconds
from dockcast.models.forecast import HORIZON, Forecaster, with_history_features
from dockcast.models.splits import TRAIN
from dockcast.operators.demand import HOUR_KEY
from dockcast.plans.features import forecast_features
from dockcast.schemas import HOUR_START, STATION, to_ddl
from dockcast.session import resolve_output_dir
from dockcast.sources.store import save_table

FUTURE = "future"

FORECAST_FIELDS = {
    STATION: "string",
    HOUR_START: "timestamp_ntz",
    "split": "string",
    "label": "bigint",
    **dict.fromkeys(("prediction", "baseline", "mse", "baseline_mse"), "double"),
}


def demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each station's departures a day ahead and evaluate on later, held-out hours.

    The model is fitted on the earliest 70 percent of the hours, saved, and reloaded. It then
    scores all historical hours, plus the next 24 as split ``future``. ``baseline`` is the
    station's training mean for that hour of day. ``mse`` and ``baseline_mse`` are computed per
    split.
    """
    output_path = resolve_output_dir(spark, output_dir)
    forecast_df = empty_table(spark, to_ddl(FORECAST_FIELDS))
    with scratch_tables(spark) as save_temp_table:
        history_df = forecast_features(spark, data_dir).select(
            *HOUR_KEY, "split", "label"
        )
        features_df = save_temp_table(
            with_history_features(
                history_df.unionByName(
                    _build_next_day_rows(history_df), allowMissingColumns=True
                )
            )
        )
        if model := Forecaster.fit(features_df.filter(col("split") == TRAIN)):
            model.save(f"{output_path}/model")
            predictions_df = Forecaster.load(spark, f"{output_path}/model").predict(
                features_df
            )
            # Small enough to broadcast: one row for each of the four splits.
            metrics_df = predictions_df.groupBy("split").agg(
                expr("avg(pow(label - prediction, 2)) AS mse"),
                expr("avg(pow(label - baseline, 2)) AS baseline_mse"),
            )
            forecast_df = predictions_df.join(broadcast(metrics_df), "split")
        return save_table(
            forecast_df.select(*FORECAST_FIELDS), f"{output_path}/forecast"
        )


def _build_next_day_rows(history_df: DataFrame) -> DataFrame:
    last_hour = history_df.agg(to_epoch_hours(F.max(HOUR_START))).first()[0] or 0
    future_hours = explode(
        sequence(lit(last_hour + 1).cast("bigint"), lit(last_hour + HORIZON))
    )
    station_hours_df = (
        history_df.select(STATION).distinct().withColumn(HOUR_START, future_hours)
    )
    return station_hours_df.withColumns(
        {HOUR_START: from_epoch_seconds(col(HOUR_START) * 3600), "split": lit(FUTURE)}
    )
