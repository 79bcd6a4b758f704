"""Jobs that build feature tables from the hourly demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from dockcast.frames import run_concurrently, prepare_lookup, create_small_df
from dockcast.functions.times import calendar_fields
from dockcast.models import splits
from dockcast.models.dataset import DemandSeries, TrainingSet, explode_hours
from dockcast.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoder,
    Standardizer,
)
from dockcast.models.splits import SEED, TRAIN
from dockcast.operators.demand import (
    CALENDAR_COLUMNS,
    HOUR_KEY,
    aggregate_trainer_station_hours,
)
from dockcast.operators.ordering import with_position
from dockcast.plans.demand import read_trainer_rides, training_station_hours
from dockcast.schemas import HOUR_START, STATION
from dockcast.session import resolve_output_dir
from dockcast.sources.store import save_table

MISSING_CATEGORY = "missing"


def demand_series(spark: SparkSession, data_dir: str) -> DemandSeries:
    """Build the hourly demand series from ``training_input``."""
    return DemandSeries.from_busy_hours(
        aggregate_trainer_station_hours(read_trainer_rides(spark, data_dir))
    )


def training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build the encoded station-hour dataset from ``training_input``, split in station order."""
    return demand_series(spark, data_dir).training_set()


def save_encoding(
    series: DemandSeries, encoder: FeatureEncoder, output_dir: str
) -> None:
    """Save the ordered feature names and station frequencies needed for inference."""
    spark = series.busy.sparkSession
    rows = [
        {"place": index, "feature": name} for index, name in enumerate(encoder.features)
    ]
    feature_names_df = create_small_df(spark, rows, "place int, feature string")
    tasks = [
        lambda: save_table(feature_names_df, f"{output_dir}/feature_names"),
        lambda: save_table(series.stations(), f"{output_dir}/station_counts"),
    ]
    run_concurrently(spark, tasks)


def demand_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the encoded, zero-filled feature table, split 70/15/15 in station and time order."""
    series = demand_series(spark, data_dir)
    dataset = series.training_set()
    save_encoding(series, dataset.encoder, resolve_output_dir(spark, output_dir))
    return explode_hours(
        dataset.stretches,
        "position",
        "split",
        *NUMERIC_FEATURES,
        dataset.encoder.flags("day_name").alias("day_flags"),
        dataset.encoder.flags("condition").alias("condition_flags"),
        "label",
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forecasting feature table without data leakage.

    Rows are split chronologically, columns that leak the label are excluded, and station
    frequencies are computed from training rows only.
    """
    hourly_df = training_station_hours(spark, data_dir).selectExpr(
        *HOUR_KEY, "bike_undocked AS label"
    )
    indexed_df, row_count = with_position(hourly_df, [HOUR_START, STATION])
    split_df = indexed_df.withColumn("split", splits.ordered_split(row_count))
    station_freq_df = split_df.groupBy(STATION).agg(
        count_if(col("split") == TRAIN).alias("station_freq")
    )
    return (
        split_df.join(prepare_lookup(station_freq_df), STATION)
        .withColumns(calendar_fields(HOUR_START, *CALENDAR_COLUMNS))
        .select(
            *HOUR_KEY, "position", "split", "station_freq", *CALENDAR_COLUMNS, "label"
        )
    )


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split station-hours 80/20 by a seeded hash, which is deterministic at any data size."""
    return training_station_hours(spark, data_dir).select(
        *HOUR_KEY,
        splits.assign_hash_split(seed).alias("split"),
        col("bike_undocked").alias("label"),
    )


def oversample_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the training rows of rare stations up to the median row count per station."""
    active_hours_df = aggregate_trainer_station_hours(
        read_trainer_rides(spark, data_dir)
    ).select(*HOUR_KEY, "bike_undocked")
    intervals_df = DemandSeries.from_busy_hours(active_hours_df).stretches()
    factors_df = splits.oversampling_factors(
        splits.split_intervals(splits.with_test_hours(intervals_df))
    )
    hourly_df = explode_hours(intervals_df, "label").withColumn(
        "split", splits.assign_hash_split()
    )
    return splits.with_sample_weights(hourly_df, factors_df).selectExpr(
        *HOUR_KEY, "explode(sequence(1, copies)) AS copy_no", "split", "label"
    )


def impute_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric features with the training mean, standardize them, and save the scaler."""
    intervals_df, _ = demand_series(spark, data_dir).split_in_order()
    columns = [name for name in NUMERIC_FEATURES if name != "station_freq"]
    train_df = explode_hours(intervals_df.filter(col("split") == TRAIN), *columns)
    standardizer = Standardizer.fit(train_df, columns)
    standardizer.save(spark, f"{resolve_output_dir(spark, output_dir)}/scaling")
    return explode_hours(intervals_df, "split", *standardizer.columns())


def impute_and_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute categorical features with a constant and one-hot encode them.

    The vocabularies are fitted on the training split and saved.
    """
    intervals_df, _ = demand_series(spark, data_dir).split_in_order()
    imputed_df = intervals_df.fillna(MISSING_CATEGORY, list(CATEGORICAL_FEATURES))
    encoder = FeatureEncoder.fit(
        imputed_df.filter(col("split") == TRAIN), drop_first=False
    )
    encoder.save(spark, f"{resolve_output_dir(spark, output_dir)}/vocabularies")
    return explode_hours(
        encoder.encode(imputed_df),
        "split",
        *CATEGORICAL_FEATURES,
        encoder.flags("day_name").alias("day_flags"),
        encoder.flags("condition").alias("condition_flags"),
    )
