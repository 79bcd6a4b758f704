"""Column profiling jobs for the trip files and the training input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import profiling, sketches
from dockcast.plans.trips import clean_rides
from dockcast.schemas import TRAINER_NUMERIC_COLUMNS, TRIP_STRING_COLUMNS, YEAR_MONTH
from dockcast.sources.tables import read_raw_trips, read_table

QUANTILE_COLUMNS = ("duration", "distance_km", "start_lat", "start_lng")
CATEGORY_COLUMNS = (
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "rideable_type",
    "member_casual",
)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics, including the median, for each numeric column per dataset."""
    rides_df = read_table(spark, data_dir, "training_input")
    summary_df = profiling.summarize_numeric_columns(
        rides_df, ["dataset"], TRAINER_NUMERIC_COLUMNS
    )
    medians_df = profiling.compute_medians(
        rides_df, ["dataset"], TRAINER_NUMERIC_COLUMNS
    )
    return summary_df.join(medians_df, ["dataset", "column_name"], "left").select(
        *summary_df.drop("max_value").columns, "median", "max_value"
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, buckets: int = 10
) -> DataFrame:
    """Compute an equal-width histogram for each numeric column per dataset."""
    rides_df = read_table(spark, data_dir, "training_input")
    return profiling.compute_histograms(
        rides_df, ["dataset"], TRAINER_NUMERIC_COLUMNS, buckets
    )


def string_profile(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Profile each trip string column by month: distinct count, mean length and top values."""
    counts_df = profiling.value_counts(
        read_raw_trips(spark, data_dir), [YEAR_MONTH], TRIP_STRING_COLUMNS
    )
    join_keys = [YEAR_MONTH, "column_name"]
    top_values_df = profiling.get_top_values(counts_df, [YEAR_MONTH], top)
    return top_values_df.select(*join_keys, "rank", "value", "row_count").join(
        profiling.summarize_string_columns(counts_df, [YEAR_MONTH]), join_keys
    )


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of duration, distance and start coordinates, by month and overall."""
    return sketches.estimate_deciles(
        clean_rides(spark, data_dir), YEAR_MONTH, QUANTILE_COLUMNS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in the raw trips, by month and overall."""
    return sketches.estimate_distinct_counts(
        read_raw_trips(spark, data_dir), YEAR_MONTH, TRIP_STRING_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations and categories that occur in at least 0.5% of all raw trips."""
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "trips_raw"), CATEGORY_COLUMNS
    )
