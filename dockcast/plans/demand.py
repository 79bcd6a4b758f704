"""Jobs that build station-hour demand and the ride tables used for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from dockcast.frames import materialize
from dockcast.functions.numbers import nan_to_null
from dockcast.functions.times import calendar_fields
from dockcast.operators import cleaning, demand
from dockcast.operators.demand import CALENDAR_COLUMNS, HOUR_KEY, HOURLY_VALUE_COLUMNS
from dockcast.operators.demand_table import DemandTable
from dockcast.operators.ordering import get_cohort_members, rank_cohorts, with_position
from dockcast.operators.weather import with_nearest_weather
from dockcast.plans.weather import (
    MAIN_SITE,
    get_site_rides_and_observations,
    trips_with_weather,
)
from dockcast.schemas import (
    STATION,
    TABLES,
    TRAINER_FIELDS,
    TRIP_FIELDS,
    YEAR_MONTH,
    to_ddl,
)
from dockcast.session import resolve_output_dir
from dockcast.sources.csv_files import CsvHeaderReader, cast_and_validate_fields
from dockcast.sources.digests import outdated, compute_partition_digests
from dockcast.sources.store import report, save_table
from dockcast.sources.tables import (
    TRAINING,
    read_raw_trips,
    read_table,
    require_columns,
    get_table_path,
)


def station_hour_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate raw trips and weather data into hourly departures per station.

    Each station's series runs from its first ride to its last. Hours without rides have sums of 0
    and nulls elsewhere. The result is saved and returned.
    """
    hourly_df = demand.fill_missing_hours(
        demand.aggregate_station_hours(trips_with_weather(spark, data_dir))
    )
    return save_table(
        hourly_df, f"{resolve_output_dir(spark, output_dir)}/station_hours"
    )


def incremental_demand_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    station_buckets: int | None = None,
) -> DataFrame:
    """Incrementally merge monthly trip files into the stored station-hour table.

    Reprocessing a month replaces its earlier contribution. By default, only months whose trips are
    new or changed since the last merge are processed, so a run with no changes writes nothing.
    Pass ``months`` to force a merge of only those months, e.g. after a weather data correction.
    A late-arriving ride rewrites its month for only one of the ``station_buckets``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = DemandTable(spark, output_root, station_buckets)
    trips_df = read_raw_trips(spark, data_dir, months)
    digests = compute_partition_digests(trips_df, YEAR_MONTH, *TRIP_FIELDS)
    with outdated(
        spark, output_root, "demand", dict.fromkeys(months or (), "") | digests
    ) as changed_months:
        if months := changed_months if months is None else months:
            rides_df = trips_with_weather(spark, data_dir, months=months)
            summaries_df = materialize(table.summarize(rides_df, YEAR_MONTH))
            for month in months:
                table.merge(
                    summaries_df.filter(col(YEAR_MONTH) == month).drop(YEAR_MONTH),
                    month,
                )
    return table.read()


def build_training_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site_id: str = MAIN_SITE,
    dataset: str = TRAINING,
) -> DataFrame:
    """Write ``training_input``, labelling rides with the ride count per start time and station.

    Counts are computed before filtering, and duplicate rows are kept. The output directory can be
    used as the ``data_dir`` of any training job.
    """
    labelled_df = cleaning.with_start_group_size(
        read_table(spark, data_dir, "trips_raw")
    )
    rides_df = with_nearest_weather(
        *get_site_rides_and_observations(
            cleaning.filter_valid_rides(labelled_df), data_dir, site_id
        )
    )
    rides_df = rides_df.withColumns(
        calendar_fields("started_at", *CALENDAR_COLUMNS)
    ).select(*TRAINER_FIELDS)
    saved_df = store_trainer_rides(
        materialize(rides_df), resolve_output_dir(spark, output_dir), dataset
    )
    return saved_df.select(*TRAINER_FIELDS)


def store_trainer_rides(
    rides_df: DataFrame,
    output_dir: str,
    dataset: str = TRAINING,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Write rides to ``training_input``, numbered in order of ``first_by``, then ride columns."""
    sort_columns = [*first_by, *TRAINER_FIELDS]
    indexed_df, _ = with_position(rides_df.select(sort_columns), sort_columns)
    output_df = indexed_df.withColumns(
        {"line_no": col("position") + 1, "dataset": lit(dataset)}
    )
    path = get_table_path(output_dir, "training_input")
    return save_table(output_df.select(*TABLES["training_input"]), path)


def load_trainer_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    schema: str = to_ddl(TABLES["training_input"]),
    split_bytes: int | None = None,
) -> DataFrame:
    """Load ride CSV files with headers into the typed ``training_input`` table.

    Columns are matched by name, and a large file is read in parallel even if its quoted values
    contain line breaks. Bad values never fail the load: a malformed number becomes null and its
    column is listed in the row's ``bad_columns``. Files missing a declared column are reported, as
    are records with more fields than their header. The output directory can be used as the
    ``data_dir`` of any training job.
    """
    output_root = resolve_output_dir(spark, output_dir)
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    csv_scan = CsvHeaderReader.scan(spark, input_dir, column_types, split_bytes)
    observation = Observation()
    report(csv_scan.absent, output_root, "files_with_absent_columns")
    raw_df = csv_scan.texts.observe(
        observation, count_if(col("surplus_fields") > 0).alias("records")
    )
    rides_df = cast_and_validate_fields(raw_df.select(*column_types), column_types)
    saved_df = save_table(rides_df, get_table_path(output_root, "training_input"))
    # Rescan the files only if the first pass found records with extra fields.
    overlong_df = csv_scan.texts.filter(
        lit(observation.get["records"] > 0) & (col("surplus_fields") > 0)
    )
    report(overlong_df, output_root, "overlong_records")
    return saved_df


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical training rides with the newly merged months by column name."""
    old_df = read_table(spark, data_dir, "training_input").withColumnRenamed(
        "dataset", "period"
    )
    old_df = old_df.withColumns(
        {name: nan_to_null(name) for name, dtype in old_df.dtypes if dtype == "double"}
    )
    new_df = trips_with_weather(spark, data_dir).withColumnRenamed(YEAR_MONTH, "period")
    return old_df.unionByName(new_df, allowMissingColumns=True).select(
        "period", "line_no", "ride_id", *TRAINER_FIELDS, "pressure"
    )


def read_trainer_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``training_input`` after validating that it has all required columns."""
    require_columns(spark, data_dir, "training_input")
    return read_table(spark, data_dir, "training_input")


def training_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ``training_input`` to a gap-filled hourly series per station."""
    return demand.fill_missing_hours(
        demand.aggregate_trainer_station_hours(read_trainer_rides(spark, data_dir))
    )


def resample_frequency(
    spark: SparkSession, data_dir: str, frequencies: Sequence[str] = ("6h", "day")
) -> DataFrame:
    """Downsample the hourly series to longer periods; means are unweighted means of hourly means.

    A frequency is ``day``, ``week``, ``month``, or a number of hours that divides 24, e.g. ``6h``.
    """
    return demand.resample_to_periods(
        demand.aggregate_trainer_station_hours(read_trainer_rides(spark, data_dir)),
        frequencies,
    )


def frequency_cohorts(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Rank the stations with the longest and the shortest hourly series, for bias checks."""
    activity_df = demand.compute_station_activity(
        read_table(spark, data_dir, "training_input")
    )
    ranked_df = rank_cohorts(activity_df, STATION, "station_freq", size)
    return ranked_df.select("cohort", "rank", STATION, "station_freq", "rides")


def cohort_semi_join(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return hourly rows for the most and least frequent stations, filtering before resampling."""
    rides_df = read_trainer_rides(spark, data_dir)
    cohorts_df = get_cohort_members(
        demand.compute_station_activity(rides_df), STATION, "station_freq", size
    )
    active_hours_df = demand.aggregate_trainer_station_hours(
        rides_df.join(cohorts_df, STATION, "semi")
    ).join(cohorts_df, STATION)
    return demand.fill_missing_hours(active_hours_df).select(
        *HOUR_KEY, "in_most", "in_least", *HOURLY_VALUE_COLUMNS
    )
