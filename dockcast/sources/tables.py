"""Readers for the input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.times import file_month, file_month_in
from dockcast.schemas import TABLES, YEAR_MONTH, to_ddl

# Values of the ``dataset`` column in the ``training_input`` table.
TRAINING, INCOMING = "training", "incoming"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        get_table_path(data_dir, name)
    )


def read_raw_trips(
    spark: SparkSession, data_dir: str, months: Collection[str] | None = None
) -> DataFrame:
    """Read raw trips, optionally filtered by month, adding ``year_month`` from the file name."""
    trips = read_table(spark, data_dir, "trips_raw")
    if months is not None:
        trips = trips.filter(file_month_in("source_file", months))
    return trips.withColumn(YEAR_MONTH, file_month("source_file"))


def read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the rides in ``training_input`` that belong to the given dataset."""
    rides = read_table(spark, data_dir, "training_input")
    return rides.filter(rides["dataset"] == dataset)


def table_digest(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a short, order-independent hash of a table's content. Rows must be distinct."""
    digest_expr = "lower(hex(coalesce(bit_xor(xxhash64(*)), 0)))"
    return read_table(spark, data_dir, name).selectExpr(digest_expr).first()[0]


def require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail fast if a table is missing a declared column, which would otherwise be read as null."""
    actual_columns = spark.read.parquet(get_table_path(data_dir, name)).columns
    if missing_columns := [
        column for column in TABLES[name] if column not in actual_columns
    ]:
        raise ValueError(
            f"Table {name} lacks the required columns {', '.join(missing_columns)}"
        )


def find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type."""
    actual_types = dict(spark.read.parquet(get_table_path(data_dir, name)).dtypes)
    return [
        (
            f"{column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"{column} is absent"
        )
        for column, expected_type in read_table(spark, data_dir, name).dtypes
        if actual_types.get(column) != expected_type
    ]
