"""Feature encoding and standardization for station-hours."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    nvl,
    posexplode,
    sqrt,
    try_divide,
)

from dockcast.frames import broadcast_if_small, constant, create_small_df
from dockcast.functions.numbers import deviation
from dockcast.models.model import OneHotFlag, Inputs
from dockcast.operators.profiling import aggregate_by_name, melt
from dockcast.sources.store import save_table

NUMERIC_FEATURES = (
    "station_freq",
    "month",
    "hour",
    "duration",
    "distance_km",
    "temperature_f",
    "humidity",
    "wind_speed",
    "precip",
)
CATEGORICAL_FEATURES = ("day_name", "condition")

# Larger vocabularies use a lookup join instead of a per-row array search.
MAX_SEARCHED_VALUES = 128


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes nine numeric features, then a one-hot ``COLUMN_VALUE`` feature per vocabulary value.

    Each categorical column is stored as a single integer code rather than dozens of one-hot
    columns: the 1-based vocabulary index, or 0 for null and unknown values.
    """

    vocabularies: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = CATEGORICAL_FEATURES,
        drop_first: bool = True,
    ) -> FeatureEncoder:
        """Learn each column's sorted distinct non-null values, dropping the first by default."""
        distinct_df = melt(df, [], columns).dropna().distinct()
        # Safe to collect: each value is one feature, so the result is no larger than the model.
        categories = sorted(distinct_df.collect())
        start = 1 if drop_first else 0
        return cls(
            {
                c: [value for name, value in categories if name == c][start:]
                for c in columns
            }
        )

    @classmethod
    def for_features(cls, features: Iterable[str]) -> FeatureEncoder:
        """Build an encoder that produces exactly the one-hot features of a saved model."""
        names = list(dict.fromkeys(features))
        return cls(
            {
                column: [
                    n.removeprefix(f"{column}_")
                    for n in names
                    if n.startswith(f"{column}_")
                ]
                for column in CATEGORICAL_FEATURES
            }
        )

    @property
    def inputs(self) -> Inputs:
        """Ordered mapping of each feature name to the SQL that reads it from an encoded row."""
        numeric_inputs = {name: f"double({name})" for name in NUMERIC_FEATURES}
        return numeric_inputs | {
            f"{column}_{value}": OneHotFlag(f"{column}_code", code)
            for column, values in self.vocabularies.items()
            for code, value in enumerate(values, start=1)
        }

    @property
    def features(self) -> list[str]:
        """The feature names in order."""
        return list(self.inputs)

    @property
    def code_columns(self) -> list[str]:
        """The columns that ``encode`` adds."""
        return [f"{column}_code" for column in self.vocabularies]

    def encode(self, df: DataFrame) -> DataFrame:
        """Fill missing numeric features with 0 and add a code for each categorical column."""
        encoded_df = df.fillna(
            0, [name for name in df.columns if name in NUMERIC_FEATURES]
        )
        for column, values in self.vocabularies.items():
            encoded_df = _with_category_code(encoded_df, column, values)
        return encoded_df

    def flags(self, column: str) -> Column:
        """Return the one-hot array for an encoded categorical column."""
        size = len(self.vocabularies[column])
        # Slicing a zero-padded 1 puts it at the code's index, or gives all zeros for code 0.
        template = constant([0] * size + [1] + [0] * size, "array<int>")
        return F.slice(template, expr(f"int({size + 2} - {column}_code)"), size)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabularies as a table with one row per categorical column."""
        rows = [
            {"place": index, "column_name": column, "vocabulary": list(values)}
            for index, (column, values) in enumerate(self.vocabularies.items())
        ]
        schema = "place int, column_name string, vocabulary array<string>"
        save_table(create_small_df(spark, rows, schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder written by ``save``."""
        rows = sorted(spark.read.parquet(path).collect())
        return cls({row.column_name: row.vocabulary for row in rows})


def _with_category_code(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    vocabulary = constant(list(values), "array<string>")
    code_col = f"{column}_code"
    if len(values) <= MAX_SEARCHED_VALUES:
        return df.withColumn(
            code_col, nvl(array_position(vocabulary, col(column)), lit(0))
        )
    lookup_df = df.sparkSession.range(1).select(
        posexplode(vocabulary).alias("_place", "_value")
    )
    joined_df = df.join(
        broadcast_if_small(lookup_df), col(column) == col("_value"), "left"
    )
    return joined_df.withColumn(code_col, expr("nvl(_place + 1L, 0)")).drop(
        *lookup_df.columns
    )


@dataclass(frozen=True)
class Standardizer:
    """Imputes nulls with the fitted mean and scales by the post-imputation population stddev."""

    scales: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        """Compute each column's mean (0 if it has no values) and stddev (1 if it is constant)."""
        scales = dict.fromkeys(columns, (0.0, 1.0))
        # Imputed values equal the mean, so they only scale the variance by the non-null fraction.
        agg_exprs = {
            name: {
                "center": avg(name),
                "spread": deviation(name) * sqrt(try_divide(count(name), count("*"))),
            }
            for name in columns
        }
        for name, mean, stddev in (
            aggregate_by_name(df, [], "name", agg_exprs).dropna().collect()
        ):
            scales[name] = (mean, stddev or 1.0)
        return cls(scales)

    def columns(self) -> list[Column]:
        """Return a ``NAME_z`` z-score expression for each fitted column."""
        return [
            expr(f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0D) AS {name}_z")
            for name, (mean, stddev) in self.scales.items()
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted statistics as a table with one row per column."""
        rows = [
            {"place": index, "column_name": name, "center": mean, "spread": stddev}
            for index, (name, (mean, stddev)) in enumerate(self.scales.items())
        ]
        schema = "place int, column_name string, center double, spread double"
        save_table(create_small_df(spark, rows, schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Standardizer:
        """Load a standardizer written by ``save``."""
        rows = sorted(spark.read.parquet(path).collect())
        return cls({row.column_name: (row.center, row.spread) for row in rows})
