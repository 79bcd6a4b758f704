"""Train/validation/test splits, cross-validation folds and oversampling for station-hours."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, md5, when

from dockcast.frames import with_columns_no_pushdown, prepare_lookup, materialize
from dockcast.functions.times import add_hours
from dockcast.schemas import HOUR_START, STATION

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

TRAIN_SHARE = 0.7
VALIDATION_SHARE = 0.15
RANDOM_TEST_SHARE = 0.2
SEED = 42
NUM_FOLDS = 5


def train_size(num_rows: int) -> int:
    """Return the number of training rows among ``num_rows`` ordered rows."""
    return int(TRAIN_SHARE * num_rows)


def ordered_split_boundaries(num_rows: int) -> list[int]:
    """Return the exclusive end positions of the training folds and the validation split."""
    train_end = train_size(num_rows)
    return [*fold_boundaries(train_end), train_end + int(VALIDATION_SHARE * num_rows)]


def ordered_split(num_rows: int) -> Column:
    """Assign each row to a split by ``position``: train first, then validation, then test."""
    *_, train_end, validation_end = ordered_split_boundaries(num_rows)
    position = col("position")
    return (
        when(position < train_end, TRAIN)
        .when(position < validation_end, VALIDATION)
        .otherwise(TEST)
    )


def assign_hash_split(seed: int = SEED) -> Column:
    """Assign each row to train or test by a deterministic hash of the seed, station and hour."""
    return when(_is_test_hour(col(HOUR_START), seed), TEST).otherwise(TRAIN)


def _is_test_hour(hour: Column, seed: int) -> Column:
    digest = md5(concat_ws("|", lit(str(seed)), STATION, hour.cast("string")))
    # Use the first eight hex digits as the random value; their string order matches numeric order.
    return digest < f"{math.ceil(RANDOM_TEST_SHARE * 2**32):08x}"


def with_test_hours(intervals: DataFrame) -> DataFrame:
    """Add ``test_hours``, the number of test hours per interval under ``assign_hash_split``."""
    test_offsets = F.filter(
        expr("sequence(0, hours - 1)"),
        lambda offset: _is_test_hour(add_hours(col(HOUR_START), offset), SEED),
    )
    return with_columns_no_pushdown(
        intervals, test_hours=F.size(test_offsets).cast("bigint")
    )


def split_intervals(intervals: DataFrame) -> DataFrame:
    """Unpivot intervals with ``test_hours`` into train and test rows labeled by ``split``."""
    other_columns = [
        name for name in intervals.columns if name not in ("hours", "test_hours")
    ]
    stack_sql = f"stack(2, '{TRAIN}', hours - test_hours, '{TEST}', test_hours) AS (split, hours)"
    return intervals.selectExpr(*other_columns, stack_sql).filter("hours > 0")


def fold_sizes(num_rows: int) -> dict[int, int]:
    """Return contiguous fold sizes by 1-based fold number; the first folds take the remainder."""
    size, remainder = divmod(num_rows, NUM_FOLDS)
    return {fold: size + (fold <= remainder) for fold in range(1, NUM_FOLDS + 1)}


def fold_boundaries(num_rows: int) -> list[int]:
    """Return the exclusive end position of each fold."""
    return list(accumulate(fold_sizes(num_rows).values()))


def fold_number(num_rows: int) -> Column:
    """Assign each row to a fold by its ``position`` among ``num_rows`` rows."""
    boundaries = enumerate(fold_boundaries(num_rows), start=1)
    cases = " ".join(f"WHEN position < {end} THEN {fold}" for fold, end in boundaries)
    return expr(f"CASE {cases} END")


def oversampling_factors(intervals: DataFrame) -> DataFrame:
    """Return the ``copies`` each underrepresented station needs to reach median training hours."""
    train = intervals.filter(col("split") == TRAIN)
    sizes = materialize(train.groupBy(STATION).agg(F.sum("hours").alias("size")))
    # Sizes are hour counts with low cardinality, so the exact percentile buffers few values.
    median = sizes.selectExpr(
        "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY size))"
    ).scalar()
    return prepare_lookup(
        sizes.withColumn("median", median)
        .filter("size < median")
        .selectExpr(STATION, "int((median + size - 1) div size) AS copies")
    )


def with_sample_weights(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the sample weight ``copies``: the station's factor for training rows, otherwise 1."""
    sample_weight = coalesce(when(col("split") == TRAIN, col("copies")), lit(1))
    return df.join(factors, STATION, "left").withColumn("copies", sample_weight)
