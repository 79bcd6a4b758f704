"""Salted shuffle equi-joins that reduce skew by distributing hot keys across multiple tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dockcast.llm.corpus import select_most_frequent

SALT_COUNT_COLUMN = "salts"
# Caps the broadcast size. Less frequent keys beyond this limit are joined without salting.
MAX_HOT_KEYS = 100_000


def find_hot_keys(
    key_counts: DataFrame, join_key: str, count_col: str, key_rows: int
) -> DataFrame:
    """Return the keys with more than ``key_rows`` rows and the number of salts each needs.

    ``key_counts`` should already be materialized.
    """
    salt_count = ceil(col(count_col) / key_rows).alias(SALT_COUNT_COLUMN)
    hot_keys = key_counts.filter(col(count_col) > key_rows).select(join_key, salt_count)
    return broadcast(select_most_frequent(hot_keys, SALT_COUNT_COLUMN, MAX_HOT_KEYS))


def with_salt_counts(df: DataFrame, hot_keys: DataFrame, join_key: str) -> DataFrame:
    """Add each key's salt count as ``SALT_COUNT_COLUMN``, defaulting to 1 if the key is not hot."""
    return df.join(hot_keys, join_key, "left").fillna({SALT_COUNT_COLUMN: 1})


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join two outputs of ``with_salt_counts``, replicating lookup rows for each salt."""
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), SALT_COUNT_COLUMN))
    salt_values = explode(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
    replicated_lookup = lookup.withColumn("salt", salt_values).drop(SALT_COUNT_COLUMN)
    return salted.join(replicated_lookup.hint("merge"), [join_key, "salt"]).drop("salt")
