"""Per-partition input digests that let a rerun skip unchanged partitions."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from dockcast.sources.folders import read_text_file, write_text_atomic


def hash_row(*hash_columns: str) -> Column:
    """Return a numeric row hash to sum across rows. Unlike XOR, a sum doesn't cancel duplicates."""
    # xxhash64 skips nulls, so also hash each column's null flag.
    return xxhash64(*hash_columns, *map(isnull, hash_columns)).cast("decimal(19)")


def compute_partition_digests(
    df: DataFrame, partition_column: str, *hash_columns: str
) -> dict[str, str]:
    """Return a digest of ``hash_columns`` for each partition value, independent of row order."""
    return dict(
        df.groupBy(partition_column)
        .agg(F.sum(hash_row(*hash_columns)).cast("string"))
        .collect()
    )


def combine_digests(digests: Mapping[str, str]) -> str:
    """Combine partition digests into a single short hash."""
    return hashlib.sha256(json.dumps(sorted(digests.items())).encode()).hexdigest()[:16]


@contextmanager
def outdated(
    spark: SparkSession, store: str, table: str, digests: Mapping[str, str]
) -> Iterator[list[str]]:
    """Yield the partitions whose stored digest is missing or differs from ``digests``.

    They are marked up to date only if the ``with`` block exits without an exception.
    """
    manifest_path = f"{store}/versions/{table}"
    stored_digests = json.loads(read_text_file(spark, manifest_path) or "{}")
    valid_digests = {
        value: digest
        for value, digest in stored_digests.items()
        if digests.get(value, digest) == digest
    }
    stale_partitions = sorted(digests.keys() - valid_digests.keys())
    if valid_digests != stored_digests:
        write_text_atomic(spark, manifest_path, json.dumps(valid_digests))
    yield stale_partitions
    if stale_partitions:
        write_text_atomic(
            spark, manifest_path, json.dumps({**valid_digests, **digests})
        )
