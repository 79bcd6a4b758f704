"""Count corpus keys, such as words or byte n-grams, and sum per-key values for each document."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from dockcast.llm.batches import slice_by_text_size
from dockcast.llm.corpus import select_most_frequent

# Maps texts to the row index and 64-bit value of every key occurrence, ordered by row.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 2**20


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` across all rows (``uses``) and across ``training`` rows (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, 4 * 2**20):
            training_mask = batch["training"].to_numpy(zero_copy_only=False)
            for is_training in (True, False):
                keys = extract_keys(batch["text"].filter(training_mask == is_training))[
                    1
                ]
                key, counts = np.unique(keys, return_counts=True)
                yield pa.record_batch(
                    {"key": key, "uses": counts, "count": counts * is_training}
                )

    partials = texts.select("text", "training").mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    return partials.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_keys`` and the sums of ``value_cols`` over the text's keys for each ``doc_id``.

    ``lookup_df`` must be materialized and have ``key`` and ``uses``; missing keys contribute zero.
    Up to ``broadcast_limit`` of the most frequent keys are broadcast for a map-side lookup. The
    rest are joined, so the sums are complete at any scale and hot keys cannot skew the join.
    """
    hot_keys = (
        select_most_frequent(lookup_df, "uses", broadcast_limit)
        .select("key", *value_cols)
        .toArrow()
    )
    hot_keys_bc = texts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in hot_keys.columns]
    )
    names = ["doc_id", "key", "n_keys", *value_cols]

    def look_up_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(hot_keys_bc.value[0])
        # Missing keys get position -1, which selects the appended zero.
        columns = [np.append(column, 0.0) for column in hot_keys_bc.value[1:]]
        for batch in slice_by_text_size(batches):
            row_indices, keys = extract_keys(batch["text"])
            positions, n_rows = index.get_indexer(keys), len(batch)
            n_keys = np.bincount(row_indices, minlength=n_rows)
            sums = [
                np.bincount(row_indices, column[positions], n_rows)
                for column in columns
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["doc_id"], n_keys, *sums], names
            )
            misses = np.flatnonzero(positions < 0)
            zeros = [
                np.zeros(len(misses), np.int64),
                *(np.zeros(len(misses)) for _ in value_cols),
            ]
            doc_ids = batch["doc_id"].take(row_indices[misses])
            yield pa.record_batch([doc_ids, keys[misses], *zeros], names)

    schema = ", ".join(
        f"{name} {'double' if name in value_cols else 'long'}" for name in names
    )
    partials = texts.select("doc_id", "text").mapInArrow(look_up_keys, schema)
    # Partial-sum rows pass through the join unmatched. They use doc_id as join key to avoid skew.
    join_condition = (partials["key"] == lookup_df["key"]) & (partials["n_keys"] == 0)
    joined = partials.join(lookup_df.hint("merge"), join_condition, "left")
    return joined.groupBy("doc_id").agg(
        F.sum("n_keys").alias("n_keys"),
        *[
            F.sum(coalesce(lookup_df[name], partials[name])).alias(name)
            for name in value_cols
        ],
    )
