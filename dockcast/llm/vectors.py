"""Quantized embeddings: exact integer inner products and sharded query execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from dockcast.batches import group_consecutive_rows
from dockcast.frames import materialize
from dockcast.functions.numbers import is_finite
from dockcast.llm.corpus import deduplicate_documents

# Integer addition and multiplication are exact in doubles while all results stay below this limit.
FLOAT_EXACT_LIMIT = 2.0**52
# Scores that overflow int64 saturate at this magnitude.
SCORE_LIMIT = 2**63 - 1
WAVE_GROWTH = 8

# Takes one shard and an iterator of query batches, and yields result batches.
ShardVisitor = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), stored as a double to avoid integer overflow.

    Returns null if the vector is null or has a null or non-finite component.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    floored = transform(
        scaled, lambda x: when(F.abs(x) < FLOAT_EXACT_LIMIT, floor(x)).otherwise(x)
    )
    return when(forall(scaled, is_finite), floored)


def prepare_vectors(vectors_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize vectors with ``extra_cols``, drop those with nulls and deduplicate by ``vec_id``."""
    materialized_df = materialize(
        vectors_df.select(col("vec_id").cast("long"), "vector", *extra_cols)
    )
    valid_df = materialized_df.filter(forall("vector", lambda x: x.isNotNull()))
    return deduplicate_documents(valid_df, "vec_id", "vector")


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a list column to a zero-padded matrix, truncated to ``width`` columns if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def exact_products(
    left: np.ndarray, right: np.ndarray, norm_products: np.ndarray
) -> np.ndarray:
    """Compute exact integer inner products of all row pairs, given the products of their norms.

    Uses float64 and recomputes only the pairs at risk of rounding. A product that overflows int64
    is clamped to ``SCORE_LIMIT``, preserving its sign.
    """
    may_round = norm_products >= FLOAT_EXACT_LIMIT
    approx = (
        left.astype(np.float64, copy=False) @ right.astype(np.float64, copy=False).T
    )
    products = np.where(may_round, 0, approx).astype(np.int64)
    for row, column in np.argwhere(may_round):
        exact = sum(int(a) * int(b) for a, b in zip(left[row], right[column]))
        products[row, column] = max(-SCORE_LIMIT, min(exact, SCORE_LIMIT))
    return products


def checked_score(score_col: str) -> Column:
    """Return the score column for output, failing the job if a score overflowed int64."""
    error = raise_error(lit("An inner product exceeds 64 bits; scale the vectors down"))
    return (
        when(F.abs(score_col) < SCORE_LIMIT, col(score_col))
        .otherwise(error)
        .alias(score_col)
    )


@dataclass(frozen=True)
class VectorShards:
    """Materialized vectors, hash-partitioned by id into shards that each fit in one task's memory.

    Shards are queried in waves of increasing size, so each wave can build on earlier results.
    Each shard is shuffled once and queries are streamed against it, regardless of their number.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, vectors_df: DataFrame, rows_per_shard: int) -> VectorShards:
        """Create shards of about ``rows_per_shard`` rows. Duplicate vectors or labels cause no skew."""
        n_shards = vectors_df.count() // rows_per_shard + 1
        return cls(
            vectors_df.withColumn("shard", pmod(F.hash("vec_id"), lit(n_shards))),
            n_shards,
        )

    def waves(self) -> Iterator[range]:
        """Yield the range of shard ids in each wave."""
        start, end = 0, 1
        while start < self.count:
            yield range(start, min(end, self.count))
            start, end = end, end * WAVE_GROWTH

    def visit(
        self, wave: range, queries_df: DataFrame, visitor: ShardVisitor, schema: str
    ) -> DataFrame:
        """Run ``visitor`` for every query, keyed by ``vec_id``, against every shard in a wave.

        If the wave has fewer shards than cores, shards are replicated and the replicas split the queries.
        """
        n_replicas = math.ceil(
            self.rows.sparkSession.sparkContext.defaultParallelism / len(wave)
        )
        n_tiles = len(wave) * n_replicas
        offset = (col("shard") - wave.start) * n_replicas
        tiled_shards_df = self.rows.filter(
            col("shard").between(wave[0], wave[-1])
        ).withColumns(
            {
                "tile": explode(sequence(offset, offset + n_replicas - 1)),
                "visits": lit(False),
            }
        )
        replica_id = pmod(xxhash64("vec_id"), lit(n_replicas)).cast("int")
        tile_ids = sequence(replica_id, lit(n_tiles - 1), lit(n_replicas))
        tiled_queries_df = queries_df.withColumns(
            {"tile": explode(tile_ids), "visits": lit(True)}
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_tile, shard = None, None
            for (tile, is_query), group in group_consecutive_rows(
                batches, "tile", "visits"
            ):
                if not is_query:
                    loaded_tile = tile
                    shard = pa.Table.from_batches(group)
                elif tile == loaded_tile:
                    yield from visitor(shard, group)

        combined_df = tiled_shards_df.unionByName(
            tiled_queries_df, allowMissingColumns=True
        )
        sorted_df = combined_df.repartitionById(n_tiles, "tile").sortWithinPartitions(
            "tile", "visits"
        )
        return sorted_df.mapInArrow(process_partition, schema)
