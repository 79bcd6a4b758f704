"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of g tokens. Each piece is
placed to minimise the sum of N(g) squared. This keeps gaps of every size available, so later pieces
tend to fit exactly. Only open gaps are tracked, so pieces stream through a task with their tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from dockcast.llm.tokens import tokenize_into_pieces

CAPACITY = 2048
# Each shard wastes about one sequence, an overhead of roughly 0.02 percent at this size.
SHARD_DOCUMENTS = 8192


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize and pack, adding ``sequence_id`` and ``offset`` to the ``tokenize_into_pieces`` rows.

    A null or empty text takes one token, and long texts are split, never truncated. Rows with a null
    id are dropped, the rest are deduplicated by id, extra columns are ignored, and empty input
    produces empty output.
    """
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_path)
    return pack_pieces(pieces, shard_count(docs), capacity)


def shard_count(docs: DataFrame, docs_per_shard: int = SHARD_DOCUMENTS) -> int:
    """Return the number of independently packed shards to use for the documents."""
    return docs.count() // docs_per_shard + 1


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with at least ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into shards, regardless of source or text, and packed by descending
    length, then by id. A new sequence is opened only when a piece fits no open sequence. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _OpenSequences(capacity, shard=-1)
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            rows = zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
            for row, (shard, length) in enumerate(rows):
                if shard != sequences.shard:
                    sequences = _OpenSequences(capacity, shard)
                assignments[:, row] = sequences.place(length)
            yield pa.record_batch(
                [*batch.columns[:-1], *assignments], names=schema.names
            )

    # sequence_id temporarily holds the shard id until the piece is packed.
    sharded = pieces.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece"), lit(shards))
    )
    return (
        sharded.repartitionById(shards, col("sequence_id").cast("int"))
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, schema)
    )


class _OpenSequences:
    """A shard's partially filled sequences, indexed by remaining capacity."""

    def __init__(self, capacity: int, shard: int) -> None:
        self.shard = shard
        self._capacity = capacity
        self._next_id = shard << 32
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        self._counts = np.zeros(capacity, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Allocate space for a piece and return its sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if gap := select_best_gap(self._counts, length):
            sequence_id = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self._next_id
            self._next_id += 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap


def select_best_gap(gap_counts: np.ndarray, length: int) -> int:
    """Return the open gap that minimises the resulting sum of squared counts, or 0 if none fits.

    Ties go to the smallest gap. ``gap_counts[g]`` is the number of sequences with gap g. Full
    sequences are not counted.
    """
    remainders = np.flatnonzero(gap_counts[length:])
    if not len(remainders):
        return 0
    cost_delta = 2 * (gap_counts[remainders] - gap_counts[remainders + length]) + (
        remainders > 0
    )
    return int(remainders[cost_delta.argmin()]) + length
