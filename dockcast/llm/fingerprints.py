"""Document fingerprinting with content-defined chunking.

A rolling gear hash determines chunk boundaries, so an insertion only shifts nearby boundaries and
all other chunks keep their digests. Chunk sizes are normalised as in FastCDC (Xia et al., 2016):
the boundary condition is stricter below the average size and looser above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from dockcast.llm.batches import slice_bounds, utf8_bytes
from dockcast.llm.corpus import text_or_empty

# Rolling window size in bytes, which is also the width of the gear hash in bits.
WINDOW = 16
# Each chunk is packed into a long: the digest in the high bits and the length in these low bits.
LENGTH_MASK = 2**14 - 1
DIGEST_MASK = 2**63 - 1 - LENGTH_MASK


@dataclass(frozen=True)
class Chunking:
    """Chunk sizes in bytes. Only a text's last chunk may be shorter than ``smallest``."""

    smallest: int = 16
    average: int = 64
    largest: int = 256

    def __post_init__(self) -> None:
        if not WINDOW <= self.smallest <= self.average <= self.largest <= LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must ascend from {WINDOW} to at most {LENGTH_MASK}"
            )

    def chunks(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the ordered list of chunks for each text."""
        data, offsets = utf8_bytes(texts)
        hashes = _gear_hashes(data)
        threshold = 2**WINDOW // self.average
        strict = (hashes < threshold // 4).tobytes()
        loose = (hashes < threshold * 4).tobytes()
        content = data.tobytes()
        min_offset = self.smallest - 1
        avg_offset = self.average - 1
        max_size = self.largest
        for start, end in pairwise(offsets.tolist()):
            text_chunks = []
            while start < end:
                boundary = (
                    strict.find(1, start + min_offset, start + avg_offset) + 1
                    or loose.find(1, start + avg_offset, start + max_size) + 1
                    or start + max_size
                )
                text_chunks.append(content[start : min(boundary, end)])
                start = boundary
            yield text_chunks


def fingerprint(text: Column | str, chunking: Chunking = Chunking()) -> Column:
    """Return a text's distinct chunks as a sorted array of longs packing digest and length.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """

    @arrow_udf("array<long>")
    def hash_chunks(texts: pa.Array) -> pa.Array:
        fingerprints = [
            np.array(
                sorted({xxh3_64_intdigest(c) & DIGEST_MASK | len(c) for c in chunks}),
                "i8",
            )
            for row_slice in slice_bounds(texts)
            for chunks in chunking.chunks(texts[row_slice])
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    return hash_chunks(text_or_empty(text))


def fingerprint_documents(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, without a shuffle.

    Null ids and duplicate rows are kept, extra columns are ignored, and empty input gives an empty
    result. A fingerprint covers the full text, so its size grows with the text length.
    """
    return docs.select("doc_id", fingerprint("text", chunking).alias("fingerprint"))


def containment(left: Column | str, right: Column | str) -> Column:
    """Return the length-weighted fraction (0 to 1) of chunks in ``left`` that occur in ``right``.

    If ``left`` is empty, the result is 1 when ``right`` is also empty and 0 otherwise.
    """

    def total_length(chunks: Column | str) -> Column:
        return aggregate(
            chunks, lit(0.0), lambda total, c: total + c.bitwiseAND(LENGTH_MASK)
        )

    overlap_ratio = try_divide(
        total_length(array_intersect(left, right)), total_length(left)
    )
    return coalesce(overlap_ratio, (size(right) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as comma-separated hexadecimal numbers."""
    return array_join(transform(chunks, lambda chunk: F.hex(chunk)), ",")


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` per byte by doubling the window four times."""
    gear = np.array(
        [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
    )
    hashes = gear[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes
