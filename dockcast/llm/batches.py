"""Helpers for processing Arrow text columns as NumPy arrays, sliced to bound task memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 * 2**20


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of roughly ``max_bytes`` of text each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // max_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly ``max_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"], max_bytes):
            yield batch[row_slice]
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text's start plus the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lowercase A-Z and split on ASCII whitespace, returning each word's row index and the words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return row_indices.to_numpy(), words.filter(is_non_empty).dictionary_encode()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize like ``split_words``, but return a 64-bit hash for each word."""
    row_indices, words = split_words(texts)
    return row_indices, hash_texts(words.dictionary)[words.indices.to_numpy()]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    byte_strings = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(texts)
    ).view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def to_list_array(values: np.ndarray | pa.Array, sizes: Iterable[int]) -> pa.ListArray:
    """Group a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)
