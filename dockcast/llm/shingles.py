"""Word shingles as sorted sets of 64-bit hashes, with intersection sizes from a matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dockcast.llm.batches import sorted_distinct, hash_words

# Columns with more than SPARSE_ROWS nonzero rows are multiplied in dense blocks of STRIP_COLUMNS.
SPARSE_ROWS = 8
STRIP_COLUMNS = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    text_indices, word_hashes = hash_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that shingles never span two texts and short texts still fill one.
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(word_hashes)) + text_indices * width] = word_hashes.view(
        np.uint64
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    starts = np.cumsum(word_counts + width) - word_counts - width
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    for start, size in zip(starts.tolist(), shingle_counts.tolist()):
        yield sorted_distinct(hashes[start : start + size].view(np.int64))


def overlap_counts(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes, valid only above the diagonal.

    ``shingles`` holds the concatenated sets and ``sizes`` their lengths. The result is the sparse
    set-by-shingle incidence matrix times its transpose. Most columns have few nonzero rows, so
    their row pairs are counted directly. The rest are multiplied as dense blocks of columns.
    """
    order = np.argsort(shingles, kind="stable")
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    sorted_shingles = shingles[order]
    columns = np.cumsum(np.append(False, sorted_shingles[1:] != sorted_shingles[:-1]))
    doc_freq = np.bincount(columns)[columns]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)

    is_sparse = (doc_freq > 1) & (doc_freq <= SPARSE_ROWS)
    row_indices = rows[is_sparse]
    col_indices = columns[is_sparse]
    for lag in range(1, doc_freq[is_sparse].max(initial=0)):
        same_column = col_indices[lag:] == col_indices[:-lag]
        np.add.at(
            overlaps,
            (row_indices[:-lag][same_column], row_indices[lag:][same_column]),
            1,
        )

    is_dense = doc_freq > SPARSE_ROWS
    row_indices = rows[is_dense]
    col_indices = np.unique(columns[is_dense], return_inverse=True)[1]
    for block_start in range(0, col_indices.max(initial=-1) + 1, STRIP_COLUMNS):
        entries = slice(
            *col_indices.searchsorted([block_start, block_start + STRIP_COLUMNS])
        )
        block = np.zeros(
            (len(sizes), col_indices[entries][-1] - block_start + 1), np.float32
        )
        block[row_indices[entries], col_indices[entries] - block_start] = 1
        overlaps += (block @ block.T).astype(np.int32)
    return overlaps
