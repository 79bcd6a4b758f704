"""Rolling hashes of word windows, and anchors (minimizers) that identify candidate duplicates.

A window's anchor is the minimum hash of the short n-grams it contains. Identical windows have the
same anchor regardless of position, and adjacent windows usually share one, so there are few anchors
and a window with a unique anchor can skip comparison.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PHRASE_WORDS = 10
_BASE = np.uint64(0x9E3779B97F4A7C15)


def window_digests(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``window_size`` consecutive word hashes."""
    if len(word_hashes) < window_size:
        return np.empty(0, np.int64)
    return np.correlate(
        word_hashes, np.full(window_size, _BASE).cumprod(), "valid"
    ).view(np.int64)


def find_anchors(
    word_hashes: np.ndarray, window_size: int
) -> list[tuple[int, int, int]]:
    """Return ``(anchor, start, end)`` for each range of windows that share an anchor.

    Each repeat of the anchor's n-gram starts a new range, so identical windows never share a range.
    """
    if len(word_hashes) < window_size:
        return []
    ngram_size = min(PHRASE_WORDS, window_size)
    ngram_hashes = window_digests(word_hashes, ngram_size)
    anchors = sliding_window_view(ngram_hashes, window_size - ngram_size + 1).min(
        axis=1
    )
    is_boundary = (anchors[1:] != anchors[:-1]) | (
        ngram_hashes[: len(anchors) - 1] == anchors[:-1]
    )
    starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
    return list(zip(anchors[starts].tolist(), starts, [*starts[1:], len(anchors)]))
