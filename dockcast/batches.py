"""Helpers for iterating over a task's Arrow batches with only one batch in memory at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield ``(key_values, batches)`` for each group of consecutive rows with equal ``keys``.

    Keys must be non-null. Unlike a grouped UDF, this adds no shuffle and preserves row order.
    """

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys
            ]
            starts = np.flatnonzero(np.any(key_changes, axis=0)) + 1
            for start, end in pairwise([0, *starts.tolist(), len(batch)]):
                yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]

    for key_values, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key_values, map(itemgetter(1), group)
