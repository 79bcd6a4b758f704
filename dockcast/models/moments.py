"""Sufficient statistics for a least-squares fit, computed by Spark in one pass."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dockcast.models.features import NUMERIC_FEATURES, FeatureEncoder

_NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "label")
# Sentinel index for a flag that is 1 in every row.
_CONSTANT_FLAG = -1


@dataclass(frozen=True)
class Moments:
    """Count, means, scatter matrix and min/max of all features, with the label last."""

    count: float
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * self.count * other.count / count
        return Moments(
            count,
            self.mean + delta * other.count / count,
            self.scatter + other.scatter + between_scatter,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.low < self.high

    @property
    def center(self) -> np.ndarray:
        """Column means, exact for constant columns."""
        return np.where(self.varies, self.mean, self.low)

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix, exactly 0 for constant columns."""
        return self.scatter / self.count * np.outer(self.varies, self.varies)


def compute_moments(
    rows: DataFrame, encoder: FeatureEncoder, group_by: str, weight: str = "hours"
) -> dict[Hashable, Moments]:
    """Compute the weighted moments of encoded rows per group.

    ``group_by`` and ``weight`` are SQL expressions. One-hot flags are constant among rows with the
    same category codes, so grouping by those codes leaves only the products of ten numeric columns
    to sum per row, regardless of the number of flags. Spark then merges these partial aggregates,
    and only the non-zero entries of the Gram matrix are collected to the driver.
    """
    pairs = combinations_with_replacement(_NUMERIC_COLUMNS, 2)
    agg_specs = {
        "sums": ("sum", [f"weight * {name}" for name in _NUMERIC_COLUMNS]),
        "products": (
            "sum",
            [f"weight * {first} * {second}" for first, second in pairs],
        ),
        "low": ("min", _NUMERIC_COLUMNS),
        "high": ("max", _NUMERIC_COLUMNS),
    }
    partial_stats = (
        rows.selectExpr(
            f"{group_by} AS part",
            *encoder.code_columns,
            f"double({weight}) AS weight",
            *[f"coalesce(double({name}), 0D) AS {name}" for name in _NUMERIC_COLUMNS],
        )
        .groupBy("part", *encoder.code_columns)
        .agg(
            F.sum("weight").alias("weight"),
            *[
                _aggregate_terms(fn, terms).alias(name)
                for name, (fn, terms) in agg_specs.items()
            ],
        )
    )
    final_aggs = [
        when(
            col("first" if name == "sums" else "second") == _CONSTANT_FLAG,
            _aggregate_terms(fn, [f"{name}[{index}]" for index in range(len(terms))]),
        ).alias(name)
        for name, (fn, terms) in agg_specs.items()
    ]
    grouped_pairs = _explode_flag_pairs(partial_stats, encoder).groupBy(
        "part", "first", "second"
    )
    by_group: dict[Hashable, list[Row]] = {}
    for entry in grouped_pairs.agg(
        F.sum("weight").alias("weight"), *final_aggs
    ).collect():
        by_group.setdefault(entry.part, []).append(entry)
    return {
        key: _assemble_moments(entries, len(encoder.features) + 1)
        for key, entries in by_group.items()
    }


def pooled_moments(
    rows: DataFrame, encoder: FeatureEncoder, weight: str = "hours"
) -> Moments | None:
    """Compute the moments over all rows, or return None if the input is empty."""
    return compute_moments(rows, encoder, "true", weight).get(True)


def _aggregate_terms(agg_fn: str, terms: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'{agg_fn}({term})' for term in terms)})")


def _explode_flag_pairs(stats: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Explode each row into one row per pair of active flags, identified by feature index."""
    flags = [str(_CONSTANT_FLAG)]
    offset = len(NUMERIC_FEATURES) - 1
    for code_column, vocabulary in zip(
        encoder.code_columns, encoder.vocabularies.values()
    ):
        flags.append(f"int(nullif({code_column}, 0)) + {offset}")
        offset += len(vocabulary)
    pairs = [", ".join(pair) for pair in combinations_with_replacement(flags, 2)]
    stacked = stats.selectExpr(
        "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS (first, second)"
    )
    return stacked.dropna(subset=["first", "second"])


def _assemble_moments(entries: list[Row], size: int) -> Moments:
    """Build moments from sparse Gram matrix entries by symmetrizing and centering the matrix."""
    totals = next(entry for entry in entries if entry.second == _CONSTANT_FLAG)
    numeric_idx = np.array([*range(len(NUMERIC_FEATURES)), size - 1])
    gram = np.zeros((size, size))
    sums = np.zeros(size)
    i, j = np.triu_indices(len(numeric_idx))
    gram[numeric_idx[i], numeric_idx[j]], sums[numeric_idx] = (
        totals.products,
        totals.sums,
    )
    for entry in entries:
        if entry.first != _CONSTANT_FLAG:
            gram[entry.first, entry.second] = entry.weight
        elif entry.second != _CONSTANT_FLAG:
            gram[numeric_idx, entry.second], sums[entry.second] = (
                entry.sums,
                entry.weight,
            )
    gram += gram.T - np.diag(np.diag(gram))
    low = (sums == totals.weight).astype(float)
    high = (sums > 0).astype(float)
    low[numeric_idx], high[numeric_idx] = totals.low, totals.high
    mean = sums / totals.weight
    return Moments(totals.weight, mean, gram - np.outer(sums, mean), low, high)
