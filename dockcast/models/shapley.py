"""Exact interventional Shapley values of a regression tree (Lundberg et al., 2020).

A hybrid of an explained row and a background row reaches a leaf only if each feature on the
decision path comes from a row that satisfies that feature's split conditions. Suppose the
background row fails on ``a`` features, the explained row fails on ``b`` others, and no feature
fails in both. Then each of the ``a`` features gains ``(a-1)! b! / (a+b)!`` of the leaf's value, and
each of the ``b`` features loses ``a! (b-1)! / (a+b)!``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, posexplode_outer

from dockcast.functions.times import add_hours
from dockcast.models.dataset import TrainingSet
from dockcast.models.model import Inputs, TreeModel
from dockcast.schemas import HOUR_START

# A leaf's value and the (feature index, threshold, direction) of each split on its decision path.
LeafPath = tuple[float, Iterable[tuple[int, float, str]]]

BACKGROUND_ROWS = 100


class _Leaf(NamedTuple):
    """A leaf's feature bounds and its contributions per background out-of-bounds pattern."""

    slots: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    background_fails: np.ndarray
    gain: np.ndarray
    loss: np.ndarray


def sample_background_rows(data: TrainingSet, size: int = BACKGROUND_ROWS) -> DataFrame:
    """Sample ``size`` evenly spaced training rows, with repeats if there are fewer than that."""
    total = data.train_size
    # Sample s is at position s * total div size; find the sample indices within each interval.
    start, end = (
        f"({col} * {size} + {total - 1}) div {total}" for col in ("position", "next")
    )
    matched = (
        data.train()
        .withColumn("next", expr("position + hours"))
        .filter(f"{start} < {end}")
    )
    sample = matched.selectExpr("*", f"explode(sequence({start}, {end} - 1)) AS step")
    position = expr(f"step * {total} div {size}")
    hour = add_hours(F.col(HOUR_START), position - F.col("position"))
    return sample.withColumns({"position": position, HOUR_START: hour}).drop(
        "next", "step", "hours"
    )


class Explainer:
    """Attributes a tree's predictions to ``tested_features`` using a small background sample."""

    def __init__(self, tree: TreeModel, inputs: Inputs, background: DataFrame):
        self._values = expr(tree.tested_values(inputs)).cast("array<double>")
        scored = background.select(
            self._values.alias("x"), tree.prediction(inputs).alias("y")
        )
        values, predictions = zip(*sorted(scored.collect()))
        self.base_value = math.fsum(predictions) / len(predictions)
        feature_index = {name: index for index, name in enumerate(tree.tested_features)}
        paths = (
            (
                leaf.leaf_value,
                [(feature_index[n.feature], n.threshold, side) for n, side in path],
            )
            for leaf, path in tree.routes()
        )
        self._leaves = list(compute_leaf_contributions(paths, np.array(values).T))
        self._width = len(tree.tested_features)

    def attributions(self) -> Column:
        """Return a row's Shapley values, in the order of ``tested_features``."""
        leaves, width = self._leaves, self._width

        @arrow_udf("array<double>")
        def shapley_values(rows: pa.Array) -> pa.Array:
            result = compute_shapley_values(
                leaves, rows.flatten().to_numpy().reshape(len(rows), width)
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * width, result.ravel()
            )

        return shapley_values(self._values) if width else self._values


def compute_leaf_contributions(
    paths: Iterable[LeafPath], background: np.ndarray
) -> Iterator[_Leaf]:
    """Precompute leaf contributions for a background matrix of shape (features, samples)."""
    weight_cache: dict[int, np.ndarray] = {}
    for leaf_value, splits in paths:
        feature_bounds: dict[int, list[float]] = {}
        for index, threshold, side in splits:
            bounds = feature_bounds.setdefault(index, [-math.inf, math.inf])
            if side == "L":
                bounds[1] = min(bounds[1], threshold)
            else:
                bounds[0] = max(bounds[0], threshold)
        if not feature_bounds or not leaf_value:
            continue
        indices = np.array(list(feature_bounds))
        limits = np.array(list(feature_bounds.values()))
        lower, upper = limits[:, :1], limits[:, 1:]
        patterns = Counter(
            map(tuple, _is_out_of_bounds(background[indices], lower, upper).T.tolist())
        )
        scale = (
            leaf_value
            * np.array(list(patterns.values()))[:, None]
            / background.shape[1]
        )
        if len(indices) not in weight_cache:
            weight_cache[len(indices)] = shapley_weights(len(indices))
        weights = weight_cache[len(indices)]
        num_failed = [sum(pattern) for pattern in patterns]
        fails = np.array(list(patterns), float)
        yield _Leaf(
            indices,
            lower,
            upper,
            fails,
            scale * weights[num_failed],
            scale * weights.T[num_failed],
        )


def shapley_weights(num_features: int) -> np.ndarray:
    """Return a matrix of ``_shapley_weight`` for all pairs of counts up to ``num_features``."""
    counts = range(num_features + 1)
    return np.array([[_shapley_weight(a, b) for b in counts] for a in counts])


def _shapley_weight(a: int, b: int) -> float:
    """Return ``(a-1)! b! / (a+b)!``, the fraction of permutations in which a feature is pivotal."""
    return 1 / (a * math.comb(a + b, a)) if a else 0.0


def _is_out_of_bounds(
    values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    return (values <= lower) | (values > upper)


def compute_shapley_values(leaves: Iterable[_Leaf], rows: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a matrix of shape (samples, features)."""
    # A station's empty intervals have identical features, so deduplicate to explain them once.
    unique_rows, inverse_indices = np.unique(rows, axis=0, return_inverse=True)
    values = unique_rows.T.copy()
    result = np.zeros(values.shape)
    for leaf in leaves:
        fails = _is_out_of_bounds(values[leaf.slots], leaf.above, leaf.up_to)
        num_failed = fails.sum(axis=0)
        reachable = leaf.background_fails @ fails == 0
        gains = leaf.background_fails.T @ (leaf.gain[:, num_failed] * reachable)
        result[leaf.slots] += gains - fails * (
            leaf.loss[:, num_failed] * reachable
        ).sum(axis=0)
    return result.T[inverse_indices]


def mean_attributions(
    explained: DataFrame, tree: TreeModel
) -> dict[str, tuple[float, float]]:
    """Return each feature's mean absolute and mean signed attribution, weighted by ``hours``."""
    means = (
        explained.select(
            "hours", posexplode_outer("attributions").alias("slot", "value")
        )
        .filter(F.col("slot").isNotNull())
        .groupBy("slot")
        .agg(
            *[
                expr(f"sum(hours * {value}) / sum(hours)")
                for value in ("abs(value)", "value")
            ]
        )
    )
    by_name = {
        tree.tested_features[i]: (mean_abs, mean)
        for i, mean_abs, mean in means.collect()
    }
    return {name: by_name.get(name, (0.0, 0.0)) for name in tree.features}
