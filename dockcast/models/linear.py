"""Least-squares regression on standardized features.

Spark aggregates the rows into moments; only that feature-by-feature system is solved in Python.
Spark ML's ``LinearRegression`` does not support non-negative weights, has no unique solution for
collinear one-hot features, and would rescan the data for every fold and candidate.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np

from dockcast.models.dataset import TrainingSet
from dockcast.models.metrics import r2_score
from dockcast.models.model import LinearModel, Term
from dockcast.models.moments import Moments, compute_moments
from dockcast.models.search import SearchResult, Trial, best_trial

PARAM_GRID = (
    {"fit_intercept": True, "positive": True},
    {"fit_intercept": True, "positive": False},
    {"fit_intercept": False, "positive": True},
    {"fit_intercept": False, "positive": False},
)

# Candidates whose mean R-squared differs by less than this are treated as tied.
SCORE_TOLERANCE = 1e-9
# Eigenvalues below this fraction of the largest are treated as exact collinearity.
RANK_TOLERANCE = 1e-11


def fit_linear(
    moments: Moments,
    features: Sequence[str],
    fit_intercept: bool = True,
    positive: bool = False,
) -> LinearModel:
    """Fit a least-squares model, choosing the minimum-norm solution if there are several.

    Features are centred even without an intercept. Constant features get a weight of 0.
    """
    covariance = moments.covariance
    stddevs = np.sqrt(np.maximum(np.diag(covariance)[:-1], 0))
    has_variance = stddevs > 0
    scale = np.where(has_variance, stddevs, 1.0)
    gram = (covariance[:-1, :-1] / np.outer(scale, scale))[
        np.ix_(has_variance, has_variance)
    ]
    target = (covariance[:-1, -1] / scale)[has_variance]
    weights = np.zeros(len(features))
    if has_variance.any():
        weights[has_variance] = (
            solve_nonnegative(gram, target) if positive else _solve(gram, target)
        )
    term_params = (moments.center[:-1].tolist(), scale.tolist(), weights.tolist())
    intercept = float(moments.center[-1]) if fit_intercept else 0.0
    return LinearModel(
        features, intercept, [Term(*term) for term in zip(features, *term_params)]
    )


def mean_squared_error(model: LinearModel, moments: Moments) -> float:
    """Compute a linear model's MSE from ``moments``, without rescanning the data."""
    center = np.array([term.center for term in model.terms] + [model.intercept])
    residual_weights = np.array(
        [-term.weight / term.spread for term in model.terms] + [1.0]
    )
    bias = residual_weights @ (moments.center - center)
    return max(
        float(residual_weights @ moments.covariance @ residual_weights + bias**2), 0.0
    )


def tune_linear(data: TrainingSet) -> SearchResult:
    """Cross-validate the parameter grid and refit the best candidate in one pass over the data."""
    features = data.encoder.features
    folds = dict(sorted(compute_moments(data.train(), data.encoder, "fold").items()))
    train_moments = {
        fold: _sum_moments(m for k, m in folds.items() if k != fold) for fold in folds
    }

    def score_fold(params: dict, fold: int) -> dict:
        mse = mean_squared_error(
            fit_linear(train_moments[fold], features, **params), folds[fold]
        )
        r2 = r2_score(mse, float(folds[fold].covariance[-1, -1]))
        return {"fold": fold, "fold_rows": int(folds[fold].count), "r2": r2}

    trials = [
        Trial(params, [score_fold(params, fold) for fold in folds])
        for params in PARAM_GRID
    ]
    best = best_trial(trials, SCORE_TOLERANCE)
    return SearchResult(
        trials, best, fit_linear(_sum_moments(folds.values()), features, **best.params)
    )


def _sum_moments(moments: Iterable[Moments]) -> Moments:
    return reduce(operator.add, moments)


def _solve(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(gram, rcond=RANK_TOLERANCE, hermitian=True) @ target


def solve_nonnegative(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS on the normal equations with the Lawson-Hanson (1974) active-set method.

    A small ridge penalty spreads weight across collinear features, as the minimum norm requires.
    It is only used to select features; their weights are then recomputed without it.
    """
    n_features = len(target)
    ridge_gram = gram + 1e-9 * np.eye(n_features)
    tolerance = 1e-14 * np.abs(target).max()
    weights = np.zeros(n_features)
    selected = np.zeros(n_features, dtype=bool)
    for _ in range(10 * n_features):
        neg_gradient = np.where(selected, 0.0, target - ridge_gram @ weights)
        if neg_gradient.max() <= tolerance:
            break
        selected[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(n_features)
            candidate[selected] = np.linalg.solve(
                ridge_gram[np.ix_(selected, selected)], target[selected]
            )
            infeasible = np.flatnonzero(candidate < 0)
            if not infeasible.size:
                break
            step_sizes = weights[infeasible] / (
                weights[infeasible] - candidate[infeasible]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            selected[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    unregularized = np.zeros(n_features)
    unregularized[selected] = _solve(gram[np.ix_(selected, selected)], target[selected])
    return unregularized if unregularized.min() >= 0 else weights
