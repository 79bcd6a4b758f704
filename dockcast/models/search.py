"""Results of a cross-validated grid search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Any

from dockcast.models.model import Model


@dataclass(frozen=True)
class Trial:
    """One candidate's hyperparameters and per-fold metrics, including the held-out ``r2``."""

    params: dict[str, Any]
    folds: Sequence[dict[str, Any]]

    @property
    def mean_r2(self) -> float:
        """The unweighted mean of the held-out scores."""
        return fmean(fold["r2"] for fold in self.folds)


@dataclass(frozen=True)
class SearchResult:
    """All trials, the best trial, and its model refitted on the full training set."""

    trials: Sequence[Trial]
    best: Trial
    model: Model

    def rows(self) -> list[dict[str, Any]]:
        """Return one row per trial and fold."""
        return [
            {
                **trial.params,
                **fold,
                "mean_r2": trial.mean_r2,
                "best": trial is self.best,
            }
            for trial in self.trials
            for fold in trial.folds
        ]


def best_trial(trials: Sequence[Trial], tolerance: float = 0.0) -> Trial:
    """Return the first trial whose mean score is within ``tolerance`` of the best."""
    best_score = max(trial.mean_r2 for trial in trials)
    return next(trial for trial in trials if trial.mean_r2 >= best_score - tolerance)
