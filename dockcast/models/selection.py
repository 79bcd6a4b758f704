"""Model selection between linear and tree models, by station bias and then goodness of fit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dockcast.frames import materialize
from dockcast.models.metrics import (
    SCORE_PLACES,
    aggregate_errors,
    compute_regression_metrics,
    explode_slices,
)
from dockcast.models.model import LINEAR, TREE, Inputs, Model
from dockcast.models.splits import TEST, TRAIN, VALIDATION
from dockcast.operators.ordering import get_cohort_members
from dockcast.schemas import STATION

BIAS_COHORT_SIZE = 10

# Maps each score name to its (slice, metric) pair.
SCORES = {
    "train_mse": (TRAIN, "mse"),
    "val_mse": (VALIDATION, "mse"),
    "val_r2": (VALIDATION, "r2"),
    "test_mse": (TEST, "mse"),
    "test_r2": (TEST, "r2"),
    "r2_most": ("most", "r2"),
    "r2_least": ("least", "r2"),
}


@dataclass(frozen=True)
class Scorecard:
    """A model's metrics, rounded to three decimal places. Metrics for an empty split are None."""

    train_mse: float | None
    val_mse: float | None
    val_r2: float | None
    test_mse: float
    test_r2: float
    r2_most: float
    r2_least: float

    @property
    def gap(self) -> float:
        """The absolute R2 difference between the most and least frequent test stations."""
        return round(abs(self.r2_most - self.r2_least), SCORE_PLACES)


def compute_scorecards(
    intervals: DataFrame, models: Mapping[str, Model], inputs: Inputs
) -> dict[str, Scorecard]:
    """Evaluate all models on all splits and both station cohorts in one pass over the intervals."""
    stats = materialize(aggregate_errors(intervals, [STATION, "split"], models, inputs))
    is_test = col("split") == TEST
    test_counts = stats.filter(is_test & (col("model") == next(iter(models))))
    cohorts = get_cohort_members(test_counts, STATION, "row_count", BIAS_COHORT_SIZE)
    slices = {
        **{name: col("split") == name for name in (TRAIN, VALIDATION, TEST)},
        "most": is_test & col("in_most"),
        "least": is_test & col("in_least"),
    }
    scores = compute_regression_metrics(
        explode_slices(stats.join(cohorts, STATION, "left"), slices), ["slice"]
    )
    pivoted = scores.groupBy("model").agg(
        *[
            expr(
                f"bround(max(if(slice = '{subset}', {metric}, NULL)), {SCORE_PLACES}) AS {name}"
            )
            for name, (subset, metric) in SCORES.items()
        ]
    )
    return {
        row.model: Scorecard(**{key: row[key] for key in SCORES})
        for row in pivoted.collect()
    }


def choose_algorithm(scorecards: Mapping[str, Scorecard]) -> str:
    """Choose the tree if its bias gap is no larger and its test R2 is higher, otherwise linear."""
    linear = scorecards[LINEAR]
    tree = scorecards[TREE]
    return TREE if tree.gap <= linear.gap and tree.test_r2 > linear.test_r2 else LINEAR
