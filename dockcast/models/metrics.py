"""Evaluation metrics for regression models and classifiers.

Rows are scored once and reduced to additive partial aggregates, so any number of overlapping slices
can be evaluated without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from dockcast.frames import constant
from dockcast.models.model import Inputs, Model

SCORE_PLACES = 3


def r2_score(error: float, variance: float) -> float:
    """Compute R2 from squared error and variance. Constant labels score 1 if exact, else 0."""
    return 1 - error / variance if variance > 0 else float(error == 0)


def aggregate_errors(
    intervals: DataFrame,
    keys: Sequence[str],
    models: Mapping[str, Model | None],
    inputs: Inputs,
) -> DataFrame:
    """Aggregate encoded intervals by ``keys`` and ``model`` for ``compute_regression_metrics``.

    Pass None for a model that could not be fitted; its rows are counted but not scored.
    """
    label_aggs = [
        "sum(hours) AS row_count",
        "sum(hours * label) AS label_sum",
        "sum(hours * pow(label, 2)) AS label_squares",
        "min(label) AS label_min",
        "max(label) AS label_max",
    ]
    error_aggs = [
        (
            F.sum(col("hours") * F.pow(col("label") - model.prediction(inputs), 2))
            if model
            else lit(None)
        )
        for model in models.values()
    ]
    errors_by_model = map_from_arrays(
        constant(list(models), "array<string>"),
        array(*error_aggs).cast("array<double>"),
    )
    stats = intervals.groupBy(*keys).agg(
        *map(expr, label_aggs), errors_by_model.alias("errors")
    )
    model_stats = stats.select("*", explode("errors").alias("model", "squared_error"))
    return model_stats.filter("row_count > 0").drop("errors")


def compute_regression_metrics(
    error_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``label_sum``, ``mse``, ``rmse`` and ``r2`` per model and group."""
    variance = "label_squares / row_count - pow(label_sum / row_count, 2)"
    return (
        error_stats.groupBy("model", *keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "label_sum", "label_squares")
            ],
            expr("sum(squared_error) / sum(row_count) AS mse"),
            expr("min(label_min) = max(label_max) AS constant"),
        )
        .selectExpr(
            "model",
            *keys,
            "row_count",
            "label_sum",
            "mse",
            "sqrt(mse) AS rmse",
            f"if(constant, double(mse = 0), 1 - try_divide(mse, {variance})) AS r2",
        )
    )


def explode_slices(error_stats: DataFrame, slices: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per ``slice`` whose predicate it satisfies."""
    names = array(*[when(predicate, name) for name, predicate in slices.items()])
    return error_stats.withColumn("slice", explode(names)).filter(
        col("slice").isNotNull()
    )


def confusion_by_level(
    predictions: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the binary confusion matrix, accuracy, precision and recall per grouping level.

    A row with a null grouping column is excluded from the levels that use that column.
    """
    columns = list(dict.fromkeys(name for keys in levels.values() for name in keys))
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = [
        expr(
            f"count_if(true_label = {actual} AND predicted_label = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in outcomes.items()
    ]
    valid_predictions = predictions.filter(
        "true_label IN (0, 1) AND predicted_label IN (0, 1)"
    )
    grouping_sets = [
        when(
            expr(" AND ".join(["true", *(f"{name} IS NOT NULL" for name in keys)])),
            struct(
                lit(level).alias("level"),
                *[when(lit(name in keys), col(name)).alias(name) for name in columns],
            ),
        )
        for level, keys in levels.items()
    ]
    return (
        valid_predictions.groupBy(*columns)
        .agg(*counts)
        .select(*outcomes, inline(array_compact(array(*grouping_sets))))
        .groupBy("level", *columns)
        .agg(
            expr("sum(tp + fp + fn + tn) AS row_count"),
            *[F.sum(n).alias(n) for n in outcomes],
        )
        .selectExpr(
            "*",
            "(tp + tn) / row_count AS accuracy",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
        )
    )
