"""Dense, single-machine reference implementations for validating the Spark model jobs."""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

from dockcast.models.features import NUMERIC_FEATURES
from dockcast.plans.demand_sql import TRAINING_STATION_HOURS
from dockcast.plans.features_sql import RANDOM_SPLIT
from dockcast.schemas import HOUR_START, STATION
from tests.plain_readers import parse_request_instances
from tests.support import Record, read_rows, run_sql

KEY_COLUMNS = [STATION, HOUR_START]
LINEAR_GRID = [(True, True), (True, False), (False, True), (False, False)]


def sort_by_key(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(KEY_COLUMNS, ignore_index=True)


def assign_splits(hours_df: pd.DataFrame) -> pd.DataFrame:
    hours_df = sort_by_key(hours_df).rename(columns={"bike_undocked": "label"})
    train_size = int(0.7 * len(hours_df))
    validation_size = int(0.15 * len(hours_df))
    sizes = [train_size, validation_size, len(hours_df) - train_size - validation_size]
    return hours_df.assign(
        split=np.repeat(["train", "validation", "test"], sizes),
        station_freq=hours_df.groupby(STATION)[STATION].transform("size"),
    )


@cache
def station_hours(data_dir: str) -> pd.DataFrame:
    """Return training station-hours sorted by key, with ``split`` and ``random_split`` columns."""
    hours_df = assign_splits(run_sql(data_dir, TRAINING_STATION_HOURS).to_pandas())
    return hours_df.assign(
        random_split=sort_by_key(run_sql(data_dir, RANDOM_SPLIT).to_pandas()).split
    )


def build_feature_matrix(
    hours_df: pd.DataFrame, categorical_columns=("day_name", "condition")
) -> pd.DataFrame:
    features_df = hours_df[[*NUMERIC_FEATURES, *categorical_columns]]
    encoded_df = pd.get_dummies(
        features_df, columns=list(categorical_columns), drop_first=True
    )
    return encoded_df.astype(float).fillna(0)


def cohort(hours_df: pd.DataFrame, name: str, size: int) -> list[str]:
    counts = hours_df[STATION].value_counts()
    sign = -1 if name == "most" else 1
    return sorted(counts.index, key=lambda station: (sign * counts[station], station))[
        :size
    ]


def fit_least_squares(
    x: pd.DataFrame, y: pd.Series, fit_intercept=True, positive=False
):
    """Fit by SVD, or projected gradient descent if ``positive``; return a prediction function."""
    non_constant = x.min() < x.max()
    mean = x.mean()
    scale = x.std(ddof=0).where(non_constant, 1)
    x_scaled = ((x - mean) / scale * non_constant).to_numpy()
    y_centered = (y - y.mean()).to_numpy()
    if positive:
        weights = _run_projected_gradient_descent(
            x_scaled.T @ x_scaled / len(x), x_scaled.T @ y_centered / len(x)
        )
    else:
        weights = np.linalg.lstsq(x_scaled, y_centered, rcond=1e-9)[0]
    return lambda df: ((df - mean) / scale) @ weights + (
        y.mean() if fit_intercept else 0
    )


def _run_projected_gradient_descent(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    weights = np.zeros(len(target))
    for _ in range(200_000):
        previous = weights
        weights = np.maximum(weights + step_size * (target - gram @ weights), 0)
        if np.abs(weights - previous).max() < 1e-15:
            break
    return weights


def scores(labels: pd.Series, predictions: pd.Series) -> Record:
    if labels.empty:
        return {"row_count": 0, "mse": None, "r2": None}
    mse = float(((labels - predictions[labels.index]) ** 2).mean())
    r2 = (
        float(mse == 0)
        if labels.nunique() == 1
        else float(1 - mse / labels.var(ddof=0))
    )
    return {"row_count": len(labels), "mse": mse, "r2": r2}


def cross_validate_linear(
    x: pd.DataFrame, y: pd.Series
) -> dict[tuple[bool, bool], list[float]]:
    def score_fold(fold, params) -> float:
        predict = fit_least_squares(x.drop(fold), y.drop(fold), *params)
        return scores(y[fold], predict(x.loc[fold]))["r2"]

    folds = np.array_split(x.index.to_numpy(), 5)
    return {
        params: [score_fold(fold, params) for fold in folds] for params in LINEAR_GRID
    }


def select_best_params(
    fold_scores: dict[tuple[bool, bool], list[float]],
) -> tuple[bool, bool]:
    best_score = max(map(np.mean, fold_scores.values()))
    return next(
        params for params, r2 in fold_scores.items() if np.mean(r2) >= best_score - 1e-9
    )


def predict_one(run: Record, features: Record) -> float:
    if run["algorithm"] == "linear":
        return run["intercept"] + sum(
            term["weight"]
            * (features.get(term["feature"], 0) - term["center"])
            / term["spread"]
            for term in run["terms"]
        )
    return float(predict(run, pd.DataFrame([features]))[0])


def predict(run: Record, x: pd.DataFrame) -> pd.Series:
    if run["algorithm"] == "linear":
        return predict_one(run, x)
    nodes = {node["node_no"]: node for node in run["nodes"]}
    columns = {
        name: x[name].to_numpy() if name in x else np.zeros(len(x))
        for name in run["features"]
    }
    predictions = np.zeros(len(x))

    def traverse(node: Record, row_indices: np.ndarray) -> None:
        if node["feature"] is None:
            predictions[row_indices] = node["leaf_value"]
        elif row_indices.size:
            left_mask = columns[node["feature"]][row_indices] <= node["threshold"]
            traverse(nodes[node["left_no"]], row_indices[left_mask])
            traverse(nodes[node["right_no"]], row_indices[~left_mask])

    traverse(nodes[0], np.arange(len(x)))
    return pd.Series(predictions, x.index)


def compute_shapley_values(
    run: Record, row: pd.Series, background: pd.DataFrame
) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every feature coalition."""
    features = sorted({node["feature"] for node in run["nodes"]} - {None})
    coalitions = [
        frozenset(coalition)
        for n in range(len(features) + 1)
        for coalition in combinations(features, n)
    ]
    masks = np.array(
        [[name in coalition for name in features] for coalition in coalitions]
    )
    background_values = background.reindex(columns=features, fill_value=0).to_numpy()
    masked_inputs = np.where(
        masks[:, None],
        row.reindex(features, fill_value=0).to_numpy(),
        background_values,
    )
    predictions = predict(
        run, pd.DataFrame(masked_inputs.reshape(-1, len(features)), columns=features)
    )
    coalition_values = dict(
        zip(
            coalitions, predictions.to_numpy().reshape(len(coalitions), -1).mean(axis=1)
        )
    )
    return {
        name: sum(
            (coalition_values[coalition | {name}] - coalition_values[coalition])
            / math.comb(len(features) - 1, len(coalition))
            for coalition in coalitions
            if name not in coalition
        )
        / len(features)
        for name in features
    }


def read_demand_runs(data_dir: str) -> list[Record]:
    return [
        run
        for run in read_rows(data_dir, "model_runs")
        if run["model_name"] == "station_demand"
    ]


def served_run(data_dir: str) -> Record | None:
    registered_runs = [
        run for run in read_demand_runs(data_dir) if run["model_version"] is not None
    ]
    return max(
        registered_runs,
        key=lambda run: (run["model_version"], run["run_id"]),
        default=None,
    )


def get_latest_runs(data_dir: str) -> dict[str, Record]:
    runs = sorted(
        read_demand_runs(data_dir), key=lambda run: (run["finished_at"], run["run_id"])
    )
    return {run["algorithm"]: run for run in runs}


def reference_api_responses(data_dir: str) -> list[Record]:
    run, responses = served_run(data_dir), []
    for request in {
        r["request_id"]: r for r in read_rows(data_dir, "score_requests")
    }.values():
        if run and request["channel"] == "api":
            instances = parse_request_instances(request["body"], run["features"])
            if isinstance(instances, str):
                results = [(0, None, instances)]
            else:
                results = [
                    (n, predict_one(run, instance), None)
                    for n, instance in enumerate(instances, 1)
                ]
            responses += [
                {name: request[name] for name in ("request_id", "received_at")}
                | {"model_version": run["model_version"]}
                | dict(zip(("instance_no", "prediction", "error"), result))
                for result in results
            ]
    return responses


def compute_scorecard(hours_df: pd.DataFrame, predictions: pd.Series) -> Record:
    test_df = hours_df[hours_df.split == "test"]
    subsets = {
        "train": hours_df[hours_df.split == "train"],
        "val": hours_df[hours_df.split == "validation"],
        "test": test_df,
        **{
            name: test_df[test_df[STATION].isin(cohort(test_df, name, 10))]
            for name in ("most", "least")
        },
    }
    metrics = {name: scores(df.label, predictions) for name, df in subsets.items()}
    scorecard = {
        f"{split}_{metric}": metrics[split][metric]
        for split in ("val", "test")
        for metric in ("mse", "r2")
    }
    scorecard |= {
        "train_mse": metrics["train"]["mse"],
        "r2_most": metrics["most"]["r2"],
        "r2_least": metrics["least"]["r2"],
    }
    return {name: value and round(value, 3) for name, value in scorecard.items()}


def select_best_algorithm(scorecards: dict[str, Record]) -> str:
    r2_gaps = {
        name: round(abs(scorecard["r2_most"] - scorecard["r2_least"]), 3)
        for name, scorecard in scorecards.items()
    }
    if r2_gaps["linear"] < r2_gaps["tree"]:
        return "linear"
    return (
        "tree"
        if scorecards["tree"]["test_r2"] > scorecards["linear"]["test_r2"]
        else "linear"
    )
