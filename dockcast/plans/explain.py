"""Jobs that explain a decision tree's test predictions using Shapley values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, explode, expr, inline, lit

from dockcast.frames import (
    run_concurrently,
    constant,
    empty_table,
    materialize,
    create_small_df,
)
from dockcast.models.dataset import explode_hours
from dockcast.models.full_tree import FullTree
from dockcast.models.model import TREE, TreeModel, model_from_row
from dockcast.models.registry import newest_runs
from dockcast.models.shapley import Explainer, sample_background_rows, mean_attributions
from dockcast.models.splits import TEST
from dockcast.operators.demand import HOUR_KEY
from dockcast.plans.features import demand_series, training_set
from dockcast.session import resolve_output_dir
from dockcast.sources.store import save_table
from dockcast.sources.tables import read_table


def _explain_stored_tree(
    spark: SparkSession, data_dir: str
) -> tuple[TreeModel, DataFrame] | None:
    tasks = [
        partial(demand_series, spark, data_dir),
        partial(newest_runs, read_table(spark, data_dir, "model_runs")),
    ]
    series, runs = run_concurrently(spark, tasks)
    tree = model_from_row(runs[TREE]) if TREE in runs else None
    if not (
        tree
        and tree.tested_features
        and (dataset := series.training_set([tree])).train_size
    ):
        return None
    explainer = Explainer(tree, dataset.encoder.inputs, sample_background_rows(dataset))
    return tree, dataset.split(TEST).select(
        *HOUR_KEY,
        "hours",
        explainer.attributions().alias("attributions"),
        lit(explainer.base_value).alias("base_value"),
        tree.prediction(dataset.encoder.inputs).alias("prediction"),
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set SHAP values for each feature that the latest saved tree splits on.

    A row's attributions sum to its prediction minus ``base_value``, the mean prediction over 100
    evenly spaced training rows.
    """
    if not (explanation := _explain_stored_tree(spark, data_dir)):
        schema = (
            "start_station_name string, hour_start timestamp_ntz, feature string, "
            "attribution double, base_value double, prediction double"
        )
        return empty_table(spark, schema)
    tree, shap_df = explanation
    feature_names = constant(tree.tested_features, "array<string>")
    feature_attributions = inline(arrays_zip(feature_names, "attributions")).alias(
        "feature", "attribution"
    )
    hourly_df = explode_hours(shap_df, "attributions", "base_value", "prediction")
    return hourly_df.select(*HOUR_KEY, feature_attributions, "base_value", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest saved tree's features by mean absolute SHAP value on the test set."""
    rows = []
    if explanation := _explain_stored_tree(spark, data_dir):
        tree, shap_df = explanation
        shap_means = mean_attributions(shap_df, tree)
        ranked_features = sorted(
            shap_means, key=lambda name: (-round(shap_means[name][0], 9), name)
        )
        rows = [
            {"feature": name, "rank": rank, "importance": shap_means[name][0]}
            for rank, name in enumerate(ranked_features, start=1)
        ]
    return create_small_df(spark, rows, "feature string, rank int, importance double")


def model_sensitivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a fully grown tree and rank all features by mean absolute SHAP value on the test set.

    Saves the tree, its background sample and the attributions for every test row.
    """
    schema = (
        "feature string, rank int, importance double, mean_attribution double, train_mse double, "
        "test_mse double, mean_prediction double, base_value double"
    )
    output_root = resolve_output_dir(spark, output_dir)
    dataset = training_set(spark, data_dir)
    if not dataset.train_size:
        return empty_table(spark, schema)
    tasks = [
        partial(FullTree.fit, dataset.train(), dataset.encoder),
        partial(
            save_table, sample_background_rows(dataset), f"{output_root}/background"
        ),
    ]
    tree, background_df = run_concurrently(spark, tasks)
    tasks = [
        lambda: materialize(
            tree.predict(dataset.split(TEST), *HOUR_KEY, "hours", "label")
        ),
        lambda: materialize(tree.explain(dataset.split(TEST), background_df)),
        lambda: tree.predict(background_df, "position")
        .agg(avg("prediction"))
        .first()[0],
        lambda: tree.nodes.agg(F.sum("error")).first()[0] / dataset.train_size,
        partial(tree.save, f"{output_root}/model"),
    ]
    predictions_df, attributions_df, base_value, train_mse, _ = run_concurrently(
        spark, tasks
    )
    shap_df = predictions_df.join(attributions_df, list(HOUR_KEY), "left")
    hourly_df = explode_hours(shap_df, "label", "attributions", "prediction")
    metrics_df = predictions_df.selectExpr(
        "sum(hours) AS hours",
        "sum(hours * pow(label - prediction, 2)) / sum(hours) AS test_mse",
        "sum(hours * prediction) / sum(hours) AS mean_prediction",
    )
    by_feature = shap_df.select("hours", explode("attributions")).groupBy("key")
    tasks = [
        by_feature.agg(
            expr("sum(hours * abs(value))"), expr("sum(hours * value)")
        ).collect,
        metrics_df.first,
        partial(save_table, hourly_df, f"{output_root}/attributions"),
    ]
    shap_sums, metrics, _ = run_concurrently(spark, tasks)
    shap_means = dict.fromkeys(dataset.encoder.features, (0.0, 0.0))
    shap_means |= {
        name: (abs_sum / metrics.hours, signed_sum / metrics.hours)
        for name, abs_sum, signed_sum in shap_sums
    }
    model_metrics = {
        "train_mse": train_mse,
        "base_value": base_value,
        **metrics.asDict(),
    }
    ranked_features = sorted(
        shap_means.items(), key=lambda entry: (-entry[1][0], entry[0])
    )
    rows = [
        {
            "feature": name,
            "rank": rank,
            "importance": importance,
            "mean_attribution": signed_mean,
            **model_metrics,
        }
        for rank, (name, (importance, signed_mean)) in enumerate(
            ranked_features, start=1
        )
    ]
    return create_small_df(spark, rows, schema)
