"""Tests for fitted tree and forest models and their Shapley values."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from dockcast.models import model as model_module
from dockcast.models.dataset import explode_hours
from dockcast.models.full_tree import FullTree
from dockcast.plans import evaluation, explain, features
from dockcast.plans.features import training_set
from tests import odd_tables
from tests import plain_models as plain
from tests.support import at, add_row_numbers, make_ride, write_tables


def to_sorted_pandas(df) -> pd.DataFrame:
    return plain.sort_by_key(df.toArrow().to_pandas())


def compute_two_means_mse(hours_pdf: pd.DataFrame) -> float:
    group_means = hours_pdf.label.groupby(hours_pdf.duration > 0).transform("mean")
    return float(((hours_pdf.label - group_means) ** 2).mean())


def sample_background(hours_pdf: pd.DataFrame) -> pd.DataFrame:
    train_count = (hours_pdf.split == "train").sum()
    return plain.build_feature_matrix(hours_pdf).iloc[
        [i * train_count // 100 for i in range(100)]
    ]


def tree_to_model_run(tree: FullTree) -> dict:
    nodes = sorted(tree.nodes.collect(), key=lambda node: node.path)
    index_by_path = {node.path: i for i, node in enumerate(nodes)}
    node_records = [
        {name: node[name] for name in ("feature", "threshold", "leaf_value")}
        | {
            "node_no": index_by_path[node.path],
            "left_no": index_by_path.get(f"{node.path}L"),
        }
        | {"right_no": index_by_path.get(f"{node.path}R")}
        for node in nodes
    ]
    return {
        "algorithm": "tree",
        "features": tree.encoder.features,
        "nodes": node_records,
    }


def make_hourly_rides(hour_offsets, **field_factories) -> list[dict]:
    start = at("2023-02-01 00:10")
    return add_row_numbers(
        make_ride(
            str(start + timedelta(hours=hour)),
            **{k: factory(hour) for k, factory in field_factories.items()},
        )
        for hour in hour_offsets
    )


@pytest.mark.parametrize("compiled_nodes", [0, 1000])
def test_compiled_and_uncompiled_trees_match_reference(
    spark, sample_dir, monkeypatch, compiled_nodes
):
    monkeypatch.setattr(model_module, "MAX_COMPILED_NODES", compiled_nodes)
    run = plain.get_latest_runs(sample_dir)["tree"]
    tree = model_module.TreeModel(
        run["features"], [model_module.Node(**node) for node in run["nodes"][::-1]]
    )
    dataset = training_set(spark, sample_dir)
    result_pdf = to_sorted_pandas(
        explode_hours(
            dataset.stretches,
            tree.prediction(dataset.encoder.inputs).alias("prediction"),
        )
    )
    expected = plain.predict(
        run, plain.build_feature_matrix(plain.station_hours(sample_dir))
    )
    assert list(result_pdf.prediction) == list(expected)


def test_one_hot_encodes_high_cardinality_conditions(spark, tmp_path):
    rides = make_hourly_rides(range(7200), condition=lambda hour: f"Kind {hour:04}")
    runs = [odd_tables.make_linear_run("l"), odd_tables.make_tree_run("t")]
    input_dir = write_tables(tmp_path, training_input=rides, model_runs=runs)
    assert evaluation.regression_metrics(spark, input_dir).count() == 6
    checks_df = features.impute_and_encode(spark, input_dir).selectExpr(
        "size(condition_flags) = 5040",
        "array_position(condition_flags, 1) = if(split = 'train', int(right(condition, 4)) + 1, 0)",
    )
    assert checks_df.distinct().collect() == [(True, True)]


def test_attributions_match_exact_shapley_values(spark, filled_dir):
    hours_pdf = plain.station_hours(filled_dir)
    run = plain.get_latest_runs(filled_dir)["tree"]
    x_test = plain.build_feature_matrix(hours_pdf)[
        hours_pdf.split == "test"
    ].reset_index(drop=True)
    result_pdf = explain.shap_values(spark, filled_dir).toArrow().to_pandas()
    predictions_pdf = result_pdf.groupby(plain.KEY_COLUMNS).first().reset_index()
    attributions_pdf = result_pdf.pivot(
        index=plain.KEY_COLUMNS, columns="feature", values="attribution"
    )
    np.testing.assert_allclose(predictions_pdf.prediction, plain.predict(run, x_test))
    np.testing.assert_allclose(
        predictions_pdf.base_value,
        plain.predict(run, sample_background(hours_pdf)).mean(),
    )
    np.testing.assert_allclose(
        attributions_pdf.sum(axis=1),
        predictions_pdf.prediction - predictions_pdf.base_value,
        atol=1e-12,
    )
    for i in predictions_pdf.drop_duplicates("prediction").index:
        expected = plain.compute_shapley_values(
            run, x_test.iloc[i], sample_background(hours_pdf)
        )
        assert attributions_pdf.iloc[i].to_dict() == pytest.approx(expected, abs=1e-12)

    ranking_pdf = (
        explain.feature_importance(spark, filled_dir).toPandas().sort_values("rank")
    )
    importance = attributions_pdf.abs().mean().reindex(run["features"], fill_value=0)
    assert list(ranking_pdf.feature) == sorted(
        importance.index, key=lambda feature: (-round(importance[feature], 9), feature)
    )
    np.testing.assert_allclose(
        ranking_pdf.importance, importance[ranking_pdf.feature], atol=1e-12
    )


def test_single_leaf_tree_has_no_attributions(spark, tmp_path):
    single_leaf_run = odd_tables.make_tree_run(
        "leaf", nodes=[{"node_no": 0, "leaf_value": 1.0}]
    )
    input_dir = write_tables(
        tmp_path,
        training_input=add_row_numbers(odd_tables.rides()),
        model_runs=[single_leaf_run],
    )
    assert explain.shap_values(spark, input_dir).isEmpty()
    assert explain.feature_importance(spark, input_dir).isEmpty()


def test_sensitivity_metrics_match_saved_artifacts(spark, filled_dir, tmp_path):
    hours_pdf = plain.station_hours(filled_dir)
    x = plain.build_feature_matrix(hours_pdf)
    train_mask = hours_pdf.split == "train"
    test_mask = hours_pdf.split == "test"
    ranking_df = explain.model_sensitivity(spark, filled_dir, str(tmp_path))
    result_pdf = ranking_df.toPandas().set_index("feature")
    predictions = plain.predict(
        tree_to_model_run(FullTree.load(spark, f"{tmp_path}/model")), x
    )
    metrics = result_pdf.iloc[0]
    assert metrics.train_mse == pytest.approx(
        plain.scores(hours_pdf.label[train_mask], predictions)["mse"]
    )
    assert metrics.train_mse <= compute_two_means_mse(hours_pdf[train_mask])
    assert metrics.test_mse == pytest.approx(
        plain.scores(hours_pdf.label[test_mask], predictions)["mse"]
    )
    assert metrics.mean_prediction == pytest.approx(predictions[test_mask].mean())
    assert metrics.base_value == pytest.approx(
        predictions[sample_background(hours_pdf).index].mean()
    )
    assert result_pdf.mean_attribution.sum() == pytest.approx(
        metrics.mean_prediction - metrics.base_value
    )

    attribution_maps = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/attributions")
    ).attributions
    attributions_pdf = pd.DataFrame(
        [dict(entries or []) for entries in attribution_maps]
    ).fillna(0)
    np.testing.assert_allclose(
        attributions_pdf.sum(axis=1),
        predictions[test_mask] - metrics.base_value,
        atol=1e-10,
    )
    importance = attributions_pdf.abs().mean()
    np.testing.assert_allclose(
        result_pdf.importance[x.columns], importance.reindex(x.columns, fill_value=0)
    )
    assert list(result_pdf.sort_values("rank").index) == sorted(
        x, key=lambda feature: (-result_pdf.importance[feature], feature)
    )
    assert spark.read.parquet(f"{tmp_path}/background").count() == 100
