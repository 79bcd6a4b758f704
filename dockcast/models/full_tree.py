"""A regression tree grown until no leaf can be split, on training data of any size.

The tree's size scales with the data, so it is stored as a node table. It is broadcast only if its
measured size is small; otherwise, rows are shuffled to the subtrees they can reach.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, when

from dockcast.frames import constant, materialize, scratch_tables
from dockcast.models import joint_descent
from dockcast.models import nodes as node_table
from dockcast.models.features import NUMERIC_FEATURES, FeatureEncoder
from dockcast.models.growth import BRANCH_ROWS, grow_trees
from dockcast.models.leaf_sums import Sums, with_leaf_sums
from dockcast.models.nodes import NUMBERS, Nodes, feature_slots, x_matrix
from dockcast.operators.demand import HOUR_KEY
from dockcast.sources.store import save_table

EXPLAINED_ROWS = 10_000


@dataclass(frozen=True)
class FullTree:
    """A fully grown tree whose ``nodes`` table includes each split's ``feature`` and ``threshold``.

    A leaf's ``error`` is the sum of squared errors over its training rows.
    """

    encoder: FeatureEncoder
    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        intervals_df: DataFrame,
        encoder: FeatureEncoder,
        branch_rows: int = BRANCH_ROWS,
    ) -> FullTree:
        """Fit on encoded intervals, splitting until a node's rows have identical labels or features."""
        grouped = intervals_df.groupBy(
            feature_slots(encoder), expr("double(label) AS y")
        )
        with scratch_tables(intervals_df.sparkSession) as checkpoint:
            weighted_df = checkpoint(
                grouped.agg(array(F.sum("hours")).alias("weights"))
            )
            nodes_df = grow_trees(weighted_df, checkpoint, branch_rows=branch_rows)
            feature = _feature_name(encoder, col("edge").try_cast("int"))
            threshold = expr(f"if(slot >= {NUMBERS}, 0.5D, edge)")
            annotated_df = nodes_df.withColumns(
                {"feature": feature, "threshold": threshold}
            )
            return cls(encoder, materialize(checkpoint(annotated_df)))

    def save(self, path: str) -> None:
        """Save the node table and the vocabularies that define the feature names."""
        save_table(self.nodes, f"{path}/nodes")
        self.encoder.save(self.nodes.sparkSession, f"{path}/vocabularies")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FullTree:
        """Load a tree written by ``save``."""
        encoder = FeatureEncoder.load(spark, f"{path}/vocabularies")
        return cls(encoder, spark.read.parquet(f"{path}/nodes"))

    def predict(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Score encoded rows, returning ``keep_cols`` plus ``leaf_path`` and ``prediction``."""
        schema = f"{df.select(*keep_cols).schema.toDDL()}, leaf_path string, prediction double"
        args = (
            df.select(*keep_cols, feature_slots(self.encoder)),
            self.nodes,
            _append_predictions,
            schema,
        )
        if node_table.is_small(self.nodes):
            return node_table.with_all_nodes(*args)
        return node_table.with_reached_branches(*args, BRANCH_ROWS)

    def explain(self, intervals_df: DataFrame, background: DataFrame) -> DataFrame:
        """Compute an ``attributions`` map of non-zero Shapley values per encoded interval.

        Shapley values are additive over leaves, so a large tree is processed by subtree and summed.
        """
        features = feature_slots(self.encoder)
        background_matrix = np.array(
            sorted(row.x for row in background.select(features).collect())
        )
        features_df = intervals_df.select(*HOUR_KEY, features)
        # Explaining a row costs far more than shuffling it, so repartition evenly across cores.
        n_cores = features_df.sparkSession.sparkContext.defaultParallelism
        return with_leaf_sums(
            features_df.repartition(
                n_cores * max(1, features_df.rdd.getNumPartitions() // n_cores)
            ),
            self.nodes,
            partial(joint_descent.attributions, background=background_matrix),
            partial(joint_descent.rows_by_leaf, background=background_matrix),
            partial(_append_attributions, names=_names_by_slot(self.encoder)),
            f"{intervals_df.select(*HOUR_KEY).schema.toDDL()}, attributions map<string, double>",
            EXPLAINED_ROWS,
        )


def _names_by_slot(encoder: FeatureEncoder) -> list[list[str]]:
    one_hot = [
        [f"{name}_{value}" for value in values]
        for name, values in encoder.vocabularies.items()
    ]
    return [[name] for name in NUMERIC_FEATURES] + one_hot


def _feature_name(encoder: FeatureEncoder, code: Column) -> Column:
    names = constant(_names_by_slot(encoder), "array<array<string>>")
    return get(names, "slot")[when(col("slot") < NUMBERS, 0).otherwise(code - 1)]


def _append_predictions(rows: pa.Table, nodes: Nodes) -> pa.Table:
    leaves = nodes.leaves(x_matrix(rows))[:, 0]
    with_paths = rows.drop_columns("x").append_column(
        "leaf_path", nodes.table["path"].take(leaves)
    )
    return with_paths.append_column("prediction", [nodes.value[leaves]])


def _append_attributions(
    rows: pa.Table, totals: Sums, names: list[list[str]]
) -> pa.Table:
    totals_by_name = {
        names[slot][max(code - 1, 0)]: total for (slot, code), total in totals.items()
    }
    features = sorted(totals_by_name)
    values = (
        np.array([totals_by_name[name] for name in features]).reshape(-1, len(rows)).T
    )
    row_ids, feature_ids = np.nonzero(values)
    offsets = row_ids.searchsorted(np.arange(len(rows) + 1)).astype(np.int32)
    keys = pa.array(features, pa.string()).take(feature_ids)
    maps = pa.MapArray.from_arrays(offsets, keys, values[row_ids, feature_ids])
    return rows.append_column("attributions", maps).filter(np.diff(offsets) > 0)
