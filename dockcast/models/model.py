"""Fitted models that serialize to a single table row and predict through Spark expressions.

A model refers to its features by name. ``inputs`` maps those names to SQL expressions; a feature
that is missing from the data defaults to 0.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import expr, get

from dockcast.frames import constant, create_small_df
from dockcast.schemas import MODEL_FIELDS, to_ddl
from dockcast.sources.store import save_table

LINEAR, TREE = "linear", "tree"

# Larger trees would compile to methods too long for the JVM to optimize.
MAX_COMPILED_NODES = 200


@dataclass(frozen=True)
class OneHotFlag:
    """A one-hot input that is 1 where an integer column equals ``code`` and 0 otherwise."""

    column: str
    code: int

    def __str__(self) -> str:
        return f"if({self.column} = {self.code}, 1D, 0D)"


Inputs = Mapping[str, str | OneHotFlag]


class Term(NamedTuple):
    """One feature's term in a linear model: ``weight * (value - center) / spread``."""

    feature: str
    center: float
    spread: float
    weight: float


class Node(NamedTuple):
    """A leaf, or a split that sends values at or below ``threshold`` to the left child."""

    node_no: int
    feature: str | None = None
    threshold: float | None = None
    left_no: int | None = None
    right_no: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and weights on standardized features."""

    features: Sequence[str]
    intercept: float
    terms: Sequence[Term]

    def prediction(self, inputs: Inputs) -> Column:
        """Return the predicted demand, using a single array lookup per one-hot encoded column."""
        offset, term_exprs = self.intercept, []
        one_hot_coefs: dict[str, Counter[int]] = defaultdict(Counter)
        for feature, center, scale, weight in self.terms:
            source, coef = inputs.get(feature), weight / scale
            if isinstance(source, str):
                term_exprs.append(f"{coef!r}D * ({source} - {center!r}D)")
                continue
            offset -= coef * center
            if source:
                one_hot_coefs[source.column][source.code] += coef
        for column, coefs in one_hot_coefs.items():
            coefs_sql = ", ".join(f"{coefs[code]!r}D" for code in range(max(coefs) + 1))
            term_exprs.append(f"coalesce(get(array({coefs_sql}), int({column})), 0D)")
        return expr(" + ".join([f"{offset!r}D", *term_exprs]))

    def as_row(self) -> dict[str, Any]:
        """Serialize the model to the fields of a run table row."""
        terms = [term._asdict() for term in self.terms]
        return dict(
            zip(MODEL_FIELDS, (LINEAR, list(self.features), self.intercept, terms, []))
        )


@dataclass(frozen=True)
class TreeModel:
    """A regression tree whose root is node 0."""

    features: Sequence[str]
    nodes: Sequence[Node]

    @cached_property
    def tested_features(self) -> list[str]:
        """The sorted names of the features used in at least one split."""
        return sorted({node.feature for node in self.nodes if node.feature is not None})

    def routes(self) -> Iterator[tuple[Node, list[tuple[Node, str]]]]:
        """Yield each leaf with its decision path of split nodes and directions (``L`` or ``R``)."""
        stack = [(self._node(0), [])]
        while stack:
            node, path = stack.pop()
            if node.feature is None:
                yield node, path
            else:
                stack.append((self._node(node.right_no), [*path, (node, "R")]))
                stack.append((self._node(node.left_no), [*path, (node, "L")]))

    def prediction(self, inputs: Inputs) -> Column:
        """Return the predicted demand."""
        leaf_values = [node.leaf_value for node in self.nodes]
        return get(constant(leaf_values, "array<double>"), self._leaf_index(inputs))

    def leaf_path(self, inputs: Inputs) -> Column:
        """Return a row's decision path from the root as a string of ``L`` and ``R``."""
        paths = {
            leaf.node_no: "".join(side for _, side in path)
            for leaf, path in self.routes()
        }
        paths_by_index = [paths.get(node.node_no) for node in self.nodes]
        return get(constant(paths_by_index, "array<string>"), self._leaf_index(inputs))

    def tested_values(self, inputs: Inputs) -> str:
        """Return SQL for an array of a row's ``tested_features`` values."""
        return f"array({', '.join(str(inputs.get(name, '0D')) for name in self.tested_features)})"

    def as_row(self) -> dict[str, Any]:
        """Serialize the model to the fields of a run table row."""
        nodes = [node._asdict() for node in self.nodes]
        return dict(zip(MODEL_FIELDS, (TREE, list(self.features), 0.0, [], nodes)))

    @cached_property
    def _index_of(self) -> dict[int, int]:
        return {node.node_no: index for index, node in enumerate(self.nodes)}

    def _node(self, node_no: int) -> Node:
        return self.nodes[self._index_of[node_no]]

    def _leaf_index(self, inputs: Inputs) -> Column:
        can_compile = len(self.nodes) <= MAX_COMPILED_NODES
        return expr(
            self._nested_tests(inputs, 0) if can_compile else self._table_walk(inputs)
        )

    def _nested_tests(self, inputs: Inputs, node_no: int) -> str:
        node = self._node(node_no)
        if node.feature is None:
            return str(self._index_of[node_no])
        left, right = (
            self._nested_tests(inputs, child) for child in (node.left_no, node.right_no)
        )
        return f"if({inputs.get(node.feature, '0D')} <= {node.threshold!r}D, {left}, {right})"

    def _table_walk(self, inputs: Inputs) -> str:
        feature_index = {name: index for index, name in enumerate(self.tested_features)}
        node_records = [
            {
                "index": index,
                "slot": feature_index.get(node.feature),
                "threshold": node.threshold,
                "low": self._index_of.get(node.left_no),
                "high": self._index_of.get(node.right_no),
            }
            for index, node in enumerate(self.nodes)
        ]
        schema = "array<struct<index:int,slot:int,threshold:double,low:int,high:int>>"
        nodes_sql = f"from_json('{json.dumps(node_records)}', '{schema}')"
        depth = max(len(path) for _, path in self.routes())
        child_sql = (
            f"{nodes_sql}[if(tested[node.slot] <= node.threshold, node.low, node.high)]"
        )
        traversal_sql = (
            f"aggregate(sequence(1, {depth}), {nodes_sql}[{self._index_of[0]}], "
            f"(node, level) -> if(node.slot IS NULL, node, {child_sql}), node -> node.index)"
        )
        return f"transform(array({self.tested_values(inputs)}), tested -> {traversal_sql})[0]"


Model = LinearModel | TreeModel


def model_from_row(row: Row) -> Model:
    """Deserialize a model from a run table row."""
    if row.algorithm == LINEAR:
        return LinearModel(
            row.features, row.intercept, [Term(*term) for term in row.terms]
        )
    return TreeModel(row.features, [Node(*node) for node in row.nodes])


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model, including its feature names and scaling, as a single-row table."""
    save_table(create_small_df(spark, [model.as_row()], to_ddl(MODEL_FIELDS)), path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    return model_from_row(spark.read.schema(to_ddl(MODEL_FIELDS)).parquet(path).first())
