"""Exact top-k inner-product search with one ball tree per shard (Ram and Gray, 2012).

Scores within a ball with centre c and radius r are bounded above by q.c + |q| r, so a node is
pruned if its bound is below the query's current kth score. Shards are searched in waves of
increasing size, each using the kth scores from all earlier shards as its initial thresholds. Each
task builds one shard's tree and streams the queries through it in batches, regardless of the size
of either table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from dockcast.frames import empty_table, materialize
from dockcast.llm.vectors import (
    VectorShards,
    as_matrix,
    checked_score,
    exact_products,
    row_norms,
    prepare_vectors,
)

HITS_SCHEMA = "query_id long, vec_id long, score long"
NO_SCORE = -(2**63)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; extra columns are ignored. Self-matches
    are excluded, ties are broken by the smaller id, and a query has fewer than ``k`` results only
    if there are too few candidates. Rows with a null id or vector are dropped, rows are
    deduplicated by id, and shorter vectors are zero-padded. The result is empty if either input is.
    Vectors may be of any size, but the job fails if a returned score overflows 64 bits.
    """
    queries = prepare_vectors(queries)
    shards = VectorShards.of(prepare_vectors(candidates), shard_rows)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    search_fn = partial(search_shard, k=k, leaf_rows=leaf_rows)
    top_k = empty_table(queries.sparkSession, f"{HITS_SCHEMA}, rank int")
    for wave in shards.waves():
        kth_scores = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS kth"
        )
        hits = shards.visit(
            wave, queries.join(kth_scores, "vec_id", "left"), search_fn, HITS_SCHEMA
        )
        hits = hits.unionByName(top_k.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k = materialize(hits.filter(col("rank") <= k))
    return top_k.select("query_id", "rank", "vec_id", checked_score("score"))


@dataclass(frozen=True)
class BallTreeNode:
    """Ball tree node whose shard ``rows`` all lie within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallTreeNode, ...]

    @classmethod
    def around(
        cls, points: np.ndarray, row_indices: np.ndarray, leaf_rows: int
    ) -> BallTreeNode:
        """Build a subtree by splitting at the median along the axis between two distant points.

        The split is balanced even if all points are identical.
        """
        node_points = points[row_indices].astype(np.float64)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        children = ()
        if len(row_indices) > leaf_rows:
            pivot = node_points[distances.argmax()]
            split_axis = (
                node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                - pivot
            )
            splits = np.array_split(
                row_indices[np.argsort(node_points @ split_axis)], 2
            )
            children = tuple(cls.around(points, split, leaf_rows) for split in splits)
        return cls(row_indices, centre, distances.max(), children)

    def bounds(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score in this node, with a rounding margin."""
        margin = 1e-9 * (self.radius + np.linalg.norm(self.centre))
        return vectors @ self.centre + norms * (self.radius + margin)


def search_shard(
    shard: pa.Table, queries: Iterator[pa.RecordBatch], k: int, leaf_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits in one shard that score at least its current ``kth``."""
    vec_ids = shard["vec_id"].to_numpy()
    points = as_matrix(shard["vector"])
    root = BallTreeNode.around(points, np.arange(len(points)), leaf_rows)
    point_norms = row_norms(points)
    for batch in queries:
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = as_matrix(batch["vector"], points.shape[1])
        kth_scores = batch["kth"].fill_null(NO_SCORE).to_numpy().copy()
        query_norms = row_norms(query_vectors)
        top_scores = np.full((len(batch), k), NO_SCORE)
        top_ids = np.zeros((len(batch), k), np.int64)
        for leaf, active in iter_candidate_leaves(root, query_vectors, kth_scores):
            norm_products = np.outer(query_norms[active], point_norms[leaf.rows])
            scores = exact_products(
                query_vectors[active], points[leaf.rows], norm_products
            )
            scores[query_ids[active, None] == vec_ids[leaf.rows]] = NO_SCORE
            meets_threshold = scores.max(axis=1) >= kth_scores[active]
            active = active[meets_threshold]
            scores = scores[meets_threshold]
            ids = np.hstack(
                [top_ids[active], np.broadcast_to(vec_ids[leaf.rows], scores.shape)]
            )
            scores = np.hstack([top_scores[active], scores])
            order = np.lexsort((ids, ~scores), axis=1)[:, :k]
            top_ids[active] = np.take_along_axis(ids, order, axis=1)
            top_scores[active] = np.take_along_axis(scores, order, axis=1)
            kth_scores[active] = np.maximum(kth_scores[active], top_scores[active, -1])
        is_hit = (top_scores > NO_SCORE) & (top_scores >= kth_scores[:, None])
        columns = [query_ids[is_hit.nonzero()[0]], top_ids[is_hit], top_scores[is_hit]]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def iter_candidate_leaves(
    root: BallTreeNode, vectors: np.ndarray, kth_scores: np.ndarray
) -> Iterator[tuple[BallTreeNode, np.ndarray]]:
    """Yield leaves in best-first order, each with the queries whose top k it could still improve.

    The caller increases ``kth_scores`` in place between leaves, which prunes the remaining nodes.
    """
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    tiebreaker = count()
    frontier = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(vectors)),
            root.bounds(vectors, norms),
        )
    ]
    while frontier:
        _, _, node, active, bounds = heapq.heappop(frontier)
        active = active[bounds >= kth_scores[active]]
        if not len(active):
            continue
        if not node.halves:
            yield node, active
        for child in node.halves:
            bounds = child.bounds(vectors[active], norms[active])
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
