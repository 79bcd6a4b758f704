"""Tests for hard-negative mining against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from dockcast.llm import hard_negatives as mining
from dockcast.llm.hard_negatives import AngleIndex, NegativeMiner, AngleRings
from dockcast.llm.vectors import row_norms

CONFLICTING_COLUMNS = (
    "shard tile visits norm angles windows window rank score low high anchor_id".split()
)


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, label string, vector array<long>"
    )
    return vectors_df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def reference_triplets(anchors, rows, miner):
    by_id = {vec_id: (label, vector) for vec_id, label, vector in rows}
    triplets = []
    for anchor in anchors:
        label, anchor_vector = by_id[anchor]
        scores = {
            i: sum(a * b for a, b in zip(anchor_vector, v))
            for i, (_, v) in by_id.items()
        }
        ranked = sorted(by_id.keys() - {anchor}, key=lambda i: (-scores[i], i))
        positives = [i for i in ranked if by_id[i][0] == label][: miner.positives]
        for positive_rank, positive in enumerate(positives, start=1):
            low, high = (
                p * scores[positive] for p in (miner.low_percent, miner.high_percent)
            )
            negatives = [
                i
                for i in ranked
                if by_id[i][0] != label and low <= 100 * scores[i] <= high
            ]
            triplets += [
                (anchor, positive, rank, i, scores[positive], scores[i], positive_rank)
                for rank, i in enumerate(negatives[: miner.negatives], start=1)
            ]
    return sorted(triplets)


def compute_score_bounds(points, anchor, n_references=16):
    angles = mining.compute_angles(
        mining.select_reference_directions(points[::-1], n_references), points
    )
    norms = row_norms(points)
    return mining.score_bounds(angles[anchor], angles.T, norms * norms[anchor])


def find_candidate_rows(points, window, n_references=16, size=mining.RING_ROWS):
    angles = mining.compute_angles(
        mining.select_reference_directions(points[::-1], n_references), points
    )
    norms = row_norms(points)
    return AngleRings.of(angles.T, norms, size).reaching(
        angles[0], norms[0], np.array([window])
    )


@pytest.mark.parametrize("spread", [3, 2**29])
def test_sharded_mining_matches_reference_with_ties_and_skew(spark, spread):
    rng = np.random.default_rng(11)
    vectors = rng.integers(-spread, spread, (900, 5))
    vectors[::3] = vectors[0]
    rows = list(
        zip(range(900), rng.choice(list("aaabcd"), 900).tolist(), vectors.tolist())
    )
    miner = NegativeMiner(positives=3, negatives=4, references=6, shard_rows=400)
    vectors_df = table(spark, rows)
    triplets_df = miner.mine(vectors_df.filter("vec_id % 20 = 0"), vectors_df)
    expected = reference_triplets(range(0, 900, 20), rows, miner)
    assert len(expected) > 400 and sorted(triplets_df.collect()) == expected


def test_handles_edge_case_rows_and_window_boundaries(spark):
    boundary_rows = [(10 + score, "b", [score]) for score in (29, 30, 90, 91)]
    valid_rows = [
        (1, "a", [1]),
        (2, "a", [100, 7]),
        (3, "a", []),
        (4, "a", [-5, 0, 2]),
        *boundary_rows,
    ]
    valid_rows += [
        (5, "b", [0, 0]),
        (6, "alone", [-3]),
        (2**62, "b", [30] + [1] * 5_000),
    ]
    invalid_rows = [
        (7, None, [50]),
        (8, "b", None),
        (9, "b", [50, None]),
        (None, "b", [50]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows + valid_rows[:2])
    miner = NegativeMiner()
    triplets = sorted(miner.mine(vectors_df, vectors_df).collect())
    assert triplets == reference_triplets(
        [vec_id for vec_id, _, _ in valid_rows], valid_rows, miner
    )
    assert [row.negative_id for row in triplets if row[:2] == (1, 2)] == [
        100,
        40,
        2**62,
    ]


def test_returns_empty_without_candidates_and_rejects_invalid_window(spark):
    vectors_df = table(spark, [(1, "a", [0]), (2, "a", [])])
    assert NegativeMiner().mine(vectors_df, vectors_df).isEmpty()
    assert NegativeMiner().mine(vectors_df, vectors_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="window"):
        NegativeMiner(low_percent=95)


@settings(max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=12),
    st.sampled_from([1, 1_000_003, 2**60]),
    st.integers(0, 4),
)
def test_bounds_contain_exact_score_for_nearly_parallel_vectors(
    directions, scale, n_references
):
    rows = [
        [x * scale + i % 2 for x in direction]
        for i, direction in enumerate(directions * 2)
    ]
    lower, upper = compute_score_bounds(np.array(rows), 0, n_references)
    for row, low, high in zip(rows, lower, upper):
        assert int(low) <= sum(a * b for a, b in zip(rows[0], row)) <= int(high)


@pytest.mark.parametrize(("low", "high", "clusters"), [(50, 99, 2), (10, 90, 7)])
def test_clusters_outside_window_are_not_scored(low, high, clusters):
    rng = np.random.default_rng(3)
    centroids = rng.normal(0, 100, (12, 32))
    points = (centroids[np.arange(6_000) % 12] + rng.normal(0, 5, (6_000, 32))).astype(
        np.int64
    )
    scores, scored_indices = points @ points[0], []
    window = [scores.max() * percent // 100 for percent in (low, high)]

    def score_spy(indices):
        scored_indices.extend(indices)
        return scores[indices]

    ids = np.arange(len(points))
    ((top_ids, _),) = mining.top_k_per_window(
        ids, compute_score_bounds(points, 0), np.array([window]), 10, score_spy
    )
    ids_in_window = ids[(scores >= window[0]) & (scores <= window[1])]
    assert (
        len(top_ids) == 10
        and top_ids.tolist() == sorted(ids_in_window, key=lambda i: -scores[i])[:10]
    )
    assert len(scored_indices) <= len(points) * clusters / len(centroids)


@settings(max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=12),
    st.sampled_from([1, 1_000_003, 2**28]),
    st.integers(0, 4),
    st.integers(1, 5),
)
def test_ring_pruning_has_no_false_negatives(directions, scale, n_references, size):
    rows = [
        [x * scale + i % 2 for x in direction]
        for i, direction in enumerate(directions * 2)
    ]
    points = np.array(rows)
    for row_index, score in enumerate(points @ points[0]):
        assert find_candidate_rows(points, [score, score], n_references, size)[
            row_index
        ]


def test_prunes_rings_of_other_clusters():
    rng = np.random.default_rng(3)
    centroids = rng.normal(0, 100, (12, 32))
    cluster_ids = np.arange(6_000) % 12
    points = (centroids[cluster_ids] + rng.normal(0, 5, (6_000, 32))).astype(np.int64)
    max_score = (points @ points[0]).max()
    assert set(
        cluster_ids[find_candidate_rows(points, [max_score * 8 // 10, max_score])]
    ) == {0}


def test_saved_index_supports_upserts_and_deletes(spark, tmp_path):
    rng = np.random.default_rng(2)
    initial_rows = [
        (i, "abc"[i % 3], rng.integers(-9, 9, 4).tolist()) for i in range(60)
    ]
    upsert_rows = [
        (i, "ab"[i % 2], rng.integers(-9, 9, 6).tolist()) for i in range(50, 90)
    ]
    miner = NegativeMiner(positives=2, negatives=3)
    anchors = range(1, 90, 7)
    miner.index(table(spark, initial_rows)).save(str(tmp_path))
    index = AngleIndex.load(spark, str(tmp_path)).updated(
        table(spark, [*upsert_rows, (0, None, [1])])
    )
    triplets_df = miner.mine_index(
        index.rows.filter(col("vec_id").isin(*anchors)), index
    )
    assert sorted(triplets_df.collect()) == reference_triplets(
        anchors, initial_rows[1:50] + upsert_rows, miner
    )
