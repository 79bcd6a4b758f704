"""Tests for the blocked Jaccard similarity join against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from dockcast import frames
from dockcast.llm import shingles
from dockcast.llm.components import find_connected_components
from dockcast.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    reference_tokenize,
    generate_prose,
)


def reference_components(
    texts: dict[int, str], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = reference_tokenize(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component_ids, degrees = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return sorted(
        (i, len(shingle_sets[i]), component_ids[i], degrees[i]) for i in shingle_sets
    )


def make_near_duplicates() -> dict[int, str]:
    """Generate near-duplicate clusters by replacing, inserting or deleting words in earlier texts."""
    rng, texts = random.Random(11), []
    for cluster_id, size in enumerate([90, 30, 8, 8, 3, 3, 2, 2] + [1] * 20):
        members = [
            f"{generate_prose(99, 10)} {generate_prose(cluster_id, rng.randint(1, 120))}".split()
        ]
        for _ in range(size - 1):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = ["new"] * rng.randint(0, 2)
            members.append(words)
        texts += [rng.choice([" ", "\t\n"]).join(words) for words in members]
    texts += ["a b", "A  B", "a b c", "b a", "É", "é"]
    return dict(zip(rng.sample(range(100, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "limits"),
    [
        (4, 85, {}),
        (
            2,
            60,
            {
                "block_rows": 9,
                "block_entries": 300,
                "frequent_shingles": 20,
                "key_rows": 5,
            },
        ),
    ],
)
def test_components_and_link_counts_match_reference(
    spark, monkeypatch, width, percent, limits
):
    if limits:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    texts = make_near_duplicates()
    docs_df = make_edge_case_documents(spark, texts.items())
    components_df = JaccardJoin(width, percent / 100, **limits).components(docs_df)
    expected = reference_components(EDGE_CASE_DOCUMENTS | texts, width, percent)
    assert sorted(map(tuple, components_df.collect())) == expected


def test_finds_large_component_without_multiplying_all_tiles(spark, monkeypatch):
    words = generate_prose(7, 100).split()
    rng = random.Random(5)
    texts = make_near_duplicates()
    for doc_id in range(1000, 1400):
        edit_positions = rng.sample(range(100), 1 if doc_id % 40 else 3)
        texts[doc_id] = " ".join(
            f"x{doc_id}" if i in edit_positions else w for i, w in enumerate(words)
        )
    tile_row_counts = []
    original_multiply = JaccardJoin._multiply

    def multiply_spy(join, full_df, tiles_df, store):
        tile_row_counts.append(tiles_df.count())
        return original_multiply(join, full_df, tiles_df, store)

    monkeypatch.setattr(JaccardJoin, "_multiply", multiply_spy)
    join = JaccardJoin(width=3, threshold=0.8, block_rows=8, key_rows=50)
    components_df = join.components(documents(spark, texts.items()), count_links=False)
    expected = [row[:3] for row in reference_components(texts, 3, 80)]
    assert sorted(map(tuple, components_df.collect())) == expected
    # Comparing all 400 rows with all 50 blocks would produce 20,000 tile rows.
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 4000


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{number}" for number in range(40)]
    texts = [words[:20], words[:17], words[20:], words[20:36]]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    deduplicated_df = JaccardJoin(width=1, threshold=0.85).drop_near_duplicates(docs_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


def test_handles_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(shingles, "STRIP_COLUMNS", 7)
    incidence = np.random.default_rng(0).random((40, 90)) < np.linspace(0, 0.6, 90)
    actual = shingles.overlap_counts(incidence.nonzero()[1], incidence.sum(axis=1))
    assert (np.triu(actual, 1) == np.triu(incidence.astype(int) @ incidence.T, 1)).all()


def test_permuted_path_graph_forms_one_component(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in [*zip(path, path[1:]), (50, 60)]]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert dict(map(tuple, roots_df.collect())) == dict.fromkeys(range(1, 24), 0) | {
        60: 50
    }
