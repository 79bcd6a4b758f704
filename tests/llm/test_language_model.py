"""Tests for context-tree weighting (CTW) scores against a reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from dockcast.llm import language_model
from dockcast.llm.language_model import score_texts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    reference_tokenize,
    generate_prose,
)


def iter_bit_contexts(text: str, depth: int):
    data = b"\xff" * depth + text.encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index])


def weighted(events: list[tuple[bytes, int]]) -> float:
    """Return the CTW probability of a sequence of ``(remaining context, bit)`` events."""
    kt_estimate = 1.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (bit_counts[bit] + 0.5) / (sum(bit_counts) + 1)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(0, 1000), (3, 6)])
def test_scores_match_reference(spark, depth, broadcast_keys):
    corpus = ["abab abab", "Ab ba\tabab é", "", "bab zz", "ab ab ab", "ÉÉ ab 😀", "b"]
    texts = dict(enumerate(corpus))
    training_texts = [text for doc_id, text in texts.items() if doc_id % 3]
    trees = defaultdict(list)
    for text in training_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    counts = Counter(
        token for text in training_texts for token in [*reference_tokenize(text), None]
    )
    total = counts.total()

    docs_df = documents(spark, texts.items())
    actual = collect_by_doc_id(
        score_texts(docs_df, col("doc_id") % 3 > 0, depth, broadcast_keys)
    )
    for doc_id, text in texts.items():
        row, tokens = actual[doc_id], [*reference_tokenize(text), None]
        score = sum(
            math.log10(
                weighted([*trees[prefix], (context, bit)]) / weighted(trees[prefix])
            )
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert (row.score, row.base_score) == pytest.approx(
            (score, base_score), rel=1e-6
        )
        assert row.bits_per_byte == pytest.approx(
            -score / math.log10(2) / (len(text.encode()) + 1)
        )
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            total,
        )


def test_handles_edge_case_rows_and_scores_held_out_text_better_than_reversed(spark):
    held_out = {100: generate_prose(1, 200), 101: generate_prose(1, 200)[::-1]}
    actual = collect_by_doc_id(
        score_texts(
            make_edge_case_documents(spark, held_out.items()), col("doc_id") < 100
        )
    )
    assert set(actual) == {*EDGE_CASE_DOCUMENTS, *held_out}
    assert actual[100].bits_per_byte < 2 < 6 < actual[101].bits_per_byte
    assert actual[1][1:] == actual[2][1:] and (
        actual[1].n_tokens,
        actual[1].n_bytes,
    ) == (1, 1)
    assert actual[6][1:] == pytest.approx(actual[7][1:])


def test_untrained_model_scores_eight_bits_per_byte(spark):
    null_predicate = lit(None).cast("boolean")
    (row,) = score_texts(
        documents(spark, [(1, "abc")]), null_predicate, depth=1
    ).collect()
    assert (row.bits_per_byte, row.base_score, row.n_known) == pytest.approx((8, 0, 0))
    assert score_texts(documents(spark, []), null_predicate, depth=1).isEmpty()


def test_joins_do_not_broadcast_tables_that_scale_with_corpus(spark, monkeypatch):
    plans = []
    original_gram_probabilities = language_model.gram_probabilities

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        language_model,
        "gram_probabilities",
        lambda *args: capture_plan(original_gram_probabilities(*args)),
    )
    monkeypatch.setattr(language_model, "materialize", capture_plan)
    score_texts(documents(spark, [(1, "abab ab"), (2, "ba")]), lit(True), depth=1)
    assert len(plans) == 2
    assert all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans)
