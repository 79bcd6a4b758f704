"""Test the line-level quality CRF against brute-force enumeration and on unseen documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from dockcast.llm import quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
)


def make_clean_text(seed: int) -> str:
    return "\n".join(
        generate_prose(10 * seed + line_no, 10 + 7 * line_no) for line_no in range(4)
    )


def make_corrupted_text(seed: int) -> str:
    """Return deliberately corrupted prose to use as a low-quality example."""
    return make_clean_text(seed).upper().replace(" ", "!! " if seed % 4 else " | ")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (i, make_clean_text(i) if i % 2 else make_corrupted_text(i)) for i in range(120)
    ]
    label_rows = [
        *((i, i % 2) for i in range(120)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return documents(spark, texts), spark.createDataFrame(
        label_rows, "doc_id long, label int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return quality.QualityModel.fit(*labelled)


def test_forward_backward_matches_brute_force():
    log_odds = np.random.default_rng(1).normal(0, 2, 9)
    transition_weights = np.array([-1.5, 0.4])
    is_doc_start = np.isin(np.arange(9), [0, 5, 6])
    labels = np.array(list(product([0, 1], repeat=9)))
    label_diffs = np.diff(labels, axis=1)[:, ~is_doc_start[1:]]
    transition_counts = np.column_stack(
        [(label_diffs == 1).sum(axis=1), (label_diffs == -1).sum(axis=1)]
    )
    weights = np.exp(labels @ log_odds + transition_counts @ transition_weights)
    marginals, expected_transitions, log_z = quality.forward_backward(
        log_odds, transition_weights, is_doc_start
    )
    assert marginals == pytest.approx(weights @ labels / weights.sum())
    assert expected_transitions == pytest.approx(
        weights @ transition_counts / weights.sum()
    )
    assert log_z == pytest.approx(np.log(weights.sum()))


def test_classifies_lines_and_weights_document_score_by_length(spark, model):
    mixed_text = f"{make_clean_text(500)}\n\n{make_corrupted_text(501)}"
    rows = collect_by_doc_id(
        model.score(
            documents(
                spark,
                enumerate([make_clean_text(502), make_corrupted_text(504), mixed_text]),
            )
        )
    )
    assert rows[0].score > 0.9 and rows[1].score < 0.1
    predictions = {line.line_no: line.good > 0.5 for line in rows[2].lines}
    assert predictions == {line_no: line_no < 4 for line_no in range(9) if line_no != 4}
    lengths = [len(line.encode()) for line in mixed_text.split("\n") if line]
    probabilities = [line.good for line in rows[2].lines]
    assert rows[2].score == pytest.approx(np.average(probabilities, weights=lengths))


def test_training_sample_respects_document_and_line_limits(labelled):
    assert (
        len(
            quality._collect_training_lines(
                *labelled, max_documents=10, max_lines=1000
            )[0]
        )
        == 40
    )
    assert (
        len(
            quality._collect_training_lines(*labelled, max_documents=100, max_lines=23)[
                0
            ]
        )
        == 20
    )


def test_scores_edge_case_rows(spark, model):
    rows = model.score(make_edge_case_documents(spark)).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] == scores[3] == 0 and scores[-9] > 0.9
    assert scores[6] == pytest.approx(scores[7])
    assert model.score(documents(spark, [])).isEmpty()


def test_empty_training_set_produces_neutral_score(spark, labelled):
    untrained_model = quality.QualityModel.fit(documents(spark, []), labelled[1])
    assert untrained_model.score(
        documents(spark, [(1, "Any\ntext")])
    ).first().score == pytest.approx(0.5)
