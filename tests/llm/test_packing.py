"""Tests that sequence packing preserves token IDs and uses a near-minimal number of sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockcast.llm import packing, tokens
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, make_edge_case_documents
from tests.support import configured

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "　",
    "word",
    "Éa",
    "'s",
    "'",
    "12",
    "?!",
    "😀",
    "日本",
    "<|endoftext|>",
    "\t",
    ".",
    ",",
    "\r",
    "\x85",
]


def assert_round_trip(rows, texts, capacity, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or tokens.default_tokenizer_path())
    token_ids = defaultdict(list)
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == len(token_ids[row.doc_id]) and 4 * row.length == len(
            row.ids
        )
        assert row.piece == 0 or row.length == capacity
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
    assert token_ids == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_whitespace_and_special_tokens_round_trip(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "WORDS_PER_CALL", 7)
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    tokenizer_path = str(Path(tokens.default_tokenizer_path()).with_name(name))
    rng = random.Random(3)
    texts = {
        i: "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for i in range(1500)
    }
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        rows = packing.pack_documents(
            documents(spark, texts.items()), 16, tokenizer_path
        ).collect()
    assert_round_trip(rows, texts, 16, tokenizer_path)


def test_handles_edge_case_rows(spark):
    rows = packing.pack_documents(make_edge_case_documents(spark)).collect()
    assert_round_trip(rows, EDGE_CASE_DOCUMENTS, packing.CAPACITY)
    assert packing.pack_documents(documents(spark, [])).isEmpty()


def test_selected_gap_minimizes_sum_of_squares():
    rng = np.random.default_rng(0)
    for _ in range(500):
        gap_counts, length = np.append(0, rng.integers(0, 4, 11)), int(
            rng.integers(1, 13)
        )

        def compute_sum_of_squares(gap):
            updated_counts = gap_counts.copy()
            updated_counts[gap] -= 1
            updated_counts[gap - length] += 1
            return np.sum(updated_counts[1:] ** 2)

        candidate_gaps = [gap for gap in range(length, 12) if gap_counts[gap]]
        assert packing.select_best_gap(gap_counts, length) == min(
            candidate_gaps, key=compute_sum_of_squares, default=0
        )


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "1 + pmod(xxhash64(id), 900) AS length",
        "'old' AS offset",
    )
    rows = sorted(packing.pack_pieces(pieces_df, shards=3).collect())
    assert rows == sorted(
        packing.pack_pieces(pieces_df.repartition(5), shards=3).collect()
    )
    lower_bound = sum(row.length for row in rows) / packing.CAPACITY
    assert len({row.sequence_id for row in rows}) <= 1.01 * lower_bound
