"""Test the corpus queries on the sample tables with production settings."""

from __future__ import annotations

import hashlib
import math
import shutil
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dockcast.llm import queries, queries_sql
from dockcast.llm.tokens import default_tokenizer_path
from tests.llm.corpora import collect_by_doc_id, reference_tokenize
from tests.llm.test_secrets import plain_spans
from tests.llm.test_vector_codes import reference_quantize
from tests.support import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(sample_dir, "documents")
    }


def compute_fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def assert_matches_sql_result(df, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert len(expected) and actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "similar_documents", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    query = getattr(queries, name)
    sql = getattr(queries_sql, name.upper())
    assert_matches_sql_result(query(spark, sample_dir), sample_dir, sql)


def test_hard_negatives_match_reference_sql(spark, sample_dir):
    negatives_df = queries.hard_negatives(
        queries.read_corpus_table(spark, sample_dir, "embeddings")
    )
    assert_matches_sql_result(negatives_df, sample_dir, queries_sql.HARD_NEGATIVES)


def test_empty_embeddings_and_pages_produce_empty_results(spark, sample_dir, tmp_path):
    for name in ("embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    data_dir = str(tmp_path)
    assert queries.hard_negatives(
        queries.read_corpus_table(spark, data_dir, "embeddings")
    ).isEmpty()
    assert queries.url_verdicts(spark, data_dir).isEmpty()
    assert queries.compressed_embeddings(spark, data_dir).isEmpty()


def test_codes_match_reference_quantizer_on_valid_embeddings(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "embeddings")
    for row in rows[::9]:
        row["label"] = None
    for row, invalid_embedding in zip(
        rows[::50], [None, [None] * 64, [math.nan] * 64, [math.inf] * 64]
    ):
        row["embedding"], row["dropped"] = invalid_embedding, True
    schema = pq.read_schema(f"{sample_dir}/embeddings.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "embeddings.parquet")
    valid_rows = {row["vec_id"]: row for row in rows if "dropped" not in row}
    vectors = {
        i: [math.floor(1024 * x) for x in row["embedding"]]
        for i, row in valid_rows.items()
    }
    codebooks, codes = reference_quantize(vectors, positions=4, size=256, rounds=4)
    serialized = ",".join(
        str(x) for codebook in codebooks for entry in codebook for x in entry
    )
    error_by_label = Counter()
    for vec_id, (_, error) in codes.items():
        error_by_label[valid_rows[vec_id]["label"]] += error
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    assert sorted(queries.compressed_embeddings(spark, str(tmp_path)).collect()) == [
        (
            vec_id,
            bytes(code).hex(),
            error,
            error_by_label[valid_rows[vec_id]["label"]],
            digest,
        )
        for vec_id, (code, error) in sorted(codes.items())
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
    ids=["quality", "toxicity"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, texts, query, label, folds, fold
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = labels.doc_id.map(lambda doc_id: compute_fold(doc_id, folds) == fold)
    scored_df = query(spark, sample_dir)
    rows = collect_by_doc_id(scored_df)
    assert {i: row.held_out for i, row in rows.items()} == {
        doc_id: compute_fold(doc_id, folds) == fold for doc_id in texts
    }
    predicted = labels.doc_id.map(lambda doc_id: rows[doc_id].predicted)
    assert (predicted == labels[label])[held_out].groupby(
        labels[label]
    ).mean().min() >= 0.85

    labels.loc[held_out, label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert_same_rows(query(spark, str(tmp_path)), scored_df)


def test_packed_pieces_have_valid_checksums_and_low_padding(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids = {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        for i, t in texts.items()
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    for row in rows:
        piece_token_ids = token_ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece_token_ids, "<u4"))
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= 1.005 * total_tokens / 2048 + 1


def test_secret_findings_match_reference_scan(spark, sample_dir, texts):
    rows = collect_by_doc_id(queries.secret_findings(spark, sample_dir))
    for doc_id, text in texts.items():
        spans, row = plain_spans(text, group=0), rows[doc_id]
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("entropy")
        )
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()


def test_domain_mix_meets_target_weights_by_true_language(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    plan = queries.domain_mix(spark, sample_dir).toPandas().merge(docs)
    tokens_by_lang = (plan.rate * plan.n_tokens).groupby(plan.lang).sum()
    assert len(plan) == len(docs) and (plan.domain == plan.lang).mean() > 0.95
    assert (tokens_by_lang / tokens_by_lang.sum()).to_dict() == pytest.approx(
        queries.TARGET_WEIGHTS, abs=0.01
    )


def test_removes_duplicate_long_lines(spark, sample_dir, texts):
    rows = collect_by_doc_id(queries.deduplicated_lines(spark, sample_dir))
    assert {i: len(row.text) + row.removed_chars for i, row in rows.items()} == {
        doc_id: len(text) for doc_id, text in texts.items()
    }
    lines = [
        line
        for doc_id, row in rows.items()
        for line in row.text.split("\n")
        if len(line) >= 40 and line in texts[doc_id].split("\n")
    ]
    assert len(lines) == len(set(lines)) > len(texts)


def test_language_model_trains_on_six_of_seven_folds(spark, sample_dir, texts):
    rows = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    token_counts = {
        doc_id: len(reference_tokenize(text)) + 1 for doc_id, text in texts.items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if compute_fold(doc_id, 7) != 2
    )
    for doc_id, count in token_counts.items():
        assert (rows[doc_id].n_tokens, rows[doc_id].train_tokens) == (
            count,
            train_tokens,
        )
    assert np.median([row.bits_per_byte for row in rows.values() if row.held_out]) < 3
