"""Tests for containment scores and for content-defined chunking against a reference gear hash."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit
from xxhash import xxh3_64_intdigest

from dockcast.llm.corpus import prepare_document_texts, with_next_text
from dockcast.llm.fingerprints import (
    Chunking,
    containment,
    fingerprint,
    fingerprint_documents,
)
from dockcast.llm.queries import fingerprint_similarity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
)


def reference_chunks(data: bytes, sizes: Chunking) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (
            (rolling_hash << 1) + (xxh3_64_intdigest(bytes([byte])) >> 48)
        ) % 2**16
        size = end - start
        threshold = 2**16 // sizes.average * (0.25 if size < sizes.average else 4)
        if (
            (size >= sizes.smallest and rolling_hash < threshold)
            or size == sizes.largest
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


@pytest.mark.parametrize("sizes", [Chunking(), Chunking(32, 128, 140)])
def test_chunks_match_reference_rolling_hash(sizes):
    texts = [*EDGE_CASE_DOCUMENTS.values(), "a" * 2000]
    expected = [reference_chunks(text.encode(), sizes) for text in texts]
    assert list(sizes.chunks(pa.array(texts))) == expected


def test_containment_measures_overlap_and_is_robust_to_shifts(spark):
    text = generate_prose(1, 2000)
    other = generate_prose(2, 2000)
    cases = [
        (text, text, 1.0),
        (text, f"shifted {text} {other}", 1.0),
        (f"{text} {other}", text, 0.5),
        (text, other, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    pairs_df = spark.createDataFrame(cases, "own string, other string, expected double")
    containment_col = containment(fingerprint("own"), fingerprint("other"))
    for expected, actual in pairs_df.select("expected", containment_col).collect():
        assert actual == pytest.approx(expected, abs=0.03)


def test_handles_edge_case_rows(spark):
    rows = fingerprint_documents(make_edge_case_documents(spark)).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and fingerprints[1] == fingerprints[2] == []
        and fingerprints[6] == fingerprints[7]
    )
    assert len(fingerprints[-9]) > 1000 and len(fingerprints[None]) == 1
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError, match="Chunk sizes"):
        Chunking(smallest=8)


def test_similarity_to_edited_and_next_text_matches_reference(spark):
    def reference_containment(text: str, other: str) -> float:
        chunks, other_chunks = (
            set(reference_chunks(doc.encode(), Chunking())) for doc in (text, other)
        )
        return (
            sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
            if chunks
            else float(not other_chunks)
        )

    paired_df = with_next_text(prepare_document_texts(make_edge_case_documents(spark)))
    versions_df = paired_df.withColumns(
        {"edited": expr("substr(text, 70)"), "of_text": lit("extra")}
    )
    actual = collect_by_doc_id(fingerprint_similarity(versions_df))
    ids = sorted(EDGE_CASE_DOCUMENTS, reverse=True)
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        text, row = EDGE_CASE_DOCUMENTS[doc_id], actual[doc_id]
        expected = [
            reference_containment(text, other)
            for other in (text[69:], EDGE_CASE_DOCUMENTS[next_id])
        ]
        assert (row.n_chars, row.near_edited, row.near_next) == (len(text), *expected)
    assert fingerprint_similarity(versions_df.limit(0)).isEmpty()
