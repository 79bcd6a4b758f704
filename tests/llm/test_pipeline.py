"""End-to-end tests for the corpus pipeline stages, including edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from dockcast.llm import packing, queries, secrets
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_edge_case_documents,
    generate_prose,
)
from tests.llm.test_packing import assert_round_trip

# The toxic text and the credential are synthetic test data.
INJECTED_DOCUMENTS = {
    100: f"{generate_prose(1, 30)} I will kill you, you stupid idiot.",
    101: generate_prose(2, 300),
    102: f"{generate_prose(2, 300)} One more line.",
    103: f"{generate_prose(3, 30)} password=Xy7pQ2mK9vLw",
}
LANGUAGE_SYLLABLES = {"en": "ka lo mi nu", "de": "sch ung ei ber"}


def run_pipeline_stages(spark, docs, data_dir) -> list:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(200, 400).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {
        i: generate_prose(i, 400, LANGUAGE_SYLLABLES["de" if i % 2 else "en"])
        for i in range(200, 1000)
    }
    docs = make_edge_case_documents(
        spark, (INJECTED_DOCUMENTS | clean_texts).items()
    ).withColumns(
        {
            "lang": expr(
                "if(doc_id BETWEEN 200 AND 999, if(doc_id % 2 = 1, 'de', 'en'), NULL)"
            ),
            "source": lit(None).cast("string"),
            "n_chars": lit(None).cast("long"),
        }
    )
    non_toxic_df, deduped_df, redacted_df, mixed_df, packed_df = run_pipeline_stages(
        spark, docs, tmp_path
    )
    assert all(
        stage_df.dtypes == docs.dtypes
        for stage_df in (non_toxic_df, deduped_df, redacted_df, mixed_df)
    )
    assert [row.doc_id for row in docs.exceptAll(non_toxic_df).collect()] == [100]
    assert set(collect_by_doc_id(deduped_df)) == {
        *EDGE_CASE_DOCUMENTS,
        101,
        103,
        *clean_texts,
    } - {7}

    redacted_rows = collect_by_doc_id(redacted_df)
    assert (
        set(redacted_rows) == set(collect_by_doc_id(deduped_df))
        and redacted_rows[1].text is None
    )
    assert redacted_rows[103].text.endswith("password=[SECRET]") and redacted_rows[
        103
    ].n_chars == len(redacted_rows[103].text)
    assert secrets.scan_secrets(redacted_df).filter("size(spans) > 0").isEmpty()

    mixed_rows = collect_by_doc_id(mixed_df)
    assert all(row == redacted_rows[doc_id] for doc_id, row in mixed_rows.items())
    counts = dict(mixed_df.groupBy("lang").count().collect())
    target_ratio = queries.TARGET_WEIGHTS["de"] / queries.TARGET_WEIGHTS["en"]
    assert counts["en"] > 380 and abs(counts["de"] / counts["en"] - target_ratio) < 0.1
    texts = {doc_id: row.text or "" for doc_id, row in mixed_rows.items()}
    assert_round_trip(packed_df.collect(), texts, packing.CAPACITY)


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    stage_dfs = run_pipeline_stages(spark, spark.createDataFrame([], schema), tmp_path)
    assert all(stage_df.isEmpty() for stage_df in stage_dfs)


def test_reports_missing_columns_before_running_stages(spark, tmp_path):
    with pytest.raises(ValueError, match="lack the required columns lang, n_chars"):
        run_pipeline_stages(spark, make_edge_case_documents(spark), tmp_path)
