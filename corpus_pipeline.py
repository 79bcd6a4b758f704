"""From raw documents to packed training sequences, with the operators of ``dockcast.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents``
and ``labels`` tables. The input must have the ``REQUIRED_COLUMNS``, all of which are nullable. Every
stage except the last returns these columns and any extra ones, regardless of their names.

Null text is treated as empty and kept, and long text is never truncated. Among exact or near
duplicates, the document with the smallest id is kept. From the second stage on, rows with a null id
are dropped and the rest are deduplicated by id. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from dockcast.llm import mixing, packing, queries, secrets
from dockcast.llm.corpus import configure_arrow_batch_size
from dockcast.llm.jaccard import JaccardJoin
from dockcast.session import build_session, resolve_output_dir
from dockcast.sources.store import save_table

REQUIRED_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar."""
    return queries.fit_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's smallest id."""
    configure_arrow_batch_size(spark)
    return JaccardJoin(width=5, threshold=0.8).drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Documents are never upsampled."""
    classifier = queries.fit_language_classifier(docs, sf_dir)
    plan = mixing.build_mixing_plan(
        docs, classifier, queries.TARGET_WEIGHTS, max_rate=1.0
    )
    return mixing.resample(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a 2,048-token sequence."""
    configure_arrow_batch_size(spark)
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each output under its stage name for the next to read."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = queries.read_corpus_table(spark, sf_dir)
    if missing_columns := [
        name for name in REQUIRED_COLUMNS if name not in docs.columns
    ]:
        raise ValueError(
            f"The documents lack the required columns {', '.join(missing_columns)}"
        )
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="gets one Parquet folder per stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
