"""Queries that run each corpus operator with its production settings against a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url), each stored
as ``NAME.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
)

from dockcast.frames import (
    broadcast_if_small,
    prepare_lookup,
    materialize,
    create_small_df,
)
from dockcast.llm import (
    language_model,
    line_dedup,
    mixing,
    packing,
    search,
    secrets,
    toxicity,
)
from dockcast.llm.corpus import configure_arrow_batch_size, text_or_empty
from dockcast.llm.fingerprints import containment, fingerprint, fingerprint_to_hex
from dockcast.llm.hard_negatives import NegativeMiner
from dockcast.llm.jaccard import JaccardJoin
from dockcast.llm.quality import QualityModel
from dockcast.llm.tokens import tokenize_into_pieces
from dockcast.llm.url_filter import ALLOW, BLOCK, UrlFilter
from dockcast.llm.vector_codes import Codebooks
from dockcast.llm.vectors import quantize
from dockcast.sources.tables import get_table_path

# Target fraction of tokens for each language in the mix.
TARGET_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}
PASSAGE_CHARS = 150
# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table. Reading ``documents`` also calls ``configure_arrow_batch_size``."""
    if name == "documents":
        configure_arrow_batch_size(spark)
    return spark.read.parquet(get_table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id``, modulo ``num_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model, holding out one third of the labels."""
    labels = _read_training_labels(spark, data_dir, "toxic", held_out=in_fold(3, 1))
    return toxicity.ToxicityModel.fit(read_corpus_table(spark, data_dir), labels)


def fit_language_classifier(docs: DataFrame, data_dir: str) -> mixing.DomainClassifier:
    """Fit a language classifier on the documents labelled as good quality."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    good_doc_ids = broadcast_if_small(labels.filter("quality = 1").select("doc_id"))
    labelled = docs.select("doc_id", "text", col("lang").alias("domain"))
    return mixing.DomainClassifier.fit(labelled.join(good_doc_ids, "doc_id", "semi"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often to sample each document to meet the target language weights."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.build_mixing_plan(
        docs, fit_language_classifier(docs, data_dir), TARGET_WEIGHTS
    )
    return plan.withColumn("posteriors", to_json("posteriors"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by integer inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_into_pieces(docs, packing.CAPACITY)
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, packing.shard_count(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = QualityModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return model.score(docs).select(
        *_prediction_columns(held_out, threshold=0.3),
        size("lines").alias("n_lines"),
        size(F.filter("lines", lambda line: line.good < 0.5)).alias("n_bad_lines"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    pattern_kinds = [pattern.kind for pattern in secrets.PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secrets.scan_secrets(
        read_corpus_table(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def fingerprint_similarity(versions: DataFrame) -> DataFrame:
    """Compute the fingerprint containment of ``text`` in ``edited`` and in ``next_text``.

    Returns one row per input row, including duplicates. Null text is treated as empty, text is
    never truncated, extra columns are ignored, and empty input yields empty output.
    """
    fingerprints = versions.select(
        "doc_id",
        length(text_or_empty()).cast("long").alias("n_chars"),
        sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        *[
            fingerprint(name).alias(f"of_{name}")
            for name in ("text", "edited", "next_text")
        ],
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_to_hex("of_text").alias("fingerprint"),
        fingerprint_to_hex("of_edited").alias("edited_fingerprint"),
        containment("of_text", "of_edited").alias("near_edited"),
        containment("of_text", "of_next_text").alias("near_next"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that already appear in an earlier document.

    ``n_passages`` counts the removed spans that are longer than typical boilerplate.
    """
    deduplicated = line_dedup.remove_duplicate_spans(read_corpus_table(spark, data_dir))
    passages = F.filter("removed", lambda span: span.end - span.start >= PASSAGE_CHARS)
    return deduplicated.withColumn("n_passages", size(passages).cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained with one seventh of the corpus held out."""
    held_out = in_fold(7, 2)
    return language_model.score_texts(
        read_corpus_table(spark, data_dir), ~held_out
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one third of the labels from training."""
    scored = fit_toxicity(spark, data_dir).score(read_corpus_table(spark, data_dir))
    prediction_cols = _prediction_columns(in_fold(3, 1), toxicity.THRESHOLD)
    return scored.select(*prediction_cols, size("clauses").alias("n_clauses"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    jaccard_join = JaccardJoin(width=4, threshold=0.85)
    return jaccard_join.components(
        read_corpus_table(spark, data_dir), count_links=False
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every 100th embedding."""
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding").alias("vector")
    )
    return NegativeMiner().mine(embeddings.filter("vec_id % 100 = 0"), vectors)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rule_rows = [dict(zip(("host", "path", "verdict"), rule)) for rule in URL_RULES]
    rules = create_small_df(
        spark, rule_rows, "host string, path string, verdict string"
    )
    return (
        UrlFilter(rules).judge(read_corpus_table(spark, data_dir, "pages")).drop("url")
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding in four bytes, with its reconstruction error and the label's total."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 1024).alias("vector")
    )
    codebooks = Codebooks.fit(vectors)
    encoded = vectors.withColumn("encoded", codebooks.encode("vector"))
    codes = materialize(encoded.select("vec_id", "label", "encoded.*")).dropna(
        subset="code"
    )
    # Wrap the join key in a struct for a null-safe join: structs with null fields compare equal.
    codes = codes.withColumn("label", struct("label"))
    label_errors = prepare_lookup(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return codes.join(label_errors, "label").select(
        "vec_id",
        array_join(
            transform("code", lambda index: format_string("%02x", index)), ""
        ).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(name).alias("label"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
