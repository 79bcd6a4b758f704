"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    lead,
    lit,
    log2,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from dockcast.frames import materialize, create_small_df, spread
from dockcast.session import BATCH_BYTES_SETTING, DEFAULT_SETTINGS

RANGES_PER_PARTITION = 8


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to the ``build_session`` default, unless already configured.

    Called by top-level jobs. Operators never modify the session configuration.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_SETTINGS[BATCH_BYTES_SETTING])


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_documents(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``content`` value
    is kept. If there are no duplicates, only the ids are shuffled.
    """
    valid_df = df.filter(col(key).isNotNull())
    if valid_df.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(content, to_json(row_struct)))
    return valid_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def prepare_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and non-null ``text``, deduplicated by id and ready for repeated reads."""
    texts = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    return spread(texts).select("doc_id", text_or_empty().alias("text"))


def with_next_text(texts: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next smaller id. The smallest id wraps to the largest.

    Ids are bucketed into ranges of roughly equal size, each sorted independently. The first
    document of each range is replicated to the preceding range, so texts are shuffled only once.
    """
    spark = texts.sparkSession
    n_bins = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = texts.approxQuantile(
        "doc_id", [i / n_bins for i in range(1, n_bins)], 0.25 / n_bins
    )
    splits = [-math.inf, *sorted({0.0, *bounds}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="doc_id", outputCol="range"
    ).transform(texts)
    # One row per range, so this is bounded by the number of partitions.
    max_ids = sorted(bucketed.groupBy("range").max("doc_id").collect(), reverse=True)
    replicas = [
        {"doc_id": max_id, "host": max_ids[i - 1][0]}
        for i, (_, max_id) in enumerate(max_ids)
    ]
    replicas_df = broadcast(
        create_small_df(spark, replicas, "doc_id long, host double")
    )
    expanded = bucketed.join(replicas_df, "doc_id", "left").selectExpr(
        "doc_id", "text", "stack(2, range, false, host, true) AS (place, visiting)"
    )
    window = Window.partitionBy("place").orderBy("visiting", desc("doc_id"))
    paired = expanded.dropna(subset="place").withColumn(
        "next_text", lead("text").over(window)
    )
    return paired.filter("NOT visiting").select("doc_id", "text", "next_text")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` rows of ``doc_id``, ``text`` and ``label`` by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored. If a document has several
    labels, the maximum is used.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    labelled = materialize(
        labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    bucket = pmod(xxhash64("doc_id"), lit(max(labelled.count(), 1)))
    # Pre-filtering keeps the final sort small regardless of the number of labels.
    selected = (
        labelled.filter(bucket < 2 * max_documents)
        .orderBy(bucket, "doc_id")
        .limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(broadcast(selected), "doc_id")
    sample = sample.withColumn("text", text_or_empty())
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return deduplicate_documents(materialize(sample.repartition(parallelism)))


def select_most_frequent(counts_df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest positive counts from a materialized table.

    The cutoff comes from a log-scale histogram of at most 504 bins, which avoids sorting the table.
    """
    log_bin = floor(8 * log2(count_col))
    histogram = counts_df.filter(col(count_col) > 0).groupBy(log_bin).count().collect()
    remaining = limit
    for bin_index, row_count in sorted(histogram, reverse=True):
        remaining -= row_count
        if remaining < 0:
            return counts_df.filter(log_bin > bin_index)
    return counts_df.filter(col(count_col) > 0)
