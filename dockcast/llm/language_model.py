"""Score texts with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a tree of its observed contexts,
with one level per preceding byte. Every node holds a Krichevsky-Trofimov (KT) estimate and is
weighted against its children by its likelihood on the training bits, which mixes all depths at once.
The trees are DataFrames built level by level, so they do not need to fit on a single machine.

Every join has a sort-merge hint. Spark estimates a materialized table from its compressed size,
before its rows are exploded, and would otherwise broadcast tables of hundreds of megabytes.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log10,
    log1p,
    when,
)

from dockcast.frames import Materializer, materialize, scratch_tables
from dockcast.llm.batches import utf8_bytes, hash_words
from dockcast.llm.corpus import prepare_document_texts
from dockcast.llm.key_counts import MAX_BROADCAST_KEYS, count_keys, sum_over_keys

# This byte never occurs in UTF-8. It terminates every text and pads the context before its start.
BOUNDARY = 0xFF
# A context and its byte must fit in a long.
MAX_DEPTH = 6


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the documents that match ``training``, then score every document.

    ``training`` is a predicate on ``doc_id`` or ``text``; null is false. Returns, per ``doc_id``:

    - ``score``, the log10 probability of the text and its end marker given ``depth`` bytes of
      context, ``n_bytes`` including that marker, and the code length ``bits_per_byte``;
    - ``base_score``, from a baseline model of words and the end marker with add-one smoothing, the
      text's ``n_tokens``, its in-vocabulary count ``n_known``, and the total ``train_tokens``.

    A null or empty text consists of the end marker only. Without training rows, every byte costs
    eight bits. Texts are never truncated. Rows with a null id are dropped, the rest are deduplicated
    by id, extra columns are ignored, and empty input produces empty output.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    texts = prepare_document_texts(docs).withColumn(
        "training", coalesce(training, lit(False))
    )
    extract_grams = partial(byte_grams, depth=depth)
    with scratch_tables(docs.sparkSession) as store:
        model = store(
            gram_probabilities(store(count_keys(texts, extract_grams)), depth, store)
        )
        scores = sum_over_keys(
            texts, extract_grams, model, ["score"], broadcast_keys
        ).select(
            "doc_id",
            "score",
            col("n_keys").alias("n_bytes"),
            (-col("score") * math.log2(10) / col("n_keys")).alias("bits_per_byte"),
        )
        baseline = _score_word_baseline(texts, store, broadcast_keys)
        return materialize(scores.join(baseline.hint("merge"), "doc_id"))


def byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and n-gram key of each byte and end marker.

    Earlier bytes occupy the more significant bits of a key.
    """
    data, offsets = utf8_bytes(texts)
    stream = np.insert(data, offsets[1:], BOUNDARY)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 1)
    grams = np.zeros((len(stream), 8), np.uint8)
    grams[:, 0] = stream
    for lag in range(1, depth + 1):
        stream = np.roll(stream, 1)
        stream[offsets[:-1] + np.arange(len(texts))] = BOUNDARY
        grams[:, lag] = stream
    return row_indices, grams.view("<i8").ravel()


def gram_probabilities(grams: DataFrame, depth: int, store: Materializer) -> DataFrame:
    """Return ``key``, ``uses`` and ``score`` (the last byte's log10 probability) from n-gram counts.

    A node id packs the context above eight low bits, which hold a marker and the current byte's bit
    prefix. Its parent drops the oldest byte, so a node has at most 256 children, which avoids skew.
    """
    decisions = grams.withColumn("place", explode(lit(list(range(8))))).selectExpr(
        "key",
        "uses",
        "count",
        "(key & -256) | shiftright((key & 255) | 256, place + 1) AS node",
        "getbit(key, place) AS bit",
    )
    bit_counts = [
        expr("sum(count * (1 - bit)) AS zeros"),
        expr("sum(count * bit) AS ones"),
    ]
    levels = [store(decisions.groupBy("node").agg(*bit_counts))]

    # Bottom-up: a node's weighted probability averages its KT estimate and its children's product.
    kt_log_prob = log_kt(col("zeros"), col("ones"))
    levels[0] = levels[0].withColumns({"weighted": kt_log_prob, "trust": lit(1.0)})
    for length in reversed(range(depth)):
        by_parent = levels[0].groupBy(_ancestor(length).alias("node"))
        nodes = by_parent.agg(
            *[F.sum(name).alias(name) for name in ("zeros", "ones", "weighted")]
        )
        log_sum = _log_add(col("own"), col("weighted"))
        mixture_cols = {
            "trust": exp(col("own") - log_sum),
            "weighted": log_sum - math.log(2),
        }
        levels.insert(
            0,
            store(
                nodes.withColumn("own", kt_log_prob)
                .withColumns(mixture_cols)
                .drop("own")
            ),
        )

    # Top-down: each node takes the fraction `trust` of the weight remaining after its ancestors.
    path_probs = _mix_probabilities(
        levels[0].selectExpr("*", "0d AS p_zero", "0d AS p_one", "1d AS rest")
    )
    for length, nodes in enumerate(levels[1:]):
        parent_probs = path_probs.withColumnRenamed("node", "parent").hint("merge")
        path_probs = _mix_probabilities(
            nodes.join(parent_probs, _ancestor(length) == col("parent"))
        )
    bit_prob = when(col("bit") == 1, col("p_one")).otherwise(col("p_zero"))
    by_gram = decisions.join(path_probs.hint("merge"), "node").groupBy("key", "uses")
    return by_gram.agg(F.sum(log10(bit_prob)).alias("score"))


def log_kt(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _mix_probabilities(nodes: DataFrame) -> DataFrame:
    weight_expr = "rest * trust / (zeros + ones + 1)"
    return nodes.selectExpr(
        "node",
        f"p_zero + {weight_expr} * (zeros + 0.5d) AS p_zero",
        f"p_one + {weight_expr} * (ones + 0.5d) AS p_one",
        "rest * (1 - trust) AS rest",
    )


def _ancestor(context_bytes: int) -> Column:
    return col("node").bitwiseAND(256 ** (context_bytes + 1) - 1)


def _log_add(left: Column, right: Column) -> Column:
    return greatest(left, right) + log1p(exp(-F.abs(left - right)))


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at x + 6 and the gamma recurrence.

    Accurate to within 2e-9 for x >= 0.5.
    """
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    stirling = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _score_word_baseline(
    texts: DataFrame, store: Materializer, broadcast_keys: int
) -> DataFrame:
    vocabulary = store(count_keys(texts, _hash_words_with_eos).filter("count > 0"))
    train_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    lookup = vocabulary.withColumns(
        {"mass": log10(col("count") + 1), "known": lit(1.0)}
    )
    sums = sum_over_keys(
        texts, _hash_words_with_eos, lookup, ["mass", "known"], broadcast_keys
    )
    return sums.select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("mass") - col("n_keys") * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def _hash_words_with_eos(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    row_indices, hashes = hash_words(texts)
    return np.append(row_indices, np.arange(len(texts))), np.append(
        hashes, np.zeros(len(texts), "i8")
    )
