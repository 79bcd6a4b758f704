"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. Its emission score depends on its own features and
those of the adjacent lines, and label transitions have learned weights. Forward-backward gives each
line's marginal probability of being good; the document score is their length-weighted mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, regexp_count, xxhash64

from dockcast.frames import spread
from dockcast.llm.batches import (
    to_list_array,
    sorted_distinct,
    split_words,
    slice_by_text_size,
    utf8_bytes,
)
from dockcast.llm.corpus import sample_labelled_documents, text_or_empty
from dockcast.llm.optimize import minimize

LETTER, CAPITAL, DIGIT, SPACE, PERIOD, EXCLAMATION, PUNCTUATION, SYMBOL = range(8)
NUM_FEATURES = 16
# Clip standardised features so that a single outlier line cannot dominate its sequence.
CLIP = 8.0


@dataclass(frozen=True)
class Lines:
    """Non-blank lines of a batch: source row index, 0-based line number, byte length, features."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        line_lists = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(line_lists.flatten())
        non_blank = np.flatnonzero(pc.binary_length(lines).to_numpy())
        doc_indices = pc.list_parent_indices(line_lists).to_numpy()[non_blank]
        lines = lines.take(non_blank)
        line_numbers = non_blank - line_lists.offsets.to_numpy()[doc_indices]
        return cls(
            doc_indices,
            line_numbers,
            pc.binary_length(lines).to_numpy(),
            _extract_line_features(lines, doc_indices),
        )

    def per_text(
        self, values: np.ndarray | pa.Array, num_texts: int, width: int = 1
    ) -> pa.ListArray:
        """Group a flat array with ``width`` values per line into one list per text."""
        return to_list_array(
            values, width * np.bincount(self.owners, minlength=num_texts)
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear-chain CRF that classifies lines as good or bad.

    ``weights`` holds the feature weights for the current, previous and next line, followed by a
    bias and two transition weights.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 5_000,
        max_lines: int = 100_000,
        l2_penalty: float = 2.0,
    ) -> QualityModel:
        """Maximise the L2-regularised likelihood on a sample of complete labelled documents.

        ``labels`` has ``doc_id`` and ``label`` (1: good). The sample is capped at ``max_documents``
        documents and ``max_lines`` lines. Lines inherit their document's label, and documents are
        concatenated in pairs so that the training sequences include label transitions. With no
        labels, the model predicts 0.5 for every line.
        """
        features, doc_indices, is_good = _collect_training_lines(
            docs, labels, max_documents, max_lines
        )
        initial_weights = np.zeros(3 * NUM_FEATURES + 3)
        if not len(is_good):
            return cls(np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), initial_weights)
        initial_model = cls(
            features.mean(axis=0),
            np.maximum(features.std(axis=0), 0.05),
            initial_weights,
        )
        is_start = np.diff(doc_indices // 2, prepend=-1) != 0
        design = initial_model._design(features, is_start)
        prev_good = np.roll(is_good, 1)
        transition_counts = [
            np.sum(~is_start & ~prev_good & is_good),
            np.sum(~is_start & prev_good & ~is_good),
        ]
        observed = np.concatenate([is_good @ design, transition_counts])

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = design @ weights[:-2]
            marginals, expected, log_z = forward_backward(
                emissions, weights[-2:], is_start
            )
            gradient = np.concatenate([marginals @ design, expected]) - observed
            value = log_z - observed @ weights + l2_penalty / 2 * weights @ weights
            return value, gradient + l2_penalty * weights

        return cls(
            initial_model.centre, initial_model.scale, minimize(loss, initial_weights)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``lines`` of ``(line_no, good)`` for each row.

        Null, empty or blank text has no lines and scores 0. Null ids and duplicate rows are scored
        normally, extra columns are ignored, and empty input yields empty output. Text is never
        truncated.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_text_size(batches):
                lines = Lines.of(batch["text"])
                is_start = np.diff(lines.owners, prepend=-1) != 0
                emissions = self._design(lines.features, is_start) @ self.weights[:-2]
                marginals = forward_backward(emissions, self.weights[-2:], is_start)[0]
                total_length = np.bincount(lines.owners, lines.lengths, len(batch))
                good_length = np.bincount(
                    lines.owners, lines.lengths * marginals, len(batch)
                )
                line_scores = pa.StructArray.from_arrays(
                    [lines.numbers, marginals], ["line_no", "good"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.minimum(
                            good_length / np.maximum(total_length, 1), 1
                        ),
                        "lines": lines.per_text(line_scores, len(batch)),
                    }
                )

        texts = spread(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        )
        schema = "doc_id long, score double, lines array<struct<line_no: long, good: double>>"
        return texts.mapInArrow(score_batches, schema)

    def _design(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Build the design matrix, padding sequence boundaries with the line's own features."""
        scaled = np.clip((features - self.centre) / self.scale, -CLIP, CLIP)
        prev_scaled = np.where(is_start[:, None], scaled, np.roll(scaled, 1, axis=0))
        next_scaled = np.where(
            np.roll(is_start, -1)[:, None], scaled, np.roll(scaled, -1, axis=0)
        )
        return np.column_stack([scaled, prev_scaled, next_scaled, np.ones(len(scaled))])


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's marginal P(good), the expected transition counts and the log-partition.

    ``emissions`` holds the per-line log-potentials of good relative to bad, and ``transitions``
    those of bad-to-good and good-to-bad. Sequences are concatenated; ``is_start`` marks the first
    line of each.
    """
    potentials = np.exp(np.maximum(np.minimum([-emissions, emissions], 0), -200))
    transition_matrix = np.exp(
        np.clip([[0, transitions[0]], [transitions[1], 0]], -30, 30)
    )
    edge_potentials = np.where(is_start, 1.0, transition_matrix[:, :, None])
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=1)
    forward = _compute_messages(edge_potentials * potentials, max_length)
    reverse_edge_potentials = np.roll(edge_potentials, -1, axis=2).transpose(1, 0, 2)
    backward = _compute_messages(
        (reverse_edge_potentials * potentials)[..., ::-1], max_length
    )[:, ::-1]

    incoming = np.roll(forward, 1, axis=1)[:, None] * edge_potentials
    log_z = np.sum(
        np.log(np.sum(incoming * potentials, axis=(0, 1))) + np.maximum(emissions, 0)
    )
    pair_marginals = incoming * backward
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    expected = pair_marginals[..., ~is_start].sum(axis=2)
    return (
        pair_marginals[:, 1].sum(axis=0),
        np.array([expected[0, 1], expected[1, 0]]),
        log_z,
    )


def _compute_messages(matrices: np.ndarray, max_length: int) -> np.ndarray:
    """Compute messages as normalised prefix products of 2 x 2 matrices in log2(max_length) passes.

    The first matrix of each sequence has identical rows, which resets the product at the boundary.
    """
    products = np.ascontiguousarray(matrices)
    stride = 1
    while stride < max_length:
        left = products[..., :-stride]
        right = products[..., stride:]
        products[..., stride:] = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products /= products.sum(axis=(0, 1))
        stride *= 2
    return products.sum(axis=0) / products.sum(axis=(0, 1))


def _extract_line_features(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Extract character class ratios, lengths, repetition and first/last character features."""
    data, offsets = utf8_bytes(lines)
    num_lines = len(lines)
    lengths = np.diff(offsets)
    byte_classes = _build_byte_class_table()[data]
    bin_indices = (
        np.repeat(np.arange(num_lines, dtype=np.int32) * 8, lengths) + byte_classes
    )
    class_ratios = (
        np.bincount(bin_indices, minlength=8 * num_lines).reshape(num_lines, 8)
        / lengths[:, None]
    )

    line_indices, words = split_words(lines)
    word_keys = line_indices << 32 | words.indices.to_numpy()
    word_counts = np.bincount(line_indices, minlength=num_lines)
    adjacent_repeat_ratio = (
        np.bincount(line_indices[1:], word_keys[1:] == word_keys[:-1], num_lines)
        / word_counts
    )
    distinct_word_ratio = (
        np.bincount(sorted_distinct(word_keys) >> 32, minlength=num_lines) / word_counts
    )

    line_keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    return np.column_stack(
        [
            np.sqrt(class_ratios),
            np.log(lengths),
            np.log(lengths / word_counts),
            adjacent_repeat_ratio,
            np.sqrt(adjacent_repeat_ratio),
            distinct_word_ratio,
            line_counts[inverse] > 1,
            byte_classes[offsets[:-1]] == CAPITAL,
            byte_classes[offsets[1:] - 1] == PERIOD,
        ]
    )


def _build_byte_class_table() -> np.ndarray:
    """Build a lookup table from byte to character class. Non-ASCII bytes count as letters."""
    table = np.full(256, SYMBOL, np.uint8)
    table[128:] = table[ord("a") : ord("z") + 1] = LETTER
    table[ord("A") : ord("Z") + 1] = CAPITAL
    table[ord("0") : ord("9") + 1] = DIGIT
    table[list(b" \t\r\v\f")] = SPACE
    table[list(b".")] = PERIOD
    table[list(b"!?")] = EXCLAMATION
    table[list(b",;:'\"()-")] = PUNCTUATION
    return table


def _collect_training_lines(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect each sampled line's features, document index and label, in deterministic order."""
    sample = sample_labelled_documents(docs, labels, max_documents)
    line_counts = sample.select(
        "doc_id", (regexp_count("text", lit("\n")) + 1).alias("lines")
    )
    # The unpartitioned window is safe because it sees at most max_documents ids.
    running_total = F.sum("lines").over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
    cumulative = line_counts.filter(col("lines") <= max_lines).withColumn(
        "lines", running_total
    )
    sample = sample.join(
        broadcast(cumulative.filter(col("lines") <= max_lines)), "doc_id", "semi"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            lines = Lines.of(batch["text"])
            features = lines.per_text(lines.features.ravel(), len(batch), NUM_FEATURES)
            yield batch.drop_columns("text").append_column("features", features)

    keyed_sample = sample.select(
        xxhash64("doc_id").alias("draw"), expr("label > 0 AS good"), "text"
    )
    doc_features = keyed_sample.mapInArrow(
        extract_features, "draw long, good boolean, features array<double>"
    )
    table = doc_features.toArrow().sort_by("draw")
    doc_indices = pc.list_parent_indices(table["features"]).to_numpy()[::NUM_FEATURES]
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    return features, doc_indices, table["good"].to_numpy()[doc_indices]
