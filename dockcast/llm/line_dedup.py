"""Remove duplicate lines and passages from a corpus by hashing normalised text units.

Every line (or paragraph) is a unit, and so is each sentence within it, because a copied passage is
often pasted into the middle of a line. Each 50-word sliding window is also a unit, because a passage
may start and end mid-sentence; windows are hashed in a second pass, only where an anchor repeats.
Units are grouped by digest across the corpus, the lowest-ranked occurrence is kept, and the others
are removed. Only the first occurrence in each batch is shuffled to its digest's group, so very
common lines do not cause skew. The texts are shuffled once, by id, regardless of corpus size.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    nvl,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from dockcast.frames import materialize, scratch_tables, spread
from dockcast.llm.batches import slice_by_text_size
from dockcast.llm.corpus import deduplicate_documents, text_or_empty
from dockcast.llm.word_windows import find_anchors, window_digests

LINE = r"[^\n]+\n?"
PARAGRAPH = r"(?:[^\S\n]*+\S[^\n]*+\n?)++\n?"
SENTENCE_END = re.compile(r"[.!?]\s+|[。！？]\s*")
BLANK = re.compile(r"\s*")
WORD = re.compile(r"\S+[^\S\n]*\n?")

# Unit kinds. Anchors and windows use word offsets; the others use code point offsets.
DOCUMENT, BLOCK, SENTENCE, ANCHOR, WINDOW = range(5)
UNIT_NAMES = {
    DOCUMENT: "document",
    BLOCK: "block",
    SENTENCE: "sentence",
    WINDOW: "window",
}
# Duplicate status (the ``standing`` column): unique, first of several, or a later duplicate.
ALONE, EARLIEST, LATER = range(3)

# Two units are duplicates if both the 64-bit digest and the normalised length match.
DEDUP_KEY = ["digest", "size"]
WINDOW_SCHEMA = "doc_id long, rank double, digest long, standing byte, start int"
UNIT_SCHEMA = f"{WINDOW_SCHEMA}, end int, size int, kind int"
RESULT_SCHEMA = (
    "doc_id long, text string, n_removed long, removed_chars long, n_kept_repeats long"
)
SPANS_SCHEMA = "array<struct<start: int, end: int, unit: string>>"
DUPLICATE_FIELDS = ("start", "end", "size", "kind")


@dataclass(frozen=True)
class DedupConfig:
    """Text segmentation rules and the minimum lengths that rule out coincidental matches.

    A run of duplicate blocks separated only by whitespace is removed if it totals at least
    ``min_block`` normalised characters. A run of duplicate sentences is removed if it spans at least
    ``min_passage`` characters and one sentence reaches ``min_sentence``. Duplicates of at least
    ``min_words`` words are removed in full at any offset, as are duplicate documents of any length.

    With ``blocks_only``, only whole lines or paragraphs are compared and removed.
    """

    block: str = LINE
    min_block: int = 20
    min_sentence: int = 40
    min_passage: int = 100
    min_words: int = 50
    blocks_only: bool = False

    def of(self, text: str) -> Iterator[tuple[str, int, int, int]]:
        """Yield the normalised text, start, end and kind of each unit, excluding windows."""
        blocks = []
        for block in re.finditer(self.block, text):
            block_start, block_end = block.span()
            ends = [
                match.end()
                for match in SENTENCE_END.finditer(text, block_start, block_end)
            ]
            spans = [
                span
                for span in zip([block_start, *ends], [*ends, block_end])
                if span[0] < span[1]
            ]
            sentences = [normalize(text[start:end]) for start, end in spans]
            block_text = " ".join(sentences)
            if block_text:
                blocks.append(block_text)
                yield block_text, block_start, block_end, BLOCK
            if len(spans) > 1 and not self.blocks_only:
                for sentence, (start, end) in zip(sentences, spans):
                    yield sentence, start, end, SENTENCE
        if text and not self.blocks_only:
            # No other unit contains a line break, so a document can only match other documents.
            yield " ".join(blocks) + "\n", 0, len(text), DOCUMENT

    def anchors_of(self, text: str) -> list[tuple[int, int, int]]:
        """Return the text's window anchors, each with the range of windows that share it."""
        return [] if self.blocks_only else find_anchors(_words(text), self.min_words)

    def removals(self, text: str, repeats: list[dict]) -> list[tuple[int, int, str]]:
        """Return the disjoint spans to remove, given the text's duplicate units sorted by start."""
        char_spans = [
            (unit["start"], unit["end"], unit)
            for unit in repeats
            if unit["kind"] != WINDOW
        ]
        spans = [
            (start, end, DOCUMENT)
            for start, end, unit in char_spans
            if unit["kind"] == DOCUMENT
        ]
        blocks = [unit for unit in repeats if unit["kind"] == BLOCK]
        padded = [
            (unit["start"], BLANK.match(text, unit["end"]).end(), unit)
            for unit in blocks
        ]
        for *_, run in _merge_spans(padded):
            if sum(unit["size"] + 1 for unit in run) - 1 >= self.min_block:
                groups = [[unit] for unit in run] if self.blocks_only else [run]
                spans += [
                    (group[0]["start"], group[-1]["end"], BLOCK) for group in groups
                ]
        if passages := [
            (unit["start"], unit["end"]) for unit in repeats if unit["kind"] == WINDOW
        ]:
            word_spans = [word.span() for word in WORD.finditer(text)]
            spans += [
                (word_spans[start][0], word_spans[end - 1][1], WINDOW)
                for start, end in passages
            ]
        for start, end, run in _merge_spans([] if self.blocks_only else char_spans):
            max_size = max(unit["size"] for unit in run)
            if end - start >= self.min_passage and max_size >= self.min_sentence:
                spans.append((start, end, SENTENCE))
        return [
            (
                start,
                _trim_trailing_line_break(text, start, end),
                _classify_span_unit(text, start, end, subspans),
            )
            for start, end, subspans in _merge_spans(
                [(*span[:2], span) for span in sorted(spans)]
            )
        ]


def normalize(unit: str) -> str:
    """Apply NFKC normalisation, fold case and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def remove_duplicate_spans(
    docs: DataFrame, units: DedupConfig = DedupConfig(), rank: Column | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text`` and ``removed`` spans.

    Each ``removed`` span has ``start`` and ``end`` code point offsets into the original text, and
    the finest ``unit`` needed to cover it: ``document``, ``block``, ``sentence`` or ``window``.
    ``n_removed`` and ``removed_chars`` count the removed spans and characters. ``n_kept_repeats``
    counts the duplicate lines or paragraphs that were too short to remove.

    Among duplicates, the occurrence with the lowest ``rank`` (a number per document, nulls last) is
    kept, with ties broken by lowest ``doc_id``, then earliest offset. A duplicate document keeps its
    row with empty text, and a long repeating word sequence is reduced to its first occurrence.

    Null or empty text is returned as an empty string, and text is never truncated. Rows with a null
    id are dropped and the rest are deduplicated by id. Extra columns are used only by ``rank``.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    priority = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    ranked = docs.select(col("doc_id").cast("long"), priority.alias("rank"), "text")
    texts = deduplicate_documents(ranked).withColumn("text", text_or_empty())

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            occurrences = []
            for row, text in enumerate(batch["text"].to_pylist()):
                occurrences += [
                    (
                        row,
                        xxh3_64_intdigest(unit.encode()) - 2**63,
                        start,
                        end,
                        len(unit),
                        kind,
                    )
                    for unit, start, end, kind in units.of(text)
                ]
                occurrences += [
                    (row, *anchor, 0, ANCHOR) for anchor in units.anchors_of(text)
                ]
            row_indices, digest, start, end, size, kind = (
                np.array(occurrences, np.int64).reshape(-1, 6).T
            )
            yield _build_occurrence_batch(
                batch, row_indices, digest, start=start, end=end, size=size, kind=kind
            )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            occurrences = []
            for row, text in enumerate(batch["text"].to_pylist()):
                bounds = batch["ranges"][row].values.to_numpy()
                # Ranges are disjoint: a window is in one if an odd number of bounds are <= its start.
                start = np.flatnonzero(np.bincount(bounds).cumsum() % 2)
                digest = window_digests(_words(text), units.min_words)[start]
                occurrences.append(np.stack([np.full(len(start), row), digest, start]))
            row_indices, digest, start = np.hstack(occurrences)
            yield _build_occurrence_batch(batch, row_indices, digest, start=start)

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(
            pa.struct({"start": "int32", "end": "int32", "unit": "string"})
        )
        for batch in slice_by_text_size(batches):
            originals, repeats = batch["text"].to_pylist(), list(
                _iter_duplicate_lists(batch["repeats"])
            )
            removed = list(map(units.removals, originals, repeats))
            cleaned = list(map(_remove_spans, originals, removed))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(cleaned, batch["text"].type),
                    "n_removed": [len(spans) for spans in removed],
                    "removed_chars": [
                        len(old) - len(new) for old, new in zip(originals, cleaned)
                    ],
                    "n_kept_repeats": list(
                        map(_count_retained_blocks, repeats, removed)
                    ),
                    "removed": pa.array(removed, spans_type),
                }
            )

    with scratch_tables(spark, release_shuffles=True) as save_scratch:
        duplicate_units = save_scratch(
            _find_duplicates(
                spread(texts).mapInArrow(hash_units, UNIT_SCHEMA), DEDUP_KEY
            )
        )
        doc_duplicates = materialize(_group_duplicates_by_document(duplicate_units))
    # Both joins need the same rows and columns of this shuffle, so Spark writes it only once.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts_by_id = (
        texts.filter("doc_id IS NOT NULL")
        .drop("rank")
        .repartition(num_partitions, "doc_id")
    )
    candidates = texts_by_id.join(
        doc_duplicates.filter("size(ranges) > 0").drop("units"), "doc_id"
    )
    duplicate_windows = _find_duplicates(
        candidates.mapInArrow(hash_windows, WINDOW_SCHEMA), ["digest"]
    )
    passages = _merge_windows_into_passages(
        duplicate_windows.filter(col("standing") == LATER), units.min_words
    )
    all_duplicates = doc_duplicates.select("doc_id", "units").join(
        passages, "doc_id", "left"
    )
    repeats = sort_array(concat("units", nvl("passages", array()))).alias("repeats")
    annotated = texts_by_id.join(
        all_duplicates.select("doc_id", repeats), "doc_id", "left"
    )
    return annotated.mapInArrow(
        apply_removals, f"{RESULT_SCHEMA}, removed {SPANS_SCHEMA}"
    )


def _group_duplicates_by_document(duplicates: DataFrame) -> DataFrame:
    """Collect each document's later duplicate ``units`` and window ``ranges`` with a repeated anchor.

    The size of both arrays is bounded by the document's length.
    """
    is_anchor = col("kind") == ANCHOR
    is_later = col("standing") == LATER
    ranges = flatten(collect_list(when(is_anchor, array("start", "end"))))
    # Skip a duplicate document's windows: it is removed in full, and the first copy has them all.
    is_duplicate_doc = bool_or(is_later & (col("kind") == DOCUMENT))
    candidates = duplicates.filter(is_anchor | is_later)
    return candidates.groupBy("doc_id").agg(
        F.min("rank").alias("rank"),
        when(~is_duplicate_doc, ranges).alias("ranges"),
        collect_list(when(~is_anchor, struct(*DUPLICATE_FIELDS))).alias("units"),
    )


def _words(text: str) -> np.ndarray:
    """Return the hash of each normalised word."""
    is_nfkc = unicodedata.is_normalized("NFKC", text)
    words = text.casefold().split() if is_nfkc else map(normalize, text.split())
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    digest: np.ndarray,
    **int_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of unit occurrences, each with its duplicate status within the batch."""
    doc_columns = {
        name: batch[name].to_numpy()[row_indices] for name in ("doc_id", "rank")
    }
    size = int_columns.get("size", np.zeros_like(digest))
    order = np.lexsort(
        (int_columns["start"], doc_columns["doc_id"], doc_columns["rank"], size, digest)
    )
    matches_next = (np.diff(digest[order]) == 0) & (np.diff(size[order]) == 0)
    status = np.full(len(row_indices), ALONE, np.int8)
    status[order[:-1][matches_next]] = EARLIEST
    status[order[1:][matches_next]] = LATER
    int32_columns = {
        name: values.astype(np.int32) for name, values in int_columns.items()
    }
    return pa.record_batch(
        {**doc_columns, "digest": digest, "standing": status, **int32_columns}
    )


def _find_duplicates(occurrences: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return all non-unique occurrences with their corpus-wide duplicate status."""
    # Known in-batch duplicates need no comparison, so salt them by position to avoid skew.
    salt = when(col("standing") == LATER, F.hash("doc_id", "start"))
    window_spec = Window.partitionBy(*key_columns, "apart").orderBy(
        "rank", "doc_id", "start"
    )
    with_neighbors = occurrences.withColumn("apart", salt).withColumns(
        {
            "before": lag("start").over(window_spec),
            "after": lead("start").over(window_spec),
        }
    )
    status = when(isnotnull("before"), LATER).when(isnotnull("after"), EARLIEST)
    classified = with_neighbors.withColumn("standing", greatest("standing", status))
    return classified.filter(col("standing") != ALONE).select(occurrences.columns)


def _merge_windows_into_passages(windows: DataFrame, width: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into an array of ``passages``."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    with_step = windows.withColumn(
        "step", col("start") - lag("start").over(window_spec)
    )
    with_passage_id = with_step.withColumn(
        "passage", count_if(col("step") > width).over(window_spec)
    )
    bounds = F.min("start").alias("start"), (F.max("start") + width).alias("end")
    passages = with_passage_id.groupBy("doc_id", "passage").agg(*bounds)
    units = passages.withColumns({"size": lit(0), "kind": lit(WINDOW)})
    return units.groupBy("doc_id").agg(
        collect_list(struct(*DUPLICATE_FIELDS)).alias("passages")
    )


def _iter_duplicate_lists(repeats: pa.ListArray) -> Iterator[list[dict]]:
    """Yield each row's duplicates. Reading them by column is much faster than ``to_pylist``."""
    records = zip(
        *(column.to_numpy().tolist() for column in repeats.flatten().flatten())
    )
    for count in repeats.value_lengths().fill_null(0).to_numpy():
        yield [
            {"start": start, "end": end, "size": size, "kind": kind}
            for start, end, size, kind in islice(records, count)
        ]


def _merge_spans(spans: list[tuple]) -> list[list]:
    """Merge sorted ``(start, end, item)`` spans that overlap or touch into ``[start, end, items]``."""
    merged: list[list] = []
    for start, end, item in spans:
        if not merged or start > merged[-1][1]:
            merged.append([start, end, []])
        merged[-1][1] = max(merged[-1][1], end)
        merged[-1][2].append(item)
    return merged


def _trim_trailing_line_break(text: str, start: int, end: int) -> int:
    """Return the span's end offset, excluding a trailing line break if the span starts mid-line."""
    if start and text[start - 1] != "\n" and text.endswith("\n", start, end):
        return end - 1 - text.endswith("\r\n", start, end)
    return end


def _classify_span_unit(
    text: str, start: int, end: int, subspans: list[tuple[int, int, int]]
) -> str:
    """Return the first unit kind that, together with coarser kinds, covers the span's non-blank text."""
    *coarser, finest = sorted({kind for _, _, kind in subspans})
    for kind in coarser:
        covered = [
            (lo - start, hi - start, None)
            for lo, hi, span_kind in subspans
            if span_kind <= kind
        ]
        if not _remove_spans(text[start:end], _merge_spans(covered)).strip():
            return UNIT_NAMES[kind]
    return UNIT_NAMES[finest]


def _count_retained_blocks(repeats: list[dict], spans: list[tuple]) -> int:
    """Count the duplicate blocks that start outside all removed spans."""
    bounds = [offset for span in spans for offset in span[:2]]
    starts = (unit["start"] for unit in repeats if unit["kind"] == BLOCK)
    return sum(bisect_right(bounds, start) % 2 == 0 for start in starts)


def _remove_spans(text: str, spans: list) -> str:
    bounds = [0, *(offset for span in spans for offset in span[:2]), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
