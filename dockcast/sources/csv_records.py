"""Parallel reading of large CSV files whose quoted values may contain line breaks.

Spark reads a multiline CSV file in one task, since a split cannot know whether it starts inside
quotes. This module reads the files as text lines, which are splittable. The first pass computes
each split's final quote state for both possible initial states, then chains the results to resolve
the actual initial states. The second pass assembles lines into records within each split. Only
records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnull,
    lit,
    rtrim,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.batches import group_consecutive_rows
from dockcast.frames import materialize, rebind_to_session
from dockcast.session import clone_session

# A quote opens a value only at the start of a field, so a stray one (e.g. an inch mark) is literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}")?{_UNQUOTED_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}'
_OPENS_QUOTE_PATTERN = rf"\A{_UNCLOSED_QUOTE_PATTERN}\z"
_STAYS_IN_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}(?:"{_UNQUOTED_FIELD_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?\z'

_SPLIT_KEY_FIELDS = {"file": pa.int64(), "start": pa.int64()}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS
    | dict.fromkeys(("opens", "stays_open", "closes"), pa.bool_())
    | {"path": pa.string(), "header": pa.binary()}
)
_FRAGMENT_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS | {"begun": pa.int64(), "record": pa.binary()}
)

# The file ID and starting byte offset of a split.
SplitKey = tuple[int, int]


@dataclass(frozen=True)
class CsvRecords:
    """Raw CSV ``records``, plus ``headers`` with the ``path`` and first record of each ``file``."""

    headers: DataFrame
    records: DataFrame

    @classmethod
    def scan(
        cls, spark: SparkSession, path: str, split_bytes: int | None = None
    ) -> CsvRecords:
        """Run the first pass over a file or folder. Records end with LF or CRLF."""
        lines = _lines(spark, path, split_bytes)
        splits_df = materialize(
            lines.mapInArrow(_summaries, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA))
        )
        unresolved_df = splits_df.join(
            splits_df.where("opens").select("file"), "file", "semi"
        )
        # Safe to collect: three flags per split is less than Spark itself holds to plan the scan.
        origins = spark.sparkContext.broadcast(
            _find_record_start_splits(unresolved_df.drop("path", "header").collect())
        )
        fragments_df = lines.drop("path").mapInArrow(
            lambda batches: _iter_record_fragments(batches, origins.value),
            from_arrow_schema(_FRAGMENT_SCHEMA),
        )
        fragments_df = fragments_df.withColumn("record", col("record").cast("string"))
        records_df = fragments_df.select("file", "record")
        if origins.value:
            sorted_fragments = sort_array(collect_list(struct("start", "record")))[
                "record"
            ]
            fragments_by_record = fragments_df.dropna(subset="begun").groupBy(
                "file", "begun"
            )
            merged_df = fragments_by_record.agg(
                array_join(sorted_fragments, "\n").alias("record")
            ).drop("begun")
            records_df = (
                fragments_df.where(isnull("begun"))
                .select("file", "record")
                .union(merged_df)
            )
        header = _strip_carriage_return(col("header").cast("string")).alias("header")
        headers_df = splits_df.where("start = 0").select("file", "path", header)
        return cls(
            headers_df,
            records_df.withColumn("record", _strip_carriage_return(col("record"))),
        )


def compute_quote_states(lines: pa.Array, in_quotes: np.ndarray | bool) -> np.ndarray:
    """Return whether each line ends inside a quoted value, given the initial state ``in_quotes``.

    Each line preserves the state, toggles it, or resets it to a fixed value.
    """
    opens = np.zeros(len(lines), bool)
    stays_open = np.ones(len(lines), bool)
    quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
    opens[quoted_indices] = pc.match_substring_regex(
        lines.take(quoted_indices), _OPENS_QUOTE_PATTERN
    )
    stays_open[quoted_indices] = pc.match_substring_regex(
        lines.take(quoted_indices), _STAYS_IN_QUOTE_PATTERN
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset < 0, in_quotes, (opens ^ toggle_parity)[last_reset])
        ^ toggle_parity
    )


def _lines(spark: SparkSession, path: str, split_bytes: int | None) -> DataFrame:
    """Read the lines of all files, tagging each with its split.

    Spark sizes splits by the number of cores currently available. Both passes need identical splits
    even if executors are added or removed, so the scan uses a cloned session with fixed settings.
    """
    parallelism = spark.sparkContext.defaultParallelism
    scan_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": parallelism}
    )
    if split_bytes:
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = scan_session.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "if(_metadata.file_block_start = 0, _metadata.file_path, NULL) AS path",
        "binary(value) AS line",
    )
    return rebind_to_session(spark, lines)


def _strip_carriage_return(record: Column) -> Column:
    return rtrim(record, lit("\r"))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary per split with its final quote state for both possible initial states."""
    for (file, start), split_batches in group_consecutive_rows(
        batches, *_SPLIT_KEY_FIELDS
    ):
        in_quotes = np.array([[False], [True]])
        summary = {"closes": False}
        for batch in split_batches:
            states = compute_quote_states(batch["line"], in_quotes)
            in_quotes = states[:, -1:]
            summary["closes"] |= not states[1].all()
            if start == 0 and "header" not in summary:
                header_lines = batch["line"][: states[0].argmin() + 1].to_pylist()
                summary |= {
                    "path": batch["path"][0].as_py(),
                    "header": b"\n".join(header_lines),
                }
        opens, stays_open = in_quotes[:, 0].tolist()
        summary |= {
            "file": file,
            "start": start,
            "opens": opens,
            "stays_open": stays_open,
        }
        yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)


def _find_record_start_splits(splits: Iterable[Row]) -> dict[SplitKey, int]:
    """Map each split that starts mid-record to the offset of the split where that record starts."""
    origins = {}
    for file, file_splits in groupby(sorted(splits), lambda split: split.file):
        origin_offset = None
        for split in file_splits:
            if origin_offset is None:
                origin_offset = split.start if split.opens else None
                continue
            origins[file, split.start] = origin_offset
            if split.closes:
                origin_offset = split.start if split.stays_open else None
    return origins


def _iter_record_fragments(
    batches: Iterator[pa.RecordBatch], origins: Mapping[SplitKey, int]
) -> Iterator[pa.RecordBatch]:
    """Yield whole records, and cross-split fragments tagged with their origin split (``begun``)."""
    for split, split_batches in group_consecutive_rows(batches, *_SPLIT_KEY_FIELDS):
        origin_offset, buffer = origins.get(split), []
        in_quotes = origin_offset is not None
        for batch in split_batches:
            states = compute_quote_states(batch["line"], in_quotes)
            in_quotes = states[-1]
            record_ends = np.flatnonzero(~states) + 1 + sum(map(len, buffer))
            buffer.append(batch["line"])
            if len(record_ends):
                lines = pa.concat_arrays(buffer)
                yield _build_record_batch(split, lines, record_ends, origin_offset)
                origin_offset = None
                buffer = [lines[record_ends[-1] :]]
        if in_quotes:
            lines = pa.concat_arrays(buffer)
            yield _build_record_batch(
                split,
                lines,
                [len(lines)],
                split[1] if origin_offset is None else origin_offset,
            )


def _build_record_batch(
    split: SplitKey,
    lines: pa.Array,
    record_ends: Iterable[int],
    origin_offset: int | None,
) -> pa.RecordBatch:
    """Join lines into records delimited by ``record_ends``. Only the first can span splits."""
    record_lines = pa.ListArray.from_arrays(
        np.append(0, record_ends).astype(np.int32), lines
    )
    origins = pa.concat_arrays(
        [
            pa.array([origin_offset], pa.int64()),
            pa.nulls(len(record_lines) - 1, "int64"),
        ]
    )
    key_columns = [np.full(len(record_lines), part) for part in split]
    return pa.record_batch(
        [*key_columns, origins, pc.binary_join(record_lines, b"\n")], _FRAGMENT_SCHEMA
    )
