"""CSV I/O with headers, preserving commas, quotes, line breaks and surrounding whitespace."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    col,
    isnotnull,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    split,
    when,
)

from dockcast.frames import with_columns_no_pushdown, prepare_lookup
from dockcast.functions.text import (
    split_csv_line,
    missing_to_null,
    parse_decimal,
    parse_integer,
    split_csv_record,
)
from dockcast.sources.csv_records import CsvRecords

# Number of lines per block when parsing a file that is stored as a single column value.
BLOCK_LINES = 4096

_BYTE_ORDER_MARK = "\ufeff"
_NUMBER_TYPES = ("int", "bigint", "double")
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


@dataclass(frozen=True)
class CsvHeaderReader:
    """Reader for CSV files of any size that resolves ``fields`` by name from each file's header.

    ``absent`` lists the ``path`` and ``absent_columns`` of each file with missing columns, which
    are read as null. ``texts`` holds each record's fields as strings, with null for empty values
    and tokens such as ``NA``. Its ``surplus_fields`` column counts the fields beyond the header's
    width. Short records are padded with nulls; empty lines and repeated headers are skipped.
    """

    absent: DataFrame
    texts: DataFrame

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        path: str,
        fields: Collection[str],
        split_bytes: int | None = None,
    ) -> CsvHeaderReader:
        """Read a file or folder, using the session's split size by default."""
        csv_records = CsvRecords.scan(spark, path, split_bytes)
        layouts_df = with_layout(csv_records.headers, fields)
        field_positions = arrays_zip(lit(list(fields)).alias("name"), "places")
        missing_columns = F.filter(field_positions, lambda field: field["places"] < 0)[
            "name"
        ]
        missing_df = layouts_df.select("path", missing_columns.alias("absent_columns"))
        joined_df = csv_records.records.join(
            prepare_lookup(layouts_df.drop("path")), "file"
        )
        data_df = joined_df.filter(
            (col("record") != "") & (_strip_bom("record") != _strip_bom("header"))
        )
        cells_df = with_columns_no_pushdown(data_df, cells=split_csv_record("record"))
        surplus_expr = "greatest(size(cells) - width, 0) AS surplus_fields"
        return cls(
            missing_df.filter(size("absent_columns") > 0),
            _select_fields(cells_df, fields, [surplus_expr]),
        )


def read_csv(spark: SparkSession, path: str, fields: Mapping[str, str]) -> DataFrame:
    """Read typed rows with ``CsvHeaderReader``, raising ``ValueError`` if a file lacks a field.

    Values that cannot be cast become null. Infinities are accepted as doubles so that the output of
    ``write_csv`` round-trips.
    """
    reader = CsvHeaderReader.scan(spark, path, fields)
    if invalid_file := reader.absent.first():
        raise ValueError(
            f"The header of {invalid_file.path} lacks {', '.join(invalid_file.absent_columns)}"
        )
    casts = {name: _cast_field(name, dtype) for name, dtype in fields.items()}
    for name in (name for name, dtype in fields.items() if dtype == "double"):
        is_infinite = col(name).isin("Infinity", "-Infinity")
        casts[name] = when(is_infinite, col(name).try_cast("double")).otherwise(
            casts[name]
        )
    return with_columns_no_pushdown(reader.texts.select(*fields), **casts)


def read_ragged_csv(
    spark: SparkSession, path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read files with one record per line, adding each row's file name as ``source_file``.

    Fields are resolved from each file's header, as in ``extract_named_fields``, and repeated
    headers are skipped. Spark's built-in parse modes cannot distinguish too few fields from too
    many. Large files are split across tasks.
    """
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.file_path",
        "_metadata.file_name AS source_file",
        "_metadata.file_block_start = 0 AS at_start",
    )
    first_splits_df = lines.filter("at_start").withColumn(
        "place", monotonically_increasing_id()
    )
    headers_df = first_splits_df.groupBy("file_path").agg(
        min_by("line", "place").alias("header")
    )
    joined_df = lines.join(prepare_lookup(with_layout(headers_df, fields)), "file_path")
    return _parse_records(joined_df, fields, ["source_file"]).select(
        *fields, "source_file"
    )


def parse_ragged_csv(files_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse whole files stored in a ``content`` column, using the rules of ``read_ragged_csv``.

    Other columns are passed through, and ``line_no`` starts at 1 with the header. Blocks of lines
    are repartitioned across tasks so that a large file is parsed in parallel.
    """
    passthrough = files_df.drop("content").columns
    split_df = with_columns_no_pushdown(files_df, content=split("content", r"\r?\n"))
    blocks_df = split_df.selectExpr(
        "*", f"explode(sequence(1, size(content), {BLOCK_LINES})) AS first"
    )
    blocks_df = blocks_df.selectExpr(
        *passthrough,
        "first",
        "content[0] AS header",
        f"slice(content, first, {BLOCK_LINES}) AS lines",
    )
    layouts_df = with_layout(blocks_df.repartition(*passthrough, "first"), fields)
    lines = layouts_df.selectExpr("*", "posexplode(lines) AS (at, line)").drop("lines")
    numbered_df = lines.selectExpr("*", "bigint(first + at) AS line_no")
    return _parse_records(numbered_df, fields, [*passthrough, "line_no"])


def header_columns() -> Column:
    """Parse the ``header`` line into an array of column names."""
    header = _strip_bom("header")
    return when(header != "", split_csv_record(header)).otherwise(array())


def with_layout(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add the column count (``width``) and field indices (``places``) of each row's ``header``."""
    positions = [array_position("columns", name).cast("int") - 1 for name in fields]
    columns_df = with_columns_no_pushdown(df, columns=header_columns())
    layout = {"width": size("columns"), "places": array(*positions)}
    return columns_df.withColumns(layout).drop("columns")


def extract_named_fields(
    lines: DataFrame, fields: Collection[str], passthrough: Sequence[str]
) -> DataFrame:
    """Extract each field of ``line`` as a string, using the columns added by ``with_layout``.

    Reordered, extra and missing columns are supported. Short lines are padded with nulls; empty
    lines and lines with more fields than the header are skipped.
    """
    cells_df = with_columns_no_pushdown(
        lines.filter("line != ''"), cells=split_csv_line("line")
    )
    return _select_fields(cells_df.filter("size(cells) <= width"), fields, passthrough)


def cast_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Cast string fields to their declared types. Values that cannot be cast become null."""
    return with_columns_no_pushdown(
        df, **{name: _cast_field(name, dtype) for name, dtype in fields.items()}
    )


def cast_and_validate_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Apply ``cast_fields`` and list the numeric fields that failed to cast in ``bad_columns``."""
    numeric_columns = sorted(
        name for name, dtype in fields.items() if dtype in _NUMBER_TYPES
    )
    not_null_flags = array(*map(isnotnull, numeric_columns))
    typed_df = cast_fields(df.withColumn("bad_columns", not_null_flags), fields)
    failed_casts = [
        when(col("bad_columns")[i] & isnull(c), c)
        for i, c in enumerate(numeric_columns)
    ]
    bad_columns = array_compact(array(*failed_casts).cast("array<string>"))
    return typed_df.select(*df.columns, bad_columns.alias("bad_columns"))


def _cast_field(name: str, dtype: str) -> Column:
    text = col(name)
    if dtype not in _NUMBER_TYPES:
        return text.try_cast(dtype)
    return parse_decimal(text) if dtype == "double" else parse_integer(text, dtype)


def _select_fields(
    cells_df: DataFrame, fields: Collection[str], passthrough: Sequence[str]
) -> DataFrame:
    selected_df = cells_df.selectExpr(
        *passthrough,
        *[
            f"get(cells, places[{index}]) AS {name}"
            for index, name in enumerate(fields)
        ],
    )
    return selected_df.withColumns(
        {name: missing_to_null(col(name)) for name in fields}
    )


def _parse_records(
    lines: DataFrame, fields: Mapping[str, str], passthrough: Sequence[str]
) -> DataFrame:
    line, header = (replace(_strip_bom(name), lit('"')) for name in ("line", "header"))
    data_df = lines.filter(line != header)
    return cast_fields(extract_named_fields(data_df, fields, passthrough), fields)


def _strip_bom(column: str) -> Column:
    return ltrim(column, lit(_BYTE_ORDER_MARK))


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a CSV export. With ``partition_by``, overwrite only the partitions in ``df``."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_by
        )
    writer.csv(path)
