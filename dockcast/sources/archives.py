"""Readers for zipped trip files.

These functions operate on deliveries: rows with ``archive_id``, ``file_name``, ``fetched_at`` and
the ZIP bytes in ``content``, or a ``uri`` if the landed archive is too large to load. Other columns
are passed through. Python only handles decompression; Spark expressions split lines into fields,
map them to the header and cast them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnull,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    to_timestamp_ntz,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dockcast.frames import broadcast_if_small, with_columns_no_pushdown, materialize
from dockcast.functions.text import split_csv_line
from dockcast.schemas import TABLES, TRIP_FIELDS
from dockcast.sources.csv_files import (
    header_columns,
    extract_named_fields,
    with_layout,
    cast_fields,
)
from dockcast.sources.folders import list_input_files
from dockcast.sources.unzip import (
    PART_SCHEMA,
    RANGED_SCHEMES,
    inflate_members,
    list_members,
    unpack_batches,
)

DELIVERY_COLUMNS = tuple(TABLES["trip_archives"])
# Landed archives up to this size are loaded whole; larger ones are read member by member.
WHOLE_BYTES = 16 * 2**20
# Each task re-reads the ZIP central directory, so cap the tasks for archives with many members.
TASKS_PER_ARCHIVE = 256

# Keep row groups small: each row holds a megabyte of text, and readers load a whole row group.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_LANDED_NAME = r"\A(-?\d+)@(\d{8}T\d{6}\.\d{6})@(.*)\z"
_SCHEME_AND_HOST = r"\A[^:/]+:(?://[^/]*)?"


def read_landed_archives(
    spark: SparkSession, landing_dir: str, whole_bytes: int = WHOLE_BYTES
) -> DataFrame:
    """Read all files in a landing directory as deliveries, including empty files.

    A downloader that keeps every delivery of a file names them ``ID@TIME@NAME``, e.g.
    ``17@20240203T041500.000000@202401-tripdata.zip``, with ``NAME`` URL-encoded. Any other file
    keeps its name and uses its modification time as ``fetched_at``. Filters on ``file_name`` are
    pushed down to the file listing, so non-matching files are never opened.

    Files over ``whole_bytes`` are referenced by ``uri`` instead of loaded, if Arrow supports the
    filesystem. Otherwise they are loaded too, subject to Spark's 2 GB limit.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    files = files.withColumn("path", _uri_to_path("_metadata.file_path"))
    uri = col("_metadata.file_path")
    scheme = substring_index(uri, ":", 1)
    use_range_reads = (col("_metadata.file_size") > whole_bytes) & scheme.isin(
        *RANGED_SCHEMES
    )
    large_files = files.where(use_range_reads).select(
        "path", "modificationTime", uri.alias("uri")
    )
    # Spark lists zero-byte files but returns no rows for them.
    listed_files = list_input_files(files).select(_uri_to_path("uri").alias("path"))
    empty_files = listed_files.join(files.select("path"), "path", "anti")
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return _to_deliveries(
        union(union(files.where(~use_range_reads), large_files), empty_files)
    )


def _uri_to_path(uri: str) -> Column:
    path = regexp_replace(uri, _SCHEME_AND_HOST, "")
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _to_deliveries(files: DataFrame) -> DataFrame:
    name = substring_index("path", "/", -1)
    archive_id, timestamp, file_name = (
        regexp_extract(name, _LANDED_NAME, group) for group in (1, 2, 3)
    )
    has_metadata = name.rlike(_LANDED_NAME)
    return files.select(
        coalesce(archive_id.try_cast("bigint"), xxhash64("path")).alias("archive_id"),
        when(has_metadata, url_decode(file_name)).otherwise(name).alias("file_name"),
        when(has_metadata, to_timestamp_ntz(timestamp, lit("yyyyMMdd'T'HHmmss.SSSSSS")))
        .otherwise(col("modificationTime").cast("timestamp_ntz"))
        .alias("fetched_at"),
        "content",
        "uri",
    )


@dataclass(frozen=True)
class Unpacked:
    """Deliveries decompressed once for reuse throughout a job.

    ``inspected`` holds each delivery's metadata, plus a ``problem`` column with the error if the
    archive is unreadable.
    """

    inspected: DataFrame
    parts: DataFrame

    @classmethod
    def of(cls, deliveries: DataFrame, staging_dir: str) -> Unpacked:
        """Extract deliveries to compressed Parquet in a directory that all executors can access."""
        if "uri" in deliveries.columns:
            parts = _unpack(deliveries.where(isnull("uri")).drop("uri"), lines=True)
            if not (
                large_archives := deliveries.dropna(subset="uri").drop("content")
            ).isEmpty():
                parts = parts.union(_unpack_by_range(large_archives))
        else:
            parts = _unpack(deliveries, lines=True)
        path = f"{staging_dir}/inflated_archives"
        writer = parts.write.options(**_SMALL_ROW_GROUPS)
        writer.parquet(path, "overwrite", compression="zstd")
        parts = deliveries.sparkSession.read.schema(parts.schema).parquet(path)
        statuses = parts.where(isnull("member_no")).groupBy(
            _passthrough_columns(deliveries)
        )
        return cls(materialize(statuses.agg(F.min("problem").alias("problem"))), parts)

    def readable(self) -> DataFrame:
        """Return the deliveries that were extracted without errors."""
        return self.inspected.where(isnull("problem")).drop("problem")

    def trip_texts(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries' 13 trip fields as strings, with ``member_no`` and ``line_no``.

        Fields are resolved from each member's header; see ``csv_files.extract_named_fields``.
        """
        selected_parts = self.parts.join(
            broadcast_if_small(deliveries.select("archive_id")), "archive_id", "semi"
        )
        passthrough_columns = [*self.readable().columns, "member_no"]
        lines = _distribute_blocks(selected_parts).selectExpr(
            *passthrough_columns,
            "first_line_no",
            "width",
            "places",
            "posexplode(lines) AS (at, line)",
        )
        return extract_named_fields(
            lines, TRIP_FIELDS, [*passthrough_columns, "first_line_no + at AS line_no"]
        )

    def trip_rows(self, deliveries: DataFrame) -> DataFrame:
        """Return ``trip_texts`` with numeric coordinates, matching the raw trips schema."""
        return cast_fields(self.trip_texts(deliveries), TRIP_FIELDS)


def get_latest_per_file(deliveries: DataFrame) -> DataFrame:
    """Return the most recently fetched delivery per file name, breaking ties by highest ID."""
    latest = max_by(struct("*"), struct("fetched_at", "archive_id"))
    return (
        deliveries.groupBy("file_name").agg(latest.alias("newest")).select("newest.*")
    )


def read_member_headers(deliveries: DataFrame) -> DataFrame:
    """Return one row per CSV member of each readable delivery, with its header as ``columns``."""
    members = _unpack(deliveries, lines=False).where(col("member_no").isNotNull())
    return members.select(
        *_passthrough_columns(deliveries),
        "member_no",
        "member_name",
        header_columns().alias("columns"),
    )


def count_lines(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's status and line counts, by field count relative to the header."""
    passthrough_columns = _passthrough_columns(deliveries)
    lines = _distribute_blocks(_unpack(deliveries, lines=True)).select(
        *passthrough_columns,
        "csv_members",
        "other_members",
        "width",
        explode_outer("lines").alias("line"),
    )
    is_blank = col("line") == ""
    lines = with_columns_no_pushdown(
        lines, excess=when(~is_blank, size(split_csv_line("line")) - col("width"))
    )
    extra_fields = col("excess")
    csv_count = F.max("csv_members")
    conditions = {
        "blank": is_blank,
        "short": extra_fields < 0,
        "full": extra_fields == 0,
        "long": extra_fields > 0,
    }
    status = (
        when(csv_count > 0, "ok").when(csv_count == 0, "no_csv").otherwise("unreadable")
    )
    return lines.groupBy(*passthrough_columns).agg(
        status.alias("status"),
        csv_count.alias("csv_members"),
        F.max("other_members").alias("other_members"),
        *[
            when(csv_count.isNotNull(), count_if(condition)).alias(f"{category}_lines")
            for category, condition in conditions.items()
        ],
    )


def _passthrough_columns(deliveries: DataFrame) -> list[str]:
    return [name for name in deliveries.columns if name not in ("content", "uri")]


def _unpack(deliveries: DataFrame, lines: bool) -> DataFrame:
    schema = _with_part_fields(deliveries.drop("content"))
    return deliveries.mapInArrow(partial(unpack_batches, lines=lines), schema)


def _unpack_by_range(deliveries: DataFrame) -> DataFrame:
    """Read each archive's central directory, then decompress its CSV members in parallel."""
    listing = materialize(
        deliveries.mapInArrow(list_members, _with_part_fields(deliveries))
    )
    members = listing.dropna(subset="member_no").select(
        *deliveries.columns, "member_no"
    )
    num_members, num_archives = members.agg(
        count("*"), count_if(col("member_no") == 1)
    ).first()
    num_partitions = max(min(num_members, num_archives * TASKS_PER_ARCHIVE), 1)
    partitioned = members.repartitionByRange(num_partitions, "uri", "member_no")
    parts = partitioned.mapInArrow(
        inflate_members, _with_part_fields(deliveries.drop("uri"))
    )
    return parts.unionByName(listing.where(isnull("member_no")).drop("uri"))


def _with_part_fields(df: DataFrame) -> StructType:
    return StructType(df.schema.fields + from_arrow_schema(PART_SCHEMA).fields)


def _distribute_blocks(parts: DataFrame) -> DataFrame:
    """Repartition blocks of lines across tasks and attach their header layout.

    A member must be decompressed by a single task, but parsing costs far more and can be parallelized.
    """
    return with_layout(
        parts.repartition("archive_id", "member_no", "first_line_no"), TRIP_FIELDS
    )
