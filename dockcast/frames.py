"""DataFrame helpers that bound memory usage and make jobs resilient to executor loss."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from dockcast.session import clone_session, ensure_checkpoint_dir
from dockcast.sources.folders import scratch_folder

BROADCAST_BYTES = 64 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_tables(
    spark: SparkSession, release_shuffles: bool = False
) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    Unlike checkpoints, these tables are compact and support column pruning. They are deleted when
    the context exits, so call ``materialize`` on any result that is needed afterwards.

    With ``release_shuffles``, Spark deletes a table's shuffle files as soon as it is written,
    freeing disk space for the next pass.
    """
    cleanup_session = release_shuffles and clone_session(
        spark, {SHUFFLE_CLEANUP_SETTING: True}
    )
    with scratch_folder(spark) as scratch_dir:

        def write_scratch_table(rows: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            output_df = (
                rebind_to_session(cleanup_session, rows) if cleanup_session else rows
            )
            output_df.write.parquet(path, compression="zstd")
            return spark.read.schema(rows.schema).parquet(path)

        yield write_scratch_table


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating above ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return collected


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join whose other side may have skewed keys.

    The DataFrame is materialized and broadcast only if it is small enough. Otherwise both join
    inputs come directly from a shuffle, which lets adaptive query execution (AQE) split skewed
    partitions. AQE cannot do this while one side is still an aggregate on the join key.
    """
    return broadcast_if_small(materialize(rows))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast or sort-merge join hint to a materialized DataFrame, based on its size."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated memory use fits ``BROADCAST_BYTES``."""
    size_bytes = df.selectExpr(
        f"sum({' + '.join(_field_size_exprs(df.schema))})"
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def _field_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield SQL expressions that estimate each field's in-memory size in bytes."""
    for field in schema:
        name = f"{prefix}`{field.name}`"
        yield "8"
        if isinstance(field.dataType, StructType):
            yield from _field_size_exprs(field.dataType, f"{name}.")
        elif isinstance(field.dataType, StringType | BinaryType):
            yield f"coalesce(octet_length({name}), 0)"
        elif isinstance(field.dataType, ArrayType | MapType):
            yield f"coalesce(octet_length(to_json({name})), 0)"


def spread(df: DataFrame) -> DataFrame:
    """Repartition a decode-heavy scan to use all cores, unless it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions referenced by later filters or joins. Spark pushes a filter
    below a projection by copying the projected expression into it, once per use. It does not push
    below a generator, so the values pass through a one-element ``inline``.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(*passthrough_columns, inline(array(values)))


def constant(value: Any, data_type: str) -> Column:
    """Encode a nested Python value as a single literal instead of one expression per element."""
    return from_json(
        lit(json.dumps(value, default=lambda dt: dt.isoformat())), data_type
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model scores. Missing fields become null."""
    values = constant(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(values))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    typed_row = from_json(lit("{}"), schema).alias("row")
    return spark.range(1).select(typed_row).select("row.*").limit(0)


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session in the same application to use ``spark``'s config."""
    return empty_table(spark, rows.schema).union(rows)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
