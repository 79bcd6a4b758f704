"""Product quantization of integer vectors, trained with Lloyd's algorithm on a bucketed table.

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the
nearest centroid (``entry``) in its position's codebook. During training, subvectors are stored in a
table bucketed by position, entry and salt, so partial sums need no shuffle. After each assignment
step, only the subvectors whose centroid changed are shuffled to their new buckets. Large clusters
are salted so that no key takes up more than a fraction of one bucket.

The table is written to shared storage every iteration, so losing an executor reruns only its tasks.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    flatten,
    forall,
    lit,
    nvl,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
)

from dockcast.frames import constant, scratch_tables, create_small_df
from dockcast.llm.batches import to_list_array
from dockcast.llm.vectors import (
    FLOAT_EXACT_LIMIT,
    as_matrix,
    row_norms,
    prepare_vectors,
)
from dockcast.sources.folders import scratch_folder
from dockcast.sources.store import save_table

log = logging.getLogger(__name__)

BUCKET_KEY = ("position", "entry", "salt")
BUCKET_COMPONENTS = 2**24
KEYS_PER_BUCKET = 4


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks.

    ``entries`` holds the integer centroids in an array of shape (positions, size, width).
    """

    entries: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, positions: int = 4, size: int = 256, rounds: int = 4
    ) -> Codebooks:
        """Train on all rows of ``vec_id`` and ``vector``, whose integers must fit in 64 bits.

        Centroids are initialized from the vectors with the ``size`` smallest ids, or from all if
        there are fewer. Each iteration assigns every subvector to its nearest centroid, breaking
        ties by lowest index, and updates each centroid to the floor of its cluster's mean.
        Centroids of empty clusters are unchanged.

        Rows with a null id, vector or component are dropped, rows are deduplicated by id, and extra
        columns are ignored. Vectors are zero-padded to the smallest multiple of ``positions`` that
        fits the longest one. Empty input gives empty codebooks.
        """
        training_df, count, max_dim = _prepare_training_rows(vectors)
        width = math.ceil(max_dim / positions)
        seeds = training_df.orderBy("vec_id").limit(size).toArrow().sort_by("vec_id")
        codebooks = cls(
            _parts(as_matrix(seeds["vector"], positions * width), positions)
        )
        return codebooks._trained(training_df, count, rounds)

    def refined(self, vectors: DataFrame, rounds: int) -> Codebooks:
        """Resume training on the same or new rows, with the same semantics as ``fit``.

        Two runs of two iterations equal one run of four, so a long training job can be checkpointed
        and resumed. This is a no-op if the input or codebooks are empty. Vectors must not exceed
        the codebooks' dimension.
        """
        training_df, count, max_dim = _prepare_training_rows(vectors)
        positions, size, width = self.entries.shape
        if size and max_dim > positions * width:
            raise ValueError(
                f"The codebooks hold {positions * width} components, not {max_dim}"
            )
        return self._trained(training_df, count, rounds)

    def _trained(self, training_df: DataFrame, count: int, rounds: int) -> Codebooks:
        """Run up to ``rounds`` Lloyd iterations, stopping early once no centroid changes."""
        if not count or not self.entries.size:
            return self
        spark, (positions, _, width) = training_df.sparkSession, self.entries.shape
        min_buckets = count * positions * width // BUCKET_COMPONENTS
        buckets = max(spark.sparkContext.defaultParallelism, min_buckets)
        rows_per_key = math.ceil(count * positions / buckets / KEYS_PER_BUCKET)
        codebooks = self
        members = split_into_subvectors(training_df, positions, width)
        with MemberTable.temporary(spark, buckets, rows_per_key) as table:
            for _ in range(rounds):
                members = table.settle(
                    members.withColumn("nearest", codebooks.nearest_entry())
                )
                previous, codebooks = codebooks, codebooks.moved_to_means(members)
                if np.array_equal(previous.entries, codebooks.entries):
                    break
        return codebooks

    def nearest_entry(self) -> Column:
        """Return the index of the centroid nearest to ``part`` in the codebook for ``position``."""
        codebooks = self.entries

        @arrow_udf("int")
        def find_nearest_centroid(positions: pa.Array, parts: pa.Array) -> pa.Array:
            positions = positions.to_numpy()
            parts = as_matrix(parts, codebooks.shape[2])
            indices = np.empty(len(parts), np.int32)
            for position, codebook in enumerate(codebooks):
                indices[positions == position] = nearest_rows(
                    parts[positions == position], codebook
                )
            return pa.array(indices)

        return find_nearest_centroid("position", "part")

    def moved_to_means(self, members: DataFrame) -> Codebooks:
        """Return new codebooks with each centroid updated to the floor of its cluster's mean."""
        centroids = self.entries.copy()
        # Safe to collect: one row per non-empty cluster, so bounded by the size of the codebooks.
        for position, entry, count, *sums in sum_members_by_entry(
            members, centroids.shape[2]
        ).collect():
            centroids[position, entry] = [int(total) // count for total in sums]
        return Codebooks(centroids)

    def encode(self, vector: Column | str) -> Column:
        """Quantize a vector to a struct of ``code`` and ``error``.

        ``code`` has one centroid index per subvector, and ``error`` is the squared reconstruction
        error. The result is null if the vector is null or contains a null, or if the codebooks are
        empty. Components beyond the codebooks' dimension count towards the error. An error that
        overflows 64 bits fails the job.
        """
        codebooks = self.entries
        positions, size, width = codebooks.shape

        @arrow_udf("code array<int>, error long")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors)
            points = np.pad(
                points, [(0, 0), (0, max(positions * width - points.shape[1], 0))]
            )
            subvectors = _parts(points[:, : positions * width], positions)
            codes = np.stack(
                list(map(nearest_rows, subvectors, codebooks)), axis=1
            ).astype(np.int32)
            decoded = np.zeros_like(points)
            decoded[:, : positions * width] = np.hstack(
                [cb[idx] for cb, idx in zip(codebooks, codes.T)]
            )
            code_lists = to_list_array(codes.ravel(), [positions] * len(codes))
            errors = pa.array(squared_distances(points, decoded), pa.int64())
            return pa.StructArray.from_arrays([code_lists, errors], ["code", "error"])

        if not size:
            return lit(None).cast(encode_batch.returnType)
        is_valid = forall(vector, lambda x: x.isNotNull())
        return when(
            is_valid,
            encode_batch(
                when(is_valid, _cast_to_long_vector(vector)).otherwise(array())
            ),
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from its code."""
        codebooks = constant(self.entries.tolist(), "array<array<array<long>>>")
        return flatten(
            transform(code, lambda entry, position: codebooks[position][entry])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the codebooks as a table with one row per position."""
        rows = [
            {"position": i, "book": codebook}
            for i, codebook in enumerate(self.entries.tolist())
        ]
        save_table(
            create_small_df(spark, rows, "position int, book array<array<long>>"), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by ``save``."""
        codebooks = np.array(
            [row.book for row in sorted(spark.read.parquet(path).collect())], np.int64
        )
        return cls(
            codebooks
            if codebooks.ndim == 3
            else codebooks.reshape(len(codebooks), 0, 0)
        )


@dataclass(frozen=True)
class MemberTable:
    """Subvectors bucketed by ``BUCKET_KEY``, with at most about ``owner_rows`` rows per key.

    Spark reads bucketing metadata only from the catalog, so the table is registered as ``name``.
    """

    name: str
    folder: str
    buckets: int
    owner_rows: int

    @classmethod
    @contextmanager
    def temporary(
        cls, spark: SparkSession, buckets: int, owner_rows: int
    ) -> Iterator[MemberTable]:
        """Yield a temporary table in shared storage and drop it on exit."""
        name = f"codebook_members_{uuid.uuid4().hex}"
        with scratch_folder(spark) as folder:
            try:
                yield cls(name, f"{folder}/members", buckets, owner_rows)
            finally:
                spark.sql(f"DROP TABLE IF EXISTS {name}")

    def settle(self, assignments: DataFrame) -> DataFrame:
        """Reassign subvectors to their ``nearest`` centroid, overwrite the table and return it."""
        spark = assignments.sparkSession
        with scratch_tables(spark) as store:
            writer = self.migrated(store(assignments)).write.bucketBy(
                self.buckets, *BUCKET_KEY
            )
            writer.saveAsTable(self.name, "parquet", "overwrite", path=self.folder)
        return spark.table(self.name)

    def migrated(self, assignments: DataFrame) -> DataFrame:
        """Apply the new assignments, shuffling only the subvectors whose centroid changed."""
        is_unchanged = col("entry").eqNullSafe(col("nearest"))
        cluster_counts = assignments.groupBy("position", "nearest").agg(
            F.count("*"), count_if(~is_unchanged)
        )
        # Safe to collect: at most one row per centroid.
        sizes = cluster_counts.collect()
        log.info(
            "%d of %d parts change their entry",
            *(sum(s[i] for s in sizes) for i in (3, 2)),
        )
        salt_counts = np.ones(
            [max(size[axis] for size in sizes) + 1 for axis in (0, 1)], np.int64
        )
        for position, entry, count, _ in sizes:
            salt_counts[position, entry] = math.ceil(count / self.owner_rows)
        salt_count = constant(salt_counts.tolist(), "array<array<int>>")[
            col("position")
        ][col("nearest")]
        reassigned = assignments.filter(~is_unchanged).withColumns(
            {"entry": col("nearest"), "salt": pmod(F.hash("vec_id"), salt_count)}
        )
        return (
            assignments.filter(is_unchanged)
            .union(reassigned.repartition(self.buckets, *BUCKET_KEY))
            .drop("nearest")
        )


def split_into_subvectors(vectors: DataFrame, positions: int, width: int) -> DataFrame:
    """Return one row per subvector in the member table schema, with null ``entry`` and ``salt``."""
    padded = f"concat(vector, array_repeat(0L, {positions * width} - size(vector))) AS vector"
    exploded = vectors.selectExpr("vec_id", padded).withColumn(
        "position", explode(sequence(lit(0), lit(positions - 1)))
    )
    subvector = f"slice(vector, position * {width} + 1, {width}) AS part"
    return exploded.selectExpr(
        "vec_id", "position", "int(NULL) AS entry", "int(NULL) AS salt", subvector
    )


def sum_members_by_entry(members: DataFrame, width: int) -> DataFrame:
    """Return the member count and component-wise sums for each position and entry."""
    sums = {
        f"sum_{dim}": f"sum(cast(part[{dim}] AS decimal(19)))" for dim in range(width)
    }
    agg_exprs = {"members": "count(*)"} | sums
    partial_sums = members.groupBy(*BUCKET_KEY).agg(
        *[expr(sql).alias(name) for name, sql in agg_exprs.items()]
    )
    return partial_sums.groupBy("position", "entry").agg(*map(F.sum, agg_exprs))


def nearest_rows(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Return each subvector's nearest centroid index, breaking ties by lowest index."""
    subvector_norms = row_norms(parts)
    centroid_norms = row_norms(book)
    float_centroids = book.astype(np.float64)
    # Omit the subvector's squared norm, which is the same for every centroid.
    distances = (float_centroids * float_centroids).sum(axis=1) - 2 * parts.astype(
        np.float64
    ) @ float_centroids.T
    nearest = distances.argmin(axis=1)
    if (
        subvector_norms.max(initial=0) + centroid_norms.max()
    ) ** 2 >= FLOAT_EXACT_LIMIT:
        tolerance = 1e-12 * np.add.outer(subvector_norms, centroid_norms) ** 2
        is_candidate = distances - tolerance <= (distances + tolerance).min(
            axis=1, keepdims=True
        )
        for row in np.flatnonzero(is_candidate.sum(axis=1) > 1):
            candidates = np.flatnonzero(is_candidate[row])
            nearest[row] = candidates[
                squared_distances(parts[[row]], book[candidates]).argmin()
            ]
    return nearest


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return exact row-wise squared distances, using Python integers if int64 could overflow."""
    if (
        row_norms(left).max(initial=0) + row_norms(right).max(initial=0)
    ) ** 2 >= 2.0**62:
        left = left.astype(object)
        right = right.astype(object)
    return ((left - right) ** 2).sum(axis=1)


def _prepare_training_rows(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid training rows, their count and the maximum vector dimension."""
    training_df = prepare_vectors(vectors).withColumn(
        "vector", _cast_to_long_vector("vector")
    )
    count, max_dim = training_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return training_df, count, max_dim or 0


def _cast_to_long_vector(vector: Column | str) -> Column:
    overflow_error = raise_error(
        lit("A component exceeds 64 bits; scale the vectors down")
    )
    return transform(vector, lambda x: nvl(x.try_cast("long"), overflow_error))


def _parts(points: np.ndarray, positions: int) -> np.ndarray:
    """Split a matrix of vectors into a subvector array of shape (positions, n_vectors, width)."""
    return points.reshape(
        len(points), positions, points.shape[1] // positions
    ).transpose(1, 0, 2)
