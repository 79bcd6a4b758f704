"""Exact hard-negative mining, pruned with the triangle inequality on angles.

Every vector stores its norm and its angles to a few reference directions. If two vectors lie at
angles a and b from one reference, the angle between them is at least |a - b| and at most a + b.
The cosines of the tightest such limits, multiplied by both norms and rounded outwards, bound their
inner product. The exact product is computed only if that interval overlaps a target score window.

The same bounds apply to a ring (rows at similar angles from one reference), given its angle and
norm ranges. Entire rings are therefore pruned for each anchor before per-row bounds are computed.

Once a window has k matches, its lower bound is raised to the k-th best score, both within a shard
and between successive waves of shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    floor,
    greatest,
    row_number,
    xxhash64,
)

from dockcast.frames import empty_table, materialize, create_small_df
from dockcast.llm.batches import to_list_array
from dockcast.llm.vectors import (
    SCORE_LIMIT,
    VectorShards,
    as_matrix,
    checked_score,
    exact_products,
    row_norms,
    prepare_vectors,
)
from dockcast.sources.store import save_table

# Tolerance in radians on each side of an interval. Single-precision angle error is below 1e-6.
ANGLE_MARGIN = 1e-5
# Number of rows per shard scored first (highest upper bounds), to narrow the windows for the rest.
LEAD_ROWS = 256
RING_ROWS = 128

_HITS_SCHEMA = "anchor_id long, window int, vec_id long, score long"


@dataclass(frozen=True)
class AngleIndex:
    """Materialized ``rows`` of labelled vectors with their norms and angles to ``directions``.

    An index can be reused across mining runs with different anchors and score windows.
    """

    directions: np.ndarray
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, n_references: int, sample_rows: int
    ) -> AngleIndex:
        """Index all valid rows, selecting directions from a sample of at most ``sample_rows``."""
        valid_df = _prepare_labelled_vectors(vectors)
        sample = valid_df.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_rows)
        points = as_matrix(sample.select("vector").toArrow()["vector"])
        directions = select_reference_directions(points, n_references)
        return cls(directions, materialize(with_angles(valid_df, directions)))

    def updated(self, vectors: DataFrame) -> AngleIndex:
        """Return a new index with ``vectors`` upserted by id, computing angles only for those rows.

        Rows that are no longer valid, for example because the label is now null, are removed.
        """
        unchanged = self.rows.join(vectors.select("vec_id"), "vec_id", "anti")
        upserts = with_angles(_prepare_labelled_vectors(vectors), self.directions)
        return AngleIndex(self.directions, materialize(unchanged.unionByName(upserts)))

    def save(self, path: str) -> None:
        """Write the index to a directory, which must not be the one it was loaded from."""
        records = [{"units": self.directions.tolist()}]
        schema = "units array<array<double>>"
        save_table(self.rows, f"{path}/rows")
        save_table(
            create_small_df(self.rows.sparkSession, records, schema),
            f"{path}/directions",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AngleIndex:
        """Load an index written by ``save``."""
        unit_vectors = spark.read.parquet(f"{path}/directions").first().units
        directions = np.array(unit_vectors) if unit_vectors else np.empty((0, 0))
        return cls(directions, spark.read.parquet(f"{path}/rows"))


@dataclass(frozen=True)
class NegativeMiner:
    """Mines hard negatives: rows with a different label that score almost as high as a positive.

    Rows are ranked by descending integer inner product with the anchor, then by ascending id. An
    anchor's positives are the top ``positives`` other rows with the same label. For each positive,
    the negatives are the top ``negatives`` rows with a different label that score between
    ``low_percent`` and ``high_percent`` of the positive's score. Rows above that window are likely
    to be mislabelled positives.

    The ``references`` directions are selected from at most ``sample_rows`` vectors. These settings
    and ``shard_rows`` only affect performance.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    references: int = 16
    sample_rows: int = 1_024
    shard_rows: int = 16_384

    def __post_init__(self) -> None:
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "The window must lie between 0 and 100 percent, low end first"
            )
        if min(self.positives, self.negatives) < 1:
            raise ValueError("Ask for at least one positive and one negative")

    def mine(self, anchor_ids: DataFrame, vectors: DataFrame) -> DataFrame:
        """Mine training triplets for the rows of ``vectors`` whose ``vec_id`` is in ``anchor_ids``.

        ``vectors`` has ``vec_id``, an integer ``vector`` and a ``label``; extra columns are
        ignored. The result has ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
        ``negative_id``, ``positive_score``, ``negative_score`` and ``positive_rank``.

        Rows with a null id, label, vector or component are dropped, rows are deduplicated by id,
        and shorter vectors are zero-padded. Positives with an empty window produce no rows, and
        empty input gives an empty result. A positive's score must fit in 64 bits.
        """
        return self.mine_index(anchor_ids, self.index(vectors))

    def index(self, vectors: DataFrame) -> AngleIndex:
        """Build the index that ``mine`` uses, for reuse across runs."""
        return AngleIndex.build(vectors, self.references, self.sample_rows)

    def mine_index(self, anchor_ids: DataFrame, index: AngleIndex) -> DataFrame:
        """Like ``mine``, but use a prebuilt index."""
        anchors = materialize(
            index.rows.join(anchor_ids.select("vec_id"), "vec_id", "semi")
        )
        search = partial(
            _search_score_windows, VectorShards.of(index.rows, self.shard_rows), anchors
        )

        unbounded_windows = anchors.selectExpr(
            "vec_id AS anchor_id",
            "0 AS window",
            f"{-SCORE_LIMIT} AS low",
            f"{SCORE_LIMIT} AS high",
        )
        positives = search(unbounded_windows, self.positives, same_label=True).select(
            "anchor_id",
            col("rank").alias("window"),
            col("vec_id").alias("positive_id"),
            checked_score("score").alias("positive_score"),
        )
        one_percent = expr("cast(positive_score AS decimal(19)) * 0.01")
        windows = positives.select(
            "anchor_id",
            "window",
            ceil(one_percent * self.low_percent).cast("long").alias("low"),
            floor(one_percent * self.high_percent).cast("long").alias("high"),
        )
        negatives = search(
            windows.filter("low <= high"), self.negatives, same_label=False
        )
        return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
            "window AS positive_rank",
        )


def select_reference_directions(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` unit vectors from the points by farthest-point sampling.

    Bounds are tight when one vector of a pair is near a reference, so every cluster gets one.
    """
    norms = row_norms(points)
    unit_vectors = points[norms > 0] / norms[norms > 0, None]
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(count, len(unit_vectors))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def compute_angles(directions: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute each point's angle to each direction. Zero vectors are treated as orthogonal."""
    shared_dims = min(points.shape[1], directions.shape[1])
    norms = np.maximum(row_norms(points), 1)[:, None]
    cosines = points[:, :shared_dims] @ directions[:, :shared_dims].T / norms
    return np.arccos(cosines.clip(-1, 1)).astype(np.float32)


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add each vector's ``norm`` and its ``angles`` to the reference directions."""

    @arrow_udf("norm double, angles array<float>")
    def angles_udf(column: pa.Array) -> pa.Array:
        points = as_matrix(column)
        angles = to_list_array(
            compute_angles(directions, points).ravel(), [len(directions)] * len(points)
        )
        return pa.StructArray.from_arrays(
            [row_norms(points), angles], ["norm", "angles"]
        )

    return vectors.withColumn("measured", angles_udf("vector")).select(
        *vectors.columns, "measured.*"
    )


def score_bounds(
    anchor_angles: np.ndarray, angles: np.ndarray, norm_products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on an anchor's inner product with each candidate.

    ``angles`` has one row per direction. ``norm_products`` is the anchor's norm times each
    candidate's norm.
    """
    anchor = anchor_angles[:, None]
    min_angle = np.abs(angles - anchor).max(axis=0, initial=0).astype(np.float64)
    # When a + b exceeds pi, the path through the opposite direction, 2 * pi - (a + b), is shorter.
    max_angle = math.pi - np.abs(angles + anchor - math.pi).max(
        axis=0, initial=0
    ).astype(np.float64)
    lower, upper = _cosine_bounds(min_angle, max_angle)
    return np.floor(norm_products * lower), np.ceil(norm_products * upper)


@dataclass(frozen=True)
class AngleRings:
    """A shard's rows grouped into rings by nearest reference direction and angle to it.

    ``of_row`` maps each row to its ring. ``angles`` and ``norms`` hold each ring's min and max.
    """

    of_row: np.ndarray
    angles: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(
        cls, angles: np.ndarray, norms: np.ndarray, size: int = RING_ROWS
    ) -> AngleRings:
        """Build rings of at most ``size`` rows. ``angles`` has one row per direction."""
        nearest = (
            angles.argmin(axis=0) if len(angles) else np.zeros(len(norms), np.int64)
        )
        order = np.lexsort((angles.min(axis=0, initial=math.pi), nearest))
        group_offsets = np.arange(len(order)) - np.searchsorted(
            nearest[order], nearest[order]
        )
        is_ring_start = group_offsets % size == 0

        def min_max(values: np.ndarray) -> np.ndarray:
            ordered = values[..., order].astype(np.float64)
            starts = np.flatnonzero(is_ring_start)
            return np.stack(
                [op.reduceat(ordered, starts, -1) for op in (np.minimum, np.maximum)]
            )

        return cls(
            (is_ring_start.cumsum() - 1)[order.argsort()],
            min_max(angles),
            min_max(norms),
        )

    def reaching(
        self, anchor_angles: np.ndarray, anchor_norm: float, windows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of rows whose ring's score bounds overlap any ``(low, high)`` window."""
        (inner, outer), anchor = self.angles, anchor_angles[:, None].astype(np.float64)
        min_angle = np.maximum(inner - anchor, anchor - outer).max(axis=0, initial=0)
        max_angle = np.minimum(anchor + outer, 2 * math.pi - anchor - inner).min(
            axis=0, initial=math.pi
        )
        lower, upper = (
            anchor_norm * self.norms * cosine
            for cosine in _cosine_bounds(min_angle, max_angle)
        )
        lows, highs = windows.T[:, :, None]
        overlaps = (np.ceil(upper.max(axis=0)) >= lows) & (
            np.floor(lower.min(axis=0)) <= highs
        )
        return overlaps.any(axis=0)[self.of_row]


def top_k_per_window(
    ids: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    windows: np.ndarray,
    size: int,
    score_fn: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and scores of the top ``size`` rows in each ``(low, high)`` score window.

    ``score_fn`` is only evaluated on rows whose bounds overlap a window.
    """
    (lower, upper), (lows, highs) = bounds, windows.T.copy()[:, :, None]
    scored_ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    order = (
        np.argpartition(-upper, LEAD_ROWS)
        if len(ids) > LEAD_ROWS
        else np.arange(len(ids))
    )
    for rows in np.split(order, [LEAD_ROWS]):
        rows = rows[((upper[rows] >= lows) & (lower[rows] <= highs)).any(axis=0)]
        scored_ids = np.append(scored_ids, ids[rows])
        scores = np.append(scores, score_fn(rows))
        for low, in_window in zip(lows, (scores >= lows) & (scores <= highs)):
            if in_window.sum() >= size:
                low[:] = np.partition(scores[in_window], -size)[-size]
    for in_window in (scores >= lows) & (scores <= highs):
        top_k = np.lexsort((scored_ids[in_window], -scores[in_window]))[:size]
        yield scored_ids[in_window][top_k], scores[in_window][top_k]


def _prepare_labelled_vectors(vectors: DataFrame) -> DataFrame:
    return prepare_vectors(vectors.filter(col("label").isNotNull()), "label")


def _cosine_bounds(
    min_angle: np.ndarray, max_angle: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper cosine bounds for an angle range, allowing for rounding error."""
    lower = np.cos(np.minimum(max_angle + ANGLE_MARGIN, math.pi)) - ANGLE_MARGIN**2
    upper = np.cos(np.maximum(min_angle - ANGLE_MARGIN, 0)) + ANGLE_MARGIN**2
    return lower, upper


def _search_score_windows(
    shards: VectorShards,
    anchors: DataFrame,
    windows: DataFrame,
    size: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``size`` rows scoring in ``[low, high]`` per ``anchor_id`` and ``window``."""
    keys = ["anchor_id", "window"]
    ranking = Window.partitionBy(*keys).orderBy(desc("score"), "vec_id")
    search_fn = partial(_search_shard, size=size, same_label=same_label)
    top_k = empty_table(anchors.sparkSession, f"{_HITS_SCHEMA}, rank int")
    for wave in shards.waves():
        cutoffs = top_k.filter(col("rank") == size).select(*keys, "score")
        narrowed = windows.join(cutoffs, keys, "left").withColumn(
            "low", greatest("low", "score")
        )
        # An anchor has at most one window per positive.
        anchor_windows = narrowed.groupBy(col("anchor_id").alias("vec_id")).agg(
            collect_list(array("window", "low", "high")).alias("windows")
        )
        hits = shards.visit(
            wave, anchors.join(anchor_windows, "vec_id"), search_fn, _HITS_SCHEMA
        )
        hits = hits.unionByName(top_k.drop("rank")).withColumn(
            "rank", row_number().over(ranking)
        )
        top_k = materialize(hits.filter(col("rank") <= size))
    return top_k


def _search_shard(
    shard: pa.Table, anchors: Iterator[pa.RecordBatch], size: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    ids, labels, norms = (
        shard[name].to_numpy() for name in ("vec_id", "label", "norm")
    )
    points = as_matrix(shard["vector"])
    angles = as_matrix(shard["angles"]).T.copy()
    rings = AngleRings.of(angles, norms)

    def find_hits(anchor: dict, vector: np.ndarray) -> Iterator[np.ndarray]:
        anchor_angles = np.float32(anchor["angles"])
        windows = np.array(anchor["windows"])
        rows = np.flatnonzero(
            rings.reaching(anchor_angles, anchor["norm"], windows[:, 1:])
        )
        label_mask = (labels[rows] == anchor["label"]) == same_label
        rows = rows[label_mask & (ids[rows] != anchor["vec_id"])]
        norm_products = norms[rows] * anchor["norm"]
        bounds = score_bounds(anchor_angles, angles.take(rows, axis=1), norm_products)

        def score_rows(idx: np.ndarray) -> np.ndarray:
            return exact_products(
                vector[None], points[rows[idx]], norm_products[None, idx]
            )[0]

        top_k = top_k_per_window(ids[rows], bounds, windows[:, 1:], size, score_rows)
        for window, (hit_ids, scores) in zip(windows[:, 0], top_k):
            yield np.stack(
                np.broadcast_arrays(anchor["vec_id"], window, hit_ids, scores)
            )

    for batch in anchors:
        anchor_records = batch.select(
            ["vec_id", "label", "norm", "angles", "windows"]
        ).to_pylist()
        vectors = as_matrix(batch["vector"], points.shape[1])
        hits = [
            part for parts in map(find_hits, anchor_records, vectors) for part in parts
        ]
        anchor_id, window, vec_id, scores = np.hstack(hits)
        columns = [anchor_id, window.astype(np.int32), vec_id, scores]
        yield pa.record_batch(columns, ["anchor_id", "window", "vec_id", "score"])
