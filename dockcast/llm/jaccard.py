"""An exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives all pairwise overlaps.
The rows of A are partitioned into blocks of bounded size, and each task multiplies one pair of
blocks (a tile). Bounds derived from the set sizes prune the rows sent to each tile:

- Deduplication: documents with identical shingle sets are collapsed into one row.
- Prefix filter: under any fixed ordering, two linked sets share a minimum number of shingles
  (``quorum``) in their prefixes. Frequent shingles sort last, keeping boilerplate out of prefixes.
- Positional filter: the positions of the shared shingles give an upper bound (``reach``) on the
  size of the other set.

A tile returns link counts and a spanning forest rather than all matching pairs. Shingles are
compared by their 64-bit hashes.

Counting links within a group of near-duplicates requires all of its tiles. If only the components
are needed, a large group is first multiplied with one of its own blocks. Rows connected by that
pass are not compared with each other again, so the cost of a dense group is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from xxhash import xxh3_128_digest

from dockcast.frames import (
    Materializer,
    broadcast_if_small,
    prepare_lookup,
    materialize,
    scratch_tables,
)
from dockcast.llm.batches import to_list_array, slice_by_text_size
from dockcast.llm.components import find_connected_components
from dockcast.llm.corpus import (
    deduplicate_documents,
    prepare_document_texts,
    select_most_frequent,
)
from dockcast.llm.salting import (
    SALT_COUNT_COLUMN,
    find_hot_keys,
    salted_join,
    with_salt_counts,
)
from dockcast.llm.shingles import overlap_counts, shingle_sets

# Number of shingles a task buffers at a time when counting frequent shingles.
COUNT_CHUNK_SIZE = 4_000_000
# The required prefix overlap is LEAST_QUORUM, plus one per SHINGLES_PER_VOTE shingles in the set.
LEAST_QUORUM, SHINGLES_PER_VOTE = 3, 32
# Groups with more blocks than this benefit from a connectivity pass before tile generation.
LARGE_GROUP = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings bound memory use and never affect the result: the average number of documents
    and shingles per block, the number of frequent shingles to broadcast, and the number of
    documents that one task joins on a single shingle.
    """

    width: int = 5
    threshold: float = 0.8
    block_rows: int = 512
    block_entries: int = 500_000
    frequent_shingles: int = 2**19
    key_rows: int = 8_192

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links``.

        ``component_id`` is the smallest id in the document's connected component. ``n_links``,
        included if ``count_links`` is set, counts directly linked documents, including exact
        duplicates. The threshold is inclusive. Null, empty or blank texts have no shingles and no
        links, and long texts are never truncated. Rows with a null id are dropped, rows are
        deduplicated by id, extra columns are ignored, and empty input gives an empty result.
        """
        texts = prepare_document_texts(docs)
        with scratch_tables(docs.sparkSession) as store:
            summaries = store(self._summaries(texts, self._frequent(texts, store)))
            groups = summaries.where("size > 0").groupBy("digest")
            groups = groups.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
            groups = broadcast_if_small(store(groups.where("copies > 1")))
            members = summaries.join(groups, "digest", "left").withColumns(
                {
                    "node": coalesce("node", "doc_id"),
                    "copies": coalesce("copies", lit(1)),
                }
            )
            postings, candidates = self._candidates(
                members.where("node = doc_id"), store
            )
            find_links = self._count if count_links else self._connect
            links = find_links(
                texts, postings, self._in_blocks(candidates, "anchor", store), store
            )
            degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
            nodes = broadcast_if_small(
                store(degrees.join(_find_cluster_roots(links), "node", "left"))
            )
            columns = [
                "doc_id",
                "size AS n_shingles",
                "coalesce(root, node) AS component_id",
            ]
            if count_links:
                columns.append("coalesce(links, 0) + copies - 1 AS n_links")
            return materialize(members.join(nodes, "node", "left").selectExpr(columns))

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving all columns."""
        duplicates = self.components(docs, count_links=False).where(
            "component_id < doc_id"
        )
        duplicates = prepare_lookup(duplicates.select("doc_id")).alias("surplus")
        unique_docs = deduplicate_documents(docs).alias("kept")
        return unique_docs.join(
            duplicates, col("kept.doc_id") == col("surplus.doc_id"), "anti"
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return -(-sizes * numerator // denominator)

    def _quorum(self, sizes: np.ndarray) -> np.ndarray:
        """Return the required prefix overlap for each set size.

        Each shingle added to the minimal prefix raises the required overlap by one. An overlap of
        one would be correct, but long texts share a few shingles by chance.
        """
        return np.minimum(
            LEAST_QUORUM + sizes // SHINGLES_PER_VOTE, self._least_overlap(sizes)
        )

    def _frequent(self, texts: DataFrame, store: Materializer) -> pa.Table:
        """Estimate the most frequent shingles from repeats across distinct sets within a chunk."""

        def count_repeats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in self._runs_of_sets(batches):
                chunk.sort()
                shingle, repeats = np.unique(
                    chunk[1:][chunk[1:] == chunk[:-1]], return_counts=True
                )
                yield pa.record_batch({"shingle": shingle, "again": repeats})

        partial_counts = texts.select("text").mapInArrow(
            count_repeats, "shingle long, again long"
        )
        totals = store(
            partial_counts.groupBy("shingle").agg(F.sum("again").alias("again"))
        )
        return select_most_frequent(totals, "again", self.frequent_shingles).toArrow()

    def _runs_of_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        unique_sets: dict[bytes, np.ndarray] = {}
        for batch in slice_by_text_size(batches):
            unique_sets |= {
                xxh3_128_digest(s): s for s in shingle_sets(batch["text"], self.width)
            }
            if (
                sum(len(shingles) + 32 for shingles in unique_sets.values())
                >= COUNT_CHUNK_SIZE
            ):
                chunk, unique_sets = np.concatenate(list(unique_sets.values())), {}
                yield chunk
        if unique_sets:
            yield np.concatenate(list(unique_sets.values()))

    def _summaries(self, texts: DataFrame, shingle_counts: pa.Table) -> DataFrame:
        """Summarize each shingle set as its ``size``, ``digest``, ``prefix`` and ``quorum``."""
        sc = texts.sparkSession.sparkContext
        counts_bc = sc.broadcast(
            [column.to_numpy() for column in shingle_counts.columns]
        )

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = pd.Index(counts_bc.value[0])
            frequency = np.append(counts_bc.value[1], 0)
            for batch in slice_by_text_size(batches):
                sets = list(shingle_sets(batch["text"], self.width))
                sizes = np.array([len(shingles) for shingles in sets])
                prefix_lengths = (
                    sizes - self._least_overlap(sizes) + self._quorum(sizes)
                )
                ranks = np.split(
                    frequency[index.get_indexer(np.concatenate(sets))], sizes.cumsum()
                )
                prefixes = [
                    shingles[np.argsort(rank, kind="stable")[:length]]
                    for shingles, rank, length in zip(sets, ranks, prefix_lengths)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "size": sizes,
                        "digest": [xxh3_128_digest(shingles) for shingles in sets],
                        "prefix": to_list_array(
                            np.concatenate(prefixes), prefix_lengths
                        ),
                        # The smallest set that can match this one needs the least prefix overlap.
                        "quorum": self._quorum(self._least_overlap(sizes)),
                    }
                )

        schema = (
            "doc_id long, size long, digest binary, prefix array<long>, quorum long"
        )
        return texts.mapInArrow(summarize, schema)

    def _candidates(
        self, summaries: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return postings for shared prefix shingles, and the rows with at least ``quorum`` of them.

        A row's ``anchor`` is the smallest id it shares a prefix shingle with. Rows with the same
        anchor are likely to match, so it is used as the blocking key.
        """
        count = F.count("*").alias("n")
        postings = summaries.select(
            "doc_id", posexplode("prefix").alias("at", "shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("anchor"), count
        )
        shared = store(shingle_stats.where("n > 1"))
        hot_keys = find_hot_keys(shared, "shingle", "n", self.key_rows)
        postings, shared = (
            with_salt_counts(df, hot_keys, "shingle")
            for df in (postings, shared.drop("n"))
        )
        postings = store(salted_join(postings, shared, "shingle", spread_by="doc_id"))
        anchors = postings.groupBy("doc_id").agg(F.min("anchor").alias("anchor"), count)
        candidates = anchors.join(
            summaries.select("doc_id", "size", "copies", "quorum"), "doc_id"
        )
        return postings.drop("anchor"), store(candidates.where("n >= quorum").drop("n"))

    def _in_blocks(self, df: DataFrame, key: str, store: Materializer) -> DataFrame:
        """Split each ``key`` group into blocks, adding the count (``parts``) and id (``block``)."""
        load = F.sum(
            greatest(lit(1 / self.block_rows), col("size") / self.block_entries)
        )
        n_blocks = df.groupBy(key).agg(ceil(load).alias("parts"))
        block = xxhash64(key, pmod(xxhash64("doc_id"), "parts"))
        return store(
            df.join(broadcast_if_small(store(n_blocks)), key).withColumn("block", block)
        )

    def _count(
        self,
        texts: DataFrame,
        postings: DataFrame,
        candidates: DataFrame,
        store: Materializer,
    ) -> DataFrame:
        """Count links by multiplying every candidate tile."""
        return self._multiply(texts, self._tiles(postings, candidates, store), store)

    def _connect(
        self,
        texts: DataFrame,
        postings: DataFrame,
        candidates: DataFrame,
        store: Materializer,
    ) -> DataFrame:
        """Multiply only the tiles that may link rows not already known to be connected."""
        large_groups = candidates.where(col("parts") > LARGE_GROUP)
        if large_groups.isEmpty():
            return self._count(texts, postings, candidates, store)
        part = "explode(sequence(0L, if(block = xxhash64(anchor, 0L), parts - 1, 0))) AS part"
        tiles = large_groups.selectExpr("*", part).withColumn(
            "other", xxhash64("anchor", "part")
        )
        links = self._multiply(texts, tiles, store)

        # Treat each component found so far (``core``) as a single block when generating tiles.
        roots = _find_cluster_roots(links).selectExpr(
            "explode(array(node, root)) AS doc_id", "root AS core"
        )
        cores = store(
            roots.distinct().join(candidates.select("doc_id", "size"), "doc_id")
        )
        cores = self._in_blocks(cores, "core", store).withColumnRenamed(
            "block", "core_block"
        )
        core_lookup = broadcast_if_small(cores.select("doc_id", "core", "core_block"))
        merged = candidates.join(core_lookup, "doc_id", "left").withColumn(
            "block", coalesce("core", "block")
        )
        tiles = self._tiles(postings, store(merged), store).join(
            core_lookup, "doc_id", "left"
        )
        n_blocks = broadcast_if_small(
            store(cores.selectExpr("core AS other", "parts").distinct())
        )
        tiles = (
            tiles.where("core IS DISTINCT FROM other")
            .join(n_blocks, "other", "left")
            .selectExpr("*", "explode_outer(sequence(0L, parts - 1)) AS part")
            .withColumn("block", coalesce("core_block", "block"))
            .withColumn("other", expr("if(part IS NULL, other, xxhash64(other, part))"))
        )
        return links.union(self._multiply(texts, tiles, store))

    def _tiles(
        self, postings: DataFrame, candidates: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return ``doc_id``, ``copies``, ``block`` and each ``other`` block that may hold a match."""
        count = F.count("*").alias("n")
        numerator, denominator = self._ratio
        # A shingle needed to reach a prefix overlap of k has fewer than k shared ones before it.
        max_overlap = f"least(size - at + {LEAST_QUORUM - 1} + size div {SHINGLES_PER_VOTE}, size)"
        max_size = expr(
            f"{max_overlap} * {numerator + denominator} div {numerator} - size"
        )
        postings = postings.join(broadcast_if_small(candidates), "doc_id").withColumn(
            "reach", max_size
        )
        block_stats = postings.groupBy(
            "shingle", SALT_COUNT_COLUMN, col("block").alias("other")
        ).agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach"), count
        )
        return (
            salted_join(postings, store(block_stats), "shingle", spread_by="doc_id")
            .where(
                "least_size <= reach AND size <= most_reach AND (other != block OR n > 1)"
            )
            .groupBy("doc_id", "copies", "quorum", "block", "other")
            .agg(count)
            .where("n >= quorum")
        )

    def _multiply(
        self, texts: DataFrame, tiles: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return each linked ``node`` per tile, with its tile-local ``links`` count and ``root``."""

        def extract_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_text_size(batches):
                sets = pa.array(
                    shingle_sets(batch["text"], self.width), pa.list_(pa.int64())
                )
                yield batch.drop_columns("text").append_column("shingles", sets)

        def multiply_tile(tile: pa.Table) -> pa.Table:
            return _link_tile_documents(tile, *self._ratio)

        tiles = store(tiles.select("doc_id", "copies", "block", "other"))
        candidate_ids = broadcast_if_small(store(tiles.select("doc_id").distinct()))
        candidates = texts.join(candidate_ids, "doc_id", "semi")
        candidates = candidates.mapInArrow(
            extract_shingles, "doc_id long, shingles array<long>"
        )
        tiled = candidates.join(broadcast_if_small(tiles), "doc_id").withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        schema = "node long, root long, links long"
        return store(tiled.groupBy("low", "high").applyInArrow(multiply_tile, schema))


def _find_cluster_roots(links: DataFrame) -> DataFrame:
    return find_connected_components(links.where("root < node").select("node", "root"))


def _link_tile_documents(tile: pa.Table, numerator: int, denominator: int) -> pa.Table:
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlaps = overlap_counts(pc.list_flatten(tile["shingles"]).to_numpy(), sizes)
    # A pair cannot match if its overlap is below the threshold times the size of either set.
    left, right = np.nonzero(
        np.triu(overlaps >= -(-sizes * numerator // denominator), 1)
    )
    n_shared = overlaps[left, right].astype(np.int64)
    is_similar = (
        n_shared * denominator >= (sizes[left] + sizes[right] - n_shared) * numerator
    )
    # Pairs within the same block are only counted in that block's diagonal tile.
    is_linked = is_similar & (blocks[right] == tile["other"].to_numpy()[left])
    src = np.concatenate([left[is_linked], right[is_linked]])
    dst = np.concatenate([right[is_linked], left[is_linked]])
    degrees = np.bincount(src, copies[dst], len(ids)).astype(np.int64)

    id_order = np.argsort(ids)
    roots, prev_roots = np.argsort(id_order), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        np.minimum.at(roots, src, roots[dst])
        roots = roots[id_order[roots]]
    mask = degrees > 0
    return pa.table(
        {"node": ids[mask], "root": ids[id_order[roots]][mask], "links": degrees[mask]}
    )
