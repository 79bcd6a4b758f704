"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from dockcast.frames import broadcast_if_small, prepare_lookup, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has columns ``(node, root)`` with node > root. The smallest node of each component is
    omitted from the result. The number of iterations is logarithmic in the component size.
    Neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = materialize(edges.distinct())
    while True:
        adjacency = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        node_stats = materialize(
            adjacency.groupBy("centre").agg(
                least("centre", F.min("neighbour")).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        if node_stats.filter("lowest < centre AND degree > 1").isEmpty():
            return edges
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        larger = adjacency.filter("neighbour > centre").join(
            broadcast_if_small(node_stats), "centre"
        )
        edges = materialize(
            larger.selectExpr("neighbour AS node", "lowest AS root").distinct()
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_roots = prepare_lookup(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        rewired_edges = edges.join(min_roots, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = materialize(rewired_edges.distinct())
