"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the number of edges never increases.
A node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starkeep.operators.joins import lookup_join
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import checkpoint, observed


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `edges` has the columns `high` and `low`, the larger and smaller endpoint of each edge.
    """
    edges = edges.selectExpr("high", "low", "true AS moved")
    while True:
        edges, observation = observed(edges, moved="count_if(moved)")
        edges = checkpoint(edges)
        if not observation.get["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = aggregate(edges, ["high AS via"], "min(low) AS lowest")
    joined = lookup_join(
        edges.selectExpr("high", "low AS via"), min_neighbours, ["via"], "left"
    )
    return joined.selectExpr(
        "high", "coalesce(lowest, via) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined = lookup_join(
        edges, aggregate(edges, ["high"], "min(low) AS lowest"), ["high"]
    )
    updated_edges = joined.selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low > lowest AS moved",
    )
    return aggregate(updated_edges, ["high", "low"], "max(moved) AS moved")
