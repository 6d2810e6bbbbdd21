"""Connected components via alternating large-star/small-star (Kiveris et al., SoCC 2014).

The iteration count is logarithmic rather than linear in the longest path, and the edge count never
grows. Edges are never broadcast: materialized edges look small to Spark, but take many times that
size as a hash table, which would be rebuilt in every iteration.
"""

from pyspark.sql import DataFrame

from starshelf.operators.frames import aggregate
from starshelf.operators.joins import skew_join
from starshelf.sources.scratch import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """Compute ``(node, label)`` component assignments from ``(source, target)`` links.

    The label is the component's smallest node, which has no row of its own.
    """
    edges = links.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    edges = edges.filter("high != low")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        release(edges)
        edges = materialize(_small_star(large_star_edges).distinct())
        release(large_star_edges)
    return edges.toDF("node", "label")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = aggregate(
        endpoints, ["node"], "count(*) AS degree", "bool_or(is_high) AS has_smaller"
    )
    return nodes.filter("has_smaller AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(
        edges, ["high"], "min(low) AS smallest"
    ).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours.hint("merge"), "low", "left").selectExpr(
        "high", "nvl(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = aggregate(edges, ["high"], "min(low) AS smallest")
    return skew_join(edges, min_neighbours.hint("merge"), "high").selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )
