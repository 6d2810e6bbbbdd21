"""Parallel Louvain community detection, based on Blondel et al. (J. Stat. Mech., 2008).

Nodes move to the neighbouring community with the highest modularity gain; each community is then
contracted to one node. Unlike majority-vote label propagation, this keeps a hub's label from
dominating the graph. Labels only propagate along edges, so disconnected nodes never share one.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from starshelf.graph.bundles import BlockedEdges
from starshelf.operators.frames import aggregate
from starshelf.operators.joins import skew_join
from starshelf.sources.scratch import materialize, materialize_with_metrics, release

# Only this fraction of nodes may move per sweep, so neighbours don't swap communities forever.
_MOVE_FRACTION = 5 / 6
_NODE_WINDOW = "OVER (PARTITION BY block, node)"


class _Graph(NamedTuple):
    """Symmetric weighted edges, nodes with their degrees, and graph-level metrics."""

    edges: DataFrame
    nodes: DataFrame
    total_degree: int
    modularity: float


def find_communities(
    links: DataFrame, min_gain: float = 0.05, names: DataFrame | None = None
) -> DataFrame:
    """Return ``(node, label)`` for each node in ``(source, target)`` links, treated as undirected.

    Both the sweep and level loops stop once an iteration's relative modularity gain is at most
    ``min_gain``. Nodes may be order-preserving numeric IDs for names; pass the ``(name, node)``
    mapping as ``names`` to get the same communities as running on the names directly.
    """
    symmetric_edges = links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    graph = _build_graph(
        symmetric_edges.distinct().selectExpr("*", "1L AS weight"), names
    )
    labels = graph.nodes.selectExpr("node", "node AS label")
    if not graph.total_degree:
        return labels
    for level in count():
        with BlockedEdges(graph.edges) as edges:
            assignments = _move_nodes(graph, edges, level, min_gain)
            contracted = _build_graph(_contract(edges, assignments), names)
        communities = assignments.select("node", "community")
        relabelled = skew_join(labels, communities.toDF("label", "community"), "label")
        previous_labels = labels
        labels = materialize(relabelled.selectExpr("node", "community AS label"))
        release(previous_labels, assignments, graph.edges, graph.nodes)
        if contracted.modularity - graph.modularity <= min_gain * abs(
            contracted.modularity
        ):
            release(contracted.edges, contracted.nodes)
            return labels
        graph = contracted


def _build_graph(edges: DataFrame, names: DataFrame | None) -> _Graph:
    """Build the graph and compute its modularity with each node in its own community."""
    edges = materialize(edges)
    self_loop_expr = "sum(IF(source = target, weight, 0)) AS inside"
    degrees = aggregate(edges, ["source"], "sum(weight) AS degree", self_loop_expr)
    degrees = degrees.withColumnRenamed("source", "node")
    nodes, metrics = materialize_with_metrics(
        (
            degrees.selectExpr("*", "node AS name")
            if names is None
            else degrees.join(names, "node")
        ),
        "sum(degree) AS total",
        "sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2) AS modularity",
    )
    return _Graph(edges, nodes, metrics["total"], metrics["modularity"])


def _move_nodes(
    graph: _Graph, edges: BlockedEdges, level: int, min_gain: float
) -> DataFrame:
    """Assign each node a ``community``, sweeping from singletons until modularity plateaus."""
    state = graph.nodes.selectExpr("*", "node AS community")
    best_state = state
    total_gain = 0.0
    move_fraction = _MOVE_FRACTION
    for sweep in count():
        may_move = (
            f"abs(xxhash64(name, {level}, {sweep}) / {2.0**63}) < {move_fraction}"
        )
        next_state, metrics = _sweep(graph, edges, state, may_move)
        gain = metrics["gained"] - total_gain
        if gain > 0:
            release(best_state)
            best_state, total_gain = state, metrics["gained"]
        elif sweep:
            release(state)
            move_fraction /= 2
        if (
            not metrics["restless"]
            or total_gain
            and gain <= min_gain * abs(graph.modularity + total_gain)
        ):
            release(next_state)
            return best_state
        state = next_state


def _sweep(
    graph: _Graph, edges: BlockedEdges, state: DataFrame, may_move: str
) -> tuple[DataFrame, dict]:
    """Run one sweep and return the next state, along with metrics for the input state.

    ``gained`` is its modularity gain; ``restless`` counts the nodes that would gain by moving.
    """
    volumes = aggregate(state, ["community"], "sum(degree) AS volume")
    with_volume = skew_join(
        state.select(*graph.nodes.columns, "community"), volumes, "community"
    )
    # degree is non-null only for a node's own community, where it excludes the node from the volume.
    expected_weight = f"double(max(degree) {_NODE_WINDOW}) * (volume - nvl(degree, 0)) / {graph.total_degree}"
    gain_expr = f"(ties - {expected_weight}) / {graph.total_degree} AS gain"
    best_moves = aggregate(
        _community_link_weights(edges, with_volume, "volume").selectExpr(
            "*", gain_expr
        ),
        ["block", "node"],
        *(f"max({name}) AS {name}" for name in graph.nodes.columns if name != "node"),
        "max(IF(degree IS NULL, NULL, struct(gain, community))) AS home",
        "max(struct(gain, degree IS NOT NULL AS is_home, community)) AS best",
    )
    next_state = best_moves.selectExpr(
        *graph.nodes.columns,
        f"IF({may_move}, best.community, home.community) AS community",
        "home.gain AS at_home",
        "best.gain > home.gain AS is_restless",
    )
    return materialize_with_metrics(
        next_state, "sum(at_home) AS gained", "count_if(is_restless) AS restless"
    )


def _community_link_weights(
    edges: BlockedEdges, state: DataFrame, *shared_columns: str
) -> DataFrame:
    """Sum each node's edge weights to its own and each neighbouring community, as ``ties``.

    Non-key ``state`` columns outside ``shared_columns`` are set only for the node's own community.
    """
    keys = ["block", "node", "community"]
    passthrough_exprs = (
        f"max({name}) AS {name}" for name in state.columns if name not in keys
    )
    messages = edges.neighbours(state, "community", *shared_columns)
    return aggregate(messages, keys, "sum(weight) AS ties", *passthrough_exprs)


def _contract(edges: BlockedEdges, state: DataFrame) -> DataFrame:
    """Aggregate edges by community; intra-community edges become self-loops."""
    community_edges = _community_link_weights(
        edges, state.select("node", "community", "inside")
    ).selectExpr(
        f"max(IF(inside IS NULL, NULL, community)) {_NODE_WINDOW} AS source",
        "community AS target",
        "ties + nvl(inside, 0) AS weight",
    )
    return aggregate(
        community_edges.filter("weight > 0"),
        ["source", "target"],
        "sum(weight) AS weight",
    )
