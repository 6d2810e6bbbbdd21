"""Top two-hop targets for each source node, ranked by exact path count.

Enumerating the paths through a node produces in-degree times out-degree rows. A *hub*, where both
degrees are high, is therefore not expanded per source. Sources that link to the same set of hubs
share one ranking of those hubs' targets, and each reads only the top of that ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import skew_join, tiled_join
from starshelf.operators.ordering import leading_rows, number_rows_within, top_per_group
from starshelf.sources.scratch import materialize, materialize_with_metrics
from starshelf.sources.sizes import repartition_if_small, repartition_by_keys

HUB_DEGREE = 1_000

_EXCLUSION_MARKER = -1
_EDGES_PER_TASK = 1_000


def top_two_hop_targets(
    first: DataFrame,
    second: DataFrame,
    excluded: DataFrame,
    limit: int,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return each source's top ``(source, target, paths, pos)``, by most paths and then by target.

    Args:
        first: distinct ``(source, via)`` edges for the first hop.
        second: distinct ``(via, target)`` edges for the second hop.
        excluded: ``(source, target)`` pairs that must not be returned.
        hub_degree: affects only performance, never the result.
    """
    hubs, metrics = materialize_with_metrics(
        _find_hubs(first, second, hub_degree), "count(*) AS hubs"
    )
    in_edges, out_edges = (
        skew_join(edges, hubs, "via", "left_anti") for edges in (first, second)
    )
    paths = tiled_join(repartition_if_small(in_edges, "source"), out_edges, "via")
    weighted_pairs = [
        paths.selectExpr("source", "target", "1 AS vote"),
        excluded.selectExpr("source", "target", f"{_EXCLUSION_MARKER} AS vote"),
    ]
    if metrics["hubs"]:
        counts = _count_paths_with_hubs(
            weighted_pairs, hubs, first, second, excluded, limit
        )
    else:
        counts = _count_paths(weighted_pairs, first, excluded)
    return top_per_group(counts, ["source"], [F.desc("paths"), "target"], limit)


def _count_paths(
    weighted_pairs: list[DataFrame], first: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Sum ``vote`` into a path count for each pair that is not marked as excluded.

    All rows of a low-degree source go to one task, which can then drop all but its top targets.
    A high-degree source is salted by target across a number of tasks proportional to its edges.
    """
    edge_sources = union_all(df.select("source") for df in (first, excluded))
    task_counts = aggregate(
        edge_sources, ["source"], f"ceil(count(*) / {_EDGES_PER_TASK}) AS tasks"
    )
    joined = skew_join(
        union_all(weighted_pairs),
        materialize(task_counts.filter("tasks > 1")),
        "source",
        "left",
    )
    salted = joined.selectExpr("*", "pmod(hash(target), nvl(tasks, 1)) AS salt")
    totals = aggregate(
        repartition_by_keys(salted, "source", "salt"),
        ["source", "salt", "target"],
        "sum(vote) AS paths",
        "min(vote) AS lowest",
    )
    return totals.filter(f"lowest != {_EXCLUSION_MARKER}").select(
        "source", "target", "paths"
    )


def _find_hubs(first: DataFrame, second: DataFrame, hub_degree: int) -> DataFrame:
    """Return each hub node ``via`` with a unique numeric ID ``hub``."""

    def find_high_degree(edges: DataFrame) -> DataFrame:
        return (
            edges.groupBy("via")
            .count()
            .filter(F.col("count") > hub_degree)
            .drop("count")
        )

    return (
        find_high_degree(second)
        .join(find_high_degree(first), "via")
        .withColumn("hub", F.monotonically_increasing_id())
    )


def _count_paths_with_hubs(
    weighted_pairs: list[DataFrame],
    hubs: DataFrame,
    first: DataFrame,
    second: DataFrame,
    excluded: DataFrame,
    limit: int,
) -> DataFrame:
    """Count paths including those through hubs, adding the top targets reachable only via hubs.

    A source's hub ranking is read only to a depth of ``limit`` plus its exclusion count. Any lower
    target with no other path is outranked by at least ``limit`` non-excluded targets.
    """
    hub_in_edges, hub_out_edges = (
        skew_join(edges, hubs, "via").drop("via") for edges in (first, second)
    )
    sources = aggregate(
        hub_in_edges, ["source"], "sort_array(collect_list(hub)) AS hubs"
    )
    sources = materialize(
        sources.selectExpr("*", "unhex(md5(to_json(hubs))) AS hub_set")
    )
    hub_out_edges = materialize(hub_out_edges)
    targets = aggregate(hub_out_edges, ["target"], "collect_list(hub) AS reached_from")

    hub_sets = sources.select("hub_set", "hubs").distinct()
    members = hub_sets.selectExpr("hub_set", "explode(hubs) AS hub")
    path_counts = aggregate(
        tiled_join(hub_out_edges, members, "hub"),
        ["hub_set", "target"],
        "count(*) AS n",
    )
    rankings = number_rows_within(path_counts, ["hub_set"], [F.desc("n"), "target"])

    exclusion_counts = aggregate(excluded, ["source"], "count(*) AS exclusions")
    depths = sources.join(exclusion_counts, "source", "left").selectExpr(
        "source", "hub_set", f"{limit:d} + nvl(exclusions, 0) AS depth"
    )
    top_targets = leading_rows(depths, rankings, "hub_set").selectExpr(
        "source", "target", "0 AS vote"
    )
    candidates = materialize(
        _count_paths([*weighted_pairs, top_targets], first, excluded)
    )
    with_targets = skew_join(candidates, targets, "target", "left")
    hub_paths_expr = "nvl(array_size(array_intersect(hubs, reached_from)), 0)"
    return skew_join(with_targets, sources, "source", "left").selectExpr(
        "source", "target", f"paths + {hub_paths_expr} AS paths"
    )
