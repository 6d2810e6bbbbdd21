"""Graph algorithms applied to the links between known products."""

from pyspark.sql import DataFrame

from starshelf.graph.communities import find_communities
from starshelf.graph.components import connected_components
from starshelf.graph.walks import personalized_page_rank, page_rank
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.warehouse.model import Staging
from starshelf.warehouse.profiles import known_links, assign_node_ids


def product_page_rank(staging: Staging) -> DataFrame:
    """Compute each product's PageRank, in-degree and out-degree."""
    nodes = assign_node_ids(staging)
    links = materialize(known_links(staging, nodes=nodes))
    scores = page_rank(nodes.select("node"), links)
    endpoints = links.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_outgoing)"
    )
    node_metrics = aggregate(
        union_all([scores, endpoints]),
        ["node"],
        "max(score) AS score",
        "count_if(NOT is_outgoing) AS in_links",
        "count_if(is_outgoing) AS out_links",
    )
    return nodes.join(node_metrics, "node").drop("node")


def product_affinity(
    staging: Staging, requests: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` products by personalized PageRank for each requested product."""
    known_asins = staging.known_asins
    seeds = known_asins.join(requests, "asin", "left_semi").toDF("start")
    top_products = personalized_page_rank(
        seeds, materialize_if_large(known_links(staging)), limit
    )
    return top_products.toDF("requested_asin", "pos", "asin", "score")


def families(staging: Staging) -> DataFrame:
    """Assign each product to a family: its connected component in the bought-together graph."""
    known_asins = staging.known_asins
    labels = connected_components(known_links(staging, "bought_together"))
    return _assign_groups(known_asins, labels).toDF("asin", "family_id", "family_size")


def communities(staging: Staging) -> DataFrame:
    """Assign each product to a community of densely linked products."""
    nodes = assign_node_ids(staging)
    node_labels = find_communities(
        known_links(staging, nodes=nodes), names=nodes.toDF("name", "node")
    )
    named_labels = spread_join(
        nodes.join(node_labels, "node"), nodes.toDF("name", "label"), "label"
    )
    labels = named_labels.select("asin", "name")
    return _assign_groups(nodes.select("asin"), labels).toDF(
        "asin", "community_id", "community_size"
    )


def _assign_groups(known_asins: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ASIN with its group's smallest ASIN and size. Labels default to the ASIN."""
    labelled = known_asins.join(labels.toDF("asin", "label"), "asin", "left")
    members = materialize(labelled.selectExpr("asin", "nvl(label, asin) AS label"))
    groups = aggregate(members, ["label"], "min(asin) AS smallest", "count(*) AS size")
    return spread_join(members, groups, "label").select("asin", "smallest", "size")
