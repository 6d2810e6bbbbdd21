"""Per-asin profiles, links and categories, aggregated across each asin's catalog records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.reviews import mean_rating
from starshelf.operators.frames import aggregate
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import number_rows
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.warehouse.flatten import (
    flatten_categories,
    flatten_related,
    flatten_sales_rank,
)
from starshelf.warehouse.model import Staging


def product_profiles(staging: Staging, *measures: str) -> DataFrame:
    """Return one row per known asin, computing only the requested ``measures``.

    Available measures are ``review_count``, ``rating_sum``, the rounded ``avg_rating``, the minimum
    ``price`` and ``sales_rank``, and ``is_browsable`` (whether any browse path is non-empty).
    """
    catalog_stats = aggregate(
        staging.catalog,
        ["asin"],
        "count(*) AS records",
        "min(price) AS price",
        "min(array_min(map_values(sales_ranks))) AS sales_rank",
        "bool_or(exists(categories, path -> array_size(path) > 0) IS TRUE) AS is_browsable",
    )
    profiles = catalog_stats.join(staging.rating_totals, "asin").selectExpr(
        "asin",
        "price",
        "sales_rank",
        "is_browsable",
        f"{mean_rating()} AS avg_rating",
        "review_count * records AS review_count",
        "rating_sum * records AS rating_sum",
    )
    return materialize_if_large(profiles.selectExpr("asin", *measures))


def extract_links(catalog: DataFrame, relation_type: str | None = None) -> DataFrame:
    """Return distinct non-null ``(asin, related_asin)`` pairs, optionally for one relation type."""
    links = flatten_related(catalog)
    if relation_type is not None:
        links = links.filter(F.col("relation_type") == relation_type)
    links = links.filter("asin IS NOT NULL AND related_asin IS NOT NULL")
    return links.select("asin", "related_asin").distinct()


def join_link_profiles(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join each link to its source and target profiles.

    Target columns are prefixed with ``related_``.
    """
    return _join_target_profiles(spread_join(links, profiles, "asin"), profiles)


def _join_target_profiles(links: DataFrame, profiles: DataFrame) -> DataFrame:
    targets = profiles.toDF(*(f"related_{name}" for name in profiles.columns))
    return spread_join(links, targets, "related_asin")


def build_profiled_links(
    staging: Staging,
    profiles: DataFrame,
    source_asins: DataFrame | None = None,
    related: Column | str = "related",
) -> DataFrame:
    """Return the catalog's distinct links joined to profiles, as in :func:`join_link_profiles`.

    If ``source_asins`` is given, only links from those asins are included. Source profiles are
    joined before exploding, and links of single-record asins are deduplicated within the row, so
    most links are shuffled only once, for the target join.
    """
    counted_profiles = materialize(profiles.join(staging.record_counts, "asin"))
    sources = (
        counted_profiles
        if source_asins is None
        else materialize(counted_profiles.join(source_asins, "asin", "left_semi"))
    )
    records = staging.catalog.select("asin", related).toDF("asin", "related")
    lists_expr = "array_compact(filter(map_entries(related), entry -> entry.key = relation_type).value)"

    def explode_links(source_profiles: DataFrame) -> DataFrame:
        by_relation_type = spread_join(records, source_profiles, "asin").selectExpr(
            "*", "explode(array_distinct(map_keys(related))) AS relation_type"
        )
        related_asin_expr = (
            f"explode(array_distinct(flatten({lists_expr}))) AS related_asin"
        )
        return by_relation_type.selectExpr(
            *profiles.columns, "relation_type", related_asin_expr
        )

    single_record_links = explode_links(sources.filter("records = 1"))
    multi_record_links = explode_links(
        materialize_if_large(sources.filter("records > 1"))
    )
    return _join_target_profiles(
        single_record_links.union(multi_record_links.distinct()),
        counted_profiles.select(*profiles.columns),
    )


def known_links(
    staging: Staging, relation_type: str | None = None, nodes: DataFrame | None = None
) -> DataFrame:
    """Return distinct directed ``(source, target)`` links between known asins, without self-loops.

    Pass ``nodes`` from :func:`assign_node_ids` to get node IDs instead of asins.
    """
    if nodes is None:
        nodes = staging.known_asins.selectExpr("asin", "asin AS node")
    related_map = F.col("related")
    if relation_type is not None:
        related_map = F.map_filter(related_map, lambda key, _: key == relation_type)
    merged_map = F.create_map(
        F.lit("any"), F.flatten(F.array_compact(F.map_values(related_map)))
    )
    links = build_profiled_links(staging, nodes, related=merged_map).filter(
        "node != related_node"
    )
    return links.selectExpr("node AS source", "related_node AS target")


def assign_node_ids(staging: Staging) -> DataFrame:
    """Assign each known asin an order-preserving integer ``node`` ID that is cheaper to shuffle."""
    numbered = number_rows(staging.known_asins, ["asin"])
    id_type = "int" if numbered.count() < 2**31 else "bigint"
    return numbered.selectExpr("asin", f"{id_type}(pos) AS node")


def browse_categories(catalog: DataFrame) -> DataFrame:
    """Return distinct ``(asin, product_category)`` pairs across all browse path levels.

    Null and empty category names are excluded.
    """
    return flatten_categories(catalog).filter("product_category != ''").distinct()


def category_sets(catalog: DataFrame) -> DataFrame:
    """Collect each asin's browse categories into ``category_set``, a sorted JSON array.

    There are far fewer distinct sets than asins, so category-only computations run once per set.
    """
    categories = flatten_categories(catalog).filter(
        "product_category != '' AND asin IS NOT NULL"
    )
    category_set_expr = (
        "to_json(sort_array(collect_set(product_category))) AS category_set"
    )
    return aggregate(categories, ["asin"], category_set_expr)


def explode_category_set(df: DataFrame) -> DataFrame:
    """Explode ``category_set`` into one row per ``product_category``."""
    category_expr = (
        "explode(from_json(category_set, 'array<string>')) AS product_category"
    )
    return df.selectExpr("*", category_expr)


def category_ranks(catalog: DataFrame) -> DataFrame:
    """Return the minimum sales rank (``category_rank``) per asin and non-empty category name."""
    ranks = flatten_sales_rank(catalog).filter(
        "product_category != '' AND sales_rank IS NOT NULL"
    )
    return aggregate(
        ranks, ["asin", "product_category"], "min(sales_rank) AS category_rank"
    )
