"""Flattens the catalog's nested arrays and maps.

Duplicates and null elements are preserved; empty collections produce no rows.
"""

from pyspark.sql import DataFrame

# SQL predicate: the ``related`` map has no duplicate keys. Stored maps don't guarantee this.
HAS_DISTINCT_RELATION_TYPES = "array_distinct(map_keys(related)) <=> map_keys(related)"


def flatten_related(catalog: DataFrame) -> DataFrame:
    """Return one ``(asin, related_asin, relation_type)`` row per related product entry."""
    related_lists = catalog.selectExpr(
        "asin", "explode(related) AS (relation_type, listed)"
    )
    return related_lists.selectExpr(
        "asin", "explode(listed) AS related_asin", "relation_type"
    )


def flatten_sales_rank(catalog: DataFrame) -> DataFrame:
    """Return one ``(asin, product_category, sales_rank)`` row per rank entry."""
    return catalog.selectExpr(
        "asin", "explode(sales_ranks) AS (product_category, sales_rank)"
    )


def flatten_paths(catalog: DataFrame) -> DataFrame:
    """Return one ``(asin, path)`` row per browse path."""
    return catalog.selectExpr("asin", "explode(categories) AS path")


def flatten_categories(catalog: DataFrame) -> DataFrame:
    """Return one ``(asin, product_category)`` row per level of each browse path."""
    return flatten_paths(catalog).selectExpr(
        "asin", "explode(path) AS product_category"
    )
