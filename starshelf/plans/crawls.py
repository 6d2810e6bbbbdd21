"""Merges crawled product records into a stored catalog, handling late and duplicate updates."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.text import is_not_blank
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import first_per_group
from starshelf.session import run_concurrently
from starshelf.sources.inputs import CATALOG_UPDATES
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.scratch import materialize_if_large
from starshelf.sources.tables import Table
from starshelf.warehouse.flatten import flatten_related

MERGED_CATALOG = Table("merged_catalog", CATALOG_UPDATES.fields)
UPDATE_QUARANTINE = Table("catalog_update_quarantine", CATALOG_UPDATES.fields)


def _is_valid_update() -> Column:
    return F.col("delisted") | is_not_blank("brand")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per asin. A valid update is a delisting or has a brand."""
    newest_first = [F.desc("crawled_at"), F.desc("update_id")]
    return first_per_group(updates.filter(_is_valid_update()), ["asin"], newest_first)


def apply_catalog_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog with the updates applied, without writing it."""
    latest = materialize_if_large(latest_updates(updates))
    unchanged = spread_join(
        catalog, materialize_if_large(latest.select("asin")), "asin", "left_anti"
    )
    return unchanged.unionByName(latest.filter("NOT delisted").select(*catalog.columns))


def update_quarantine(spark: SparkSession, root: str) -> KeyedTable:
    """Return the quarantine table for updates missing a brand, keyed by ``update_id``."""
    return KeyedTable(spark, root, UPDATE_QUARANTINE, ["update_id"])


def merge_updates(
    updates: DataFrame, products: KeyedTable, root: str, label: str
) -> None:
    """Upsert updates that are newer than the stored records, and quarantine invalid ones.

    Delistings are stored as tombstones, so a late-arriving older crawl cannot restore the product.
    """
    spark = updates.sparkSession
    version = "struct(crawled_at, update_id)"
    latest = materialize_if_large(latest_updates(updates))
    stored = products.rows_for(latest).filter("update_id IS NOT NULL")
    candidates = latest.join(
        stored.selectExpr("asin", f"{version} AS held"), "asin", "left"
    )
    invalid = first_per_group(
        updates.filter(~_is_valid_update()), ["update_id"], ["crawled_at"]
    )
    run_concurrently(
        spark,
        lambda: products.upsert(
            candidates.filter(f"held IS NULL OR {version} > held"), label
        ),
        lambda: update_quarantine(spark, root).upsert(invalid, label),
    )


def merged_catalog(spark: SparkSession, root: str) -> KeyedTable:
    """Return the stored catalog table, including delisted products."""
    return KeyedTable(spark, root, MERGED_CATALOG, ["asin"])


def initialize_catalog(catalog: DataFrame, root: str) -> None:
    """Write the initial catalog snapshot, unless it has already been committed."""
    spark = catalog.sparkSession
    records = union_all(
        [catalog.withColumn("delisted", F.lit(False)), MERGED_CATALOG.empty(spark)]
    )
    merged_catalog(spark, root).replace(records, "history")


def upsert_catalog(updates: DataFrame, root: str) -> DataFrame:
    """Apply the updates in one atomic commit and return the listed products."""
    catalog = merged_catalog(updates.sparkSession, root)
    merge_updates(updates, catalog, root, uuid.uuid4().hex)
    return catalog.read(reused=True).filter("NOT delisted").drop("delisted")


def related_link_changes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the links added or removed by each asin's latest crawl, relative to the catalog."""
    latest = materialize_if_large(
        latest_updates(updates).selectExpr(
            "asin", "IF(delisted, NULL, related) AS related"
        )
    )
    replaced = spread_join(catalog, latest.select("asin"), "asin", "left_semi")
    links = union_all(
        flatten_related(records).withColumn("is_new", F.lit(is_new))
        for records, is_new in ((replaced, False), (latest, True))
    )
    link_keys = ["asin", "relation_type", "related_asin"]
    link_presence = aggregate(
        links.filter("related_asin IS NOT NULL"),
        link_keys,
        "bool_or(is_new) AS in_new",
        "bool_or(NOT is_new) AS in_old",
    )
    change_expr = "IF(in_new, 'added', 'removed') AS link_change"
    return link_presence.filter("in_new != in_old").selectExpr(*link_keys, change_expr)
