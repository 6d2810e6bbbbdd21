"""Incrementally updates the related-product recommendation index from catalog crawls."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.operators.frames import union_all
from starshelf.operators.joins import spread_join
from starshelf.plans import crawls
from starshelf.recommend.indexes import RELATED_INDEX, related_index
from starshelf.session import default_setting
from starshelf.sources.deliveries import fingerprint
from starshelf.sources.keyed import KeyedTable, hash_bucket_sql
from starshelf.sources.scratch import materialize, scratch_scope
from starshelf.sources.tables import Table
from starshelf.warehouse.flatten import flatten_related
from starshelf.warehouse.model import Staging

LIVE_INDEX = Table(
    "live_related_index",
    (*RELATED_INDEX.fields, "old_pos int"),
    order=RELATED_INDEX.order,
    gathered=False,
)

_ENTRY_KEY_COLUMNS = ["asin", "goal", "relation_type", "recommended_asin"]
# Once this fraction of products is affected, merge-on-read costs more than writing a snapshot.
_SNAPSHOT_THRESHOLD = 0.25
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def live_index(spark: SparkSession, root: str) -> KeyedTable:
    """Return the stored index table, hash-bucketed by asin to colocate each asin's rows."""
    return KeyedTable(
        spark, root, LIVE_INDEX, RELATED_INDEX.order, folder=hash_bucket_sql("asin")
    )


def initialize_index(history: Staging, root: str) -> None:
    """Write the initial index and catalog snapshots, unless they have already been committed."""
    crawls.initialize_catalog(history.catalog, root)
    index = live_index(history.catalog.sparkSession, root)
    if not index.has("history"):
        index.replace(
            related_index(history).selectExpr("*", "pos AS old_pos"), "history"
        )


def patch_index(updates: DataFrame, ratings: DataFrame, root: str) -> DataFrame:
    """Apply crawl updates to the stored catalog and index, and return the full index.

    Recommendations are recomputed only for updated products and products that link to them. An entry
    retains ``old_pos``, its position in the initial index, for as long as it remains in the index.
    """
    spark = updates.sparkSession
    index = live_index(spark, root)
    label = fingerprint(updates.selectExpr("update_id AS raw_line"))
    if not index.has(label):
        catalog = crawls.upsert_catalog(updates, root)
        with scratch_scope(spark):
            affected_asins = _include_referring_asins(
                crawls.latest_updates(updates).select("asin"), catalog
            )
            new_entries = related_index(Staging(ratings, catalog), of=affected_asins)
            stored = index.read()
            if affected_asins.count() < _SNAPSHOT_THRESHOLD * catalog.count():
                stale_entries = spread_join(stored, affected_asins, "asin", "left_semi")
                index.upsert(
                    _with_old_positions(new_entries, stale_entries),
                    label,
                    stale_entries,
                )
            else:
                unaffected_asins = (
                    stored.select("asin")
                    .distinct()
                    .join(affected_asins, "asin", "left_anti")
                )
                unchanged_entries = spread_join(
                    stored, materialize(unaffected_asins), "asin", "left_semi"
                )
                # Reuse the partitioning from ranking, so the join shuffles only the old entries.
                with default_setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
                    index.replace(
                        union_all(
                            [
                                unchanged_entries,
                                _with_old_positions(new_entries, stored),
                            ]
                        ),
                        label,
                    )
    return index.read()


def _with_old_positions(new_entries: DataFrame, stored: DataFrame) -> DataFrame:
    return new_entries.join(stored.drop("pos", "measure"), _ENTRY_KEY_COLUMNS, "left")


def _include_referring_asins(asins: DataFrame, catalog: DataFrame) -> DataFrame:
    links = flatten_related(catalog)
    inbound_links = spread_join(
        links, asins.toDF("related_asin"), "related_asin", "left_semi"
    )
    return materialize(union_all([asins, inbound_links.select("asin")]).distinct())
