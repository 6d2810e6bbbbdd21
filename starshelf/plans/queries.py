"""Entry points that load and maintain tables from historical data and deliveries in ``data_dir``.

Each job first initializes the state it needs, unless that state already exists under ``root``.
"""

from pyspark.sql import DataFrame, SparkSession

from starshelf.ingest.staging import CATALOG_STAGING, RATINGS_STAGING
from starshelf.plans import (
    compaction,
    crawls,
    erasure,
    increments,
    index_patch,
    refresh,
)
from starshelf.plans.ledger import Ledger
from starshelf.plans.load import load_from_text
from starshelf.session import run_concurrently
from starshelf.sources.deliveries import restore_files
from starshelf.sources.inputs import (
    CATALOG_LINES,
    CATALOG_UPDATES,
    ERASURE_REQUESTS,
    RATING_LINES,
    STAGED_CATALOG,
)
from starshelf.sources.scratch import new_scratch_path
from starshelf.warehouse.model import Staging
from starshelf.warehouse.schema import FACT
from starshelf.warehouse.storage import has_staging, build_missing_tables

_HISTORY = "history"


def _ensure_staging(spark: SparkSession, data_dir: str, root: str | None) -> str:
    root = root or new_scratch_path(spark)
    if has_staging(spark, root) or Ledger(spark, root).is_open():
        return root
    history = Staging.read(spark, data_dir)
    if RATINGS_STAGING.exists(spark, root):
        RATINGS_STAGING.append_once(history.ratings, root, _HISTORY)
    else:
        RATINGS_STAGING.write(history.ratings, root, includes=[_HISTORY])
    if not CATALOG_STAGING.exists(spark, root):
        CATALOG_STAGING.write(history.catalog, root)
    return root


def _ensure_fact(spark: SparkSession, data_dir: str, root: str | None) -> str:
    root = _ensure_staging(spark, data_dir, root)
    build_missing_tables(spark, data_dir, root, [FACT])
    return root


def warehouse_from_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all ten staging and warehouse tables from text files only, and return row counts."""
    ratings_pattern, catalog_pattern = run_concurrently(
        spark,
        lambda: restore_files(RATING_LINES.read(spark, data_dir)),
        lambda: restore_files(CATALOG_LINES.read(spark, data_dir)),
    )
    return load_from_text(
        spark, ratings_pattern, catalog_pattern, root or new_scratch_path(spark)
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the rating and catalog deliveries to the warehouse built from historical data."""
    lines = (table.read(spark, data_dir) for table in (RATING_LINES, CATALOG_LINES))
    return refresh.refresh_warehouse(*lines, _ensure_staging(spark, data_dir, root))


def erase_reviewer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process user erasure requests and report erased and remaining ratings per product."""
    requests = ERASURE_REQUESTS.read(spark, data_dir)
    return erasure.erase_reviewers(requests, _ensure_staging(spark, data_dir, root))


def append_rating_delivery(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the delivered ratings to the fact table and return daily counts before and after."""
    lines, catalog = (
        table.read(spark, data_dir) for table in (RATING_LINES, STAGED_CATALOG)
    )
    return increments.append_to_fact(
        lines, catalog, _ensure_fact(spark, data_dir, root)
    )


def merge_user_review_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the delivered ratings into stored per-user totals, without rereading old reviews."""
    root = root or new_scratch_path(spark)
    history = Staging.read(spark, data_dir)
    increments.initialize_user_totals(history, root)
    lines = RATING_LINES.read(spark, data_dir)
    return increments.merge_into_user_totals(lines, history.catalog, root)


def upsert_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert, update and delist stored catalog products according to their latest crawls."""
    root = root or new_scratch_path(spark)
    crawls.initialize_catalog(STAGED_CATALOG.read(spark, data_dir), root)
    catalog = crawls.upsert_catalog(CATALOG_UPDATES.read(spark, data_dir), root)
    return catalog.select("asin", "brand", "title", "price", "update_id")


def related_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the related-product links added or removed by the latest crawls."""
    tables = (
        table.read(spark, data_dir) for table in (STAGED_CATALOG, CATALOG_UPDATES)
    )
    return crawls.related_link_changes(*tables)


def patch_related_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply crawl updates to the stored related-product recommendation index."""
    root = root or new_scratch_path(spark)
    history = Staging.read(spark, data_dir)
    index_patch.initialize_index(history, root)
    return index_patch.patch_index(
        CATALOG_UPDATES.read(spark, data_dir), history.ratings, root
    )


def compact_review_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the fact table into monthly partitions, verify them, and summarize each one."""
    monthly_fact = compaction.compact_fact(spark, _ensure_fact(spark, data_dir, root))
    return compaction.summarize_by_month(monthly_fact)
