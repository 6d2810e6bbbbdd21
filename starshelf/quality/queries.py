"""Entry points for data quality checks on a data directory's warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators.frames import union_all
from starshelf.plans.crawls import apply_catalog_updates
from starshelf.quality import audit, checks, reconcile
from starshelf.sources import files
from starshelf.sources.inputs import CATALOG_UPDATES, STAGED_RATINGS
from starshelf.sources.scratch import materialize, new_scratch_path
from starshelf.warehouse.model import Staging, Warehouse
from starshelf.warehouse.storage import store_tables


def _ensure_warehouse_root(spark: SparkSession, data_dir: str, root: str | None) -> str:
    """Return the warehouse root, building the tables only if the directory is new or empty."""
    root = root or new_scratch_path(spark)
    if not files.list_entry_names(spark, root):
        store_tables(Staging.read(spark, data_dir), root)
    return root


def check_non_empty(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the rows in the eight stored tables and flag empty or incomplete tables."""
    warehouse = Warehouse.as_found(spark, _ensure_warehouse_root(spark, data_dir, root))
    return checks.count_rows(warehouse.by_name())


def audit_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    findings: str | None = None,
) -> DataFrame:
    """Compare the stored tables against rebuilds from staging, with and without catalog updates."""
    root, findings = _ensure_warehouse_root(
        spark, data_dir, root
    ), findings or new_scratch_path(spark, "audit")
    staging = Staging.read(spark, data_dir)
    updated_catalog = apply_catalog_updates(
        staging.catalog, CATALOG_UPDATES.read(spark, data_dir)
    )
    baselines = {
        "built": staging,
        "crawled": Staging(staging.ratings, materialize(updated_catalog)),
    }
    return union_all(
        audit.audit_warehouse(root, sources, f"{findings}/{basis}").select(
            F.lit(basis).alias("basis"), "*"
        )
        for basis, sources in baselines.items()
    )


def warehouse_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, range and referential integrity violations in reviews, products and links."""
    return checks.integrity_checks(Warehouse.from_data(spark, data_dir))


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged rating counts with fact table row counts by month."""
    return reconcile.review_count_reconciliation(Staging.read(spark, data_dir))


def conflicting_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ASINs whose duplicate catalog records inflate the fact table."""
    return reconcile.conflicting_catalog_records(Staging.read(spark, data_dir))


def missing_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List crawl candidates: ASINs that are rated or linked to but missing from the catalog."""
    return reconcile.find_missing_catalog_products(Staging.read(spark, data_dir))


def latest_rating_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings, keeping the latest for each user and product."""
    return reconcile.latest_rating_per_reviewer(STAGED_RATINGS.read(spark, data_dir))
