"""Incrementally refreshes a stored warehouse from a delivery of rating and catalog lines.

New reviews are appended, and only day partitions with deleted rows are rewritten. Dimensions are
derived from merged totals and the catalog. Existing ratings are scanned at most once, and only if
the delivery adds a new product or replaces duplicate catalog records with a single one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import with_date_parts
from starshelf.functions.reviews import review_totals
from starshelf.ingest.catalog import parse_catalog_lines
from starshelf.ingest.staging import (
    CATALOG_QUARANTINE,
    CATALOG_STAGING,
    RATINGS_STAGING,
    validate_and_quarantine,
    validate_ratings,
)
from starshelf.operators.frames import cached, distinct_values, union_all
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import first_per_group
from starshelf.plans.ledger import Ledger, combine_totals, compute_totals
from starshelf.quality.checks import count_rows, require_rows
from starshelf.session import run_concurrently
from starshelf.sources.deliveries import fingerprint
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Staging, RatingAggregates, Warehouse, review_fact
from starshelf.warehouse.schema import PARTITION_DATE_KEY_EXPR, FACT
from starshelf.warehouse.storage import read_staging

_OLD_COUNTS = Table("old_counts", ("table_name string", "row_count bigint"))
_ADDED_REVIEWS = Table("added_reviews", FACT.fields)
REWRITTEN_DAYS = Table("rewritten_days", FACT.fields)
# Intermediate tables in the ledger's work directory that still contain ratings after a refresh.
WORK_TABLES = (RATINGS_STAGING, _ADDED_REVIEWS, REWRITTEN_DAYS)


def refresh_warehouse(
    rating_lines: DataFrame,
    catalog_lines: DataFrame,
    root: str,
    delivery_id: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Append the ratings, upsert the products, and report row counts before and after.

    The resulting tables match a full rebuild from staging, including appended and streamed ratings.
    ``catalog_lines`` needs line numbers, because deduplication keeps the last line per asin. Each
    delivery is applied once per full load and is identified by its content fingerprint by default.
    """
    spark = rating_lines.sparkSession
    ledger = Ledger(spark, root)
    if not ledger.is_open():
        ledger.rebuild()
    change = f"refresh-{delivery_id or fingerprint(rating_lines, catalog_lines)}"
    prepare = partial(
        _prepare_refresh, ledger, change, rating_lines, catalog_lines, zone
    )
    ledger.change_once(change, prepare, partial(_apply_refresh, ledger, change))
    old_counts = _OLD_COUNTS.read(spark, ledger.folder_of(change)).toDF(
        "table_name", "old_count"
    )
    return old_counts.join(
        require_rows(Warehouse.load(spark, root).by_name()), "table_name"
    )


def _prepare_refresh(
    ledger: Ledger,
    change: str,
    rating_lines: DataFrame,
    catalog_lines: DataFrame,
    zone: str,
) -> None:
    spark = ledger.spark
    root = ledger.root
    work_dir = ledger.work
    quarantine_root = f"{root}/deliveries/{change}"
    old_counts = count_rows(Warehouse.as_found(spark, root).by_name())
    ratings, catalog_updates, _ = run_concurrently(
        spark,
        lambda: RATINGS_STAGING.store(
            validate_ratings(rating_lines, quarantine_root, zone), work_dir
        ),
        lambda: _parse_latest_records(catalog_lines, quarantine_root),
        lambda: _OLD_COUNTS.write(old_counts, ledger.folder_of(change)),
    )
    totals, append_labels = ledger.catch_up()
    # A rebuild resets the ledger, but staging may already contain this delivery.
    if change in append_labels:
        ratings, catalog_updates = ratings.limit(0), catalog_updates.limit(0)
    old_staging = read_staging(spark, root)
    catalog = spread_join(
        old_staging.catalog,
        materialize_if_large(catalog_updates.select("asin")),
        "asin",
        "left_anti",
    )
    catalog, recounted = run_concurrently(
        spark,
        lambda: CATALOG_STAGING.store(catalog.unionByName(catalog_updates), work_dir),
        lambda: _find_recounted_ratings(old_staging, catalog_updates),
    )
    batch = Staging(ratings, catalog)
    corrections = RatingAggregates(
        totals.by_asin.limit(0),
        review_totals(recounted, "user_id", weight="(1 - records)"),
    )
    run_concurrently(
        spark,
        lambda: _prepare_fact(ledger, review_fact(batch), recounted),
        lambda: ledger.prepare_totals(
            combine_totals(totals, compute_totals(batch), corrections),
            [*append_labels, change],
        ),
    )


def _parse_latest_records(catalog_lines: DataFrame, quarantine_root: str) -> DataFrame:
    with cached(parse_catalog_lines(catalog_lines)) as parsed:
        records = validate_and_quarantine(
            parsed, CATALOG_QUARANTINE, quarantine_root
        ).filter("asin IS NOT NULL")
        latest = first_per_group(records, ["asin"], [F.desc("line_no")])
        return materialize(latest.select(*CATALOG_STAGING.columns))


def _find_recounted_ratings(
    old_staging: Staging, catalog_updates: DataFrame
) -> DataFrame:
    """Return existing ratings whose number of catalog matches changes from ``records`` to one."""
    counts = (
        catalog_updates.select("asin")
        .join(old_staging.record_counts, "asin", "left")
        .fillna({"records": 0})
    )
    changed_asins = materialize(counts.filter("records != 1"))
    ratings = (
        old_staging.ratings.limit(0) if changed_asins.isEmpty() else old_staging.ratings
    )
    return materialize(with_date_parts(spread_join(ratings, changed_asins, "asin")))


def _prepare_fact(ledger: Ledger, delivered: DataFrame, recounted: DataFrame) -> None:
    """Split fact changes into rows to append and day partitions to rewrite because of deletes."""
    duplicated = recounted.filter("records > 1")
    is_affected_day = F.expr(PARTITION_DATE_KEY_EXPR).isin(
        *distinct_values(duplicated, PARTITION_DATE_KEY_EXPR)
    )
    stored = FACT.read(ledger.spark, ledger.root).filter(is_affected_day)
    unchanged = spread_join(
        stored, duplicated.select("asin").distinct(), "asin", "left_anti"
    )
    new_reviews = union_all([delivered, recounted])
    run_concurrently(
        ledger.spark,
        lambda: REWRITTEN_DAYS.write(
            union_all([unchanged, new_reviews.filter(is_affected_day)]), ledger.work
        ),
        lambda: _ADDED_REVIEWS.write(new_reviews.filter(~is_affected_day), ledger.work),
    )


def _apply_refresh(ledger: Ledger, change: str) -> None:
    spark = ledger.spark
    root = ledger.root
    work_dir = ledger.work
    prepared = read_staging(spark, work_dir)

    def update_fact() -> None:
        FACT.replace_folders(REWRITTEN_DAYS.read(spark, work_dir), root)
        FACT.append_once(_ADDED_REVIEWS.read(spark, work_dir), root, change)

    CATALOG_STAGING.write(prepared.catalog, root)
    RATINGS_STAGING.append_once(prepared.ratings, root, change)
    run_concurrently(spark, update_fact, ledger.apply_totals)
