"""Incrementally loads rating deliveries into individual tables; cost scales with delivery size.

Loads are idempotent. By default, a delivery is identified by its content fingerprint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.reviews import merge_totals, review_stats
from starshelf.ingest.staging import validate_ratings
from starshelf.operators.frames import aggregate, union_all
from starshelf.plans.ledger import Ledger
from starshelf.sources.deliveries import fingerprint
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.scratch import materialize_if_large
from starshelf.sources.tables import Table, validate_commit_label
from starshelf.warehouse.model import Staging, user_review_totals
from starshelf.warehouse.schema import DATE_PARTITION_COLUMNS, FACT, TOTALS_FIELDS

USER_TOTALS = Table(
    "user_review_totals",
    ("user_id string", *TOTALS_FIELDS, "last_delivery string", "last_action string"),
)


def _stage_delivery(
    lines: DataFrame, catalog: DataFrame, root: str, delivery_id: str
) -> Staging:
    quarantine_root = f"{root}/deliveries/{validate_commit_label(delivery_id)}"
    return Staging(
        materialize_if_large(validate_ratings(lines, quarantine_root)), catalog
    )


def append_to_fact(
    lines: DataFrame, catalog: DataFrame, root: str, delivery_id: str | None = None
) -> DataFrame:
    """Append reviews, including late arrivals, to their day partitions without rewriting files.

    The ratings are also appended to staging, so the next refresh propagates them to the dimensions.
    ``catalog`` is a fallback used only if none is stored. Returns daily row counts before and after.
    """
    spark = lines.sparkSession
    ledger = Ledger(spark, root)
    delivery_id = delivery_id or fingerprint(lines)
    # The file listing is fixed when the DataFrame is created, so this scan excludes the append.
    stored = FACT.require(spark, root).read(spark, root)
    before = aggregate(stored, DATE_PARTITION_COLUMNS, "count(*) AS old_count")
    ledger.append(
        _stage_delivery(lines, ledger.catalog_or(catalog), root, delivery_id),
        delivery_id,
    )
    after = aggregate(
        FACT.read(spark, root),
        [*DATE_PARTITION_COLUMNS, "review_date"],
        "count(*) AS review_count",
        "try_sum(rating) AS rating_sum",
    )
    return after.join(before, list(DATE_PARTITION_COLUMNS), "left").selectExpr(
        "review_date",
        "nvl(old_count, 0) AS old_count",
        "review_count - nvl(old_count, 0) AS added_count",
        "review_count",
        "rating_sum",
    )


def user_totals(spark: SparkSession, root: str) -> KeyedTable:
    """Return the per-user totals table. Sums are stored unrounded to avoid drift across merges."""
    return KeyedTable(spark, root, USER_TOTALS, ["user_id"])


def initialize_user_totals(staging: Staging, root: str) -> None:
    """Write per-user totals for the historical reviews, unless they have already been committed."""
    spark = staging.ratings.sparkSession
    totals = union_all([user_review_totals(staging), USER_TOTALS.empty(spark)])
    user_totals(spark, root).replace(totals, "history")


def merge_into_user_totals(
    lines: DataFrame, catalog: DataFrame, root: str, delivery_id: str | None = None
) -> DataFrame:
    """Upsert the delivery's users, and return all users' statistics with the ``merge_action``."""
    delivery_id = delivery_id or fingerprint(lines)
    table = user_totals(lines.sparkSession, root)
    if not table.has(delivery_id):
        new_totals = materialize_if_large(
            user_review_totals(_stage_delivery(lines, catalog, root, delivery_id))
        )
        action_expr = "IF(count(*) > 1, 'updated', 'inserted') AS last_action"
        merged = merge_totals(
            union_all([table.rows_for(new_totals), new_totals]), "user_id", action_expr
        )
        table.upsert(
            merged.withColumn("last_delivery", F.lit(delivery_id)), delivery_id
        )
    merge_action = F.when(F.col("last_delivery") == delivery_id, F.col("last_action"))
    totals = table.read().withColumn(
        "merge_action", merge_action.otherwise("unchanged")
    )
    return review_stats(totals, "user_id", "merge_action")
