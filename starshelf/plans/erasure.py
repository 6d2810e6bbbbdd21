"""Processes erasure requests by deleting reviewers' ratings from staging and the warehouse."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.ingest.staging import RATINGS_STAGING
from starshelf.operators.frames import aggregate, distinct_values, union_all
from starshelf.operators.joins import spread_join
from starshelf.plans.compaction import MONTHLY_FACT, compact_fact
from starshelf.plans.ledger import Ledger
from starshelf.plans.refresh import REWRITTEN_DAYS, WORK_TABLES
from starshelf.quality.checks import count_rows, require_passed
from starshelf.session import run_concurrently
from starshelf.sources import files
from starshelf.sources.deliveries import fingerprint
from starshelf.sources.scratch import materialize, release
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Staging, RatingAggregates
from starshelf.warehouse.schema import (
    PARTITION_DATE_KEY_EXPR,
    FACT,
    PRODUCT_REVIEWS,
    USER_REVIEWS,
)
from starshelf.warehouse.storage import read_staging

_ERASED_COUNTS = Table("erased_counts", ("asin string", "erased_count bigint"))
_AFFECTED_MONTHS = Table("shortened_months", ("month bigint",))


def erase_reviewers(requests: DataFrame, root: str) -> DataFrame:
    """Delete all ratings for each requested ``user_id``, verify the deletion, and report per asin.

    The resulting tables match a full rebuild from the remaining ratings. Null, empty and unknown
    IDs are ignored. Affected day partitions of the fact table are rewritten; if one becomes empty,
    its whole month is rewritten to remove the partition directory. Quarantined lines and streaming
    job logs are not part of the warehouse and follow their own retention policies.
    """
    spark = requests.sparkSession
    ledger = Ledger(spark, root)
    if not ledger.is_open():
        ledger.rebuild()
    users = materialize(requests.filter("user_id != ''").select("user_id").distinct())
    change = _derive_change_id(ledger, users)
    ledger.change_once(
        change,
        partial(_prepare_erasure, ledger, change, users),
        partial(_apply_erasure, ledger),
    )
    run_concurrently(
        spark, *(partial(t.write, t.empty(spark), ledger.work) for t in WORK_TABLES)
    )

    user_tables = {
        table: table.read(spark, root)
        for table in (RATINGS_STAGING, FACT, USER_REVIEWS)
    }
    residual_rows = {
        t.name: spread_join(df, users, "user_id", "left_semi")
        for t, df in user_tables.items()
    }
    erasure_checks = count_rows(residual_rows).withColumn(
        "passed", F.expr("row_count = 0")
    )
    require_passed(erasure_checks, "tables that still hold an erased user")
    release(users)

    count_dfs = [
        _ERASED_COUNTS.read(spark, ledger.folder_of(change)),
        user_tables[RATINGS_STAGING].selectExpr("asin", "1L AS staged_count"),
        user_tables[FACT].selectExpr("asin", "1L AS fact_count"),
    ]
    sum_exprs = (
        f"nvl(sum({name}), 0) AS {name}" for name in (df.columns[1] for df in count_dfs)
    )
    counts = aggregate(union_all(count_dfs), ["asin"], *sum_exprs)
    return counts.join(PRODUCT_REVIEWS.read(spark, root), "asin", "left")


def _derive_change_id(ledger: Ledger, users: DataFrame) -> str:
    """Return an ID that is stable for these users until new ratings, possibly theirs, arrive."""
    prefix = f"erasure-{fingerprint(users.toDF('raw_line'))}"
    interrupted_change = ledger.stopped_change()
    if interrupted_change:
        return interrupted_change if interrupted_change.startswith(prefix) else prefix
    append_labels = RATINGS_STAGING.appends(ledger.spark, ledger.root)
    return f"{prefix}-{hashlib.sha256(repr(append_labels).encode()).hexdigest()[:12]}"


def _prepare_erasure(ledger: Ledger, change: str, users: DataFrame) -> None:
    spark, work_dir = ledger.spark, ledger.work
    totals, append_labels = ledger.catch_up()
    old_staging = read_staging(spark, ledger.root)
    fact = FACT.read(spark, ledger.root)
    filter_to_users = partial(spread_join, lookup=users, on="user_id", how="left_semi")
    exclude_users = partial(spread_join, lookup=users, on="user_id", how="left_anti")

    erased_counts = aggregate(
        filter_to_users(old_staging.ratings), ["asin"], "count(*) AS erased_count"
    )
    ratings, erased_counts, affected_days = run_concurrently(
        spark,
        lambda: RATINGS_STAGING.store(
            exclude_users(old_staging.ratings), work_dir, append_labels
        ),
        lambda: _ERASED_COUNTS.store(erased_counts, ledger.folder_of(change)),
        lambda: distinct_values(filter_to_users(fact), PARTITION_DATE_KEY_EXPR),
    )
    is_affected_day = F.expr(PARTITION_DATE_KEY_EXPR).isin(*affected_days)
    empty_days = affected_days - distinct_values(
        exclude_users(fact.filter(is_affected_day)), PARTITION_DATE_KEY_EXPR
    )
    months = sorted({day // 100 for day in empty_days})
    rows_to_rewrite = fact.filter(
        is_affected_day | F.expr(f"({PARTITION_DATE_KEY_EXPR}) DIV 100").isin(months)
    )
    months_df = spark.range(1).select(
        F.explode(F.lit(months).cast("array<bigint>")).alias("month")
    )

    # Min and max cannot be updated by subtraction, so re-aggregate the affected products.
    recomputed_totals = (
        Staging(ratings, old_staging.catalog).of_asins(erased_counts).rating_totals
    )
    by_asin = union_all(
        [
            spread_join(totals.by_asin, erased_counts, "asin", "left_anti"),
            recomputed_totals,
        ]
    )
    run_concurrently(
        spark,
        lambda: REWRITTEN_DAYS.write(exclude_users(rows_to_rewrite), work_dir),
        lambda: _AFFECTED_MONTHS.write(months_df, work_dir),
        lambda: ledger.prepare_totals(
            RatingAggregates(by_asin, exclude_users(totals.by_user)), append_labels
        ),
    )


def _apply_erasure(ledger: Ledger) -> None:
    spark = ledger.spark
    root = ledger.root
    work_dir = ledger.work

    def update_fact() -> None:
        reviews = REWRITTEN_DAYS.read(spark, work_dir)
        FACT.replace_folders(reviews, root)
        for month in distinct_values(_AFFECTED_MONTHS.read(spark, work_dir), "month"):
            FACT.replace_branch(reviews, root, divmod(month, 100))
        if files.exists(spark, MONTHLY_FACT.path(root)):
            compact_fact(spark, root)

    remaining_ratings = RATINGS_STAGING.read(spark, work_dir)
    RATINGS_STAGING.write(
        remaining_ratings, root, RATINGS_STAGING.appends(spark, work_dir)
    )
    run_concurrently(spark, update_fact, ledger.apply_totals)
