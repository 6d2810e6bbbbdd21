"""Compacts the fact table into fewer, larger files sorted by product."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.errors import QualityCheckError
from starshelf.operators.frames import aggregate
from starshelf.session import run_concurrently
from starshelf.sources import files
from starshelf.sources.tables import Table
from starshelf.warehouse.schema import FACT

MONTH_PARTITION_COLUMNS = ("review_year", "review_month")
MONTHLY_FACT = Table(
    f"{FACT.name}_by_month",
    FACT.fields,
    folders=MONTH_PARTITION_COLUMNS,
    order=("asin",),
)


def compact_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of the fact table partitioned by month, leaving the daily partitions untouched.

    The copy gets a ``_VERIFIED`` marker once its row count and checksum match the original's.
    """
    daily = FACT.require(spark, root).read(spark, root)
    monthly, expected_checksum = run_concurrently(
        spark, lambda: MONTHLY_FACT.store(daily, root), lambda: _checksum(daily)
    )
    if _checksum(monthly) != expected_checksum:
        raise QualityCheckError(
            f"{MONTHLY_FACT.name} doesn't hold the rows of {FACT.name}"
        )
    files.mark(spark, f"{MONTHLY_FACT.path(root)}/_VERIFIED")
    return monthly


def _checksum(df: DataFrame) -> tuple:
    return tuple(
        df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(38, 0)))").first()
    )


def summarize_by_month(fact: DataFrame) -> DataFrame:
    """Return the review count, rating sum, and distinct product and day counts for each month."""
    by_product = aggregate(
        fact,
        [*MONTH_PARTITION_COLUMNS, "asin"],
        "count(*) AS reviews",
        "sum(rating) AS stars",
        "bit_or(shiftleft(1L, review_day)) AS days",
    )
    return aggregate(
        by_product,
        MONTH_PARTITION_COLUMNS,
        "sum(reviews) AS review_count",
        "sum(stars) AS rating_sum",
        "count(*) AS product_count",
        "bigint(bit_count(bit_or(days))) AS day_count",
    )
