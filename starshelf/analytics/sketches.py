"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame

from starshelf.functions.dates import with_date_parts
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.sources.tables import Table
from starshelf.warehouse import profiles
from starshelf.warehouse.model import Staging

REVIEWER_SKETCHES = Table(
    "category_reviewer_sketches",
    ("product_category string", "review_year int", "reviewers binary"),
)

PERCENTILES = (10, 25, 50, 75, 90)

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# This many counters keeps the count error well below 0.05% of the total row count.
_MAX_TRACKED_PRODUCTS = 10_000


def build_reviewer_sketches(staging: Staging) -> DataFrame:
    """Build a HyperLogLog sketch of reviewers for each browse category and year.

    Each rating is added to a single sketch, keyed by its product's category set. These sketches
    are then merged per category. User ids are hashed first because the sketch ignores empty strings.
    """
    ratings = spread_join(
        staging.ratings.selectExpr(
            "asin", "year(review_date) AS review_year", "xxhash64(user_id) AS reviewer"
        ),
        profiles.category_sets(staging.catalog),
        "asin",
    )
    sketch_expr = f"hll_sketch_agg(reviewer, {_HLL_LOG_REGISTERS}) AS reviewers"
    category_set_sketches = aggregate(
        ratings, ["category_set", "review_year"], sketch_expr
    )
    return aggregate(
        profiles.explode_category_set(category_set_sketches),
        ["product_category", "review_year"],
        "hll_union_agg(reviewers) AS reviewers",
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per category and year, plus an all-years row with a null year."""
    all_years = aggregate(
        sketches, ["product_category"], "hll_union_agg(reviewers) AS reviewers"
    )
    return union_all([sketches, all_years]).selectExpr(
        "product_category",
        "review_year",
        "hll_sketch_estimate(reviewers) AS reviewer_estimate",
    )


def price_quantiles(staging: Staging) -> DataFrame:
    """Estimate the price at each of ``PERCENTILES`` for each browse category."""
    priced_products = profiles.product_profiles(staging, "price").filter(
        "price IS NOT NULL"
    )
    probabilities = tuple(percentile / 100 for percentile in PERCENTILES)
    quantiles = aggregate(
        profiles.browse_categories(staging.catalog).join(priced_products, "asin"),
        ["product_category"],
        "count(*) AS product_count",
        f"percentile_approx(price, array{probabilities}, {_QUANTILE_ACCURACY}) AS prices",
    )
    percentile_expr = f"array{PERCENTILES}[band] AS percent_point"
    return quantiles.selectExpr("*", "posexplode(prices) AS (band, price)").selectExpr(
        "product_category", percentile_expr, "product_count", "price"
    )


def most_rated_by_month(ratings: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the asins estimated to account for at least ``min_share`` of a month's ratings."""
    max_heavy_hitters = int(1 / min_share) + 1
    monthly_top_k = aggregate(
        with_date_parts(ratings),
        ["review_year", "review_month"],
        "count(*) AS month_total",
        f"approx_top_k(asin, {2 * max_heavy_hitters}, {_MAX_TRACKED_PRODUCTS}) AS leaders",
    )
    return monthly_top_k.selectExpr(
        "review_year",
        "review_month",
        "inline(leaders) AS (asin, rating_estimate)",
        "month_total",
    ).filter(f"rating_estimate >= {min_share:f} * month_total")
