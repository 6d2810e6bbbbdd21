"""Entry points for analytics queries over the staged history and feeds in a data directory.

If ``root`` is provided, ranking queries read the warehouse stored at that path.
"""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import (
    assortment,
    dashboards,
    prices,
    products,
    rankings,
    report,
    sketches,
)
from starshelf.sources.inputs import (
    CATALOG_UPDATES,
    PRODUCT_REQUESTS,
    RATING_FEED,
    STAGED_CATALOG,
    STAGED_RATINGS,
)
from starshelf.sources.scratch import new_scratch_path
from starshelf.warehouse.model import Staging
from starshelf.warehouse.storage import open_warehouse


def best_rated_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all products by mean rating, highest first."""
    return rankings.best_rated_products(open_warehouse(spark, data_dir, root))


def worst_rated_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all products by mean rating, lowest first."""
    return rankings.worst_rated_products(open_warehouse(spark, data_dir, root))


def most_rated_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all products by review count."""
    return rankings.most_rated_products(open_warehouse(spark, data_dir, root))


def best_selling_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all products with a sales rank, best seller first."""
    return rankings.best_selling_products(open_warehouse(spark, data_dir, root))


def worst_selling_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all products with a sales rank, worst seller first."""
    return rankings.worst_selling_products(open_warehouse(spark, data_dir, root))


def best_rated_by_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each browse category's best-rated product."""
    return rankings.best_rated_by_category(open_warehouse(spark, data_dir, root))


def best_selling_by_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each browse category's best seller by overall sales rank."""
    return rankings.best_selling_by_category(open_warehouse(spark, data_dir, root))


def most_active_reviewers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all users by review count."""
    return rankings.most_active_reviewers(open_warehouse(spark, data_dir, root))


def best_rated_in_interval(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = 2014,
    month: int = 4,
) -> DataFrame:
    """Rank products by mean rating where ``review_year >= year`` and ``review_month >= month``."""
    return rankings.best_rated_in_interval(
        open_warehouse(spark, data_dir, root), year, month
    )


def most_reviewed_since(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = 2014,
    month: int = 4,
) -> DataFrame:
    """Rank products by review count since the start of the given month."""
    return rankings.most_reviewed_since(
        open_warehouse(spark, data_dir, root), year, month
    )


def stored_warehouse_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    length: int = 20,
    year: int = 2014,
    month: int = 4,
) -> DataFrame:
    """Return the top rows of six recommendations and nine rankings from a warehouse built once."""
    warehouse = open_warehouse(spark, data_dir, root or new_scratch_path(spark))
    return report.build_top_n_report(
        warehouse, PRODUCT_REQUESTS.read(spark, data_dir), length, year, month
    )


def product_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's star rating histogram and median rating."""
    return products.rating_histogram(Staging.read(spark, data_dir))


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly review count and mean rating."""
    return products.monthly_trend(Staging.read(spark, data_dir))


def declining_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose mean rating dropped by at least one star in the last 90 days."""
    return products.declining_products(Staging.read(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product's review count is at least ten times its trailing daily mean."""
    return products.review_bursts(Staging.read(spark, data_dir))


def poorly_reviewed_undersold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products rated below three stars or in the bottom 20% by sales in all their categories."""
    return products.poorly_reviewed_undersold(Staging.read(spark, data_dir))


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, review and reviewer counts, mean rating and median price per brand."""
    return assortment.brand_scorecard(Staging.read(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product and review metrics to each node of the browse category tree."""
    return assortment.category_tree_rollup(Staging.read(spark, data_dir))


def weighted_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products per category by Bayesian average rating."""
    return assortment.weighted_category_ranking(Staging.read(spark, data_dir))


def category_value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products on each category's Pareto frontier of low price and high rating."""
    return assortment.category_value_frontier(Staging.read(spark, data_dir))


def review_calendar_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store review, reviewer and product counts per day, month, year and overall."""
    rollup = dashboards.calendar_rollup(Staging.read(spark, data_dir))
    return dashboards.CALENDAR_ROLLUP.store(rollup, root or new_scratch_path(spark))


def daily_category_dashboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the dashboard of daily reviews per root category for the full history."""
    staging = Staging.read(spark, data_dir)
    return dashboards.backfill_category_dashboard(
        staging, root or new_scratch_path(spark)
    )


def approx_category_reviewers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store reviewer sketches per category and year, and estimate distinct reviewers from them."""
    reviewer_sketches = sketches.build_reviewer_sketches(Staging.read(spark, data_dir))
    stored_sketches = sketches.REVIEWER_SKETCHES.store(
        reviewer_sketches, root or new_scratch_path(spark)
    )
    return sketches.estimate_distinct_reviewers(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five price percentiles for each browse category."""
    return sketches.price_quantiles(Staging.read(spark, data_dir))


def approx_most_rated_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequently rated products (heavy hitters)."""
    return sketches.most_rated_by_month(STAGED_RATINGS.read(spark, data_dir))


def price_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of crawled prices and delistings."""
    history = prices.price_history(CATALOG_UPDATES.read(spark, data_dir))
    return prices.PRICE_HISTORY.store(history, root or new_scratch_path(spark))


def price_at_rating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product price as of each event in the rating feed."""
    tables = (RATING_FEED, CATALOG_UPDATES, STAGED_CATALOG)
    return prices.price_at_rating_time(
        *(table.read(spark, data_dir) for table in tables)
    )
