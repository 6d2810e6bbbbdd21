"""Streaming entry points that process all available feed data in a data directory, then stop.

Rerunning with the same ``root`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from starshelf.sources.deliveries import restore_files, stream_lines
from starshelf.sources.inputs import (
    CATALOG_UPDATES,
    RATING_FEED,
    RATING_LINES,
    STAGED_CATALOG,
)
from starshelf.sources.scratch import new_scratch_path
from starshelf.streaming.alerts import BetterAlternatives, PoorRatingAlerts
from starshelf.streaming.new_products import NewProductReviews, union_ratings_and_crawls
from starshelf.streaming.reviews import ProductReviewStats, ReviewFact, TrendingProducts
from starshelf.streaming.runner import DEFAULT_BATCH_LIMIT, read_feed
from starshelf.streaming.sessions import ReviewerSessions
from starshelf.streaming.staging import CurrentProducts, RatingFileIngestion
from starshelf.warehouse.model import Staging


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived rating files to a new landing directory, then stage and summarize each."""
    landing_dir = restore_files(RATING_LINES.read(spark, data_dir))
    job = RatingFileIngestion(spark, new_scratch_path(spark))
    return job.catch_up(stream_lines(spark, landing_dir, **DEFAULT_BATCH_LIMIT))


def stream_review_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append each live rating to the fact table exactly once."""
    job = ReviewFact(
        spark, root or new_scratch_path(spark), STAGED_CATALOG.read(spark, data_dir)
    )
    return job.catch_up(read_feed(spark, RATING_FEED, data_dir))


def stream_product_review_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update product review statistics from live ratings."""
    job = ProductReviewStats(
        spark, root or new_scratch_path(spark), Staging.read(spark, data_dir)
    )
    return job.catch_up(read_feed(spark, RATING_FEED, data_dir))


def stream_current_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each listed product's latest crawled details."""
    job = CurrentProducts(spark, root or new_scratch_path(spark))
    return job.catch_up(read_feed(spark, CATALOG_UPDATES, data_dir))


def stream_new_product_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join live ratings of uncatalogued products to crawls in a time window around each rating."""
    job = NewProductReviews(
        spark, root or new_scratch_path(spark), STAGED_CATALOG.read(spark, data_dir)
    )
    feeds = (
        read_feed(spark, table, data_dir) for table in (RATING_FEED, CATALOG_UPDATES)
    )
    return job.catch_up(union_ratings_and_crawls(*feeds))


def stream_trending_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 20 products by live rating count in each 24-hour sliding window."""
    job = TrendingProducts(
        spark, root or new_scratch_path(spark), STAGED_CATALOG.read(spark, data_dir)
    )
    return job.catch_up(read_feed(spark, RATING_FEED, data_dir))


def stream_reviewer_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each user's live ratings, splitting on gaps longer than 30 minutes."""
    job = ReviewerSessions(spark, root or new_scratch_path(spark))
    return job.catch_up(read_feed(spark, RATING_FEED, data_dir))


def stream_poor_rating_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert per run of three or more consecutive poor live ratings of a product."""
    job = PoorRatingAlerts(spark, root or new_scratch_path(spark))
    return job.catch_up(read_feed(spark, RATING_FEED, data_dir))


def stream_better_alternatives(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recommend a higher-rated related product for each poor live rating."""
    job = BetterAlternatives(
        spark, root or new_scratch_path(spark), Staging.read(spark, data_dir)
    )
    return job.catch_up(read_feed(spark, RATING_FEED, data_dir))
