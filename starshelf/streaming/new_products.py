"""Joins live ratings of products missing from the catalog to the crawls that discover them."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.functions.dates import day_number, get_time_range
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import as_of_join
from starshelf.sources.inputs import RATING_FEED
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.sources.tables import Table
from starshelf.streaming.events import TOO_LARGE, RatingJob

_CRAWL_FIELDS = ("update_id bigint", "crawled_at timestamp_ntz", "price double")

CRAWL_LOG = Table(
    "crawl_log", ("asin string", *_CRAWL_FIELDS, "day int"), folders=("day",)
)
NEW_PRODUCT_REVIEWS = Table(
    "new_product_reviews",
    (
        "event_id bigint",
        "asin string",
        "rating bigint",
        "rated_at timestamp_ntz",
        *_CRAWL_FIELDS,
    ),
)

_LOOKBACK_INTERVAL = "INTERVAL 24 HOURS"
_LOOKAHEAD_INTERVAL = "INTERVAL 72 HOURS"
_RATING_COLUMNS = ("event_id", "asin", "rating", "rated_at")


def union_ratings_and_crawls(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the rating and crawl streams so that a single checkpoint tracks both."""
    crawls = updates.filter("NOT delisted").select(
        "asin", "update_id", "crawled_at", "price"
    )
    return union_all([ratings, crawls])


class NewProductReviews(RatingJob):
    """Joins each new-product rating to the earliest crawl from 24 hours before to 72 hours after.

    A rating is written immediately, even if unmatched, and updated when a matching crawl arrives.
    The input comes from :func:`union_ratings_and_crawls`.
    """

    name = "new_product_reviews"
    set_aside_rules = TOO_LARGE

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        super().__init__(spark, root)
        self._listed = materialize_if_large(catalog.select("asin").distinct())
        day_expr = day_number("rated_at")
        self._reviews = KeyedTable(
            spark, root, NEW_PRODUCT_REVIEWS, ["event_id"], folder=day_expr
        )

    def process(self, batch: DataFrame, label: str) -> None:
        crawls = batch.filter("update_id IS NOT NULL")
        crawls = crawls.selectExpr("*", f"{day_number('crawled_at')} AS day")
        crawls = materialize(self._unlisted(crawls).select(*CRAWL_LOG.columns))
        CRAWL_LOG.append_once(crawls, self.folder, label)
        events = self.admit(
            batch.filter("event_id IS NOT NULL").select(*RATING_FEED.columns), label
        )
        self.absorb(union_all([self._unlisted(events), self._held_near(crawls)]), label)

    def absorb(self, events: DataFrame, label: str) -> None:
        ratings = materialize(events.select(*_RATING_COLUMNS))
        days = get_time_range(
            ratings,
            f"rated_at - {_LOOKBACK_INTERVAL}",
            f"rated_at + {_LOOKAHEAD_INTERVAL}",
        ).days
        crawls = CRAWL_LOG.read_folders(self.spark, self.folder, days)
        self._reviews.upsert(_match_ratings_to_crawls(ratings, crawls), label)

    def result(self) -> DataFrame:
        return self._reviews.read()

    def _unlisted(self, df: DataFrame) -> DataFrame:
        return spread_join(df, self._listed, "asin", "left_anti")

    def _held_near(self, crawls: DataFrame) -> DataFrame:
        """Return the stored ratings that could match any of ``crawls`` by product and time."""
        time_bounds = aggregate(
            crawls,
            ["asin"],
            f"min(crawled_at) - {_LOOKAHEAD_INTERVAL} AS earliest",
            f"max(crawled_at) + {_LOOKBACK_INTERVAL} AS latest",
        )
        stored_ratings = self._reviews.read(
            get_time_range(time_bounds, "earliest", "latest").days
        )
        candidates = spread_join(
            stored_ratings, materialize_if_large(time_bounds), "asin"
        )
        return candidates.filter("rated_at BETWEEN earliest AND latest")


def _match_ratings_to_crawls(ratings: DataFrame, crawls: DataFrame) -> DataFrame:
    crawl_records = crawls.selectExpr(
        "asin", "crawled_at AS as_of", "struct(update_id, crawled_at, price) AS record"
    )
    ratings_as_of = ratings.selectExpr("*", f"rated_at - {_LOOKBACK_INTERVAL} AS as_of")
    crawl_expr = f"IF(record.crawled_at <= rated_at + {_LOOKAHEAD_INTERVAL}, record, NULL) AS crawl"
    return (
        as_of_join(ratings_as_of, crawl_records.distinct(), "asin", forward=True)
        .selectExpr(*_RATING_COLUMNS, crawl_expr)
        .select(*_RATING_COLUMNS, "crawl.*")
    )
