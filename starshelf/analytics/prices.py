"""Price history and point-in-time price lookups from product crawls."""

from pyspark.sql import DataFrame

from starshelf.operators.frames import aggregate
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import (
    as_of_join,
    fill_from_nearest,
    sort_into_partitions,
)
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import Table

PRICE_HISTORY = Table(
    "price_history",
    (
        "asin string",
        "valid_from timestamp_ntz",
        "valid_to timestamp_ntz",
        "delisted boolean",
        "price double",
        "crawl_count bigint",
    ),
    order=("asin", "valid_from"),
)

_PRICE_SOURCE = """
    CASE
        WHEN record.delisted THEN 'delisted'
        WHEN record IS NOT NULL THEN 'crawl'
        WHEN is_listed THEN 'catalog'
        ELSE 'unknown'
    END"""


def _deduplicate_crawls(updates: DataFrame) -> DataFrame:
    """Return the latest ``crawl`` by ``update_id`` for each asin and ``crawled_at``."""
    latest_crawl_expr = (
        "max(struct(update_id, delisted, IF(delisted, NULL, price) AS price)) AS crawl"
    )
    return aggregate(updates, ["asin", "crawled_at"], latest_crawl_expr)


def price_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive crawls with equal price and availability.

    Each period ends when the next begins. The current period has a null ``valid_to``.
    """
    states = _deduplicate_crawls(updates).selectExpr(
        "asin", "crawled_at", "struct(crawl.delisted, crawl.price) AS state"
    )
    crawls = fill_from_nearest(
        sort_into_partitions(states, ["asin", "crawled_at"]),
        ["asin"],
        "state",
        "before",
    )
    crawls = materialize(
        crawls.selectExpr("*", "NOT (state <=> before) AS opens").drop("before")
    )
    crawls = fill_from_nearest(
        crawls, ["asin"], "IF(opens, crawled_at, NULL)", "last_opening"
    )
    # Each crawl counts toward its own period. A state change also closes the previous period.
    period_events = crawls.selectExpr(
        "asin",
        """stack(
            2,
            IF(opens, crawled_at, last_opening), state, NULL,
            IF(opens, last_opening, NULL), NULL, crawled_at
        ) AS (valid_from, state, ended_at)""",
    )
    return aggregate(
        period_events.filter("valid_from IS NOT NULL"),
        ["asin", "valid_from"],
        "max(ended_at) AS valid_to",
        "max(state.delisted) AS delisted",
        "max(state.price) AS price",
        "count(state) AS crawl_count",
    )


def price_at_rating_time(
    events: DataFrame, updates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the crawled price as of each rating, or the catalog price if not yet crawled."""
    ratings = events.select("event_id", "asin", "rated_at").dropna()
    list_prices = aggregate(
        catalog, ["asin"], "min(price) AS list_price", "true AS is_listed"
    )
    ratings = spread_join(ratings, list_prices, "asin", "left").distinct()
    priced_ratings = as_of_join(
        ratings.withColumnRenamed("rated_at", "as_of"),
        _deduplicate_crawls(updates).selectExpr(
            "asin", "crawled_at AS as_of", "crawl AS record"
        ),
        "asin",
    )
    return priced_ratings.selectExpr(
        "event_id",
        "asin",
        "as_of AS rated_at",
        f"{_PRICE_SOURCE} AS price_source",
        "IF(record IS NULL, list_price, record.price) AS price",
        "record.update_id",
    )
