"""Small pre-aggregated tables for dashboards."""

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.reviews import MAX_POOR_RATING, count_and_sum, mean_rating
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.tables import Table
from starshelf.warehouse.flatten import flatten_paths
from starshelf.warehouse.model import Staging, weighted_ratings

CALENDAR_ROLLUP = Table(
    "review_calendar_rollup",
    (
        "grain string",
        "review_year int",
        "review_month int",
        "review_day int",
        "review_count bigint",
        "reviewer_count bigint",
        "product_count bigint",
        "avg_rating double",
    ),
)
CATEGORY_DASHBOARD = Table(
    "daily_category_dashboard",
    (
        "root_category string",
        "review_date timestamp_ntz",
        "review_count bigint",
        "reviewer_count bigint",
        "poor_count bigint",
        "avg_rating double",
        "week_count bigint",
    ),
)

_LOOKBACK_DAYS = 6

# Period keys are yyyymmdd integers, with zeros for date parts finer than the grain.
_DATE_KEY = "year(review_date) * 10000 + month(review_date) * 100 + day(review_date)"
_PERIOD_KEYS = """
    concat(
        days,
        array_distinct(transform(days, day -> day - day % 100)),
        array_distinct(transform(days, day -> day - day % 10000)),
        array(0)
    )"""
_GRAIN = """
    CASE
        WHEN period = 0 THEN 'all'
        WHEN period % 10000 = 0 THEN 'year'
        WHEN period % 100 = 0 THEN 'month'
        ELSE 'day'
    END"""


def calendar_rollup(staging: Staging) -> DataFrame:
    """Count reviews and exact distinct reviewers and products per day, month, year and overall.

    A standard rollup with two distinct counts would shuffle twelve copies of each review. Instead,
    each user and product is aggregated once to its set of active days, then counted in every
    period that contains one of those days.
    """
    reviews = weighted_ratings(staging).selectExpr("*", f"{_DATE_KEY} AS day")
    daily_totals = aggregate(reviews, ["day"], *count_and_sum(weight="records"))
    product_days = aggregate(
        staging.ratings, ["asin"], f"collect_set({_DATE_KEY}) AS days"
    )
    activity = union_all(
        [
            daily_totals.selectExpr("array(day) AS days", "review_count", "rating_sum"),
            aggregate(reviews, ["user_id"], "collect_set(day) AS days"),
            product_days.join(staging.listed_asins, "asin"),
        ]
    )
    period_totals = aggregate(
        activity.selectExpr("*", f"explode({_PERIOD_KEYS}) AS period"),
        ["period"],
        "sum(review_count) AS review_count",
        "sum(rating_sum) AS rating_sum",
        "count(user_id) AS reviewer_count",
        "count(asin) AS product_count",
    )
    return period_totals.selectExpr(
        f"{_GRAIN} AS grain",
        "nullif(int(period DIV 10000), 0) AS review_year",
        "nullif(int(period DIV 100 % 100), 0) AS review_month",
        "nullif(period % 100, 0) AS review_day",
        "review_count",
        "reviewer_count",
        "product_count",
        f"{mean_rating()} AS avg_rating",
    )


def _in_date_range(start_date: dt.date | None, end_date: dt.date | None) -> Column:
    def to_timestamp(day: dt.date) -> Column:
        return F.lit(day.isoformat()).cast("timestamp_ntz")

    return F.col("review_date").between(
        to_timestamp(start_date or dt.date.min), to_timestamp(end_date or dt.date.max)
    )


def daily_category_metrics(
    staging: Staging, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Compute daily metrics per root category for an inclusive date range.

    Only ratings in that range and a six-day lookback are read.
    """
    lookback_start = start_date and start_date - dt.timedelta(days=_LOOKBACK_DAYS)
    root_categories = (
        flatten_paths(staging.catalog)
        .selectExpr("asin", "get(path, 0) AS root_category")
        .filter("root_category != ''")
        .distinct()
        .join(staging.record_counts, "asin")
    )
    daily_totals = aggregate(
        spread_join(
            staging.ratings.filter(_in_date_range(lookback_start, end_date)),
            root_categories,
            "asin",
        ),
        ["root_category", "review_date"],
        *count_and_sum(weight="records"),
        "count(DISTINCT user_id) AS reviewer_count",
        f"sum(IF(rating <= {MAX_POOR_RATING}, records, 0)) AS poor_count",
    )
    rolling_window = (
        "OVER (PARTITION BY root_category ORDER BY unix_date(date(review_date))"
        f" RANGE BETWEEN {_LOOKBACK_DAYS} PRECEDING AND CURRENT ROW)"
    )
    metrics = daily_totals.selectExpr(
        "*",
        f"{mean_rating()} AS avg_rating",
        f"sum(review_count) {rolling_window} AS week_count",
    )
    return metrics.filter(_in_date_range(start_date, end_date)).select(
        *CATEGORY_DASHBOARD.columns
    )


def get_category_dashboard_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the dashboard table stored under ``root``, keyed by root category and date."""
    return KeyedTable(spark, root, CATEGORY_DASHBOARD, ["root_category", "review_date"])


def backfill_category_dashboard(
    staging: Staging,
    root: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Overwrite dashboard rows in a date range (all dates by default), preserving other rows."""
    dashboard = get_category_dashboard_table(staging.ratings.sparkSession, root)
    stale_rows = dashboard.read().filter(_in_date_range(start_date, end_date))
    dashboard.upsert(
        daily_category_metrics(staging, start_date, end_date),
        uuid.uuid4().hex,
        stale_rows,
    )
    return dashboard.read()
