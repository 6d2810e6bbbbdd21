"""Product-level rating distributions, trends and performance metrics.

Ratings are pre-aggregated per product and period before being weighted by the product's catalog
record count, so even a hot key contributes only one row per period to joins and windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.reviews import count_and_sum, mean_rating
from starshelf.operators.frames import aggregate, with_global_aggregates
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import number_rows_within
from starshelf.sources.scratch import materialize_if_large
from starshelf.warehouse import profiles
from starshelf.warehouse.model import Staging

STARS = (1, 2, 3, 4, 5)


def _totals_per_period(
    staging: Staging, period_col: str, period_expr: str
) -> DataFrame:
    """Compute ``review_count`` and ``rating_sum`` per asin and period.

    The SQL expression ``period_expr`` defines the period, returned as column ``period_col``.
    """
    ratings = staging.ratings.withColumn(period_col, F.expr(period_expr))
    totals = aggregate(ratings, ["asin", period_col], *count_and_sum())
    return totals.join(staging.record_counts, "asin").selectExpr(
        "asin",
        period_col,
        "review_count * records AS review_count",
        "rating_sum * records AS rating_sum",
    )


def rating_histogram(staging: Staging) -> DataFrame:
    """Count each product's reviews per star rating and derive the exact median from the counts."""
    bins = {f"stars_{star}": f"rating = {star}" for star in STARS}
    bins["stars_other"] = f"rating NOT IN {STARS}"
    counts = aggregate(
        staging.ratings,
        ["asin"],
        *(f"count_if({condition}) AS {name}" for name, condition in bins.items()),
    )
    histogram = counts.join(staging.record_counts, "asin").selectExpr(
        "asin", *(f"{name} * records AS {name}" for name in bins)
    )
    cumulative_exprs = (
        " + ".join(f"stars_{rating}" for rating in STARS[:star]) for star in STARS
    )
    cumulative_counts = histogram.selectExpr(
        "*", f"array({', '.join(cumulative_exprs)}) AS up_to_star"
    )
    # The rating at sorted position p is 1 plus the number of cumulative counts less than p.
    lower_median, upper_median = (
        f"1 + array_size(filter(up_to_star, n -> n < (array_max(up_to_star) + {offset}) DIV 2))"
        for offset in (1, 2)
    )
    median_expr = f"IF(array_max(up_to_star) > 0, ({lower_median} + {upper_median}) / 2, NULL) AS median_rating"
    return cumulative_counts.selectExpr(*histogram.columns, median_expr)


def monthly_trend(staging: Staging) -> DataFrame:
    """Return monthly review metrics per product, with running totals and prior-month counts."""
    monthly_totals = _totals_per_period(
        staging, "month_start", "trunc(date(review_date), 'month')"
    )
    window = "OVER (PARTITION BY asin ORDER BY month_start)"
    is_consecutive_month = f"lag(month_start) {window} = add_months(month_start, -1)"
    running_totals = monthly_totals.selectExpr(
        "*",
        f"sum(review_count) {window} AS total_count",
        f"sum(rating_sum) {window} AS total_sum",
        f"IF({is_consecutive_month}, lag(review_count) {window}, 0) AS previous_count",
    )
    return running_totals.selectExpr(
        "asin",
        "month_start",
        "review_count",
        f"{mean_rating()} AS avg_rating",
        "total_count",
        f"{mean_rating('total_sum', 'total_count')} AS total_avg_rating",
        "previous_count",
    )


def declining_products(
    staging: Staging, recent_days: int = 90, min_reviews: int = 5
) -> DataFrame:
    """Find products whose unrounded recent mean is at least one star below their earlier mean.

    The ``recent_days`` window ends at the latest review, so results don't depend on the run date.
    """
    listed_totals = staging.rating_totals.join(staging.listed_asins, "asin")
    ratings = with_global_aggregates(
        staging.ratings, listed_totals, today="date(max(last_review_date))"
    ).selectExpr(
        "asin",
        "double(rating) AS rating",
        f"datediff(today, date(review_date)) < {recent_days:d} AS is_recent",
    )
    period_totals = aggregate(
        ratings,
        ["asin"],
        "count_if(NOT is_recent) AS earlier",
        "sum(IF(is_recent, 0, rating)) AS earlier_sum",
        "count_if(is_recent) AS recent",
        "sum(IF(is_recent, rating, 0)) AS recent_sum",
    )
    # Cross-multiply, because rounding errors from division could hide a drop of exactly one star.
    has_declined = (
        "(CAST(recent_sum AS decimal(38, 0)) + recent) * earlier"
        " <= CAST(earlier_sum AS decimal(38, 0)) * recent"
    )
    return (
        period_totals.join(staging.record_counts, "asin")
        .filter(
            f"least(earlier, recent) * records >= {min_reviews:d} AND {has_declined}"
        )
        .selectExpr(
            "asin",
            "earlier * records AS earlier_count",
            f"{mean_rating('earlier_sum', 'earlier')} AS earlier_rating",
            "recent * records AS recent_count",
            f"{mean_rating('recent_sum', 'recent')} AS recent_rating",
        )
    )


def review_bursts(
    staging: Staging, min_reviews: int = 10, factor: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Find days when a product's review count is at least ``factor`` times its trailing daily mean.

    Distinct reviewers are counted only for burst days.
    """
    lookback_window = (
        "OVER (PARTITION BY asin ORDER BY unix_date(date(review_date))"
        f" RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"
    )
    daily_totals = _totals_per_period(staging, "review_date", "review_date").selectExpr(
        "*", f"nvl(sum(review_count) {lookback_window}, 0) AS prior_count"
    )
    bursts = daily_totals.filter(
        f"review_count >= {min_reviews:d}"
        f" AND {lookback_days:d} * review_count >= {factor:d} * prior_count"
    )
    burst_cols = ["asin", "review_date", "review_count", "prior_count"]
    burst_reviews = spread_join(
        staging.ratings, materialize_if_large(bursts), ["asin", "review_date"]
    )
    burst_stats = aggregate(
        burst_reviews,
        [*burst_cols, "rating_sum"],
        "count(DISTINCT user_id) AS reviewer_count",
    )
    return burst_stats.selectExpr(
        *burst_cols, "reviewer_count", f"{mean_rating()} AS avg_rating"
    )


def poorly_reviewed_undersold(
    staging: Staging,
    min_reviews: int = 5,
    rating_threshold: float = 3.0,
    rank_percentile: int = 80,
) -> DataFrame:
    """Find products with a mean rating below ``rating_threshold`` or with low sales.

    Low sales means a sales rank worse than ``rank_percentile`` in every category that ranks it.
    """
    product_stats = profiles.product_profiles(staging, "review_count", "avg_rating")
    category_ranks = profiles.category_ranks(staging.catalog).join(
        product_stats.select("asin"), "asin"
    )
    ranked = number_rows_within(
        category_ranks, ["product_category"], ["category_rank", "asin"]
    )
    cutoffs = ranked.filter(
        f"pos = (group_size * {rank_percentile:d} + 99) DIV 100"
    ).selectExpr("product_category", "category_rank AS cutoff")
    sales_flags = aggregate(
        spread_join(ranked, materialize_if_large(cutoffs), "product_category"),
        ["asin"],
        "bool_and(category_rank > cutoff) AS undersold",
    )
    is_poorly_reviewed = (F.col("review_count") >= min_reviews) & (
        F.col("avg_rating") < rating_threshold
    )
    flagged = product_stats.withColumn("poorly_reviewed", is_poorly_reviewed).join(
        sales_flags, "asin", "left"
    )
    return flagged.fillna({"undersold": False}).filter("poorly_reviewed OR undersold")
