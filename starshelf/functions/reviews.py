"""Partial review aggregates that can be weighted and merged before the mean is rounded.

Ratings are summed as doubles, which is exact up to 9e15, far beyond any realistic total. It also
keeps extreme outliers, which are not filtered upstream, from overflowing and failing the build.
"""

from pyspark.sql import DataFrame

from starshelf.operators.frames import aggregate

MAX_POOR_RATING = 2
MIN_MAX_COLUMNS = ("min_rating", "max_rating", "first_review_date", "last_review_date")


def mean_rating(sum_expr: str = "rating_sum", count_expr: str = "review_count") -> str:
    """Return SQL for the mean, rounded half away from zero to two decimals (41 / 40 gives 1.03)."""
    return f"round({sum_expr} / {count_expr}, 2)"


def count_and_sum(weight: str = "1L") -> tuple[str, str]:
    """Return SQL for ``review_count`` and ``rating_sum``, weighted by ``weight``."""
    return (
        f"sum({weight}) AS review_count",
        f"sum(double(rating) * {weight}) AS rating_sum",
    )


def review_totals(ratings: DataFrame, key: str, weight: str = "1L") -> DataFrame:
    """Compute the review count, rating sum, and min/max rating and review date per ``key``."""
    return aggregate(
        ratings,
        [key],
        *count_and_sum(weight),
        "min(rating) AS min_rating",
        "max(rating) AS max_rating",
        "min(review_date) AS first_review_date",
        "max(review_date) AS last_review_date",
    )


def merge_totals(totals: DataFrame, key: str, *extra_aggregates: str) -> DataFrame:
    """Merge partial aggregates from :func:`review_totals` by ``key``."""
    return aggregate(
        totals,
        [key],
        "sum(review_count) AS review_count",
        "sum(rating_sum) AS rating_sum",
        "min(min_rating) AS min_rating",
        "max(max_rating) AS max_rating",
        "min(first_review_date) AS first_review_date",
        "max(last_review_date) AS last_review_date",
        *extra_aggregates,
    )


def review_stats(totals: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Project totals to the output schema, replacing the sum with the rounded mean."""
    mean_expr = f"{mean_rating()} AS avg_rating"
    return totals.selectExpr(
        key, "review_count", mean_expr, *MIN_MAX_COLUMNS, *extra_columns
    )
