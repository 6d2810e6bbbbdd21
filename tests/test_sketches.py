"""Tests that compare sketch estimates with exact results."""

import datetime as dt

import pytest

from starshelf.analytics import queries, sketches
from tests.support import to_multiset, product, select, make_staging


def test_distinct_reviewer_estimates_are_within_tolerance(spark, sample_dir):
    exact = select(
        sample_dir,
        """
        SELECT product_category, year(review_date) AS review_year, count(DISTINCT user_id)
        FROM members JOIN staged_ratings USING (asin)
        GROUP BY product_category, ROLLUP (review_year)
        """,
    )
    estimates = queries.approx_category_reviewers(spark, sample_dir).collect()
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_reviewer_sketches_count_empty_user_id_and_ignore_duplicates(spark):
    days = (dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1))
    ratings = [(user, "P", 5, day) for user in ("", "U") for day in days]
    catalog = [product("P", categories=[["Toys", ""], None, ["Toys"]])] * 2
    reviewer_sketches = sketches.build_reviewer_sketches(
        make_staging(spark, ratings * 2, catalog)
    )
    assert to_multiset(
        sketches.estimate_distinct_reviewers(reviewer_sketches)
    ) == to_multiset(("Toys", year, 2) for year in (2014, 2015, None))


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_price_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    source_sql = (
        "FROM members JOIN known USING (asin) WHERE price IS NOT NULL GROUP BY ALL"
    )
    prices = dict(
        select(
            data_dir,
            f"SELECT product_category, list(price ORDER BY price) {source_sql}",
        )
    )
    result = queries.approx_price_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (category, percentile)
        for category in prices
        for percentile in sketches.PERCENTILES
    )
    for category, percentile, count, price in result:
        ranks = [
            rank
            for rank, value in enumerate(prices[category], start=1)
            if value == price
        ]
        assert count == len(prices[category])
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.01 * count + 1
        )


def test_finds_heavy_hitters_when_products_exceed_sketch_capacity(spark):
    total = 400_000
    ratings = spark.range(total).selectExpr(
        """CASE
            WHEN id % 3 = 0 AND id >= 1200 THEN ''
            WHEN id < 801 THEN 'just heavy'
            WHEN id < 1200 THEN 'just light'
            ELSE string(id)
        END AS asin""",
        "TIMESTAMP_NTZ '2015-01-31' AS review_date",
    )
    result = sketches.most_rated_by_month(ratings).collect()
    assert {(row.review_year, row.review_month, row.month_total) for row in result} == {
        (2015, 1, total)
    }
    assert {row.asin: row.rating_estimate for row in result} == pytest.approx(
        {"": (total - 1200) / 3, "just heavy": 801}, abs=total / 1000
    )


def test_reports_heavy_hitters_for_each_sample_month(spark, sample_dir):
    counts_sql = "SELECT year(review_date), month(review_date), asin, count(*) FROM staged_ratings"
    result = queries.approx_most_rated_by_month(spark, sample_dir).collect()
    estimates = {row[:3]: row.rating_estimate for row in result}
    totals = {row[:2]: row.month_total for row in result}
    for year, month, asin, count in select(sample_dir, f"{counts_sql} GROUP BY ALL"):
        error_bound = totals[year, month] / 1000
        if (year, month, asin) in estimates:
            assert count >= error_bound >= abs(estimates[year, month, asin] - count)
        else:
            assert count <= 2 * error_bound
