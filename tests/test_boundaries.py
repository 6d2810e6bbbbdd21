"""Hand-computed boundary cases at and near the thresholds of the analytics queries."""

import datetime as dt

from starshelf.analytics import assortment, prices, products, queries
from starshelf.plans.crawls import related_link_changes
from starshelf.quality import reconcile
from starshelf.recommend import indexes, requests
from starshelf.recommend.associations import link_follow_through
from starshelf.recommend.coverage import recommendation_coverage
from starshelf.sources import inputs
from tests.support import (
    to_multiset,
    make_dataframe,
    product,
    make_staging,
    write_data_folder,
)

TODAY = dt.datetime(2015, 6, 30)


def make_ratings(asin, stars, days_ago=0, user="U"):
    return [(user, asin, rating, TODAY - dt.timedelta(days_ago)) for rating in stars]


def test_decline_includes_exact_one_star_drop_with_day_90_in_baseline(spark):
    ratings = [
        *make_ratings("exact", [5, 4, 4] * 2, 90)
        + make_ratings("exact", [4, 3, 3] * 2, 89),
        *make_ratings("less", [5, 4, 4] * 2, 90)
        + make_ratings("less", [4, 4, 4, 3, 3, 3]),
        *make_ratings("few", [5] * 4, 90) + make_ratings("few", [1] * 5),
    ]
    staging = make_staging(
        spark, ratings, [product(asin) for asin in ("exact", "less", "few")]
    )
    assert to_multiset(products.declining_products(staging)) == {
        ("exact", 6, 4.33, 6, 3.33): 1
    }


def test_undersold_threshold_is_inclusive_and_poor_rating_threshold_is_exclusive(spark):
    ranks = [("Toys", rank) for rank in (1, 2, 3, 4, 5)] + [
        ("Tied", r) for r in (1, 2, 3, 4, 4)
    ]
    catalog = [
        product(f"P{n}", sales_ranks=dict([rank])) for n, rank in enumerate(ranks)
    ]
    ratings = [
        rating for n in range(1, 10) for rating in make_ratings(f"P{n}", [3] * 5)
    ]
    staging = make_staging(
        spark, ratings + make_ratings("P0", [3, 3, 3, 3, 2]), catalog
    )
    flags = products.poorly_reviewed_undersold(staging)
    assert to_multiset(flags) == to_multiset(
        [("P0", 5, 2.8, True, False), ("P4", 5, 3.0, False, True)]
    )


def test_even_count_median_averages_middle_in_range_ratings(spark):
    ratings = make_ratings("even", [1, 2, 5, 5, 6]) + make_ratings("none", [0])
    staging = make_staging(spark, ratings, [product("even"), product("none")])
    expected = [("even", 1, 1, 0, 0, 2, 1, 3.5), ("none", 0, 0, 0, 0, 0, 1, None)]
    assert to_multiset(products.rating_histogram(staging)) == to_multiset(expected)


def shelf(spark):
    """Build staging data for five products, where A and B tie on price and rating.

    Compared with them, C costs more, D is rated lower, and E costs more but is rated higher.
    """
    price_and_rating = {
        "A": (1.0, 4),
        "B": (1.0, 4),
        "C": (2.0, 4),
        "D": (1.0, 3),
        "E": (3.0, 5),
    }
    common_fields = {"categories": [["Toys"]], "related": {"also_bought": ["B", "E"]}}
    catalog = [
        product(asin, price=price, sales_ranks={"Toys": 6 - stars}, **common_fields)
        for asin, (price, stars) in price_and_rating.items()
    ]
    return make_staging(
        spark,
        [
            make_ratings(asin, [stars])[0]
            for asin, (_, stars) in price_and_rating.items()
        ],
        catalog,
    )


def test_value_frontier_includes_tied_products(spark):
    assert to_multiset(
        assortment.category_value_frontier(shelf(spark)).select("asin")
    ) == to_multiset(zip("ABE"))


def test_indexes_list_only_strictly_better_products(spark):
    def get_recommended_asins(index, asin):
        return "".join(
            row.recommended_asin for row in sorted(index.collect()) if row.asin == asin
        )

    staging = shelf(spark)
    assert get_recommended_asins(indexes.cheaper_index(staging, length=2), "C") == "AB"
    assert get_recommended_asins(indexes.better_rated_index(staging), "D") == "EABC"
    assert get_recommended_asins(indexes.better_selling_index(staging), "B") == "E"
    assert get_recommended_asins(indexes.related_index(staging), "C") == "EEB"


def test_link_follow_through_requires_rating_on_later_day(spark):
    catalog = [product("A", related={"also_bought": ["B"]}), product("B")]
    ratings = [
        *make_ratings("A", [3], 1, "later") + make_ratings("B", [4], 0, "later"),
        *make_ratings("A", [3], 1, "same") + make_ratings("B", [5], 1, "same"),
        *make_ratings("A", [3], 2, "equal") + make_ratings("B", [3], 1, "equal"),
    ]
    follow_through = link_follow_through(make_staging(spark, ratings, catalog))
    assert to_multiset(follow_through) == {("also_bought", 1, 3, 2, 1): 1}


def test_link_type_change_is_reported_as_removed_and_added(spark):
    catalog = make_staging(
        spark, [], [product("A", related={"x": ["B", "C", "C"]})]
    ).catalog
    crawl = (1, TODAY, False, *product("A", related={"x": ["C"], "y": ["B"]}))
    changes = related_link_changes(
        catalog, make_dataframe(spark, [crawl], inputs.CATALOG_UPDATES.schema)
    )
    assert to_multiset(changes) == to_multiset(
        [("A", "x", "B", "removed"), ("A", "y", "B", "added")]
    )


def test_as_of_price_includes_crawl_at_exact_rating_time(spark, tmp_path):
    timestamps = [TODAY - dt.timedelta(microseconds=1), TODAY]
    tables = {
        inputs.STAGED_CATALOG: [product("A", price=1.0)],
        inputs.CATALOG_UPDATES: [
            (n, TODAY, False, *product("A", price=float(n))) for n in (7, 8)
        ],
        inputs.RATING_FEED: [
            (n, "U", "A", 5.0, rated_at, TODAY) for n, rated_at in enumerate(timestamps)
        ],
    }
    result = queries.price_at_rating_time(spark, write_data_folder(tmp_path, tables))
    expected = [(0, "catalog", 1.0, None), (1, "crawl", 8.0, 8)]
    assert to_multiset(result.drop("asin", "rated_at")) == to_multiset(expected)


def test_tied_products_do_not_count_toward_recommendation_coverage(spark):
    cheapest = [(asin, *[True, True, False] * 2) for asin in "ABD"]
    expected = [*cheapest, ("C", *[True] * 6), ("E", *[False, False, True] * 2)]
    assert to_multiset(recommendation_coverage(shelf(spark))) == to_multiset(expected)


def test_related_recommendations_are_deduplicated_and_limited_to_reviewed_products(
    spark,
):
    common_fields = {"price": 9.0, "related": {"x": ["cheap", "cheap", "new", None]}}
    catalog = [
        product("dear", **common_fields),
        product("unrated", **common_fields),
        product("cheap"),
    ]
    ratings = make_ratings("dear", [3]) + make_ratings("cheap", [3])
    staging = make_staging(spark, ratings, [*catalog, product("new")])
    product_requests = requests.create_requests(spark, "unrated", "dear")
    recommendations = requests.cheaper_related(
        requests.neighbourhood(staging, product_requests), product_requests
    )
    assert to_multiset(recommendations.select("request_id", "pos", "asin")) == {
        (2, 1, "cheap"): 1
    }


def dirty_staging(spark):
    """Build staging data with duplicate and missing catalog records.

    A has three records, one with a null price. X, Y and Z are referenced but have no record.
    """
    related = {"x": ["X", "Y", "Y", ""], "y": ["Y"]}
    catalog = [product("A", price=price, related=related) for price in (1.0, 1.0, None)]
    catalog += [product("B"), *[product(None, related={"x": ["Z"]})] * 2]
    ratings = (
        make_ratings("A", [4, 4])
        + make_ratings("X", [1], 29)
        + make_ratings("B", [5], 30)
    )
    return make_staging(spark, ratings, catalog)


def test_reconciliation_attributes_dropped_and_duplicated_ratings_to_rating_month(
    spark,
):
    monthly_counts = reconcile.review_count_reconciliation(dirty_staging(spark))
    assert to_multiset(monthly_counts) == to_multiset(
        [(2015, 5, 1, 0, 0, 1), (2015, 6, 3, 1, 4, 6)]
    )


def test_null_price_counts_as_distinct_version(spark):
    conflicts = reconcile.conflicting_catalog_records(dirty_staging(spark))
    assert to_multiset(conflicts) == to_multiset([("A", 3, 2, ["price"], 4)])


def test_missing_products_count_distinct_non_null_link_sources(spark):
    missing = reconcile.find_missing_catalog_products(dirty_staging(spark))
    expected = [
        ("X", 1, dt.datetime(2015, 6, 1), 1),
        ("Y", 0, None, 1),
        ("Z", 0, None, 0),
    ]
    assert to_multiset(missing) == to_multiset(expected)


def test_latest_rating_breaks_same_day_ties_by_highest_rating(spark):
    ratings = (
        make_ratings("A", [5], 3)
        + make_ratings("A", [1, 2, 2])
        + make_ratings("A", [4], user="")
    )
    latest = reconcile.latest_rating_per_reviewer(
        make_staging(spark, ratings, []).ratings
    )
    assert to_multiset(latest) == {("U", "A", 2, TODAY, dt.datetime(2015, 6, 27), 4): 1}


def test_previous_month_review_count_is_zero_after_gap(spark):
    ratings = (
        make_ratings("A", [5], 91)
        + make_ratings("A", [4, 4], 90)
        + make_ratings("A", [1])
    )
    expected = [
        ("A", dt.date(2015, 3, 1), 1, 5.0, 1, 5.0, 0),
        ("A", dt.date(2015, 4, 1), 2, 4.0, 3, 4.33, 1),
        ("A", dt.date(2015, 6, 1), 1, 1.0, 4, 3.5, 0),
    ]
    assert to_multiset(
        products.monthly_trend(make_staging(spark, ratings, [product("A")]))
    ) == to_multiset(expected)


def test_burst_includes_exactly_ten_times_mean_and_baseline_excludes_day_29(spark):
    day_offsets = {"exact": range(1, 30), "less": [*range(1, 29), 28]}
    ratings = [
        make_ratings(asin, [1], days_ago)[0]
        for asin in day_offsets
        for days_ago in day_offsets[asin]
    ]
    ratings += (
        make_ratings("exact", [5] * 10)
        + make_ratings("less", [5] * 10)
        + make_ratings("few", [5] * 9)
    )
    staging = make_staging(
        spark, ratings, [product(asin) for asin in (*day_offsets, "few")]
    )
    assert to_multiset(products.review_bursts(staging)) == {
        ("exact", TODAY, 10, 28, 1, 5.0): 1
    }


def test_brand_median_uses_lowest_price_per_reviewed_product(spark):
    records = [
        ("A", "Acme", 1.0),
        ("A", " ACME ", 9.0),
        ("B", "acme", 2.0),
        ("C", "acme", None),
    ]
    catalog = [
        product(asin, brand=brand, price=price) for asin, brand, price in records
    ]
    ratings = (
        make_ratings("A", [5])
        + make_ratings("B", [2], user="")
        + make_ratings("C", [3])
    )
    staging = make_staging(spark, ratings, [*catalog, product("unrated", price=50.0)])
    assert to_multiset(assortment.brand_scorecard(staging)) == {
        ("acme", 3, 4, 2, 3.75, 1.5): 1
    }


def test_category_rollup_counts_product_once_per_node_and_truncates_path_at_empty_name(
    spark,
):
    catalog = [
        product("A", categories=[["T", "X"], ["T", "", "Z"], None]),
        product("B", categories=[["U", "X"], ["T"]]),
    ]
    staging = make_staging(
        spark, make_ratings("A", [5, 5]) + make_ratings("B", [2]), catalog
    )
    expected = [
        (["T"], 1, 2, 3, 4.0),
        (["T", "X"], 2, 1, 2, 5.0),
        (["U"], 1, 1, 1, 2.0),
        (["U", "X"], 2, 1, 1, 2.0),
    ]
    assert to_multiset(assortment.category_tree_rollup(staging)) == to_multiset(
        expected
    )


def test_many_good_reviews_outweigh_one_perfect_review(spark):
    ratings = (
        make_ratings("once", [5])
        + make_ratings("often", [5] * 9 + [4])
        + make_ratings("poor", [2] * 5)
    )
    catalog = [product(asin, categories=[["T"]]) for asin in ("once", "often", "poor")]
    ranking = assortment.weighted_category_ranking(
        make_staging(spark, ratings, catalog), length=2
    )
    assert to_multiset(ranking) == to_multiset(
        [("T", 1, "often", 10, 89 / 20), ("T", 2, "once", 1, 45 / 11)]
    )


def test_relisting_at_same_price_starts_new_price_period(spark):
    dates = [TODAY + dt.timedelta(day_offset) for day_offset in range(4)]
    crawls = [
        (0, False, 1.0),
        (1, False, 9.0),
        (1, False, 1.0),
        (2, True, 1.0),
        (3, False, 1.0),
    ]
    updates = [
        (update_id, dates[day_offset], delisted, *product("A", price=price))
        for update_id, (day_offset, delisted, price) in enumerate(crawls)
    ]
    history = prices.price_history(
        make_dataframe(spark, updates, inputs.CATALOG_UPDATES.schema)
    )
    expected = [
        ("A", dates[0], dates[2], False, 1.0, 2),
        ("A", dates[2], dates[3], True, None, 1),
        ("A", dates[3], None, False, 1.0, 1),
    ]
    assert to_multiset(history) == to_multiset(expected)
