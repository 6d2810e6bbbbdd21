"""End-to-end tests from text files to hand-computed results, on stored and derived tables."""

import datetime as dt

import pytest

from starshelf.analytics import rankings
from starshelf.errors import QualityCheckError
from starshelf.plans.load import load_from_text
from starshelf.quality.checks import integrity_checks
from starshelf.recommend import requests
from starshelf.warehouse.model import Warehouse
from starshelf.warehouse.schema import TABLES
from starshelf.warehouse.storage import run_sql, read_staging
from tests import example
from tests.support import (
    to_multiset,
    collect_by_position,
    get_executed_plan,
    product,
    make_staging,
)


@pytest.fixture(scope="module")
def loaded_root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    load_from_text(
        spark, *example.write_source_files(base_dir), f"{base_dir}/root", strict=True
    )
    return f"{base_dir}/root"


@pytest.fixture(scope="module")
def stored(spark, loaded_root):
    return Warehouse.load(spark, loaded_root)


@pytest.fixture(scope="module")
def derived(spark, loaded_root):
    return Warehouse.from_staging(read_staging(spark, loaded_root))


@pytest.fixture(params=["stored", "derived"])
def warehouse(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_stored_table_matches_derived_table(stored, derived, table):
    assert [" ".join(column) for column in derived[table].dtypes] == list(table.fields)
    assert to_multiset(stored[table]) == to_multiset(derived[table])


def test_table_contents(stored):
    metric_columns = ("review_count", "avg_rating")
    assert stored.fact.count() == 7
    assert to_multiset(
        stored.product_reviews.select("asin", *metric_columns)
    ) == to_multiset(
        [("P1", 2, 3.0), ("P2", 2, 5.0), ("P3", 1, 3.0), ("P4", 1, 4.0), ("P6", 1, 1.0)]
    )
    assert to_multiset(
        stored.user_reviews.select("user_id", *metric_columns)
    ) == to_multiset([("U1", 3, 4.67), ("U2", 2, 2.5), ("U3", 2, 2.5)])
    assert ("P2", " Bolt ", "Café", 10.0) in to_multiset(stored.products)
    assert dict(stored.best_ranks.collect()) == {
        "P1": 50,
        "P2": 10,
        "P3": 100,
        "P6": 900,
    }
    links = to_multiset(stored.links.drop("relation_type"))
    assert (links.total(), links["P1", "PX"], links["P5", "P1"], links["P5", "PX"]) == (
        7,
        1,
        1,
        0,
    )
    categories = to_multiset(stored.categories)
    assert (categories.total(), categories["P1", "Toys"], categories["P4", None]) == (
        8,
        2,
        1,
    )


@pytest.mark.parametrize(
    ("recommend", "expected"),
    [
        (requests.better_selling_related, ["P2", "P2"]),
        (requests.better_selling_same_category, ["P3", "P2"]),
        (requests.better_rated_related, ["P2", "P2", "P4"]),
        (requests.better_rated_same_category, ["P2"]),
        (requests.cheaper_related, ["P2", "P4", "P2"]),
        (requests.cheaper_same_category, ["P2"]),
    ],
)
def test_recommendations(spark, warehouse, recommend, expected):
    # Only P1 gets results: P6 has no links or browse category, and the last ID mimics SQL injection.
    result_df = recommend(
        warehouse, requests.create_requests(spark, "P1", "P6", "PX", "x' OR '1'='1")
    )
    assert collect_by_position(result_df, "request_id", "asin") == [
        (1, asin) for asin in expected
    ]


def test_recommendations_when_requests_exceed_pushdown_limit(spark, stored):
    request_count = requests.MAX_PUSHED_DOWN_IDS + 2
    requests_df = requests.create_requests(spark, *["PX"] * (request_count - 1), "P1")
    result_df = requests.cheaper_same_category(stored, requests_df)
    assert collect_by_position(result_df, "request_id", "asin") == [
        (request_count, "P2")
    ]


@pytest.mark.parametrize(
    ("rank", "arguments", "expected"),
    [
        (rankings.best_rated_products, (), "P2 P4 P1 P3 P6"),
        (rankings.worst_rated_products, (), "P6 P1 P3 P4 P2"),
        (rankings.most_rated_products, (), "P2 P1 P4 P3 P6"),
        (rankings.best_selling_products, (), "P2 P1 P3 P6"),
        (rankings.worst_selling_products, (), "P6 P3 P1 P2"),
        (rankings.best_rated_in_interval, (2014, 4), "P4 P1 P3"),
        (rankings.best_rated_in_interval, (2014, 4, True), "P2 P4 P1 P3"),
        (rankings.most_reviewed_since, (2014, 5), "P2 P4 P3"),
    ],
)
def test_product_rankings(warehouse, rank, arguments, expected):
    assert collect_by_position(rank(warehouse, *arguments), "asin") == expected.split()


def test_top_product_per_category_and_most_active_reviewers(warehouse):
    def collect_top_products(ranking_fn):
        return [
            (row.product_category, row.asin) for row in ranking_fn(warehouse).collect()
        ]

    expected_non_null = [("Kites", "P2"), ("Tops", "P1"), ("Toys", "P2")]
    assert collect_top_products(rankings.best_rated_by_category) == [
        (None, "P4"),
        *expected_non_null,
    ]
    assert collect_top_products(rankings.best_selling_by_category) == expected_non_null
    assert collect_by_position(
        rankings.most_active_reviewers(warehouse), "user_id"
    ) == ["U1", "U2", "U3"]


def test_sql_parameters_are_bound_as_literals(warehouse):
    statement = (
        "SELECT asin FROM product_dimension WHERE brand = :brand AND price > :price"
    )
    assert to_multiset(
        run_sql(warehouse, statement, {"brand": "Acme", "price": 5})
    ) == {("P1",): 1}
    # Simulate a SQL injection attempt.
    assert not to_multiset(
        run_sql(warehouse, statement, {"brand": "x' OR '1'='1", "price": 0})
    )


def test_strict_integrity_checks_report_all_failures(stored):
    failed_checks = "asin_format, link_source_known, link_target_known, price_positive, review_unique"
    with pytest.raises(QualityCheckError, match=failed_checks):
        integrity_checks(stored, strict=True)


def test_avg_rating_rounds_half_away_from_zero_without_overflow(spark):
    ratings_by_asin = {
        "up": [1] * 39 + [2],
        "down": [-1] * 39 + [-2],
        "huge": [2**62] * 4,
    }
    rated_at = dt.datetime(2015, 1, 1)
    ratings = [
        ("U", asin, rating, rated_at)
        for asin in ratings_by_asin
        for rating in ratings_by_asin[asin]
    ]
    warehouse = Warehouse.from_staging(
        make_staging(spark, ratings, list(map(product, ratings_by_asin)))
    )
    avg_ratings = dict(warehouse.product_reviews.select("asin", "avg_rating").collect())
    assert avg_ratings == {"up": 1.03, "down": -1.03, "huge": 2.0**62}


def test_interval_ranking_prunes_day_partitions(stored, monkeypatch):
    monkeypatch.setattr(rankings, "number_rows", lambda rows, order, limit: rows)
    plan = get_executed_plan(rankings.best_rated_in_interval(stored, 2014, 4))
    assert "PartitionFilters: [isnotnull(review_year" in plan
    assert "ReadSchema: struct<asin:string,rating:bigint>" in plan


def test_requested_ids_are_pushed_down_to_file_scans(spark, stored):
    plan = get_executed_plan(
        requests.cheaper_related(stored, requests.create_requests(spark, "P1", "P2"))
    )
    assert plan.count("PushedFilters: [In(asin, [P1,P2])") == 2
