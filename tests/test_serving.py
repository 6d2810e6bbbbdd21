"""Tests for serving, audit and export jobs against the reference SQL of their component queries."""

import datetime as dt
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from starshelf.analytics import rankings
from starshelf.errors import QualityCheckError
from starshelf.quality.audit import audit_warehouse, diff_table_for
from starshelf.recommend.requests import RECOMMENDATIONS
from starshelf.registry import entry_points
from starshelf.sources import inputs
from starshelf.specs import sql_for
from starshelf.warehouse.model import Staging, Warehouse
from starshelf.warehouse.schema import BEST_RANKS, LINKS, PRODUCTS
from starshelf.warehouse.storage import store_tables
from tests.support import (
    to_multiset,
    get_executed_plan,
    run_duckdb,
    select,
    stop,
    write_data_folder,
)

QUERIES = entry_points()
CUTOFF = dt.datetime(2015, 4, 1)


def get_reference_rows(data_dir, query_name):
    columns, rows = run_duckdb(data_dir, sql_for(QUERIES[query_name]))
    return [dict(zip(columns, row)) for row in rows]


def get_reference_lists(data_dir):
    """Return the six expected recommendation lists per product, keyed by (list name, ASIN)."""
    related_rows = get_reference_rows(data_dir, "related_recommendation_index")
    entries = [(f"{row['goal']}_related", row) for row in related_rows]
    for name in (
        "better_selling_category",
        "better_rated_category",
        "cheaper_category",
    ):
        entries += [
            (name, row) for row in get_reference_rows(data_dir, f"{name}_index")
        ]
    recommendations = defaultdict(list)
    for name, row in sorted(
        entries, key=lambda e: (e[1].get("product_category", ""), e[1]["pos"])
    ):
        if row["recommended_asin"] not in recommendations[name, row["asin"]]:
            recommendations[name, row["asin"]].append(row["recommended_asin"])
    return recommendations


@pytest.fixture(scope="module")
def stored_root(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    store_tables(Staging.read(spark, odd_dir), root)
    return root


@pytest.fixture(scope="module")
def crawled_dir(odd_dir, odd_tables, tmp_path_factory):
    catalog_sql = f"""
        SELECT {", ".join(inputs.STAGED_CATALOG.columns)} FROM latest_updates WHERE NOT delisted
        UNION ALL FROM staged_catalog ANTI JOIN latest_updates USING (asin)"""
    tables = odd_tables | {inputs.STAGED_CATALOG: select(odd_dir, catalog_sql)}
    return write_data_folder(tmp_path_factory.mktemp("crawled"), tables)


def test_ranking_with_limit_uses_top_k_instead_of_global_sort(spark, stored_root):
    plan = get_executed_plan(
        rankings.best_rated_products(Warehouse.load(spark, stored_root), limit=20)
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_sql_pushes_year_filter_down_to_ratings_scan(large_input_session, odd_dir):
    plan = get_executed_plan(QUERIES["warehouse_sql"](large_input_session, odd_dir))
    scans = re.findall(r"DataFilters: (.*)staged_ratings", plan)
    assert scans and all("year(" in scan for scan in scans)


def test_audit_counts_differences_from_catalog_updates(
    spark, odd_dir, crawled_dir, stored_root
):
    rows = QUERIES["audit_stored_warehouse"](spark, odd_dir, stored_root).collect()
    report = {row[:2]: row[2:] for row in rows}
    for name, count in select(odd_dir, "FROM table_counts"):
        assert report["built", name] == (count, count, 0, 0, True)
    for name, count in select(crawled_dir, "FROM table_counts"):
        stored, expected, missing, surplus, _ = report["crawled", name]
        assert stored - surplus + missing == expected == count
    old, new = (
        to_multiset(select(folder, "FROM reviews")) for folder in (odd_dir, crawled_dir)
    )
    differences = (new - old).total(), (old - new).total(), False
    assert report["crawled", "product_review_record_fact"][2:] == differences


def test_audit_detects_corrupted_and_incomplete_tables(spark, odd_dir, root, tmp_path):
    sources = Staging.read(spark, odd_dir)
    products = store_tables(sources, root, [PRODUCTS, LINKS, BEST_RANKS]).products
    PRODUCTS.append_once(products.limit(1), root, "again")
    Path(LINKS.path(root), "_SUCCESS").unlink()
    with pytest.raises(QualityCheckError) as exc_info:
        audit_warehouse(root, sources, str(tmp_path), strict=True)
    error_tokens = re.findall(r"\w+", str(exc_info.value))
    assert [table.name in error_tokens for table in (PRODUCTS, LINKS, BEST_RANKS)] == [
        True,
        True,
        False,
    ]
    diff_df = diff_table_for(PRODUCTS).read(spark, str(tmp_path))
    assert to_multiset(diff_df.select("stored", "expected")) == {(2, 1): 1}
    assert (LINKS.name, 0, False) in to_multiset(
        QUERIES["check_non_empty"](spark, odd_dir, root)
    )


def test_patched_index_matches_rebuild_from_updated_catalog(
    spark, odd_dir, crawled_dir, root
):
    def get_entry_key(row):
        return row["asin"], row["goal"], row["relation_type"], row["recommended_asin"]

    old, new = (
        get_reference_rows(folder, "related_recommendation_index")
        for folder in (odd_dir, crawled_dir)
    )
    old_positions = {get_entry_key(row): row["pos"] for row in old}
    expected = to_multiset(
        (*row.values(), old_positions.get(get_entry_key(row))) for row in new
    )
    for _ in range(2):
        assert (
            to_multiset(QUERIES["patch_related_index"](spark, odd_dir, root))
            == expected
        )


def test_exported_documents_contain_details_metrics_and_recommendations(spark, odd_dir):
    documents = QUERIES["export_product_documents"](spark, odd_dir)
    recommendations = get_reference_lists(odd_dir)
    details_sql = """
        SELECT p.asin, brand, title, p.price, review_count, avg_rating, sales_rank,
            ARRAY(SELECT product_category FROM members m WHERE m.asin = p.asin ORDER BY 1)
        FROM products p JOIN known USING (asin)
        QUALIFY row_number() OVER (PARTITION BY p.asin ORDER BY p.price, brand, title) = 1"""
    list_names = documents.columns[-6:]
    rows = select(odd_dir, details_sql)
    expected = [
        (*row, *(recommendations[name, row[0]] for name in list_names)) for row in rows
    ]
    assert to_multiset(documents) == to_multiset(expected)


def test_backtest_matches_per_reviewer_replay(spark, odd_dir, odd_tables, tmp_path):
    ratings = odd_tables[inputs.STAGED_RATINGS]
    past_ratings = [rating for rating in ratings if rating[3] < CUTOFF]
    past_dir = write_data_folder(
        tmp_path, odd_tables | {inputs.STAGED_RATINGS: past_ratings}
    )
    recommendations = get_reference_lists(past_dir)
    counts = Counter(rating[1] for rating in past_ratings)
    known_asins = (asin for (asin,) in select(past_dir, "SELECT asin FROM known"))
    most_rated = sorted(known_asins, key=lambda asin: (-counts[asin], asin))
    trials = []
    for user in {rating[0] for rating in ratings} - {""}:
        user_ratings = [
            (CUTOFF - day, asin)
            for reviewer, asin, _, day in ratings
            if reviewer == user and asin in most_rated
        ]
        before_cutoff = [(age, asin) for age, asin in user_ratings if age.days > 0]
        targets = {asin for _, asin in user_ratings} - {
            asin for _, asin in before_cutoff
        }
        if before_cutoff and targets:
            trials.append((min(before_cutoff)[1], targets))

    expected = []
    for name in {name for name, _ in recommendations} | {"most_rated"}:
        top_k_lists = [
            (most_rated if name == "most_rated" else recommendations[name, seed])[:3]
            for seed, _ in trials
        ]
        reciprocal_ranks = [
            max(
                (1 / pos for pos, asin in enumerate(top_k, start=1) if asin in targets),
                default=0,
            )
            for top_k, (_, targets) in zip(top_k_lists, trials)
        ]
        hits = sum(map(bool, reciprocal_ranks))
        served = sum(map(bool, top_k_lists))
        expected.append(
            (name, len(trials), served, hits, sum(reciprocal_ranks) / len(trials))
        )
    assert to_multiset(
        QUERIES["backtest_recommendations"](spark, odd_dir, length=3)
    ) == to_multiset(expected)
