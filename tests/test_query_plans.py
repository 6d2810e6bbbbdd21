"""Tests that executed query plans avoid operations that scale poorly on large inputs."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter

from starshelf.graph.communities import find_communities
from starshelf.learning import embeddings, evaluation, offsets
from starshelf.operators.joins import GroupedRows, PackedRows, semi_join_dense_keys
from starshelf.plans import index_patch
from starshelf.quality import audit
from starshelf.registry import entry_points
from starshelf.sources import inputs
from starshelf.sources.scratch import materialize
from starshelf.sources.sizes import input_bytes
from starshelf.warehouse import model, schema
from starshelf.warehouse.model import Staging
from tests.support import (
    to_multiset,
    make_dataframe,
    get_executed_plan,
    product,
    settings,
    make_staging,
    write_data_folder,
)

DAY = dt.datetime(2015, 1, 1)
QUERY_NAMES = [
    "related_product_edges",
    "user_review_stats",
    "best_rated_products",
    "best_selling_by_category",
    "cheaper_same_category",
    "better_rated_category_index",
    "co_reviewed_products",
]
FORBIDDEN_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|Broadcast|SinglePartition|EvalPython"
)
SHUFFLED_CACHE_PATTERN = r"Exchange .*\n(.*(Filter|Project) .*\n)*.*InMemoryTableScan"


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def mostly_matched(spark, tmp_path):
    """Yield staging data where only the few unmatched or duplicate ASINs fit in a broadcast."""
    asins = [f"P{n}" for n in range(5_000)]
    catalog = [product(asin, related={"also_bought": ["P0", "P0"]}) for asin in asins]
    catalog += [
        catalog[1],
        product("unrated", related={"also_bought": ["P0", "unlisted"]}),
    ]
    ratings = [("U", asin, 5, DAY) for asin in (*asins, "unlisted", None)]
    tables = {inputs.STAGED_RATINGS: ratings, inputs.STAGED_CATALOG: catalog}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        yield Staging.read(spark, write_data_folder(tmp_path, tables))


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_plans_avoid_cross_joins_broadcasts_and_single_partitions(
    large_input_session, odd_dir, written_plans, name
):
    result = entry_points()[name](large_input_session, odd_dir)
    assert not re.findall(
        FORBIDDEN_PLAN_PATTERN, "".join([*written_plans, get_executed_plan(result)])
    )


def test_best_rated_by_category_applies_group_limit_before_shuffle(
    large_input_session, odd_dir
):
    plan = get_executed_plan(
        entry_points()["best_rated_by_category"](large_input_session, odd_dir)
    )
    assert re.search(r"WindowGroupLimit .*, 1, Partial", plan)


def test_ranking_scans_large_ratings_table_once(
    large_input_session, odd_dir, written_plans
):
    result = entry_points()["most_rated_products"](large_input_session, odd_dir)
    plans = "".join([*written_plans, get_executed_plan(result)])
    assert len(re.findall(r"FileScan .*staged_ratings", plans)) == 1


def test_flatten_sales_rank_prunes_unused_columns(spark, odd_dir):
    plan = get_executed_plan(entry_points()["flatten_sales_rank"](spark, odd_dir))
    assert "ReadSchema: struct<asin:string,sales_ranks:map<string,bigint>>" in plan
    assert "Exchange" not in plan


def test_product_vectors_are_averaged_once_per_job(spark, odd_dir, written_plans):
    embeddings.product_vectors(Staging.read(spark, odd_dir), passes=1)
    aggregation_counts = [plan.count("partial_sum(x0#") for plan in written_plans]
    assert [count for count in aggregation_counts if count] == [1, 1, 1]


def test_community_iterations_do_not_shuffle_cached_edges(
    large_input_session, written_plans
):
    triangle_edges = [(a, b) for a in range(6) for b in range(a) if a // 3 == b // 3]
    labels = find_communities(
        make_dataframe(large_input_session, triangle_edges, "source int, target int")
    )
    assert sorted(to_multiset(labels.selectExpr("node DIV 3", "label")).values()) == [
        3,
        3,
    ]
    iteration_plans = [plan for plan in written_plans if "at_home" in plan]
    assert iteration_plans
    assert all("InMemoryTableScan" in plan for plan in iteration_plans)
    assert not re.search(SHUFFLED_CACHE_PATTERN, "".join(iteration_plans))


@pytest.mark.parametrize("bystanders", [0, 20])
def test_large_index_patch_avoids_merge_on_read(spark, root, bystanders):
    catalog = [
        product(asin, price=9.0, related={"also_bought": [asin.lower()]})
        for asin in "AB"
    ]
    catalog += [product(asin) for asin in ("a", "b", *map(str, range(bystanders)))]
    history = make_staging(spark, [("U", row[0], 3, DAY) for row in catalog], catalog)
    updates = make_dataframe(
        spark,
        [(1, DAY, False, *product("a", price=2.0))],
        inputs.CATALOG_UPDATES.schema,
    )
    index_patch.initialize_index(history, root)
    patched = index_patch.patch_index(updates, history.ratings, root)
    assert ("Join" in get_executed_plan(patched)) == bool(bystanders)
    assert to_multiset(patched) == to_multiset(
        (asin, "cheaper", 1, "also_bought", asin.lower(), price, 1)
        for asin, price in (("A", 2.0), ("B", 1.0))
    )


@pytest.mark.parametrize("crowd", [0, 2_500])
def test_packed_rows_join_shuffles_only_state(large_input_session, crowd):
    df = large_input_session.range(3_000).selectExpr(
        f"IF(id < {crowd}, 0, id % 50) AS key", "id"
    )
    state = large_input_session.range(40).toDF("key").groupBy("key").count()
    with PackedRows(df, "key") as packed:
        joined = packed.join(state)
        assert "InMemoryTableScan" in get_executed_plan(joined)
        assert not re.search(SHUFFLED_CACHE_PATTERN, get_executed_plan(joined))
        assert to_multiset(joined) == to_multiset(state.join(df, "key"))


@pytest.mark.parametrize("is_damaged", [False, True])
def test_audit_shuffles_only_mismatched_asins(
    large_input_session, root, monkeypatch, is_damaged
):
    def aggregate_spy(df, keys, *aggregations, original_aggregate=audit.aggregate):
        if keys == schema.LINKS.columns:
            compared_counts.append(df.count())
        return original_aggregate(df, keys, *aggregations)

    compared_counts = []
    common_rows = [("A", str(n % 40), "t") for n in range(50)]
    expected = [("B", "x", None), ("C", "x", "t"), ("C", "x", "t"), (None, "x", "t")]
    corrupted = [("B", None, "x"), ("C", "y", "t"), ("C", "y", "t")]
    input_dfs = (
        make_dataframe(large_input_session, common_rows + rows, schema.LINKS.schema)
        for rows in (corrupted if is_damaged else expected, expected)
    )
    monkeypatch.setattr(audit, "aggregate", aggregate_spy)
    counts = audit._audit_table(schema.LINKS, *input_dfs, root).first()[1:]
    assert (counts, compared_counts) == (
        ((53, 54, 4, 3), [7]) if is_damaged else ((54, 54, 0, 0), [0])
    )


def test_review_fact_and_weighted_ratings_avoid_shuffle_by_asin(mostly_matched):
    reviews = model.review_fact(mostly_matched)
    weighted = model.weighted_ratings(mostly_matched)
    assert "hashpartitioning" not in get_executed_plan(reviews) + get_executed_plan(
        weighted
    )
    expected_counts = {(f"P{n}",): 1 + (n == 1) for n in range(5_000)}
    assert to_multiset(reviews.select("asin")) == expected_counts
    assert to_multiset(weighted.select("asin", "records")) == to_multiset(
        (*key, n) for key, n in expected_counts.items()
    )


def test_product_pairs_are_counted_without_reshuffling(
    large_input_session, odd_dir, written_plans
):
    entry_points()["co_reviewed_products"](large_input_session, odd_dir)
    (count_plan,) = (
        plan for plan in written_plans if "partial_max(may_share_hub" in plan
    )
    assert not re.search(r"Exchange .*other_id", count_plan)


def test_link_reviewers_are_filtered_by_sketch_before_shuffle(
    large_input_session, odd_dir
):
    plan = get_executed_plan(
        entry_points()["link_follow_through"](large_input_session, odd_dir)
    )
    assert re.search(
        r"Exchange .*user_id.*far_asin.*\n.*Project .*\n.*Join .*sketch", plan
    )


def test_backtest_does_not_explode_recommendation_lists(spark, odd_dir):
    plan = get_executed_plan(entry_points()["backtest_recommendations"](spark, odd_dir))
    assert "picks" in plan
    assert not re.search(r"Generate .*picks", plan)


def test_offset_iterations_do_not_shuffle_cached_ratings(
    large_input_session, written_plans
):
    ratings = [(f"U{n % 3}", f"P{n % 4}", 1 + n % 5, DAY) for n in range(12)]
    catalog = [product(f"P{n}") for n in range(4)]
    offsets.debiased_product_ratings(
        make_staging(large_input_session, ratings, catalog)
    )
    iteration_plans = [plan for plan in written_plans if "offset_before" in plan]
    assert iteration_plans
    assert all("InMemoryTableScan" in plan for plan in iteration_plans)
    assert not re.search(SHUFFLED_CACHE_PATTERN, "".join(iteration_plans))


def test_user_offsets_are_not_shuffled_during_iterations_or_refitted(
    large_input_session, written_plans
):
    rows = [(f"U{n % 3}", f"P{n % 4}", 1, 1 + n % 5) for n in range(12)]
    input_schema = "user_id string, asin string, ratings bigint, stars bigint"
    fitted = offsets.fit_offsets(
        make_dataframe(large_input_session, rows, input_schema), tolerance=0.05
    )
    iteration_plans = [plan for plan in written_plans if "offset_before" in plan]
    assert iteration_plans
    assert not re.search(r"Exchange .*user_id", "".join(iteration_plans))
    assert "Exchange" not in get_executed_plan(fitted.users)
    assert to_multiset(fitted.users.select("user_id")) == to_multiset(
        zip(["U0", "U1", "U2"])
    )


@pytest.mark.parametrize("crowd", [0, 20_000])
def test_grouped_rows_sums_without_reshuffling_and_splits_skewed_group(
    large_input_session, crowd
):
    df = materialize(
        large_input_session.range(30_000).selectExpr(
            "id % 50 AS key", f"IF(id < {crowd}, 0, id % 997) AS owner"
        )
    )
    state = large_input_session.range(40).selectExpr("id AS key", "id * id AS value")
    expected = df.join(state, "key").selectExpr(
        "*", "sum(value) OVER (PARTITION BY owner)"
    )
    with GroupedRows(df, "key", "owner") as grouped:
        joined = grouped.join(state, total="value")
        assert not re.search(SHUFFLED_CACHE_PATTERN, get_executed_plan(joined))
        assert to_multiset(joined) == to_multiset(expected)
        partitions = to_multiset(
            joined.selectExpr("owner", "spark_partition_id()").filter("owner = 0")
        )
        assert (len(partitions) > 1) == bool(crowd)


def test_semi_join_avoids_shuffle_with_keys_at_broadcast_threshold(spark):
    keys, df = (materialize(spark.range(n).toDF("key")) for n in (20_000, 21_000))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(input_bytes(keys))}
    ):
        matched = semi_join_dense_keys(df, keys, "key")
        assert "hashpartitioning" not in get_executed_plan(matched)
        assert to_multiset(matched) == to_multiset(keys)


def test_train_test_split_shuffles_ratings_once(mostly_matched, written_plans):
    training, held_out = evaluation.split_interactions(
        mostly_matched, dt.date(2015, 4, 1)
    )
    assert written_plans[-1].count("Exchange hashpartitioning") == 1
    assert to_multiset(training.select("asin", "ratings")) == to_multiset(
        (f"P{n}", 1) for n in range(5_000)
    )
    assert held_out.isEmpty()


def test_links_of_single_record_asins_are_built_without_shuffle(mostly_matched):
    links = model.related_product_edges(mostly_matched)
    before_catalog, _, after_catalog = get_executed_plan(links).partition(
        "staged_catalog"
    )
    assert "Exchange" not in before_catalog
    assert "staged_catalog" not in after_catalog
    source_asins = [*(f"P{n}" for n in range(5_000)), "unrated"]
    assert to_multiset(links) == to_multiset(
        (asin, "P0", "also_bought") for asin in source_asins
    )
