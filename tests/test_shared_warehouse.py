"""Tests that jobs run sequentially on one warehouse never drop or duplicate each other's rows."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starshelf.errors import IncompleteTableError
from starshelf.ingest.staging import CATALOG_STAGING, RATINGS_STAGING
from starshelf.plans import queries
from starshelf.plans.compaction import compact_fact
from starshelf.plans.erasure import erase_reviewers
from starshelf.plans.increments import append_to_fact
from starshelf.plans.ledger import Ledger
from starshelf.plans.load import load_from_text
from starshelf.plans.refresh import refresh_warehouse
from starshelf.quality.audit import audit_warehouse
from starshelf.sources import inputs
from starshelf.streaming.reviews import ReviewFact
from starshelf.streaming.staging import RatingFileIngestion
from starshelf.warehouse.queries import load_warehouse
from starshelf.warehouse.schema import FACT
from starshelf.warehouse.storage import read_staging
from tests import example
from tests.support import (
    SimulatedCrash,
    to_multiset,
    list_data_files,
    make_dataframe,
    product,
    stop,
    write_data_folder,
)

DAY = dt.datetime(2014, 7, 1)
DAY_EPOCH_SECONDS = 1404172800


def lines(spark, *values):
    return make_dataframe(spark, enumerate(values), "line_no bigint, raw_line string")


def read_fact_user_ids(spark, root):
    return sorted(
        user for (user,) in FACT.read(spark, root).select("user_id").collect()
    )


def assert_matches_full_build(spark, root):
    audit_warehouse(root, read_staging(spark, root), f"{root}-findings", strict=True)


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    """Write a dataset whose delivery replaces A's two records and adds the already rated C."""
    attributes = {
        "related": {"also_bought": ["B"]},
        "sales_ranks": {"Toys": 1},
        "categories": [["Toys"]],
    }
    ratings = [
        ("U1", "A", 0),
        ("U2", "B", 1),
        ("U3", "B", 2),
        ("U1", "C", 2),
        ("U3", "B", 40),
    ]
    catalog_lines = [example.CATALOG[0].replace("P1", asin) for asin in "AC"]
    tables = {
        inputs.STAGED_CATALOG: [product(asin, **attributes) for asin in "AAB"],
        inputs.STAGED_RATINGS: [
            (user, asin, 4, DAY + dt.timedelta(n)) for user, asin, n in ratings
        ],
        inputs.RATING_LINES: [(1, "a.csv", f"U4,B,2,{DAY_EPOCH_SECONDS + 86_400}")],
        inputs.CATALOG_LINES: list(enumerate(catalog_lines)),
    }
    return write_data_folder(tmp_path_factory.mktemp("small"), tables)


@pytest.mark.parametrize(
    ("query", "count", "expected"),
    [
        (queries.append_rating_delivery, "sum(review_count)", 6),
        (queries.compact_review_fact, "sum(review_count)", 5),
        (
            queries.refresh_warehouse,
            f"sum(IF(table_name = '{FACT.name}', row_count, 0))",
            6,
        ),
        (load_warehouse, f"sum(IF(table_name = '{FACT.name}', row_count, 0))", 5),
    ],
)
def test_table_is_rebuilt_after_interrupted_initial_write(
    spark, small_dir, root, query, count, expected
):
    for table in (FACT, RATINGS_STAGING):
        Path(table.path(root), "_temporary").mkdir(parents=True)
    with pytest.raises(IncompleteTableError):
        compact_fact(spark, root)
    assert query(spark, small_dir, root).selectExpr(count).first()[0] == expected


def test_refresh_rewrites_only_partitions_with_deleted_reviews(spark, small_dir, root):
    queries.erase_reviewer(spark, small_dir, root)
    old_files = {
        path
        for path in list_data_files(FACT.path(root))
        if "review_day" in path.parent.name
    }
    queries.refresh_warehouse(spark, small_dir, root)
    assert [path.parent.name for path in old_files if not path.exists()] == [
        "review_day=1"
    ]
    assert_matches_full_build(spark, root)


def test_refresh_detects_overwritten_staging_and_does_not_append_twice(
    spark, small_dir, root
):
    queries.refresh_warehouse(spark, small_dir, root)
    product_b = inputs.STAGED_CATALOG.read(spark, small_dir).filter("asin = 'B'")
    CATALOG_STAGING.write(product_b.union(product_b), root)
    queries.refresh_warehouse(spark, small_dir, root)
    assert read_fact_user_ids(spark, root).count("U4") == 2
    assert_matches_full_build(spark, root)


def test_load_append_stream_and_refresh_stay_consistent_across_reload(
    spark, tmp_path, root
):
    patterns = example.write_source_files(tmp_path)
    empty_catalog = inputs.STAGED_CATALOG.empty(spark)
    new_catalog_lines = lines(spark, example.CATALOG[1].replace("P2", "PX"))

    def load_and_append():
        load_from_text(spark, *patterns, root)
        append_to_fact(
            lines(spark, f"appended,P1,5,{DAY_EPOCH_SECONDS}"), empty_catalog, root
        )

    def refresh_and_get_new_users():
        refresh_warehouse(
            lines(spark, f"refreshed,P1,3,{DAY_EPOCH_SECONDS}"), new_catalog_lines, root
        )
        assert_matches_full_build(spark, root)
        return [
            user for user in read_fact_user_ids(spark, root) if not user.startswith("U")
        ]

    load_and_append()
    events = [(1, "streamed", "P1", 1.0, DAY, DAY), (2, "waiting", "PX", 2.0, DAY, DAY)]
    event_batch = make_dataframe(spark, events, inputs.RATING_FEED.schema)
    ReviewFact(spark, root, empty_catalog).process(event_batch, "a")
    file_batch = lines(spark, f"landed,P2,4,{DAY_EPOCH_SECONDS}").selectExpr(
        "*", "'b.csv' AS source_file"
    )
    RatingFileIngestion(spark, root).process(file_batch, "b")
    assert refresh_and_get_new_users() == [
        "appended",
        "landed",
        "refreshed",
        "streamed",
        "waiting",
    ]
    load_and_append()
    assert refresh_and_get_new_users() == ["appended", "refreshed"]


def test_resumed_erasure_removes_users_from_all_files(
    spark, small_dir, root, monkeypatch
):
    queries.refresh_warehouse(spark, small_dir, root)
    queries.compact_review_fact(spark, small_dir, root)
    july_dir = Path(FACT.path(root), "review_year=2014", "review_month=7")
    unaffected_files = list_data_files(july_dir / "review_day=1")
    requests = make_dataframe(
        spark, zip(["U3", "U4", "u1", "", None]), "user_id string"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Ledger, "apply_totals", stop)
        erase_reviewers(requests, root)
    with pytest.raises(RuntimeError, match="stopped midway"):
        queries.append_rating_delivery(spark, small_dir, root)

    for _ in range(2):
        report = erase_reviewers(requests, root).select(
            "asin", "erased_count", "fact_count"
        )
        assert to_multiset(report) == to_multiset(
            [("A", 0, 1), ("B", 3, 1), ("C", 0, 1)]
        )
    assert_matches_full_build(spark, root)
    assert list_data_files(july_dir / "review_day=1") == unaffected_files
    assert not list(july_dir.parent.glob("review_month=8/review_day=*"))
    for path in list_data_files(root):
        rows = pq.ParquetFile(path).read().to_pylist()
        assert not {row.get("user_id") for row in rows} & {"U3", "U4"}, path
