"""Tests that maintenance jobs match a full rebuild, are idempotent and recover from crashes."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starshelf.analytics.dashboards import backfill_category_dashboard
from starshelf.errors import QualityCheckError
from starshelf.plans import (
    compaction,
    crawls,
    increments,
    ledger,
    load,
    queries,
    refresh,
)
from starshelf.sources import inputs
from starshelf.sources.tables import Table
from starshelf.specs import sql_for
from starshelf.warehouse.model import Staging, Warehouse
from starshelf.warehouse.schema import FACT, TABLES
from starshelf.warehouse.storage import store_tables, read_staging
from tests import example
from tests.catalog_model import accepted_rows
from tests.support import (
    SimulatedCrash,
    to_multiset,
    list_data_files,
    make_dataframe,
    run_duckdb,
    select,
    stop,
    write_data_folder,
    write_lines,
)


@pytest.fixture(scope="module")
def delivered(odd_dir, odd_tables):
    """Return the ratings and catalog rows of the edge-case delivery, the latter in line order."""
    lines = [line for _, line in sorted(odd_tables[inputs.CATALOG_LINES])]
    return select(odd_dir, "FROM delivered_ratings"), accepted_rows(lines)


def write_history_data(folder, ratings, catalog):
    tables = {inputs.STAGED_RATINGS: ratings, inputs.STAGED_CATALOG: catalog}
    return write_data_folder(folder, tables)


def test_load_from_text_reports_row_counts_for_all_tables(
    spark, odd_dir, delivered, tmp_path
):
    ratings, catalog = delivered
    counts = dict(
        select(write_history_data(tmp_path, ratings, catalog), "FROM table_counts")
    )
    counts |= {
        "product_review_record_staging": len(ratings),
        "metadata_staging": len(catalog),
    }
    assert to_multiset(queries.warehouse_from_text(spark, odd_dir)) == to_multiset(
        (name, count, True) for name, count in counts.items()
    )


def test_resumed_load_parses_only_changed_sources(spark, tmp_path, root, monkeypatch):
    patterns = example.write_source_files(tmp_path)

    def load_and_count_facts():
        return dict(
            load.load_from_text(spark, *patterns, root).drop("passed").collect()
        )[FACT.name]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ledger, "store_tables", stop)
        load_and_count_facts()
    monkeypatch.setattr(load, "stage_catalog", stop)
    with monkeypatch.context() as patch:
        patch.setattr(load, "stage_ratings", stop)
        assert load_and_count_facts() == 7
    write_lines(tmp_path / "ratings_3.csv", ["U9,P1,5,0"])
    assert load_and_count_facts() == 8


def test_resumed_refresh_is_idempotent_and_matches_full_build(
    spark, odd_dir, odd_tables, delivered, tmp_path, root, monkeypatch
):
    ratings, records = delivered
    latest = {record[0]: record for record in records if record[0] is not None}
    unchanged = [
        record
        for record in odd_tables[inputs.STAGED_CATALOG]
        if record[0] not in latest
    ]
    merged_dir = write_history_data(
        tmp_path / "merged",
        odd_tables[inputs.STAGED_RATINGS] + ratings,
        [*unchanged, *latest.values()],
    )
    old_counts, new_counts = (
        dict(select(folder, "FROM table_counts")) for folder in (odd_dir, merged_dir)
    )
    expected_report = to_multiset(
        (name, old_counts[name], new_counts[name], True) for name in old_counts
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ledger.Ledger, "apply_totals", stop)
        queries.refresh_warehouse(spark, odd_dir, root)
    empty_lines = inputs.CATALOG_LINES.empty(spark)
    with pytest.raises(RuntimeError, match="stopped midway"):
        refresh.refresh_warehouse(empty_lines, empty_lines, root, "next")

    assert (
        to_multiset(queries.refresh_warehouse(spark, odd_dir, root)) == expected_report
    )
    written_files = list_data_files(root)
    assert (
        to_multiset(queries.refresh_warehouse(spark, odd_dir, root)) == expected_report
    )
    assert list_data_files(root) == written_files

    merged = Staging.read(spark, merged_dir)
    staged = read_staging(spark, root)
    assert (to_multiset(staged.ratings), to_multiset(staged.catalog)) == (
        to_multiset(merged.ratings),
        to_multiset(merged.catalog),
    )
    for table in TABLES:
        assert to_multiset(table.read(spark, root)) == to_multiset(
            Warehouse.from_staging(merged)[table]
        )


def test_append_preserves_existing_files_and_is_idempotent(spark, odd_dir, root):
    store_tables(Staging.read(spark, odd_dir), root, [FACT])
    old_files = list_data_files(FACT.path(root))
    first_report = queries.append_rating_delivery(spark, odd_dir, root).collect()
    new_files = list_data_files(FACT.path(root))
    rerun_report = queries.append_rating_delivery(spark, odd_dir, root).collect()

    assert old_files < new_files == list_data_files(FACT.path(root))
    affected_partitions = {path.parent for path in new_files - old_files}
    assert len(affected_partitions) == sum(row.added_count > 0 for row in first_report)
    assert {row.added_count for row in rerun_report} == {0}


def test_batched_merge_with_replay_matches_single_merge(spark, odd_dir, root):
    history = Staging.read(spark, odd_dir)
    lines = inputs.RATING_LINES.read(spark, odd_dir)
    increments.initialize_user_totals(history, root)
    for predicate in ("line_no < 200", "line_no >= 200", "line_no < 200"):
        merged = increments.merge_into_user_totals(
            lines.filter(predicate), history.catalog, root
        )
    _, expected = run_duckdb(odd_dir, sql_for(queries.merge_user_review_stats))
    assert to_multiset(merged.drop("merge_action")) == to_multiset(
        row[:-1] for row in expected
    )


def test_catalog_upsert_handles_out_of_order_and_duplicate_updates(
    spark, odd_dir, odd_tables, root
):
    updates = sorted(
        odd_tables[inputs.CATALOG_UPDATES], key=lambda row: row[1], reverse=True
    )
    crawls.initialize_catalog(Staging.read(spark, odd_dir).catalog, root)
    for batch in (updates[:30], updates[30:], updates[20:50]):
        catalog = crawls.upsert_catalog(
            make_dataframe(spark, batch, inputs.CATALOG_UPDATES.schema), root
        )

    columns = inputs.STAGED_CATALOG.columns
    expected_sql = f"""
        SELECT {", ".join(columns)} FROM latest_updates WHERE NOT delisted
        UNION ALL FROM staged_catalog ANTI JOIN latest_updates USING (asin)"""
    assert to_multiset(catalog.select(*columns)) == to_multiset(
        select(odd_dir, expected_sql)
    )
    invalid_ids = {
        row[:1] for row in updates if not row[2] and not (row[6] or "").split()
    }
    assert to_multiset(
        crawls.update_quarantine(spark, root).read().select("update_id")
    ) == to_multiset(invalid_ids)


def test_compaction_preserves_rows_and_sorts_each_file_by_asin(spark, odd_dir, root):
    queries.compact_review_fact(spark, odd_dir, root)
    table_dir = Path(compaction.MONTHLY_FACT.path(root))
    assert to_multiset(compaction.MONTHLY_FACT.read(spark, root)) == to_multiset(
        FACT.read(spark, root)
    )
    assert (table_dir / "_VERIFIED").exists()
    for path in list_data_files(table_dir):
        asins = pq.ParquetFile(path).read()["asin"].to_pylist()
        assert asins == sorted(asins)


def test_compaction_detects_corrupted_output(spark, odd_dir, root, monkeypatch):
    store_tables(Staging.read(spark, odd_dir), root, [FACT])
    original_write = Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df, *args: original_write(table, df.replace("U1", "U2"), *args),
    )
    with pytest.raises(QualityCheckError):
        compaction.compact_fact(spark, root)


def test_dashboard_backfill_preserves_days_outside_range(spark, odd_dir, root):
    history = Staging.read(spark, odd_dir)
    day = dt.date(2014, 4, 7)
    all_rows = to_multiset(backfill_category_dashboard(history, root))
    without_day = Staging(
        history.ratings.filter(f"date(review_date) != '{day}'"), history.catalog
    )

    remaining_rows = to_multiset(
        backfill_category_dashboard(without_day, root, day, day)
    )
    assert (
        remaining_rows
        == to_multiset(row for row in all_rows if row[1].date() != day)
        != all_rows
    )
    assert to_multiset(backfill_category_dashboard(history, root, day, day)) == all_rows
