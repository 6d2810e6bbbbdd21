from pathlib import Path
from types import SimpleNamespace

import pytest

from starshelf.errors import QualityCheckError, IncompleteTableError
from starshelf.session import default_setting
from starshelf.sources import files
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_dir,
)
from starshelf.sources.tables import Table
from starshelf.warehouse.schema import CATEGORIES, TABLES
from starshelf.warehouse.storage import build_warehouse
from tests.support import (
    SimulatedCrash,
    to_multiset,
    list_data_files,
    make_dataframe,
    product,
    settings,
    make_staging,
    stop,
)

PAIRS = Table("pairs", ("name string", "value bigint"))


def categories(spark, *names):
    return make_dataframe(spark, [("P", name) for name in names], CATEGORIES.schema)


def pairs(spark, *rows):
    return make_dataframe(spark, rows, PAIRS.schema)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "names",
    [
        ["007", "1999"],
        ["a/b=c", "50% Off", "a%20b", "end ", "Café", "_x", "..", "*", None],
    ],
)
def test_partition_values_round_trip(spark, root, names):
    df = categories(spark, *names)
    assert to_multiset(CATEGORIES.store(df, root)) == to_multiset(df)


def test_write_removes_old_partitions_even_in_dynamic_overwrite_mode(spark, root):
    CATEGORIES.write(categories(spark, "old"), root)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert to_multiset(CATEGORIES.store(categories(spark, "new"), root)) == {
            ("P", "new"): 1
        }


@pytest.mark.usefixtures("large_input_plans")
def test_clustered_files_have_non_overlapping_ranges(spark, root):
    table = Table("index", PAIRS.fields, order=("value",), clustered=True)
    table.write(pairs(spark, *(("x", 37 * n % 100) for n in range(100))), root)
    rows_per_file = [
        spark.read.parquet(str(path)).collect()
        for path in sorted(list_data_files(root))
    ]
    assert len(rows_per_file) > 1
    assert [row.value for rows in rows_per_file for row in rows] == list(range(100))


def test_empty_build_raises_error_listing_tables(spark, root):
    with pytest.raises(QualityCheckError) as exc_info:
        build_warehouse(make_staging(spark, [], [product("P")]), root)
    assert all(table.name in str(exc_info.value) for table in TABLES)


def test_partially_published_append_completes_exactly_once(spark, root, monkeypatch):
    df = categories(spark, "a", "b", "c")
    original_publish = files.publish

    def publish_then_crash(*args):
        original_publish(*args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "publish", publish_then_crash)
        CATEGORIES.append_once(df, root, "first")
    assert CATEGORIES.read(spark, root).count() == 1

    for label in ("first", "first", "second"):
        CATEGORIES.append_once(df, root, label)
    assert to_multiset(CATEGORIES.read(spark, root)) == to_multiset(df) + to_multiset(
        df
    )


def test_interrupted_write_directory_is_not_treated_as_table(spark, root):
    Path(PAIRS.path(root), "_temporary").mkdir(parents=True)
    assert not PAIRS.exists(spark, root)
    with pytest.raises(IncompleteTableError):
        PAIRS.append_once(pairs(spark, ("a", 1)), root, "first")


def test_overwrite_retains_only_included_append_labels(spark, root):
    for label in ("a", "b"):
        PAIRS.append_once(pairs(spark, (label, 1)), root, label)
    assert to_multiset(PAIRS.read_appended(spark, root, ["b"])) == {("b", 1): 1}
    PAIRS.write(pairs(spark, ("a", 1)), root, includes=["a"])
    for label in ("a", "b"):
        PAIRS.append_once(pairs(spark, (label, 2)), root, label)
    assert to_multiset(PAIRS.read(spark, root)) == to_multiset([("a", 1), ("b", 2)])


def test_compaction_rewrites_only_updated_partitions_and_deletes_obsolete_files(
    spark, root
):
    table = KeyedTable(
        spark, root, PAIRS, ["name"], compact_after=1, folder="length(name)"
    )
    table.replace(pairs(spark, ("a", 0), ("idle", 0)), "start")
    unaffected_files = table.read([4]).inputFiles()
    for value in range(1, 6):
        table.upsert(pairs(spark, ("a", value)), f"step-{value}")
    assert to_multiset(table.read()) == to_multiset([("a", 5), ("idle", 0)])
    assert table.read([4]).inputFiles() == unaffected_files
    assert not set(unaffected_files) & set(
        table.rows_for(pairs(spark, ("a",))).inputFiles()
    )
    assert len(list_data_files(root)) <= 5 and table.has("step-1")


def test_release_removes_only_intermediate_tables(spark, root):
    scratch_df = materialize(spark.range(3))
    stored_df = PAIRS.store(pairs(spark, ("a", 1)), root)
    release(scratch_df, stored_df)
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (scratch_df, stored_df)
    ] == [False, True]


def test_append_rejects_path_traversal_in_label(spark, root):
    with pytest.raises(ValueError, match="label"):
        PAIRS.append_once(pairs(spark), root, "../elsewhere")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_keyed_table_applies_each_commit_once_and_in_order(spark, root, compact_after):
    table = KeyedTable(spark, root, PAIRS, ["name"], compact_after)
    assert not to_multiset(table.read())
    table.replace(
        pairs(spark, ("a", 1), ("a", 1), ("b", 1), ("c", 1), (None, 1)), "start"
    )
    table.upsert(
        pairs(spark, ("a", 2), ("d", 2)), "two", removed=pairs(spark, ("b",), ("a",))
    )
    table.upsert(
        pairs(spark, ("b", 3)), "before-four", removed=pairs(spark, ("d",), ("b",))
    )
    table.upsert(pairs(spark, ("a", 99)), "two")
    table.upsert(pairs(spark, ("e", 4)), "four")
    assert to_multiset(table.read()) == to_multiset(
        [("a", 2), ("b", 3), ("c", 1), ("e", 4), (None, 1)]
    )


def test_incomplete_commit_is_not_visible_to_readers(spark, root, monkeypatch):
    table = KeyedTable(spark, root, PAIRS, ["name"])
    table.upsert(pairs(spark, ("a", 1)), "one")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "mark", stop)
        table.upsert(pairs(spark, ("a", 2)), "two")
    assert to_multiset(table.read()) == {("a", 1): 1}
    table.upsert(pairs(spark, ("a", 2)), "two")
    assert to_multiset(table.read()) == {("a", 2): 1}


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_removes_only_its_own_tables(spark):
    before_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(before_df)
    after_df = materialize(before_df)
    files_exist = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_default_setting_is_temporary_and_does_not_override_session_config(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", 99), default_setting(
        spark, "x", 1
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("x") == "1"
    assert spark.conf.get("x", None) is None
