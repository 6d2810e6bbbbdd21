"""Test grouping across Arrow batches, tiling of skewed cells, and stratified sampling."""

import numpy as np

from starshelf.llm.batches import map_groups
from starshelf.llm.frames import stratified_sample
from starshelf.llm.tiles import map_tiles, meetings, reduce_to_star_edges
from starshelf.sources.scratch import materialize
from tests.support import to_multiset, get_executed_plan, settings


def test_groups_are_not_split_across_arrow_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield np.asarray(batch["key"])[offsets[:-1]], np.diff(offsets)

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = to_multiset(
            map_groups(df, ["key"], compute_group_sizes, "key bigint, size bigint")
        )
    assert actual == to_multiset((key, 2 * key + 1) for key in range(20))


def test_skewed_cell_splits_into_bounded_tiles_covering_all_candidate_pairs(spark):
    def compute_tile_stats(tiles, offsets):
        yield [int(np.diff(offsets).max())], [
            sum(len(left) for left, _ in meetings(tiles, offsets))
        ]

    points_df = spark.range(3_000).selectExpr(
        "1 AS cell", "id AS node", "id < 1000 AS is_resident"
    )
    rows = map_tiles(
        points_df, ["cell"], compute_tile_stats, "largest bigint, met bigint", 100
    ).collect()
    assert max(row.largest for row in rows) < 300
    assert sum(row.met for row in rows) == 1_000 * 3_000


def test_cells_exploded_from_small_table_are_not_broadcast(spark):
    nodes_df = materialize(spark.range(100).toDF("node"))
    points_df = nodes_df.selectExpr(
        "*", "true AS is_resident", "explode(sequence(1, 50000)) AS cell"
    )
    assert "Broadcast" not in get_executed_plan(
        map_tiles(points_df, ["cell"], lambda *_: [], "node bigint")
    )


def test_path_graph_reduces_to_star_edges():
    path = np.random.default_rng(1).permutation(500)
    nodes, roots = reduce_to_star_edges(np.r_[path[:-1], 700], np.r_[path[1:], 600])
    assert dict(zip(nodes, roots)) == dict.fromkeys(range(500), 0) | {
        600: 600,
        700: 600,
    }


def test_stratified_sample_is_bounded_deterministic_and_deduplicated(spark):
    df = spark.range(9_000).selectExpr(
        "CASE WHEN id < 3 THEN 'rare' WHEN id < 4000 THEN 'varied' ELSE 'copied' END AS kind",
        "IF(id < 4002, id, 0) AS value",
    )
    sample = stratified_sample(df, "kind", 50, seed=1)
    assert to_multiset(row[:1] for row in sample) == {
        ("rare",): 3,
        ("varied",): 50,
        ("copied",): 3,
    }
    assert stratified_sample(df.repartition(5), "kind", 50, seed=1) == sample
