"""Test SimHash fingerprints and groups against a bitwise majority vote and all-pairs comparison."""

import re
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from xxhash import xxh64_intdigest

from starshelf.llm.queries import simhash_groups
from starshelf.llm.simhash import to_signed_int64
from starshelf.llm.simhash_dedup import (
    drop_near_duplicates,
    choose_extra_blocks,
    grid_axes,
    link_fingerprints,
    near_duplicate_groups,
)
from starshelf.llm.tiles import with_components
from starshelf.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    read_sample_rows,
)
from tests.llm.links import (
    clustered_fingerprints,
    hamming_distances,
    find_component_labels,
)
from tests.support import to_multiset, make_dataframe, get_executed_plan


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_simhash_groups(texts):
    fingerprints = list(map(plain_fingerprint, texts))
    component_labels = find_component_labels(hamming_distances(fingerprints) <= 3)
    return list(zip(range(len(texts)), fingerprints, component_labels))


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
@pytest.mark.parametrize("extra_blocks", [0, 1, 3])
def test_some_grid_always_contains_at_most_one_bit_flip(distance, extra_blocks):
    flipped_axes = np.array(list(combinations_with_replacement(range(32), distance)))
    flips_per_grid = [
        np.isin(flipped_axes, axes).sum(axis=1)
        for axes in grid_axes(distance, extra_blocks)
    ]
    assert np.min(flips_per_grid, axis=0).max() <= 1


def test_extra_blocks_increase_with_corpus_size():
    assert [choose_extra_blocks(10**power, 3) for power in (0, 8, 10, 11, 13)] == [
        0,
        0,
        1,
        1,
        3,
    ]
    assert choose_extra_blocks(10**13, 1) == 0


@pytest.mark.parametrize(
    "distance, tile_rows, extra_blocks",
    [(0, 512, 0), (1, 512, 0), (3, 2, 0), (3, 512, 0), (6, 5, 0), (3, 512, 1)],
)
def test_grid_join_matches_brute_force_components(
    spark, distance, tile_rows, extra_blocks
):
    fingerprints = clustered_fingerprints(distance)
    nodes = make_dataframe(spark, zip(fingerprints), "node bigint")
    edges = link_fingerprints(nodes, distance, tile_rows, extra_blocks)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for edge in edges.collect():
        adjacency[tuple(np.searchsorted(fingerprints, edge))] = True
    expected = find_component_labels(hamming_distances(fingerprints) <= distance)
    assert find_component_labels(adjacency | adjacency.T) == expected


@pytest.mark.usefixtures("large_input_plans")
def test_groups_edge_case_texts_and_large_duplicate_cluster(spark):
    rng = Random(1)
    original = generate_text(rng, 300)
    near_duplicates = [perturb_text(rng, original) for _ in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 150_000),
        *near_duplicates,
        *[original] * 50,
    ]
    assert to_multiset(near_duplicate_groups(documents(spark, texts))) == to_multiset(
        reference_simhash_groups(texts)
    )


def test_dedup_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(Random(seed), 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a.upper()),
        (5, text_b),
        *[(None, text_c)] * 2,
    ]
    docs = make_dataframe(
        spark, [*rows, (9, None), (8, " ")], "doc_id bigint, text string"
    )
    docs = docs.selectExpr("*", "1 AS node", "2 AS _row_key", "3 AS pos")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, " ")]
    assert to_multiset(deduplicated) == to_multiset((*row, 1, 2, 3) for row in expected)


def test_null_doc_id_does_not_cause_row_key_collision(spark):
    rows = [(5, None), (None, "5"), (12, "30 sharp"), (None, "12:30 sharp")]
    assert to_multiset(
        drop_near_duplicates(make_dataframe(spark, rows, "doc_id bigint, text string"))
    ) == to_multiset(rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    expected = [
        (
            rows[index]["doc_id"],
            f"{fingerprint % 2**64:016x}",
            rows[component_label]["doc_id"],
        )
        for index, fingerprint, component_label in reference_simhash_groups(
            [row["text"] for row in rows]
        )
    ]
    assert to_multiset(simhash_groups(spark, sample_dir)) == to_multiset(expected)


def test_materialized_fingerprint_probes_are_not_broadcast(spark):
    fingerprints = materialize(spark.range(1_000).selectExpr("xxhash64(id) AS node"))
    assert "Broadcast" not in get_executed_plan(link_fingerprints(fingerprints, 3))


def test_documents_edges_and_groups_are_not_broadcast(spark, monkeypatch):
    def capture_plan_and_write(writer, path, original_write=DataFrameWriter.parquet):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    deduplicated = drop_near_duplicates(documents(spark, ["a b c", "A B C", "d e f"]))
    members = materialize(spark.range(4).selectExpr("id AS node", "9 - id AS doc_id"))
    chain_edges = spark.range(3).selectExpr("id AS source", "id + 1 AS target")
    groups = with_components(members, chain_edges, "doc_id")
    assert "Broadcast" not in "".join(
        [*plans, get_executed_plan(deduplicated), get_executed_plan(groups)]
    )
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset([(0,), (2,)])
    assert to_multiset(groups.select("doc_id", "component_id")) == to_multiset(
        (n, 6) for n in range(6, 10)
    )
