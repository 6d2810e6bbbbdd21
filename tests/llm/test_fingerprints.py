"""Test SimHash fingerprint properties, and check block-table search against brute force."""

from random import Random

import numpy as np
import pytest

from starshelf.llm.fingerprints import (
    count_similar,
    similar_fingerprints,
    term_fingerprint,
    with_fingerprints,
)
from starshelf.llm.queries import document_fingerprints
from starshelf.llm.simhash import to_signed_int64, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    perturb_text,
)
from tests.llm.links import clustered_fingerprints, hamming_distances
from tests.support import to_multiset, make_dataframe


def distance(one, other):
    return hamming_distances(
        [term_fingerprint(text.encode()) for text in (one, other)]
    )[0, 1]


def test_simhash_uses_weighted_majority_and_clears_tied_bits():
    assert simhash([b"a", b"b", b"c"], np.array([3, 1, 1])) == simhash([b"a"])
    assert simhash([b"a", b"b"]) == simhash([b"a"]) & simhash([b"b"])


def test_hamming_distance_reflects_text_similarity():
    rng = Random(1)
    texts = [generate_text(rng, 300) for _ in range(40)]
    assert all(distance(text, f" {text.upper()}\n") == 0 for text in texts)
    assert np.mean([distance(text, perturb_text(rng, text)) for text in texts]) < 3
    assert min(map(distance, texts, texts[1:])) > 12


@pytest.mark.parametrize(
    "radius, key_blocks, tile_rows", [(0, 1, 9), (3, 3, 512), (5, 1, 3)]
)
def test_block_tables_find_each_similar_pair_exactly_once(
    spark, radius, key_blocks, tile_rows
):
    fingerprints = clustered_fingerprints(radius)
    df = make_dataframe(
        spark, zip([*fingerprints, *fingerprints[:9], None]), "fingerprint bigint"
    )
    distances = hamming_distances(fingerprints)
    pairs = np.argwhere(np.triu(distances <= radius, 1))
    result_df = similar_fingerprints(
        df, radius, key_blocks=key_blocks, tile_rows=tile_rows
    )
    assert to_multiset(result_df) == to_multiset(
        (fingerprints[a], fingerprints[b], int(distances[a, b])) for a, b in pairs
    )


@pytest.mark.usefixtures("large_input_plans")
def test_counts_exact_and_near_duplicates(spark):
    fingerprints = [0, 0, 0, 7, 15, -1, None, None]
    df = make_dataframe(spark, zip(fingerprints), "fingerprint bigint").selectExpr(
        "*", "'x' AS n_similar"
    )
    assert to_multiset(count_similar(df)) == to_multiset(
        zip(fingerprints, [3, 3, 3, 4, 1, 0, 0, 0])
    )
    assert count_similar(with_fingerprints(documents(spark, []))).collect() == []


def test_fingerprints_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 200_000)]
    docs_df = documents(spark, texts).selectExpr("*", "'old' AS fingerprint")
    actual = collect_by_doc_id(with_fingerprints(docs_df), "fingerprint")
    assert actual == [term_fingerprint((text or "").encode()) for text in texts]
    assert actual[:4] == [0] * 4


def test_query_counts_all_similar_documents(spark, sample_dir):
    rows = document_fingerprints(spark, sample_dir).collect()
    is_similar = (
        hamming_distances([to_signed_int64(int(row.fingerprint, 16)) for row in rows])
        <= 3
    )
    assert [row.n_similar for row in rows] == (is_similar.sum(axis=1) - 1).tolist()
    assert any(row.n_similar for row in rows)
