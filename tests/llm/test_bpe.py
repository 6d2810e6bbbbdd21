"""Test BPE encoding against tiktoken on unchunked text, and check lossless round trips."""

from base64 import b64decode
from hashlib import sha256
from random import Random

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from starshelf.llm import bpe
from starshelf.llm.queries import RANK_FILE, bpe_round_trip
from starshelf.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, make_dataframe, get_executed_plan


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, read_vocabulary(RANK_FILE).splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    text=st.text("als're19 \n\t.,_é²字。\x1c\x85\xa0\u0301", max_size=60),
    size=st.integers(1, 9),
)
def test_chunking_at_safe_boundaries_preserves_token_ids(library, text, size):
    chunks = list(bpe.split_into_chunks(text, size))
    assert "".join(chunks) == text
    assert sum(map(library.encode_ordinary, chunks), []) == library.encode_ordinary(
        text
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 200_000),
        "x" * 100_000,
        "a" + " " * 70_000 + "b \n",
    ]
    rows = sorted(
        bpe.decode(bpe.encode(documents(spark, texts), RANK_FILE), RANK_FILE).collect()
    )
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(t or "") for t in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert all(row.n_tokens == len(row.token_ids) for row in rows)


def test_encodes_whitespace_run_that_overflows_tiktoken_regex(spark, library):
    encoded_df = bpe.encode(documents(spark, ["a" + " " * 1_200_000 + "b"]), RANK_FILE)
    a_id, space_id, b_id = library.encode_ordinary("a  b")
    assert encoded_df.first().token_ids == [a_id, *[space_id] * 1_199_999, b_id]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, library):
    token_id_lists = [
        [library.encode_single_token(b"\xe2")],
        [],
        None,
        [1, None],
        [-1],
        [999_999],
    ]
    tokens_df = make_dataframe(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    assert collect_by_doc_id(bpe.decode(tokens_df, RANK_FILE), "decoded") == [
        b"\xe2",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    schema = "doc_id bigint, text string, N_TOKENS string, _record string, `a.b` int"
    docs_df = spark.createDataFrame([(None, "a", "old", "mine", 1)] * 2, schema)
    encoded_df = bpe.encode(docs_df, RANK_FILE)
    assert to_multiset(encoded_df) == to_multiset([(None, "a", 1, "mine", 1, [64])] * 2)
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert (
        bpe.decode(bpe.encode(docs_df.limit(0), RANK_FILE), RANK_FILE).collect() == []
    )


def test_query_returns_expected_digests_for_every_document(spark, sample_dir, library):
    def build_expected_row(doc_id, text, **_):
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, token_ids)), text)
        )
        return doc_id, len(token_ids), *digests

    expected = [build_expected_row(**row) for row in read_sample_rows(sample_dir)]
    assert to_multiset(bpe_round_trip(spark, sample_dir)) == to_multiset(expected)
