"""Test chunked token counts against the tokenizers library run on the full text."""

from random import Random

import pytest
from tokenizers import Tokenizer

from starshelf.llm.queries import TOKENIZER_FILE, token_counts
from starshelf.llm.token_counts import TokenCounter, count_tokens
from starshelf.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows
from tests.support import to_multiset, make_dataframe

TEXT_FRAGMENTS = [
    *"als'e1 \n.é字😀\x1c\xa0",
    "'ll",
    " the",
    "   ",
    "<|endoftext|>",
    "a" * 70,
    " " * 40,
]


def make_reference_token_counter(tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("chunk, overlap", [(8, 1), (60, 40), (200, 64), (10_000, 64)])
def test_chunking_preserves_token_count(file, chunk, overlap):
    counter = TokenCounter(read_vocabulary(file).decode(), chunk, overlap)
    reference_counter = make_reference_token_counter(file)
    rng = Random(chunk)
    for _ in range(150):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(120)))
        assert counter.count(text.encode()) == reference_counter(text), text


def test_overlap_grows_only_as_needed_for_long_character_run(monkeypatch):
    counter = TokenCounter(read_vocabulary(TOKENIZER_FILE).decode(), 500, 80)
    chunk_sizes = []
    encode = counter._encode
    monkeypatch.setattr(
        counter,
        "_encode",
        lambda data, start, end: chunk_sizes.append(end - start)
        or encode(data, start, end),
    )
    text = f"{generate_text(Random(1), 3_000)} {'x' * 1_000} {generate_text(Random(2), 3_000)}"
    assert counter.count(text.encode()) == make_reference_token_counter()(text)
    assert sorted(chunk_sizes)[len(chunk_sizes) // 2] == 580
    assert 1_000 < max(chunk_sizes) < 4_000


def test_counts_tokens_in_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 100_000), "x" * 100_000]
    reference_counter = make_reference_token_counter()
    result = count_tokens(documents(spark, texts), TOKENIZER_FILE, limit=2).drop(
        "doc_id", "text"
    )
    expected = [
        (
            len((text or "").encode()),
            reference_counter(text),
            reference_counter(text) > 2,
        )
        for text in texts
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs = make_dataframe(
        spark, [("a b", "old", None)] * 2, "text string, n_tokens string, _record int"
    )
    assert to_multiset(count_tokens(docs, TOKENIZER_FILE, 2)) == to_multiset(
        [("a b", 2, None, 3, False)] * 2
    )
    assert count_tokens(docs.limit(0), TOKENIZER_FILE, 2).collect() == []


def test_token_counts_query_matches_reference(spark, sample_dir):
    reference_counter = make_reference_token_counter()
    docs = read_sample_rows(sample_dir)
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), reference_counter(doc["text"]))
        for doc in docs
    ]
    assert to_multiset(token_counts(spark, sample_dir)) == to_multiset(
        (*row, row[2] > 512) for row in expected
    )
