"""Test substring deduplication and repeat groups against brute-force sliding-window counts."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from starshelf.llm.queries import repeated_passages
from starshelf.llm.repeat_groups import find_repeat_groups
from starshelf.llm.repeats import (
    build_index,
    key_texts_by_digest,
    remove_repeats,
    strip_repeated_text,
)
from starshelf.llm.suffix_array import Repeat, lcp_intervals, maximal_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    perturb_text,
    read_sample_rows,
)
from tests.support import to_multiset, make_dataframe


def expected_removal_masks(texts, length):
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
    return masks


def reference_remove_repeats(texts, length):
    for text, mask in zip(texts, expected_removal_masks(texts, length)):
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), mask)
            if not is_removed
        )
        yield [match.span() for match in re.finditer(b"\1+", mask)], retained_bytes


def repetitive_texts():
    rng = Random(1)
    passage = generate_text(rng, 45)
    line = generate_text(rng, 22)
    original = generate_text(rng, 250, "fr")
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 30)} {shared_text} {generate_text(rng, 30)}"
            for shared_text in [passage, line] * 20
        ),
        *(perturb_text(rng, original) for _ in range(12)),
        *[original] * 3,
        *(
            f"{delimiter}{passage[::-1][:size]}{delimiter}"
            for delimiter, size in zip("123", (199, 200, 200))
        ),
        "ab" * 150,
        "c" * 200,
        "d" * 201,
    ]


def test_finds_nested_lcp_intervals_bottom_up():
    suffixes = sorted(b"banana"[start:] for start in range(6))
    assert list(lcp_intervals(suffixes, 1)) == [(3, 1, 2), (1, 0, 2), (2, 4, 5)]


def test_maximal_repeats_include_non_adjacent_occurrences():
    left_contexts = [b"xy1", b"z", b"xy2", b"x3"]
    suffixes = [b"aa1", b"aa2", b"aa3", b"aa4"]
    repeats = maximal_repeats(left_contexts, suffixes, 3)
    actual = [repeat._replace(members=sorted(repeat.members)) for repeat in repeats]
    assert sorted(actual) == [Repeat(1, 2, [0, 2, 3]), Repeat(2, 2, [0, 2])]


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize("bucket_rows", [2, 512])
def test_removes_exactly_the_repeated_bytes(spark, bucket_rows):
    long_text = generate_text(Random(2), 25_000)
    texts = [*repetitive_texts(), long_text, long_text[65_400:65_900], "word " * 15_000]
    result_df = remove_repeats(documents(spark, texts), bucket_rows=bucket_rows)
    expected = (
        (doc_id, *row)
        for doc_id, row in enumerate(reference_remove_repeats(texts, 200))
    )
    assert to_multiset(result_df.drop("text")) == to_multiset(expected)


@pytest.mark.parametrize("length", [1, 11, 20])
def test_handles_bucket_skew_from_small_alphabet(spark, length):
    rng = Random(length)
    texts = ["".join(rng.choices("aab", k=rng.randrange(150))) for _ in range(40)]
    result_df = remove_repeats(documents(spark, texts), length, bucket_rows=6)
    assert collect_by_doc_id(result_df, "kept") == [
        retained_bytes for _, retained_bytes in reference_remove_repeats(texts, length)
    ]


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark):
    rng = Random(3)
    passage = generate_text(rng, 50)
    texts = [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for _ in range(300)
    ]
    index = build_index(
        key_texts_by_digest(documents(spark, texts), "text"), 200, bucket_rows=20
    )
    assert max(to_multiset(index.entries.select("bucket")).values()) <= 20


@pytest.mark.parametrize("length", [7, 200])
def test_periodic_run_removal_is_byte_exact(spark, length):
    rng = Random(length)

    def generate_periodic_run(size):
        pattern = "".join(
            rng.choices("ab\0é", k=rng.choice([1, 2, 3, 7, 66, 134, 135, 140]))
        )
        return (pattern * size)[:size] + generate_text(rng, rng.randrange(3))

    texts = [
        "".join(generate_periodic_run(rng.randrange(700)) for _ in range(4))
        for _ in range(40)
    ]
    texts += [
        generate_periodic_run(size)
        for size in (65_535 + length, 65_536 + length, 140_000)
    ]
    result_df = remove_repeats(documents(spark, texts), length)
    expected = (
        (doc_id, *row)
        for doc_id, row in enumerate(reference_remove_repeats(texts, length))
    )
    assert to_multiset(result_df.drop("text")) == to_multiset(expected)


def test_periodic_text_index_is_compact_and_counts_every_window(spark):
    index = build_index(
        key_texts_by_digest(documents(spark, ["a" * 1_000_000]), "text"), 200, 512
    )
    positions = index.places.collect()
    assert len(positions) < 50
    assert sum(row.times for row in positions) == 1_000_000 - 199


def test_groups_are_maximal_complete_and_cover_removed_bytes(spark):
    texts = repetitive_texts()
    doc_bytes = [(text or "").encode() for text in texts]
    groups = defaultdict(list)
    masks = [bytearray(len(text)) for text in doc_bytes]
    for row in find_repeat_groups(documents(spark, texts), bucket_rows=15).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
        masks[row.doc_id][row.start : row.start + row.length] = b"\1" * row.length
    assert masks == expected_removal_masks(texts, 200)
    substrings = set()
    for (_, length, count), positions in groups.items():
        (substring,) = {
            doc_bytes[doc_id][start : start + length] for doc_id, start in positions
        }
        pattern = re.compile(b"(?=%s)" % re.escape(substring))
        matching_ids = (
            doc_id for doc_id, text in enumerate(doc_bytes) if substring in text
        )
        expected = [
            (doc_id, match.start())
            for doc_id in matching_ids
            for match in pattern.finditer(doc_bytes[doc_id])
        ]
        assert (
            sorted(positions) == expected
            and count == len(positions) > 1
            and length >= 200
        )
        for offset in (-1, length):
            adjacent_bytes = [
                doc_bytes[doc_id][start + offset : start + offset + 1]
                for doc_id, start in positions
            ]
            assert b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1
        substrings.add(substring)
    assert len(substrings) == len(groups)


def test_strip_repeated_text_preserves_utf8_boundaries_and_extra_columns(spark):
    shared_text = "x" + generate_text(Random(4), 40)
    rows = [
        (1, f"aé{shared_text}é"),
        (1, f"bɩ{shared_text}è"),
        *[(None, "y" + shared_text[::-1])] * 2,
        (2, None),
    ]
    docs_df = make_dataframe(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.selectExpr("*", "1 AS kept", "2 AS text_key", "3 AS row")
    expected = [(1, "a"), (1, "b"), (None, ""), (None, ""), (2, "")]
    assert to_multiset(strip_repeated_text(docs_df)) == to_multiset(
        (*row, 1, 2, 3) for row in expected
    )


def test_empty_input_has_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert find_repeat_groups(documents(spark, [])).collect() == []


def test_query_returns_expected_digests_for_every_document(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    expected = []
    for row, (spans, retained_bytes) in zip(
        rows, reference_remove_repeats([row["text"] for row in rows], 200)
    ):
        n_bytes = len(row["text"].encode())
        digest = sha256(retained_bytes).hexdigest()
        expected.append(
            (row["doc_id"], n_bytes, n_bytes - len(retained_bytes), len(spans), digest)
        )
    assert to_multiset(repeated_passages(spark, sample_dir)) == to_multiset(expected)
