"""Detect licences in text using a positional index of each template's rarest words.

A single pass computes the document frequency of every template word. Each template's highest-IDF
words are indexed with their positions. Occurrences of those words in a file are matched by their
offset from the template's rarest required word, and the remaining candidates are checked for key
phrases. Only the counts are shuffled, one per template word.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import Columns, flat_map_rows, apply_row_udf
from starshelf.llm.frames import utf8, with_struct_fields
from starshelf.llm.license_templates import TEMPLATES, Template

NUM_RARE_WORDS = 16
MIN_SCORE = 0.6
MAX_DRIFT = 4

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "struct<n_words: bigint, licenses: array<struct<"
    "first_word: bigint, last_word: bigint, template: string, label: string, score: double>>>"
)
_DOC_COUNT_SENTINEL = b""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_col: str = "text",
    idf: Mapping[bytes, float] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``n_words``, all matches as ``licenses``, their sorted ``labels`` and the top ``score``.

    A match must contain all key phrases of its template, each within ``MAX_DRIFT`` words of its
    expected position, and score at least ``min_score``. The score is the IDF-weighted fraction of
    the template's rare words found within the same tolerance. Word positions are zero-based.
    ``idf`` is computed from ``docs`` by default. Null or empty texts have no words, no matches and
    a score of 0. All rows, including duplicates, and other columns are preserved. Existing columns
    with the output names are replaced.
    """
    index = LicenseIndex(
        templates, idf or license_word_idf(docs, templates, text_col), min_score
    )
    return with_struct_fields(
        docs, apply_row_udf(lambda: index.scan, _SCAN_SCHEMA, utf8(text_col))
    ).withColumns(
        {
            "labels": F.array_sort(F.array_distinct("licenses.label")),
            "score": F.coalesce(F.array_max("licenses.score"), F.lit(0.0)),
        }
    )


def license_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_col: str = "text"
) -> dict[bytes, float]:
    """Compute each template word's IDF over ``docs``, counting the templates as documents too."""
    template_freqs = Counter(
        word for template in templates for word in set(_tokenize_phrase(template.text))
    )
    vocabulary = frozenset(template_freqs)

    def count_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = Counter({_DOC_COUNT_SENTINEL: len(batch)})
        for data in batch["data"].to_pylist():
            counts.update(vocabulary.intersection(split_words(data)))
        yield list(counts), list(counts.values())

    texts = docs.select(utf8(text_col).alias("data"))
    partial_counts = flat_map_rows(
        texts, "data", count_documents, "word binary, documents bigint"
    )
    doc_freqs = {
        bytes(word): n for word, n in partial_counts.groupBy("word").sum().collect()
    }
    total_docs = doc_freqs.get(_DOC_COUNT_SENTINEL, 0) + len(templates)
    return {
        word: math.log1p(total_docs / (count + doc_freqs.get(word, 0)))
        for word, count in template_freqs.items()
    }


def split_words(data: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return data.translate(_NORMALISATION_TABLE).split()


def _tokenize_phrase(phrase: str) -> list[bytes]:
    return split_words(phrase.encode())


class _Postings(NamedTuple):
    """A template's rare words and key phrases, with offsets relative to its pivot word."""

    template: Template
    rare_words: list[tuple[int, bytes, float]]
    key_phrases: list[tuple[int, list[bytes]]]
    extent: tuple[int, int]


class LicenseIndex:
    """An index of templates keyed by *pivot*: the rarest word that every match must contain."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float,
    ):
        self._min_score = min_score
        self._by_pivot: dict[bytes, list[_Postings]] = {}
        self._indexed: set[bytes] = set()
        for template in templates:
            words = _tokenize_phrase(template.text)
            phrases = [_tokenize_phrase(phrase) for phrase in template.key_phrases] or [
                words
            ]
            phrase_offsets = [
                (_find_phrase_offset(phrase, words, template), phrase)
                for phrase in phrases
            ]
            required = {
                start + i
                for start, phrase in phrase_offsets
                for i in range(len(phrase))
            }
            rarest_first = sorted(
                range(len(words)), key=[-idf[word] for word in words].__getitem__
            )
            pivot_pos = next(pos for pos in rarest_first if pos in required)
            rare_positions = sorted({pivot_pos, *rarest_first[:NUM_RARE_WORDS]})
            postings = _Postings(
                template,
                [
                    (pos - pivot_pos, words[pos], idf[words[pos]])
                    for pos in rare_positions
                ],
                [(start - pivot_pos, phrase) for start, phrase in phrase_offsets],
                (-pivot_pos, len(words) - 1 - pivot_pos),
            )
            self._by_pivot.setdefault(words[pivot_pos], []).append(postings)
            self._indexed.update(words[pos] for pos in rare_positions)

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its matches, sorted by position."""
        words = split_words(data)
        indexed_words = self._indexed.intersection(words)
        if indexed_words.isdisjoint(self._by_pivot):
            return len(words), []
        positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in indexed_words:
                positions[word].append(pos)
        return len(words), sorted(self._matches(words, dict(positions)))

    def _matches(
        self, words: list[bytes], positions: dict[bytes, list[int]]
    ) -> Iterator[tuple]:
        for pivot in positions.keys() & self._by_pivot.keys():
            for postings in self._by_pivot[pivot]:
                for pivot_pos in positions[pivot]:
                    score = _score_match(postings, pivot_pos, positions)
                    if score >= self._min_score and _has_key_phrases(
                        postings, pivot_pos, words
                    ):
                        first, last = (pivot_pos + offset for offset in postings.extent)
                        span = max(first, 0), min(last, len(words) - 1)
                        yield *span, postings.template.name, postings.template.label, score


def _find_phrase_offset(
    phrase: list[bytes], words: list[bytes], template: Template
) -> int:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return start
    raise ValueError(f"the template {template.name!r} lacks one of its key phrases")


def _score_match(
    postings: _Postings, pivot_pos: int, positions: dict[bytes, list[int]]
) -> float:
    matched_weight = total_weight = 0.0
    for offset, word, weight in postings.rare_words:
        word_positions = positions.get(word, [])
        index = bisect_left(word_positions, pivot_pos + offset - MAX_DRIFT)
        total_weight += weight
        if (
            index < len(word_positions)
            and word_positions[index] <= pivot_pos + offset + MAX_DRIFT
        ):
            matched_weight += weight
    return matched_weight / total_weight


def _has_key_phrases(postings: _Postings, pivot_pos: int, words: list[bytes]) -> bool:
    for offset, phrase in postings.key_phrases:
        drift = 0 if offset <= 0 < offset + len(phrase) else MAX_DRIFT
        starts = range(
            max(pivot_pos + offset - drift, 0), pivot_pos + offset + drift + 1
        )
        if not any(words[start : start + len(phrase)] == phrase for start in starts):
            return False
    return True
