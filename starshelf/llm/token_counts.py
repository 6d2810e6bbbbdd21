"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

The tokenizers library needs a few hundred bytes of memory per character, so very long texts are
encoded in overlapping chunks. A chunk's first and last words may be truncated and mis-tokenized.

Two chunks are spliced at a *word* (a pre-tokenizer match) that has the same offsets and token ids
in both, well away from either chunk boundary. This splice point is stable: up to it, the left chunk
matches the tokenization of the full text, the pre-tokenizer never looks behind a word's start, and
no merge crosses it. The right chunk therefore matches from that point on. If the overlap has no
such word, it is doubled until it has one or reaches the end of the text.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from starshelf.llm.batches import apply_row_udf
from starshelf.llm.frames import utf8, with_struct_fields
from starshelf.llm.vocabularies import read_vocabulary

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# A chunk boundary affects the word it splits and, through lookahead, at most one adjacent word.
_UNSTABLE_WORDS = 2
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_SPACE_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int,
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is a JSON file in the tokenizers library's format. No special tokens are
    added, and truncation and padding are disabled; a special token in the text counts as one token,
    which is the library's default. Null or empty text has a count of 0. All rows, including
    duplicates, and other columns are preserved; existing columns with the same names as the new
    ones are overwritten. No shuffle is required.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer_json = read_vocabulary(tokenizer_file).decode()
    n_tokens = apply_row_udf(
        lambda: TokenCounter(tokenizer_json, chunk_chars, overlap_chars).count,
        "bigint",
        utf8(text),
    )
    n_bytes = F.length(utf8(text)).cast("bigint")
    counted = with_struct_fields(
        docs, F.struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


class _Chunk(NamedTuple):
    start: int
    end: int
    encoding: Encoding

    def inner_words(
        self, min_offset: int, max_offset: int
    ) -> Iterator[tuple[tuple, int]]:
        """Yield ``((start, end, *token_ids), first_token_index)`` for each stable word in range."""
        word_ids = self.encoding.word_ids
        offsets = self.encoding.offsets
        token_ids = self.encoding.ids
        word_starts = [
            index
            for index in range(1, len(word_ids))
            if word_ids[index] != word_ids[index - 1]
        ]
        stable_starts = word_starts[
            _UNSTABLE_WORDS - 1 : len(word_starts) - _UNSTABLE_WORDS + 1
        ]
        for token_start, token_end in zip(stable_starts, stable_starts[1:]):
            start = self.start + offsets[token_start][0]
            end = self.start + offsets[token_end][0]
            if end > max_offset:
                return
            if start >= min_offset:
                yield (start, end, *token_ids[token_start:token_end]), token_start


class TokenCounter:
    """Counts tokens one text at a time; memory usage scales with chunk size, not text length."""

    def __init__(self, tokenizer_json: str, chunk_chars: int, overlap_chars: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # A truncated special token is encoded as plain words, so never splice this near a boundary.
        self._margin = max((len(token.content) for token in added_tokens), default=0)
        self._word_counts = (
            _WordTokenCountCache(self._tokenizer)
            if _splits_at_spaces(tokenizer_json)
            else None
        )

    def count(self, data: bytes) -> int:
        """Return the number of tokens in a UTF-8 text."""
        text = data.decode(errors="replace")
        if len(text) <= self._chunk_chars and self._word_counts is not None:
            return self._word_counts.total(text)
        total = token_offset = 0
        left = self._encode(text, 0, self._chunk_chars)
        overlap = self._overlap_chars
        while left.end < len(text):
            right = self._encode(text, left.end - overlap, left.end + self._chunk_chars)
            if splice := self._common_boundary(left, right):
                total += splice[0] - token_offset
                left = right
                token_offset = splice[1]
                overlap = self._overlap_chars
            else:
                left = self._encode(text, left.start, left.end + overlap)
                overlap *= 2
        return total + len(left.encoding) - token_offset

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        return _Chunk(
            start,
            end,
            self._tokenizer.encode(text[start:end], add_special_tokens=False),
        )

    def _common_boundary(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return the token index of the splice point in each chunk, or None if there is none."""
        overlap = right.start + self._margin, left.end - self._margin
        left_words = dict(left.inner_words(*overlap))
        for word, index in right.inner_words(*overlap):
            if word in left_words:
                return left_words[word], index
        return None


class _WordTokenCountCache(dict):
    """Caches the token count of each word, for chunks whose offsets are not needed."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        count = self._encoded_length(f" {word}")
        if len(self) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _encoded_length(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def total(self, text: str) -> int:
        first, *words = _SPACE_BETWEEN_WORDS.split(text)
        return self._encoded_length(first) + sum(map(self.__getitem__, words))


def _splits_at_spaces(tokenizer_json: str) -> bool:
    """Return whether a single space always starts a new word, regardless of context."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config.get("added_tokens", [])
        )
    )
