"""Byte-level BPE encoding and decoding with tiktoken and a local rank file, without a shuffle."""

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import apply_row_udf
from starshelf.llm.frames import utf8, with_struct_fields
from starshelf.llm.vocabularies import read_vocabulary

# The pre-tokenization pattern of the GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768

# Unicode White_Space characters, as matched by \s in SPLIT_PATTERN. Python's \s matches four more.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# ASCII punctuation, plus the Chinese and Japanese commas and full stop.
_PUNCTUATION = r"!-/:-@\[-`{-~、。，"
# No SPLIT_PATTERN match crosses these boundaries or depends on the text beyond them.
_SAFE_BOUNDARY = re.compile(
    rf"(?<=[^{_WHITESPACE}])(?=[{_WHITESPACE}])|(?<=[^\W_])(?=[{_PUNCTUATION}])|(?<=[A-Za-z])(?=[0-9])"
)
# A single SPLIT_PATTERN match. tiktoken's regex engine overflows at about a million characters.
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<![{_WHITESPACE}])([{_WHITESPACE}]{{1000,}})(?![^{_WHITESPACE}])"
)


def encode(
    docs: DataFrame,
    rank_file: str,
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode each full text without special tokens, adding ``token_ids`` and ``n_tokens``.

    Long texts are split at safe boundaries into chunks of about ``chunk_chars``, which does not
    change the ids. A null or empty text has no tokens. All rows, including duplicates, and their
    other columns are preserved; existing columns with the output names are replaced.
    """
    ranks = read_vocabulary(rank_file)
    ids = apply_row_udf(
        lambda: _Codec(ranks, chunk_chars).encode, "array<int>", utf8(text_col)
    )
    encoded = with_struct_fields(docs, F.struct(ids.alias("token_ids")))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode(
    docs: DataFrame, rank_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the tokens' raw bytes, which may not be valid UTF-8.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    ranks = read_vocabulary(rank_file)
    decoded = apply_row_udf(
        lambda: _Codec(ranks).decode, "binary", F.col(token_ids_col)
    )
    return with_struct_fields(docs, F.struct(decoded.alias("decoded")))


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + max(chunk_chars, 1))
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


class _Codec:
    def __init__(self, rank_data: bytes, chunk_chars: int = CHUNK_CHARS):
        fields = rank_data.split()
        self._ranks = dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self._chunk_chars = chunk_chars
        self._splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _single_match(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, data: bytes) -> list[int]:
        ids = []
        for chunk in split_into_chunks(
            data.decode(errors="replace"), self._chunk_chars
        ):
            parts = (
                _LONG_WHITESPACE_RUN.split(chunk)
                if len(chunk) > 2 * CHUNK_CHARS
                else [chunk]
            )
            for index, part in enumerate(parts):
                ids += (
                    self._single_match if index % 2 else self._splitting
                ).encode_ordinary(part)
        return ids

    def decode(self, ids: list[int] | None) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids)
        except (KeyError, OverflowError, TypeError):
            return None
