"""Find the maximal repeated passages in a corpus, along with all their occurrences.

A suffix array bucket can only detect a repeat up to the length of its contexts. The fragments it
reports already include all their occurrences, and are extended here for as long as those match.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import Columns, map_groups, apply_row_udf
from starshelf.llm.frames import stored, utf8
from starshelf.llm.repeats import (
    BUCKET_ROWS,
    MIN_LENGTH,
    build_index,
    key_texts_by_digest,
    scan_buckets,
)
from starshelf.llm.suffix_array import common_prefix
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import skew_join
from starshelf.operators.ordering import first_per_group
from starshelf.sources.scratch import release

_INITIAL_STEP_BYTES = 512
_STEP_GROWTH_FACTOR = 8


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``(group_id, length, n_occurrences, doc_id, start)`` per occurrence of each group.

    A group is a maximal repeat: a string of at least ``min_length`` bytes that occurs more than
    once and cannot be extended at either end without losing an occurrence. The groups cover exactly
    the bytes that ``remove_repeats`` removes. Null texts have no occurrences, null IDs are
    preserved, and duplicate rows count as additional occurrences. Other columns are not read.
    """
    texts = key_texts_by_digest(docs, text_col, F.col(id_col).alias("doc_id"))
    index = build_index(texts.drop("doc_id"), min_length, bucket_rows)
    schema = "piece binary, context binary, back int, ahead int"
    fragments = map_groups(
        index.entries, ["bucket"], partial(_find_repeat_fragments, min_length), schema
    )
    position_expr = (
        "explode(sequence(place, place + (times - 1) * period, period)) AS place"
    )
    positions = index.places.selectExpr("text_key", "copies", "context", position_expr)
    occurrences = stored(
        skew_join(positions, fragments, "context").selectExpr(
            "piece",
            "text_key",
            "copies",
            "place - back AS start",
            "place + ahead AS end",
        )
    )
    distinct_texts = first_per_group(texts.drop("doc_id"), ["text_key"], ["text_key"])
    extended = _extend_occurrences(
        _drop_adjacent_fragments(occurrences), distinct_texts
    )
    release(occurrences, *index.tables)

    groups = aggregate(
        extended,
        ["piece"],
        "md5(to_json(min(struct(text_key, start, end)))) AS group_id",
        "sum(copies) AS n_occurrences",
    )
    members = skew_join(
        extended, first_per_group(groups, ["group_id"], ["piece"]), "piece"
    )
    return skew_join(texts.drop("data"), members, "text_key").selectExpr(
        "group_id", "end - start AS length", "n_occurrences", "doc_id", "start"
    )


def _find_repeat_fragments(
    min_length: int, entries: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    contexts, left_contexts, suffixes = (
        entries[c].to_pylist() for c in ("context", "before", "suffix")
    )
    rows = []
    for left_len, right_len, members in scan_buckets(entries, borders, min_length):
        content = (
            left_contexts[members[0]][:left_len][::-1]
            + suffixes[members[0]][:right_len]
        )
        fragment_id = blake2b(content, digest_size=16).digest()
        rows += (
            (fragment_id, contexts[member], left_len, right_len)
            for member in set(members)
        )
        if len(rows) > len(entries):
            yield list(zip(*rows))
            rows = []
    if rows:
        yield list(zip(*rows))


def _drop_adjacent_fragments(occurrences: DataFrame) -> DataFrame:
    """Drop fragments whose occurrences all overlap or adjoin those of the same earlier fragment."""
    first_occurrences = aggregate(
        occurrences, ["piece"], "min(struct(text_key, start, end)) AS first"
    )
    offset_signatures = aggregate(
        skew_join(occurrences, first_occurrences, "piece"),
        ["piece", "first"],
        "bit_xor(xxhash64(text_key, start - first.start)) AS shape",
    )
    max_prev_end = (
        "max(first.end) OVER (PARTITION BY shape, first.text_key ORDER BY first"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flagged = offset_signatures.selectExpr(
        "piece", f"first.start > nvl({max_prev_end}, -1) AS leads"
    )
    return skew_join(occurrences, flagged.filter("leads"), "piece", "left_semi")


def _extend_occurrences(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each fragment's occurrences at both ends, in growing steps, until they differ."""
    finished, step = [], _INITIAL_STEP_BYTES
    while True:
        lookback = f"least(start, {step})"
        left_context = f"reverse(hex(substr(data, start - {lookback} + 1, {lookback})))"
        right_context = f"hex(substr(data, end + 1, {step}))"
        bounds = aggregate(
            skew_join(occurrences, texts, "text_key").selectExpr(
                "piece", f"{left_context} AS before", f"{right_context} AS after"
            ),
            ["piece"],
            "array(min(before), max(before)) AS before",
            "array(min(after), max(after)) AS after",
        )
        extensions = bounds.withColumns(
            {
                "back": _common_prefix_length("before"),
                "ahead": _common_prefix_length("after"),
            }
        )
        extended = stored(
            skew_join(occurrences, extensions, "piece").selectExpr(
                "piece",
                "text_key",
                "copies",
                "start - back AS start",
                "end + ahead AS end",
                f"{step} IN (back, ahead) AS is_open",
            )
        )
        finished.append(extended.filter("NOT is_open"))
        occurrences = extended.filter("is_open")
        step = step * _STEP_GROWTH_FACTOR
        if occurrences.isEmpty():
            return union_all(finished)


def _common_prefix_length(bounds_col: str) -> Column:
    """Return the common prefix length in bytes of a set of hex strings, given their min and max."""
    min_hex, max_hex = (utf8(F.col(bounds_col)[index]) for index in (0, 1))
    return F.shiftright(
        apply_row_udf(lambda: common_prefix, "int", min_hex, max_hex), 1
    )
