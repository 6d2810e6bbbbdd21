"""Exact substring deduplication: find and remove every long passage that repeats in a corpus.

The corpus's suffix array (see ``suffix_array``) is distributed, and is built in four steps:

1. Find the anchors with a duplicate seed, shuffling only hashes.
2. Extract the *context* of each one: the bytes of the windows that selected it. Duplicate texts
   are processed once, as are the periods of a periodic region, and identical contexts are
   aggregated into one entry with a count.
3. Bucket the contexts by seed. Split oversized buckets on progressively longer substrings of their
   windows, until each bucket is small or contains only duplicates.
4. Sort each bucket, scan it for maximal repeats, and join those back to their positions.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import Columns, flat_map_rows, map_groups, apply_row_udf
from starshelf.llm.frames import digest, stored, utf8, with_struct_fields
from starshelf.llm.suffix_array import (
    Repeat,
    find_anchors,
    find_periodic_anchors,
    maximal_repeats,
    seed_length,
)
from starshelf.operators.frames import aggregate, union_all, unique_column_name
from starshelf.operators.joins import skew_join
from starshelf.operators.ordering import first_per_group
from starshelf.sources.scratch import release

MIN_LENGTH = 200
BUCKET_ROWS = 512

_MAX_MIN_LENGTH = 30_000
_BAND_SPLIT_FACTOR = 12
_CONTEXT_BATCH_SIZE = 16_384
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class SuffixIndex(NamedTuple):
    """Index of the repeated anchors in a corpus.

    Attributes:
        places: ``(text_key, copies, place, times, period, context)`` for the anchors of each
            distinct text. A row represents ``times`` anchors, spaced ``period`` bytes apart.
        entries: ``(bucket, context, copies, before, suffix)``, in buckets of bounded size.
        tables: the materialized tables backing both DataFrames.
    """

    places: DataFrame
    entries: DataFrame
    tables: list[DataFrame]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    text: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that repeats anywhere in the corpus.

    Adds ``removed_spans``, the maximal ``[start, end)`` byte ranges removed from the UTF-8 text,
    and ``kept``, the remaining bytes. All occurrences are removed, including overlapping ones, and
    duplicate rows count as repeats. Null text is treated as empty. All rows and other columns are
    preserved; existing columns with the same names as the new ones are overwritten.
    """
    return _with_deduplicated_content(
        docs, min_length, text, bucket_rows, _remove_spans_as_bytes, "binary"
    )


def strip_repeated_text(
    docs: DataFrame, min_length: int = MIN_LENGTH, text: str = "text"
) -> DataFrame:
    """Replace each text with what :func:`remove_repeats` keeps, preserving all rows and columns.

    A character is dropped entirely if any of its bytes is removed. Null text becomes empty.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    deduplicated = _with_deduplicated_content(
        packed, min_length, "text", BUCKET_ROWS, _remove_spans_as_text, "string"
    )
    return deduplicated.withColumn(
        "row", F.col("row").withField(text, deduplicated.kept)
    ).select("row.*")


def key_texts_by_digest(
    docs: DataFrame, text: str, *extra_columns: Column
) -> DataFrame:
    """Return ``(text_key, data)``: each row's UTF-8 bytes, keyed by digest rather than by id."""
    return docs.select(
        digest(utf8(text)).alias("text_key"), utf8(text).alias("data"), *extra_columns
    )


def build_index(texts: DataFrame, min_length: int, bucket_rows: int) -> SuffixIndex:
    """Index all repeats of at least ``min_length`` bytes in :func:`key_texts_by_digest` output."""
    if not 0 < min_length <= _MAX_MIN_LENGTH:
        raise ValueError(
            f"the minimum length must be from 1 to {_MAX_MIN_LENGTH} bytes"
        )
    repeated_anchors = _find_repeated_anchors(texts, min_length)
    # Deduplicate texts before the shuffle to avoid hot keys in both the shuffle and the join.
    sources = first_per_group(texts, ["text_key"], ["text_key"]).join(
        repeated_anchors, "text_key"
    )
    schema = (
        "text_key binary, copies bigint, place int, times int, period int,"
        " context binary, before binary, suffix binary"
    )
    positions = stored(
        flat_map_rows(sources, "data", partial(_extract_contexts, min_length), schema)
    )
    release(repeated_anchors)
    contexts = aggregate(
        positions, ["context", "before", "suffix"], "sum(copies * times) AS copies"
    )
    entries, tables = _assign_bounded_buckets(contexts, min_length, bucket_rows)
    return SuffixIndex(
        positions.drop("before", "suffix"), entries, [positions, *tables]
    )


def scan_buckets(
    entries: pa.RecordBatch, borders: np.ndarray, min_length: int
) -> Iterator[Repeat]:
    """Yield the maximal repeats in a batch of complete buckets. Members index into ``entries``."""
    left_contexts, suffixes, copies = (
        entries[c].to_pylist() for c in ("before", "suffix", "copies")
    )
    for start, end in zip(borders.tolist(), borders[1:].tolist()):
        # Include a duplicated context twice so that it is detected as a repeat of itself.
        rows = [row for row in range(start, end) for _ in range(min(copies[row], 2))]
        if len(rows) > 1:
            bucket_contexts = [left_contexts[row] for row in rows], [
                suffixes[row] for row in rows
            ]
            for left, right, members in maximal_repeats(*bucket_contexts, min_length):
                yield Repeat(left, right, [rows[member] for member in members])


def _find_repeated_anchors(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each distinct text's ``anchors`` with a duplicate seed, and its ``copies`` count."""
    schema = "text_key binary, seed bigint, anchor bigint"
    anchors = stored(
        flat_map_rows(texts, "data", partial(_list_anchors, min_length), schema)
    )
    repeated_seeds = stored(
        anchors.groupBy("seed").count().filter("count > 1").select("seed")
    )
    anchors_by_text = aggregate(
        skew_join(anchors, repeated_seeds, "seed", "left_semi"),
        ["text_key"],
        "sort_array(collect_set(anchor)) AS anchors",
        "count(*) DIV size(collect_set(anchor)) AS copies",
    )
    anchors_by_text = stored(anchors_by_text)
    release(anchors, repeated_seeds)
    return anchors_by_text


def _list_anchors(min_length: int, texts: pa.RecordBatch) -> Iterator[Columns]:
    """Yield anchors bit-packed as position, left and right context lengths, and a periodic flag.

    Only the last anchor of a periodic run is emitted. It represents every anchor in the run.
    """
    batches = [np.empty((3, 0), np.int64)]
    for row, data in enumerate(texts["data"].to_pylist()):
        for anchors in find_anchors(data, min_length):
            position, seed, start, end = anchors
            is_periodic = find_periodic_anchors(data, anchors)
            packed = (
                position << 32
                | (position - start) << 16
                | (end - position) << 1
                | is_periodic
            )
            should_emit = np.append(~(is_periodic[:-1] & is_periodic[1:]), True)
            batches.append(
                np.array([np.full(len(seed), row), seed, packed])[:, should_emit]
            )
    rows, seeds, packed = np.ascontiguousarray(np.concatenate(batches, axis=1))
    yield texts["text_key"].take(rows), seeds, packed


def _extract_contexts(min_length: int, sources: pa.RecordBatch) -> Iterator[Columns]:
    texts = sources["data"].to_pylist()
    text_metadata = sources.select(["text_key", "copies"])
    packed = np.asarray(sources["anchors"].flatten())
    rows = np.arange(len(texts)).repeat(sources["anchors"].value_lengths())
    positions = packed >> 32
    left_lengths = packed >> 16 & 0xFFFF
    right_lengths = packed >> 1 & 0x7FFF
    # Consecutive anchors have adjacent windows, so a periodic anchor's period is its window count.
    periods = left_lengths + right_lengths - min_length + 1
    run_lengths = np.where(packed & 1, np.diff(positions, prepend=0) // periods, 1)
    runs = np.array(
        [positions - (run_lengths - 1) * periods, run_lengths, periods], np.int32
    )
    context_bounds = np.column_stack(
        [rows, positions - left_lengths, positions, positions + right_lengths]
    )
    for offset in range(0, len(context_bounds), _CONTEXT_BATCH_SIZE):
        batch = slice(offset, offset + _CONTEXT_BATCH_SIZE)
        digests, left_contexts, suffixes = [], [], []
        for row, start, position, end in context_bounds[batch].tolist():
            digests.append(blake2b(texts[row][start:end], digest_size=16).digest())
            left_contexts.append(texts[row][start:position][::-1])
            suffixes.append(texts[row][position:end])
        yield *text_metadata.take(rows[batch]).columns, *runs[
            :, batch
        ], digests, left_contexts, suffixes


def _assign_bounded_buckets(
    contexts: DataFrame, min_length: int, bucket_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign equal windows the same ``bucket``, splitting oversized buckets into narrower bands."""
    widths = [1]
    while widths[0] <= min_length - seed_length(min_length):
        widths.insert(0, widths[0] * _BAND_SPLIT_FACTOR)
    finalized, tables = [], []
    for width in widths:
        banded = stored(_split_into_bands(contexts, min_length, width))
        content_hash = "xxhash64(before, suffix)"
        bucket_sizes = aggregate(
            banded,
            ["bucket"],
            "count(*) AS size",
            f"min({content_hash}) = max({content_hash}) AS is_uniform",
        )
        oversized = stored(bucket_sizes.filter(f"size > {max(bucket_rows, 1):d}"))
        tables += [banded, oversized]
        if not oversized.count():
            finalized.append(banded)
            break
        flagged = skew_join(banded, oversized, "bucket", "left")
        needs_split = F.expr(f"is_uniform <=> false AND {width} > 1")
        # Entries in a uniform bucket are known duplicates, so they do not need to be co-located.
        finalized.append(
            flagged.filter(~needs_split).selectExpr(
                "IF(is_uniform, xxhash64(bucket, context), bucket) AS bucket",
                "IF(is_uniform, size, copies) AS copies",
                "context",
                "before",
                "suffix",
            )
        )
        contexts = flagged.filter(needs_split)
    return union_all(finalized), tables


def _split_into_bands(contexts: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split each context's windows into bands by how far before the anchor they start.

    All windows in a band contain the bytes from ``near`` before the anchor to ``min_length - far``
    after it. Those bytes form the bucket key; for the widest band they are the seed.
    """
    max_offset = min_length - seed_length(min_length)
    bands = f"sequence(({min_length} - length(suffix)) DIV {width}, length(before) DIV {width})"
    shared_bytes = f"substr(before, 1, near), substr(suffix, 1, {min_length} - far)"
    return (
        contexts.selectExpr(
            "context", "copies", "before", "suffix", f"explode({bands}) AS band"
        )
        .selectExpr("*", f"int(band * {width}) AS near")
        .selectExpr("*", f"least(near + {width - 1}, {max_offset}) AS far")
        .selectExpr(
            f"xxhash64({width}, near, {shared_bytes}) AS bucket",
            "context",
            "copies",
            "substr(before, 1, far) AS before",
            f"substr(suffix, 1, {min_length} - near) AS suffix",
        )
    )


def _compute_repeat_extents(
    min_length: int, entries: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    """Yield the maximum left and right extent of each context's repeats.

    Every repeat contains the anchor, so their union is contiguous.
    """
    left_extents = [0] * len(entries)
    right_extents = [0] * len(entries)
    for left, right, members in scan_buckets(entries, borders, min_length):
        for row in members:
            left_extents[row], right_extents[row] = max(left_extents[row], left), max(
                right_extents[row], right
            )
    rows = np.flatnonzero(right_extents)
    yield entries["context"].take(rows), *np.array(
        [left_extents, right_extents], np.int32
    )[:, rows]


def _find_repeated_spans(
    texts: DataFrame, min_length: int, bucket_rows: int
) -> DataFrame:
    """Return ``(text_key, spans)`` for each text that contains a repeat."""
    index = build_index(texts, min_length, bucket_rows)
    compute_extents = partial(_compute_repeat_extents, min_length)
    extents = map_groups(
        index.entries,
        ["bucket"],
        compute_extents,
        "context binary, back int, ahead int",
    )
    extents = stored(
        aggregate(extents, ["context"], "max(back) AS back", "max(ahead) AS ahead")
    )
    intervals = skew_join(index.places, extents, "context").selectExpr(
        "text_key",
        "place - back AS start",
        "place + (times - 1) * period + ahead AS end",
    )
    window_prefix = (
        "PARTITION BY text_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    runs = intervals.selectExpr(
        "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS after_gap"
    )
    runs = runs.selectExpr(
        "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS run"
    )
    spans = aggregate(
        runs, ["text_key", "run"], "min(start) AS start", "max(end) AS end"
    )
    spans = stored(
        aggregate(spans, ["text_key"], "sort_array(collect_list(struct(start, end)))")
    )
    release(extents, *index.tables)
    return spans


def _with_deduplicated_content(
    docs: DataFrame,
    min_length: int,
    text: str,
    bucket_rows: int,
    remove_spans: Callable,
    return_type: str,
) -> DataFrame:
    join_key = unique_column_name("text_key", docs)
    spans_column = unique_column_name("spans", docs)
    spans = _find_repeated_spans(
        key_texts_by_digest(docs, text), min_length, bucket_rows
    ).toDF(join_key, spans_column)
    joined = skew_join(
        docs.withColumn(join_key, digest(utf8(text))), spans, join_key, "left"
    )
    removed_spans = F.coalesce(spans_column, F.array().cast(_SPANS_TYPE))
    deduplicated = apply_row_udf(
        lambda: remove_spans,
        return_type,
        utf8(text),
        removed_spans["start"],
        removed_spans["end"],
    )
    record = F.struct(removed_spans.alias("removed_spans"), deduplicated.alias("kept"))
    return with_struct_fields(joined, record).drop(join_key, spans_column)


def _slices_outside_spans(
    data: bytes, starts: list[int], ends: list[int]
) -> Iterator[bytes]:
    return (data[low:high] for low, high in zip([0, *ends], [*starts, len(data)]))


def _remove_spans_as_bytes(data: bytes, starts: list[int], ends: list[int]) -> bytes:
    return b"".join(_slices_outside_spans(data, starts, ends))


def _remove_spans_as_text(data: bytes, starts: list[int], ends: list[int]) -> str:
    return "".join(
        part.decode(errors="ignore")
        for part in _slices_outside_spans(data, starts, ends)
    )
