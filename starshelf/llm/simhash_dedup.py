"""SimHash near-duplicate detection, using a range join on an embedding of segment popcounts.

A fingerprint is split into 32 two-bit segments, and each segment's popcount is one coordinate of a
point. Flipping a bit moves the point by one step, so the Manhattan distance between two points is
a lower bound on the Hamming distance between their fingerprints.

The axes are partitioned into ``max_distance // 2 + 1`` grids. Points within ``max_distance`` are at
most one step apart in at least one grid, so the range join compares each point with those in its
own cell and in the cells one step above. Candidate pairs that pass the Manhattan bound are verified
by exact Hamming distance. There are no false negatives. Documents with equal fingerprints are
joined as a single point.

With billions of points the cells would be too large, so a grid can also include blocks of the other
axes (see :func:`grid_axes`). This changes the candidate pairs, but never the resulting edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import Columns, apply_row_udf
from starshelf.llm.frames import digest, stored, utf8
from starshelf.llm.simhash import BITS, to_signed_int64, simhash
from starshelf.llm.tiles import (
    TILE_ROWS,
    map_tiles,
    meetings,
    reduce_to_star_edges,
    with_components,
)
from starshelf.operators.frames import unique_column_name
from starshelf.operators.ordering import first_per_group
from starshelf.sources.scratch import release

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_NUM_AXES = BITS // 2
_LOW_BITS_MASK = 0x5555_5555_5555_5555
# Probability that two random two-bit segments have the same popcount.
_AXIS_COLLISION_PROBABILITY = 3 / 8
# Shuffling a point into a cell costs very roughly as much as this many pairwise comparisons.
_COMPARISONS_PER_PROBE = 200
# Coordinates are encoded in unary (00, 01, 11), so Manhattan distance is the popcount of an XOR.
_GRID_POINT_SQL = (
    f"((node | shiftrightunsigned(node, 1)) & {_LOW_BITS_MASK})"
    f" | shiftleft(node & shiftrightunsigned(node, 1) & {_LOW_BITS_MASK}, 1)"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Two fingerprints share an edge if at most ``max_distance`` bits differ, and ``component_id`` is
    the smallest id in the row's connected component. Null ids are ignored, so it is null only if
    all ids in the component are null. Texts that are null or have no words get fingerprint 0 and
    are matched like any other. Other columns are not read.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    return groups.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and a digest of the text breaks ties.
    """
    row_key = unique_column_name("row_key", docs)
    keyed = docs.withColumn(
        row_key, digest(F.concat_ws("", F.to_json(F.array(doc_id)), text))
    )
    groups = _assign_duplicate_groups(
        keyed, shingle_words, max_distance, doc_id, text, row_key
    )
    representatives = first_per_group(
        groups, ["component"], [F.asc_nulls_last("doc_id"), row_key]
    )
    representative_keys = stored(representatives.select(row_key)).hint("merge")
    # Deduplicate rows before the only shuffle of the texts to avoid hot keys.
    return (
        first_per_group(keyed, [row_key], [row_key])
        .join(representative_keys, row_key)
        .drop(row_key)
    )


def shingle_fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of all word shingles, after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = data.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    return simhash(map(b" ".join, zip(*shifted)))


def grid_axes(max_distance: int, extra_blocks: int = 0) -> list[list[int]]:
    """Return the axes of each grid, such that matching points are within one step in some grid.

    This holds for at least one of the ``max_distance // 2 + 1`` groups of axes. The other axes are
    split into blocks, and excluding the right ``max_distance - 1`` blocks leaves at most one step.
    Each group therefore has one grid per combination of ``extra_blocks`` remaining blocks.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    axes, grids = np.arange(_NUM_AXES), set()
    for axis_group in np.array_split(axes, max_distance // 2 + 1):
        blocks = np.array_split(
            np.setdiff1d(axes, axis_group), max(max_distance - 1, 1) + extra_blocks
        )
        for selected_blocks in combinations(blocks, extra_blocks):
            grids.add(frozenset(map(int, chain(axis_group, *selected_blocks))))
    return sorted(map(sorted, grids))


def choose_extra_blocks(n_points: int, max_distance: int) -> int:
    """Choose ``extra_blocks``, increasing it while the comparisons saved outweigh extra probes."""

    def estimate_cost(extra_blocks: int) -> float:
        sizes = map(len, grid_axes(max_distance, extra_blocks))
        return sum(
            size
            * (_COMPARISONS_PER_PROBE + n_points * _AXIS_COLLISION_PROBABILITY**size)
            for size in sizes
        )

    extra_blocks = 0
    while estimate_cost(extra_blocks + 1) < estimate_cost(extra_blocks):
        extra_blocks += 1
    return extra_blocks


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    tile_rows: int = TILE_ROWS,
    extra_blocks: int = 0,
) -> DataFrame:
    """Return ``(source, target)`` edges that connect distinct ``node`` values within the distance.

    Each tile reduces its verified pairs to one edge per fingerprint.
    """
    probes = []
    for grid, axes in enumerate(grid_axes(max_distance, extra_blocks)):
        bits = [2 * axis + offset for axis in axes for offset in (0, 1)]
        mask = to_signed_int64(sum(1 << bit for bit in bits))
        for step in (0, *(to_signed_int64(1 << bit) for bit in bits)):
            probes.append(f"struct({grid} AS grid, {mask}L AS mask, {step}L AS step)")
    points = fingerprints.selectExpr("node", f"{_GRID_POINT_SQL} AS point")
    # A step sets the lowest unset bit of one segment.
    next_bits = f"~point & ({_LOW_BITS_MASK} | shiftleft(point, 1))"
    cell_assignments = (
        points.selectExpr("*", f"inline(array({', '.join(probes)}))")
        .filter(f"step & {next_bits} = step")
        .selectExpr(
            "grid", "point & mask | step AS cell", "node", "step = 0 AS is_resident"
        )
    )
    verify = partial(_verify_candidate_pairs, max_distance)
    return map_tiles(
        cell_assignments,
        ["grid", "cell"],
        verify,
        "source bigint, target bigint",
        tile_rows,
    )


def _verify_candidate_pairs(
    max_distance: int, tiles: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    nodes = np.asarray(tiles["node"])
    bits = nodes.view(np.uint64)
    points = (bits | bits >> 1) & _LOW_BITS_MASK | (
        bits & bits >> 1 & _LOW_BITS_MASK
    ) << 1
    for left, right in meetings(tiles, borders):
        in_range = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        left, right = left[in_range], right[in_range]
        distance = np.bitwise_count(bits[left] ^ bits[right])
        is_match = (0 < distance) & (distance <= max_distance)
        yield reduce_to_star_edges(nodes[left[is_match]], nodes[right[is_match]])


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    doc_id: str,
    text: str,
    *extra_columns: str,
) -> DataFrame:
    fingerprint = apply_row_udf(
        lambda: partial(shingle_fingerprint, shingle_words=shingle_words),
        "bigint",
        utf8(text),
    )
    members = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprint.alias("node"), *extra_columns
    )
    members = stored(members)
    distinct_nodes = stored(members.select("node").distinct())
    extra_blocks = choose_extra_blocks(distinct_nodes.count(), max_distance)
    edges = link_fingerprints(distinct_nodes, max_distance, extra_blocks=extra_blocks)
    groups = with_components(members, edges, "doc_id")
    release(members, distinct_nodes)
    return groups
