"""SimHash fingerprints of weighted terms, and similarity search within a Hamming radius.

The search uses permuted block tables (Manku, Jain and Das Sarma, WWW 2007). The 64 bits are split
into ``radius + key_blocks`` blocks, so two fingerprints within the radius match on at least
``key_blocks`` whole blocks. There is one table per combination of that many blocks, keyed by the
bits its permutation moves to the front. Only fingerprints sharing a key in some table are compared.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import Columns, apply_row_udf
from starshelf.llm.frames import stored, utf8, with_struct_fields
from starshelf.llm.simhash import BITS, to_signed_int64, simhash
from starshelf.llm.tiles import TILE_ROWS, map_tiles, meetings
from starshelf.operators.frames import aggregate, unique_column_name
from starshelf.operators.joins import skew_join
from starshelf.sources.scratch import release

HAMMING_RADIUS = 3
KEY_BLOCKS = 3

_TERM_PATTERN = re.compile(r"\w+|[^\w\s]+")
_LONG_TERM_LENGTH = 10
_WEIGHT_UNIT = 16


def with_fingerprints(
    docs: DataFrame, text_col: str | Column = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace a bigint column with the :func:`term_fingerprint` of each full text.

    The fingerprint depends only on the text and is 0 for null, empty or blank text. All rows are
    preserved.
    """
    fingerprint = apply_row_udf(lambda: term_fingerprint, "bigint", utf8(text_col))
    return with_struct_fields(docs, F.struct(fingerprint.alias(output_col)))


def term_fingerprint(data: bytes) -> int:
    """Return the SimHash of a text's case-folded words and punctuation runs.

    A term's weight is its sublinear frequency, 1 + ln(count), times its length capped at ten.
    Length is a proxy for rarity, so fingerprints stay valid when the corpus changes.
    """
    counts = Counter(_TERM_PATTERN.findall(data.decode(errors="replace").casefold()))
    frequency = 1 + np.log(np.fromiter(counts.values(), float, len(counts)))
    length = np.minimum(
        np.fromiter(map(len, counts), float, len(counts)), _LONG_TERM_LENGTH
    )
    return simhash(map(str.encode, counts), np.rint(_WEIGHT_UNIT * frequency * length))


def similar_fingerprints(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    fingerprint_col: str = "fingerprint",
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(fingerprint, other, distance)`` per pair of distinct fingerprints in the radius.

    Each pair appears once, smaller fingerprint first. Input is deduplicated and nulls are ignored.
    """
    if radius < 0 or not 0 < key_blocks <= BITS - radius:
        raise ValueError(f"the radius and the key blocks must fit into {BITS} bits")
    block_masks = [
        sum(1 << bit for bit in bits.tolist())
        for bits in np.array_split(np.arange(BITS), radius + key_blocks)
    ]
    masks = [
        to_signed_int64(sum(subset)) for subset in combinations(block_masks, key_blocks)
    ]
    nodes = df.select(F.col(fingerprint_col).alias("node")).dropna().distinct()
    keys_sql = ", ".join(f"node & {mask}L" for mask in masks)
    entries = nodes.selectExpr(
        f"posexplode(array({keys_sql})) AS (table_number, key)",
        "node",
        "true AS is_resident",
    )
    return map_tiles(
        entries,
        ["table_number", "key"],
        partial(_pairs_in_radius, radius, masks),
        "fingerprint bigint, other bigint, distance int",
        tile_rows,
    )


def count_similar(
    df: DataFrame, radius: int = HAMMING_RADIUS, fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``n_similar``, the number of other rows with a fingerprint within the radius.

    Exact duplicates are counted without generating their pairs. A null fingerprint matches nothing.
    ``df`` is read twice, so its fingerprints should be materialized first.
    """
    counts = stored(df.groupBy(F.col(fingerprint_col).alias("other")).count().dropna())
    symmetric_pairs = similar_fingerprints(counts, radius, "other").selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (node, other)"
    )
    neighbour_counts = skew_join(symmetric_pairs, counts, "other").select(
        "node", "count"
    )
    join_key = unique_column_name("fingerprint", df)
    total_col = unique_column_name("similar", df)
    totals = aggregate(neighbour_counts.union(counts), ["node"], "sum(count) - 1").toDF(
        join_key, total_col
    )
    joined = skew_join(
        df.withColumn(join_key, F.col(fingerprint_col)),
        stored(totals),
        join_key,
        "left",
    )
    release(counts)
    return joined.withColumn("n_similar", F.coalesce(total_col, F.lit(0))).drop(
        join_key, total_col
    )


def _pairs_in_radius(
    radius: int, masks: list[int], tiles: pa.RecordBatch, borders: np.ndarray
) -> Iterator[Columns]:
    nodes = np.asarray(tiles["node"])
    tables = np.asarray(tiles["table_number"])
    for left, right in meetings(tiles, borders):
        diff_bits = nodes[left] ^ nodes[right]
        distance = np.bitwise_count(diff_bits.view(np.uint64))
        matches = np.flatnonzero((distance <= radius) & (nodes[left] < nodes[right]))
        # A pair can collide in several tables; emit it only from the first to avoid duplicates.
        for table, mask in enumerate(masks):
            matches = matches[
                (tables[left[matches]] <= table) | (diff_bits[matches] & mask != 0)
            ]
        yield nodes[left[matches]], nodes[right[matches]], distance[matches].astype(
            np.int32
        )
