"""Near-duplicate embedding detection using product quantisation and an exact cosine rerank.

Each distinct vector is assigned to one inverted list as a quantised residual, and probes its
nearest lists. Lookup tables give its distance to each code in those lists. A pair is reranked
unless that distance exceeds the threshold distance by more than the code's quantisation error, so
this filter has no false negatives. A match is missed only if neither vector probes the other's
list.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import Columns, apply_batch_udf
from starshelf.llm.frames import stored, stratified_sample, with_struct_fields
from starshelf.llm.quantizer import ProductQuantizer, fit_quantizer, normalise_vectors
from starshelf.llm.tiles import (
    TILE_ROWS,
    map_tiles,
    reduce_to_star_edges,
    with_components,
)
from starshelf.operators.frames import aggregate
from starshelf.operators.joins import skew_join
from starshelf.sources.scratch import release

SAMPLE_VECTORS = 20_000
TARGET_RECALL = 0.99

_SAMPLES_PER_LIST = 16
_EPSILON = 1e-6
_IS_COMPARABLE = (
    "coalesce(scope IS NOT NULL AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> abs(x) < double('inf')), false)"
)


def cluster_embeddings(
    df: DataFrame,
    min_cosine: float,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    within: str | None = None,
    recall: float = TARGET_RECALL,
    sample_vectors: int = SAMPLE_VECTORS,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, expected_recall)`` for every input row.

    Rows are linked if their double-precision cosine similarity is at least ``min_cosine``. They
    must have the same dimension and, if ``within`` names a column, the same non-null value in it.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    ``component_id`` is the smallest non-null id in the row's connected component, and ``kept`` is
    true if that is the row's own id. Duplicates are searched once, linked to each other and all
    returned. Other columns are not read.

    The index is fitted on at most ``sample_vectors`` vectors, but every vector is indexed. It uses
    enough probes to reach the target ``recall`` for pairs exactly at the threshold; recall is
    higher for closer pairs. ``expected_recall`` is the recall at the threshold, measured on a
    held-out part of the sample.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    df = df.select(
        F.col(id_col).alias("vec_id"),
        F.col(embedding_col).alias("vector"),
        (F.col(within) if within else F.lit("")).cast("string").alias("scope"),
    )
    comparable = df.filter(_IS_COMPARABLE)
    unique_vectors = aggregate(comparable, ["scope", "vector"], "count(*) AS copies")
    unique_vectors = stored(
        unique_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    clusters = df.filter(f"NOT {_IS_COMPARABLE}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    index = _fit_index(unique_vectors, min_cosine, recall, sample_vectors, seed)
    if index is not None:
        edges = _search_similar_vectors(unique_vectors, index, min_cosine, tile_rows)
        degrees = aggregate(edges, ["source"], "sum(n_links) AS found").toDF(
            "node", "found"
        )
        nodes = unique_vectors.join(degrees, "node", "left")
        members = skew_join(comparable, nodes, ["scope", "vector"]).selectExpr(
            "vec_id", "node", "copies - 1 + coalesce(found, 0) AS n_links"
        )
        clusters = clusters.union(
            with_components(members, edges, "vec_id").select(*clusters.columns)
        )
        release(edges)
    release(unique_vectors)
    return clusters.withColumns(
        {
            "kept": F.expr("vec_id <=> component_id"),
            "expected_recall": F.lit(index.expected_recall if index else 1.0),
        }
    )


def _fit_index(
    unique_vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_vectors: int,
    seed: int,
) -> ProductQuantizer | None:
    """Fit an index with 2 * sqrt(largest scope size) inverted lists, capped by the sample size."""
    sample = stratified_sample(
        unique_vectors.select("vector"), None, sample_vectors, seed
    )
    if not sample:
        return None
    max_scope_size = (
        unique_vectors.groupBy("scope").count().agg(F.max("count")).first()[0]
    )
    n_lists = max(
        1, min(2 * math.isqrt(max_scope_size), len(sample) // _SAMPLES_PER_LIST)
    )
    return fit_quantizer(
        [row.vector for row in sample], n_lists, min_cosine, recall, seed
    )


def _search_similar_vectors(
    unique_vectors: DataFrame,
    index: ProductQuantizer,
    min_cosine: float,
    tile_rows: int,
) -> DataFrame:
    """Return an edge to the local root (``target``) and a link count per tile and linked node."""

    def encode(vectors: list[list[float]]) -> list[tuple]:
        probed, codes, errors = index.encode(normalise_vectors(vectors, index.width))
        return list(zip(probed.tolist(), map(bytes, codes), errors.tolist()))

    return_type = "struct<probed: array<int>, code: binary, error: double>"
    encoded = stored(
        with_struct_fields(
            unique_vectors,
            apply_batch_udf(lambda: encode, return_type, F.col("vector")),
        )
    )
    entries = encoded.selectExpr(
        "*", "size(vector) AS length", "explode(probed) AS list_number"
    )
    edges = map_tiles(
        entries.selectExpr("*", "list_number = probed[0] AS is_resident"),
        ["scope", "length", "list_number"],
        partial(_links_in_tiles, index, min_cosine),
        "source bigint, target bigint, n_links bigint",
        tile_rows,
    )
    edges = stored(edges)
    release(encoded)
    return edges


def _links_in_tiles(
    index: ProductQuantizer,
    min_cosine: float,
    tiles: pa.RecordBatch,
    borders: np.ndarray,
) -> Iterator[Columns]:
    for start, end in zip(borders, borders[1:]):
        tile = tiles[start:end]
        n_indexed = tile["is_visiting"].false_count
        if not 0 < n_indexed < len(tile):
            continue
        left, right = _find_similar_pairs(index, min_cosine, tile, n_indexed)
        nodes = np.asarray(tile["node"])
        copies = np.asarray(tile["copies"])
        probed = _to_matrix(tile["probed"])
        # Deduplicate pairs: vectors that probe each other's lists are compared twice.
        is_mutual = (probed[left] == probed[right, :1]).any(axis=1)
        keep_mask = ~is_mutual | (nodes[left] < nodes[right])
        left, right = left[keep_mask], right[keep_mask]
        if len(left):
            sources, roots = reduce_to_star_edges(nodes[left], nodes[right])
            endpoints = np.searchsorted(sources, nodes[np.r_[left, right]])
            yield sources, roots, np.bincount(
                endpoints, copies[np.r_[right, left]]
            ).astype(np.int64)


def _find_similar_pairs(
    index: ProductQuantizer, min_cosine: float, tile: pa.RecordBatch, n_indexed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of (indexed, query) pairs passing the PQ filter and exact cosine check."""
    vectors = _to_matrix(tile["vector"]).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors, axis=1)
    queries = (vectors / norms[:, None])[n_indexed:, : index.width]
    queries = np.pad(queries, [(0, 0), (0, index.width - queries.shape[1])])
    codes = np.frombuffer(b"".join(tile["code"][:n_indexed].to_pylist()), np.uint8)
    approx_distances = index.distances(
        queries, tile["list_number"][0].as_py(), codes.reshape(n_indexed, -1)
    )
    max_distances = (
        math.sqrt(2 - 2 * min_cosine) + np.asarray(tile["error"][:n_indexed]) + _EPSILON
    )
    is_candidate = approx_distances <= max_distances[:, None]

    rows, columns = (np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0))
    query_rows = columns + n_indexed
    cosines = (
        vectors[rows] @ vectors[query_rows].T / np.outer(norms[rows], norms[query_rows])
    )
    left, right = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    return rows[left], query_rows[right]


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)
