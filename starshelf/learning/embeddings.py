"""Builds product embeddings from co-occurrence and finds each product's nearest neighbours.

A product's *contexts* are its reviewers, its related products, and itself. Random vectors are
averaged alternately over products and contexts, which is subspace iteration toward the leading
singular vectors of the product-context matrix. Reviewers supply the signal for unlinked products.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import skew_join, spread_join
from starshelf.operators.ordering import number_rows, top_per_group
from starshelf.sources.scratch import eager_shuffle_cleanup, materialize, release
from starshelf.sources.sizes import repartition_if_small
from starshelf.sources.tables import Table
from starshelf.warehouse.flatten import flatten_related
from starshelf.warehouse.model import Staging

PRODUCT_VECTORS = Table("product_vectors", ("asin string", "vector array<float>"))

DIMENSIONS = 32
RECALL_SAMPLE_SIZE = 200

_VECTOR_COLUMNS = [f"x{dim}" for dim in range(DIMENSIONS)]


def product_vectors(staging: Staging, passes: int = 3) -> DataFrame:
    """Compute a unit ``vector`` for each known asin. More ``passes`` favour coarser similarity.

    Each step is materialized and the previous one released, so only one is retained on disk.
    """
    mean_exprs = [f"float(sum({c}) / count(*)) AS {c}" for c in _VECTOR_COLUMNS]
    sign_exprs = (
        f"2 * getbit(context, {bit}) - 1 AS {c}"
        for bit, c in enumerate(_VECTOR_COLUMNS)
    )
    with eager_shuffle_cleanup(staging.catalog.sparkSession):
        contexts = _product_contexts(staging)
        vectors = materialize(
            aggregate(contexts.selectExpr("asin", *sign_exprs), ["asin"], *mean_exprs)
        )
        for join_key, group_key in [("asin", "context"), ("context", "asin")] * passes:
            joined = skew_join(contexts, vectors, join_key)
            previous, vectors = vectors, materialize(
                aggregate(joined, [group_key], *mean_exprs)
            )
            release(previous)
    release(contexts)

    centroid = vectors.selectExpr(
        *(f"avg({c}) AS {c}" for c in _VECTOR_COLUMNS)
    ).first()
    centred = vectors.selectExpr(
        "asin", *(f"{c} - {centroid[c] or 0!r}D AS {c}" for c in _VECTOR_COLUMNS)
    )
    norm_expr = f"greatest(sqrt({' + '.join(f'{c} * {c}' for c in _VECTOR_COLUMNS)}), 1e-12) AS length"
    unit_components = ", ".join(f"float({c} / length)" for c in _VECTOR_COLUMNS)
    return centred.selectExpr("*", norm_expr).selectExpr(
        "asin", f"array({unit_components}) AS vector"
    )


def _product_contexts(staging: Staging) -> DataFrame:
    """Return distinct ``(asin, context)`` pairs. A context's hash bits form its random vector."""
    known_asins = staging.known_asins
    reviewers = staging.ratings.where("user_id != ''")
    links = flatten_related(staging.catalog).where("related_asin IS NOT NULL")
    pairs = union_all(
        [
            reviewers.selectExpr("asin", "xxhash64('user', user_id) AS context"),
            links.selectExpr("asin", "xxhash64('product', related_asin) AS context"),
            known_asins.selectExpr("asin", "xxhash64('product', asin) AS context"),
        ]
    )
    return materialize(spread_join(pairs, known_asins, "asin", "left_semi").distinct())


def nearest_neighbours(
    vectors: DataFrame, length: int = 10, num_orderings: int = 6, block_size: int = 500
) -> DataFrame:
    """Return each asin's approximate nearest neighbours as ``(pos, similar_asin, similarity)``.

    Sorting by the signs of the coordinates places similar vectors close together. Each of several
    such orderings is split into fixed-size blocks, regardless of skew, and neighbours are ranked
    by cosine similarity within each block. The cost is therefore linear in the number of products.
    """
    rng = np.random.default_rng(0)

    def build_sign_hash_expr() -> str:
        dims = rng.permutation(DIMENSIONS).tolist()
        return f"aggregate(array{tuple(dims)}, 0L, (code, i) -> 2 * code + int(vector[i] > 0))"

    def find_block_neighbours(block: pd.DataFrame) -> pd.DataFrame:
        asins = block["asin"].to_numpy()
        matrix = np.stack(block["vector"]).astype("float64")
        similarities = (matrix @ matrix.T).round(6)
        np.fill_diagonal(similarities, -np.inf)
        k = min(length, len(asins) - 1)
        top_indices = np.argpartition(-similarities, k, axis=1)[:, :k]
        return pd.DataFrame(
            {
                "asin": asins.repeat(k),
                "similar_asin": asins[top_indices.ravel()],
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
        )

    hash_exprs = ", ".join(build_sign_hash_expr() for _ in range(num_orderings))
    hashed = vectors.selectExpr(
        "*", f"posexplode(array({hash_exprs})) AS (ordering, code)"
    )
    blocks = number_rows(hashed, ["ordering", "code", "asin"]).selectExpr(
        "asin", "vector", "ordering", f"(pos - 1) DIV {block_size:d} AS block"
    )
    candidates = (
        repartition_if_small(blocks, "ordering", "block")
        .groupBy("ordering", "block")
        .applyInPandas(
            find_block_neighbours, "asin string, similar_asin string, similarity double"
        )
    )
    unique_pairs = aggregate(
        candidates, ["asin", "similar_asin"], "max(similarity) AS similarity"
    )
    top_k = top_per_group(
        unique_pairs, ["asin"], [F.desc("similarity"), "similar_asin"], length
    )
    return top_k.select("asin", "pos", "similar_asin", "similarity")


def measure_recall(
    vectors: DataFrame, neighbours: DataFrame, length: int = 10
) -> DataFrame:
    """Return an ``EVALUATION`` row with the recall of ``neighbours`` against an exact search.

    Up to ``RECALL_SAMPLE_SIZE`` hash-sampled products are compared with all vectors in batches.
    """
    sample = vectors.orderBy(F.xxhash64("asin")).take(RECALL_SAMPLE_SIZE)
    asins = np.array([row.asin for row in sample], dtype=object)
    matrix = np.array([row.vector for row in sample])

    def compute_top_similarities(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        top_k = np.empty((len(asins), 0))
        for batch in batches:
            similarities = (
                matrix @ np.stack(batch["vector"]).astype("float64").T
            ).round(6)
            similarities[asins[:, None] == batch["asin"].to_numpy()] = -np.inf
            top_k = np.sort(np.hstack([top_k, similarities]))[:, -length:]
        if top_k.size:
            yield pd.DataFrame(
                {"asin": asins.repeat(top_k.shape[1]), "cosine": top_k.ravel()}
            )

    similarities = vectors.mapInPandas(
        compute_top_similarities, "asin string, cosine double"
    ).where("cosine >= -2")
    exact_top_k = top_per_group(similarities, ["asin"], [F.desc("cosine")], length)
    thresholds = aggregate(
        exact_top_k, ["asin"], "min(cosine) AS lowest", "count(*) AS wanted"
    )
    hit_counts = aggregate(
        thresholds.join(neighbours, "asin", "left"),
        ["asin", "wanted"],
        "count_if(similarity >= lowest - 1e-6) AS found",
    )
    return hit_counts.selectExpr(
        "'recall' AS metric",
        "sum(found) / sum(wanted) AS model",
        "1D AS baseline",
        "count(*) AS held_out",
    )
