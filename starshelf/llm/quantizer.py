"""Inverted lists with product-quantised residuals (Jegou, Douze and Schmid, TPAMI 2011)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_DIMENSIONS_PER_SUBSPACE = 8
_MAX_ITERATIONS = 25
_CONVERGENCE_TOLERANCE = 0.005
_CALIBRATION_PAIRS = 4_000
_HOLDOUT_MODULUS = 5
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ index for unit vectors. Its size is bounded by the training sample.

    Attributes:
        centroids: the centroid of each inverted list.
        codebooks: up to 256 residual centroids per subspace.
        probes: the number of nearest inverted lists searched per vector.
        expected_recall: the recall with this many probes for pairs exactly at the threshold.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int
    expected_recall: float

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's probe lists (nearest first), residual code and quantisation error."""
        list_ids = _squared_distances(vectors, self.centroids).argsort(axis=1)[
            :, : self.probes
        ]
        residuals = _split_subspaces(vectors - self.centroids[list_ids[:, 0]])
        codes = np.array(
            [
                _nearest_centroids(*subspace)
                for subspace in zip(residuals, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        errors = np.sqrt(((residuals - decoded) ** 2).sum(axis=(0, 2)))
        return list_ids, codes.T.astype(np.uint8), errors

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return distances from a list's encoded vectors (rows) to exact queries (columns)."""
        residuals = _split_subspaces(queries - self.centroids[list_id])
        squared_dists = np.zeros((len(codes), len(queries)))
        for residual, codebook, code in zip(residuals, self.codebooks, codes.T):
            squared_dists += _squared_distances(codebook, residual)[code]
        return np.sqrt(np.maximum(squared_dists, 0))


def normalise_vectors(
    vectors: Sequence[Sequence[float]], width: int | None = None
) -> np.ndarray:
    """L2-normalise finite, non-zero vectors, then truncate or zero-pad them to ``width``."""
    normalised = np.zeros((len(vectors), width or len(vectors[0])))
    for row, vector in zip(normalised, vectors):
        vector = np.asarray(vector, dtype=float)
        vector = vector / np.abs(vector).max()
        row[: len(vector)] = (vector / np.sqrt(vector @ vector))[: len(row)]
    return normalised


def fit_quantizer(
    sample: Sequence[Sequence[float]],
    n_lists: int,
    min_cosine: float,
    recall: float,
    seed: int,
) -> ProductQuantizer:
    """Fit centroids and codebooks with k-means, and pick the fewest probes that reach ``recall``.

    The index dimension is based on the sample's median dimension. Truncating longer vectors can
    only reduce distances, so a distance in the index remains a lower bound.
    """
    rng = np.random.default_rng(seed)
    n_subspaces = -(
        -int(np.median([len(vector) for vector in sample])) // _DIMENSIONS_PER_SUBSPACE
    )
    vectors = normalise_vectors(sample, n_subspaces * _DIMENSIONS_PER_SUBSPACE)
    # Calibrate on held-out data: training vectors lie closer to their centroids than unseen ones.
    held_out, training = np.split(vectors, [len(vectors) // _HOLDOUT_MODULUS])
    centroids = _k_means(training, n_lists, rng)
    residuals = _split_subspaces(
        vectors - centroids[_nearest_centroids(vectors, centroids)]
    )
    codebooks = np.array(
        [_k_means(residual, _CODEBOOK_SIZE, rng) for residual in residuals]
    )
    probe_counts = _count_required_probes(
        held_out if len(held_out) else training, centroids, min_cosine, rng
    )
    probes = int(np.quantile(probe_counts, recall, method="higher"))
    return ProductQuantizer(
        centroids, codebooks, probes, float((probe_counts <= probes).mean())
    )


def _count_required_probes(
    vectors: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Generate pairs at exactly the cosine threshold and count the probes needed to find each."""
    originals = rng.choice(vectors, _CALIBRATION_PAIRS)
    orthogonal = rng.normal(size=originals.shape)
    orthogonal -= originals * (orthogonal * originals).sum(axis=1, keepdims=True)
    rotated = min_cosine * originals + np.sqrt(1 - min_cosine**2) * normalise_vectors(
        orthogonal
    )
    original_dists, rotated_dists = (
        _squared_distances(side, centroids) for side in (originals, rotated)
    )

    def rank(query_dists: np.ndarray, target_dists: np.ndarray) -> np.ndarray:
        target_list_ids = target_dists.argmin(axis=1, keepdims=True)
        return (
            query_dists <= np.take_along_axis(query_dists, target_list_ids, axis=1)
        ).sum(axis=1)

    return np.minimum(
        rank(original_dists, rotated_dists), rank(rotated_dists, original_dists)
    )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, _DIMENSIONS_PER_SUBSPACE).transpose(
        1, 0, 2
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    vectors = vectors.astype(np.float32)
    centroids = rng.choice(vectors, min(n_clusters, len(vectors)), replace=False)
    previous_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        loss = ((vectors - centroids[labels]) ** 2).sum()
        if loss >= previous_loss * (1 - _CONVERGENCE_TOLERANCE):
            break
        previous_loss = loss
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, axis, len(centroids)) for axis in vectors.T]
        )
        centroids = np.where(sizes, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids.astype(float)
