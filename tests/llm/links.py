"""Reference connected-components search and fingerprint helpers for checking results."""

import numpy as np


def find_component_labels(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the minimum index in its component."""
    labels = [None] * len(adjacency)
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            node = stack.pop()
            if labels[node] is None:
                labels[node] = root
                stack += np.flatnonzero(adjacency[node]).tolist()
    return labels


def hamming_distances(fingerprints: list[int]) -> np.ndarray:
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits)


def clustered_fingerprints(seed: int) -> list[int]:
    """Return sorted, distinct fingerprints, many within a small Hamming distance of another."""
    rng = np.random.default_rng(seed)
    values = [0, 2**64 - 1, *rng.integers(2**64, size=30, dtype=np.uint64).tolist()]
    while len(values) < 400:
        bits_to_flip = rng.choice(64, rng.integers(1, 7), replace=False).tolist()
        values.append(
            values[rng.integers(len(values))] ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
