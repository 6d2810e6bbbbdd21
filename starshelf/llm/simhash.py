"""64-bit SimHash fingerprints by bitwise majority vote on feature hashes (Charikar, STOC 2002)."""

from collections.abc import Iterable
from itertools import repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BITS = 64
HASH_SEED = 42

# Row b holds +1 for each set bit of byte b and -1 for each unset bit, least significant bit first.
_SIGNS = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)


def simhash(features: Iterable[bytes], weights: np.ndarray | None = None) -> int:
    """Compute a SimHash, setting each bit by weighted majority vote of the features' XXH64 hashes.

    Weights must be whole numbers so that the result doesn't depend on feature order. Returns a
    signed 64-bit integer, which is 0 if there are no features.
    """
    hashes = np.fromiter(map(xxh64_intdigest, features, repeat(HASH_SEED)), "<u8")
    byte_histograms = [
        np.bincount(lane, weights, 256)
        for lane in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    votes = np.array(byte_histograms) @ _SIGNS
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little"), "little", signed=True
    )


def to_signed_int64(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed bigint."""
    return bits - (bits >> (BITS - 1) << BITS)


def as_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for duplicates, about 0.5 for unrelated inputs."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS
