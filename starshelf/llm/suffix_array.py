"""Find maximal repeats in one bucket of a sparse enhanced suffix array.

The array holds the suffixes that start at *anchors*, which are selected by winnowing (Schleimer et
al., SIGMOD 2003). Each window of the minimum repeat length is anchored at the position of its
smallest *seed*, a hashed substring one third of the window's length. Equal windows select the same
anchor, so every long repeat passes through suffixes that begin with the same seed, and each seed's
partition of the array can be built independently. The traversal of longest common prefix (LCP)
intervals follows Abouelhoda, Kurtz and Ohlebusch (JDA, 2004).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from operator import eq
from typing import NamedTuple

import numpy as np

_POSITION_BITS = 18
_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E37_79B9_7F4A_7C15


class Anchors(NamedTuple):
    """Each anchor's position and seed, and the byte range of the windows that selected it."""

    place: np.ndarray
    seed: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Repeat(NamedTuple):
    """A substring from ``left`` bytes before an anchor to ``right`` after, and its occurrences."""

    left: int
    right: int
    members: list[int]


def seed_length(min_length: int) -> int:
    """Return a seed length that keeps both chance matches and the number of anchors low."""
    return max(min_length // 3, 1)


def find_anchors(data: bytes, min_length: int) -> Iterator[Anchors]:
    """Yield the anchors of all windows of ``min_length`` bytes, in batches of bounded size."""
    length = seed_length(min_length)
    for offset in range(0, len(data) - min_length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + min_length - 1]
        seeds = np.frombuffer(chunk, np.uint8).astype(np.uint64)
        for width, shift in _doubling_steps(length):
            seeds = (
                seeds[:-shift] * pow(_HASH_MULTIPLIER, width, 1 << 64) + seeds[shift:]
            )
        seeds *= _HASH_MULTIPLIER
        minimizers = seeds >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(seeds), dtype=np.uint64
        )
        for _, shift in _doubling_steps(min_length - length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1])
        first = np.append(0, changes + 1)
        last = np.append(changes, len(minimizers) - 1)
        position = (minimizers[first] & (1 << _POSITION_BITS) - 1).astype(np.int64)
        seed = seeds[position].view(np.int64)
        yield Anchors(
            offset + position, seed, offset + first, offset + last + min_length
        )


def find_periodic_anchors(data: bytes, anchors: Anchors) -> np.ndarray:
    """Return a mask of anchors whose context equals the previous anchor's, as in periodic text."""
    position, seed, start, end = anchors
    is_periodic = np.append(False, seed[1:] == seed[:-1])
    candidates = np.flatnonzero(is_periodic)
    if len(candidates):
        contexts, previous_contexts = (
            [
                (data[low:split], data[split:high])
                for low, split, high in bounds.T.tolist()
            ]
            for bounds in (
                np.array([start[idx], position[idx], end[idx]])
                for idx in (candidates, candidates - 1)
            )
        )
        is_periodic[candidates] = list(map(eq, contexts, previous_contexts))
    return is_periodic


def _doubling_steps(target_width: int) -> Iterator[tuple[int, int]]:
    """Yield the ``(width, shift)`` doubling steps that grow a window from 1 to ``target_width``."""
    width = 1
    while width < target_width:
        shift = min(width, target_width - width)
        yield width, shift
        width += shift


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(one), len(other))
    difference = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (difference.bit_length() + 7) // 8


def lcp_intervals(
    strings: Sequence[bytes], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the depth, first and last index of each LCP interval of sorted strings, bottom-up."""
    stack = []
    for last, depth in enumerate([*starmap(common_prefix, pairwise(strings)), -1]):
        first = last
        while stack and stack[-1][0] > depth:
            closed_depth, first = stack.pop()
            yield closed_depth, first, last
        if depth >= min_depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(
    left_contexts: Sequence[bytes], suffixes: Sequence[bytes], min_length: int
) -> Iterator[Repeat]:
    """Yield the repeats spanning the anchors that cannot be extended without losing an occurrence.

    ``suffixes`` holds the text starting at each anchor, and ``left_contexts`` the preceding text,
    reversed. An LCP interval of the suffix array is a set of occurrences that diverge to the right.
    These are extended to the left, up to each position where their preceding bytes differ.
    """
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffixes, left_contexts = [suffixes[entry] for entry in suffix_array], [
        left_contexts[entry] for entry in suffix_array
    ]
    for right, first, last in lcp_intervals(suffixes, 1):
        min_left = max(min_length - right, 0)
        candidate_ranks = (
            rank
            for rank in range(first, last + 1)
            if len(left_contexts[rank]) >= min_left
        )
        ranks = sorted(candidate_ranks, key=left_contexts.__getitem__)
        for left, low, high in lcp_intervals(
            [left_contexts[rank] for rank in ranks], min_left
        ):
            group = ranks[low : high + 1]
            # A group within a single child interval was already reported there as a longer repeat.
            if common_prefix(suffixes[min(group)], suffixes[max(group)]) == right:
                yield Repeat(left, right, [suffix_array[rank] for rank in group])
