"""NumPy idioms for ragged data and 64-bit hashes, used inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one-to-one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """One hash for each row of equally shaped integer columns."""
    hashes = np.full(columns[0].shape, GOLDEN_GAMMA, np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """The group of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by where the last one ends."""
    starts = np.zeros(len(columns[0]) + 1, bool)
    starts[[0, -1]] = True
    for column in columns:
        starts[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(starts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges that each weigh less than ``limit`` plus their last row."""
    return pairwise(run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist())


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
