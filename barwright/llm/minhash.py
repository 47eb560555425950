"""MinHash signatures using one-permutation hashing, and LSH banding.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing" (2017).
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from barwright.llm.arrays import hash_rows, group_indices

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets share a bucket when all ``rows`` values of a band match."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, miss_rate: float, max_bins: int) -> "Banding":
        """Return the most selective banding that fits in ``max_bins`` and meets ``miss_rate``.

        ``miss_rate`` is the maximum false negative rate for a pair at the threshold. The rate is
        much lower for more similar pairs.
        """
        for rows in range(max_bins, 0, -1):
            band_miss_prob = 1 - threshold**rows
            if band_miss_prob ** (max_bins // rows) <= miss_rate:
                bands = (
                    math.ceil(math.log(miss_rate, band_miss_prob))
                    if band_miss_prob
                    else 1
                )
                return cls(bands, rows)
        raise ValueError(
            f"{max_bins} bins cannot reach a miss rate of {miss_rate} at {threshold}"
        )

    def buckets(self, shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Return a row of ``bands`` bucket keys per non-empty set concatenated in ``shingles``."""
        signatures = compute_signatures(shingles, set_sizes, self.bands * self.rows)
        return hash_rows(*np.hsplit(signatures, self.rows)).view(np.int64) ^ np.arange(
            self.bands
        )


def compute_signatures(
    shingles: np.ndarray, set_sizes: np.ndarray, bins: int
) -> np.ndarray:
    """Return a signature of ``bins`` minima per non-empty hash set concatenated in ``shingles``.

    Each hash maps to one bin. Empty bins are densified: each follows its own fixed sequence of
    random probes and copies the first bin that was originally non-empty. The probability that two
    signatures agree in a given bin then equals the Jaccard similarity of their sets.
    """
    minima = np.full(len(set_sizes) * bins, _EMPTY_BIN)
    np.minimum.at(
        minima, group_indices(set_sizes) * bins + _bin_indices(shingles, bins), shingles
    )
    is_filled = minima != _EMPTY_BIN
    empty_indices = np.flatnonzero(~is_filled & np.repeat(set_sizes > 0, bins))
    columns = empty_indices % bins
    for attempt in count():
        if not len(empty_indices):
            return minima.reshape(len(set_sizes), bins)
        probes = _bin_indices(hash_rows(np.arange(bins) + attempt * bins), bins)
        source_indices = empty_indices + (probes - np.arange(bins))[columns]
        minima[empty_indices] = minima[source_indices]
        misses = np.flatnonzero(~is_filled[source_indices])
        empty_indices = empty_indices[misses]
        columns = columns[misses]


def _bin_indices(hashes: np.ndarray, bins: int) -> np.ndarray:
    return ((hashes >> 32) * bins >> 32).view(np.int64)
