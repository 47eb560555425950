"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import deque

import numpy as np

from barwright.llm.arrays import sizes_to_offsets
from barwright.llm.words import RollingHash


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles ``(pattern_start, text_start, length)`` for two token hash sequences.

    Repeatedly marks the longest match among unmarked tokens until no match of at least
    ``min_match`` tokens remains. Ties are broken by earliest position in the pattern, then in the
    text. Each length takes one fingerprint scan, so a text of one repeated token costs no extra.
    """
    pattern_seq = _MarkedSequence(pattern)
    text_seq = _MarkedSequence(text)
    tiles, length = [], min(len(pattern), len(text))
    while length := _longest_match_length(pattern_seq, text_seq, min_match, length):
        tiles += _mark_matches(pattern_seq, text_seq, length)
        length = min(length - 1, int(np.count_nonzero(~pattern_seq.marked)))
    return tiles


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and fingerprints of all runs of ``length`` unmarked tokens."""
        marked_cumsum = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._rolling.at(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the run is entirely unmarked.

        No existing tile is shorter than this run, so any overlapping tile covers an endpoint.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    pattern: _MarkedSequence, text: _MarkedSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length, trying ``max_length`` first; 0 if none."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if _among(text.free_runs(length)[1], pattern.free_runs(length)[1]).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[tuple[int, int, int]]:
    pattern_starts, pattern_fingerprints = pattern.free_runs(length)
    text_starts, text_fingerprints = text.free_runs(length)
    in_pattern = _among(text_fingerprints, pattern_fingerprints)
    starts_by_fingerprint: dict[int, deque[int]] = {}
    for text_start, fingerprint in zip(
        text_starts[in_pattern], text_fingerprints[in_pattern], strict=True
    ):
        starts_by_fingerprint.setdefault(int(fingerprint), deque()).append(
            int(text_start)
        )

    tiles = []
    for pattern_start, fingerprint in zip(
        pattern_starts.tolist(), pattern_fingerprints.tolist(), strict=True
    ):
        candidates = starts_by_fingerprint.get(fingerprint)
        while candidates and pattern.is_free(pattern_start, length):
            text_start = candidates.popleft()
            pattern_span = slice(pattern_start, pattern_start + length)
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append((pattern_start, text_start, length))
    return tiles


def _among(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    reference = np.sort(reference)
    return reference.searchsorted(values, "right") > reference.searchsorted(values)
