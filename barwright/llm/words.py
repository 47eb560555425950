"""Tokenize a batch of texts into 64-bit word hashes, without a Python loop over words."""

import string
from collections.abc import Sequence

import numpy as np

from barwright.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(separators.encode(), b" " * len(separators)).lower()


NON_SPACES = _build_translation_table(string.whitespace)
ALPHANUMERICS = _build_translation_table(string.whitespace + string.punctuation)
LETTERS = _build_translation_table(
    string.whitespace + string.punctuation + string.digits
)


def lower_case(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase UTF-8 texts, including non-ASCII letters."""
    return [text.decode(errors="replace").lower().encode() for text in texts]


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``. ``starts`` and ``ends``
    are byte offsets into a shared buffer, in which that text begins at ``text_starts[t]`` and every
    word has a space on both sides.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes = NON_SPACES):
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self._eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def bytes_at(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read ``sizes`` bytes, at most eight, from each position as a little-endian integer."""
        return self._eight_bytes[positions] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of ``size`` words, and the n-gram count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return (
            RollingHash(self.hashes).every(size)[
                concat_ranges(self.offsets[:-1], counts)
            ],
            counts,
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``grams``, but a non-empty text of fewer than ``size`` words forms one shingle."""
        sizes = np.minimum(self.counts, size)
        counts = np.where(self.counts, self.counts - sizes + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return RollingHash(self.hashes).at(starts, np.repeat(sizes, counts)), counts

    def _hash_words(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = self._hash_pieces(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(tail_chunk_counts), tail_chunk_counts
        )
        word_index = np.repeat(long_words, tail_chunk_counts)
        tail_hashes = self._hash_pieces(
            self.starts[word_index] + chunk_offsets, lengths[word_index] - chunk_offsets
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, sizes_to_offsets(tail_chunk_counts)[:-1])
        )
        return hashes

    def _hash_pieces(self, positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            self.bytes_at(positions, remaining)
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )


class RollingHash:
    """Karp-Rabin rolling hash that fingerprints any window of a hash sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), GOLDEN_GAMMA, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(values), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64
        ).cumprod()

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the fingerprints of the windows with the given starts and sizes."""
        return mix64(
            (self._sums[starts + sizes] - self._sums[starts]) * self._unshift[starts]
        )

    def every(self, size: int) -> np.ndarray:
        """Return the fingerprints of all sliding windows of length ``size``, in order."""
        sums = self._sums[size:] - self._sums[:-size]
        return mix64(sums * self._unshift[: len(sums)])
