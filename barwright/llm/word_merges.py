"""Vectorised byte-pair encoding (BPE) over the distinct words of a batch.

Supports tokenizers that lowercase the text, drop whitespace and use an end-of-word suffix. In
these, a word's token ids are independent of its neighbours, and most words are plain: letters with
optional trailing punctuation, which the normaliser and pre-tokenizer handle predictably.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.arrays import sizes_to_offsets

ID_TYPE = np.dtype("<u4")

# The supported normaliser, pre-tokenizer and model settings, as written in the tokenizer JSON.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PREPROCESSING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {
        "type": "BPE",
        "dropout": None,
        "continuing_subword_prefix": None,
        "ignore_merges": False,
    },
]

# Latin, Greek, Cyrillic and Han letters that are NFC-normalised and lowercase to one character.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ一-龥"
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = f"^[{PLAIN_LETTERS}]*[{re.escape(_PUNCTUATION)}]*$"
_MAX_PLAIN_WORD_BYTES = 48


@dataclass
class WordMerges:
    """BPE lookup tables: each byte's mid-word and end-of-word token id, and the merges by rank."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def of(cls, config: dict) -> "WordMerges | None":
        """Build the tables from parsed tokenizer JSON, or return None if it is unsupported."""
        model = config["model"]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        steps = [
            *(config["normalizer"] or {}).get("normalizers", ()),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", ()),
            model,
        ]
        if len(steps) != len(_PREPROCESSING_STEPS) or any(
            a | b != a for a, b in zip(steps, _PREPROCESSING_STEPS, strict=True)
        ):
            return None
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"] or "")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        ).T
        byte_ids = np.array(
            [
                [vocab.get(char + suffix, -1) for char in _byte_symbols()]
                for suffix in suffixes
            ]
        )
        tables = cls(byte_ids, left << 32 | right, merged)
        has_added_token_conflict = any(
            re.search(rf"\s|{_PLAIN_WORD}", token) for token in added_tokens
        )
        is_valid = tables._ranks.is_unique and byte_ids.min() >= 0
        return tables if is_valid and not has_added_token_conflict else None

    def encode(
        self, texts: pa.Array, fallback_encoder: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Encode each text as packed token ids, using ``fallback_encoder`` for non-plain words."""
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        words = dict_encoded.dictionary
        is_short = pc.less_equal(pc.binary_length(words), _MAX_PLAIN_WORD_BYTES)
        needs_fallback = pc.invert(
            pc.and_(is_short, pc.match_substring_regex(words, _PLAIN_WORD))
        )
        plain_ids = self._encode_plain(
            pc.utf8_lower(pc.if_else(needs_fallback, "", words))
        )
        packed_ids = pc.replace_with_mask(
            plain_ids, needs_fallback, fallback_encoder(words.filter(needs_fallback))
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, packed_ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"")

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode each word as two possibly empty pieces: its letters and trailing punctuation."""
        letter_sizes = pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION)).to_numpy()
        sizes = np.column_stack(
            [letter_sizes, pc.binary_length(words).to_numpy() - letter_sizes]
        ).ravel()
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")
        ids, counts = self._merge(np.frombuffer(joined[0].as_buffer(), np.uint8), sizes)
        offsets = (sizes_to_offsets(counts)[::2] * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _merge(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to concatenated byte pieces and return the token ids and the count per piece.

        Pieces of equal length form the rows of a matrix, starting with the longest. Merging each
        row's lowest-ranked pair removes one column, and pieces of the new length are then appended.
        """
        starts = sizes_to_offsets(sizes)
        counts = np.zeros(len(sizes), np.int64)
        result = np.full(len(data), -1)
        max_length = int(sizes.max(initial=0))
        pieces = np.empty(0, np.int64)
        ids, ranks = np.empty((0, max_length), np.int64), np.empty(
            (0, max_length), np.uint32
        )
        for length in range(max_length, 0, -1):
            new_pieces = np.flatnonzero(sizes == length)
            is_last = (np.arange(length) == length - 1).astype(int)
            new_ids = self.byte_ids[
                is_last, data[starts[new_pieces, None] + np.arange(length)]
            ]
            new_ranks = self._rank(
                new_ids, np.where(is_last, -1, np.roll(new_ids, -1, axis=1))
            )
            pieces = np.concatenate([pieces, new_pieces])
            ids, ranks = np.vstack([ids, new_ids]), np.vstack([ranks, new_ranks])

            column = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(pieces)), column]
            done = best_rank >= len(self.pairs)
            result[starts[pieces[done], None] + np.arange(length)] = ids[done]
            counts[pieces[done]] = length

            keep_mask = np.repeat(~done, length).reshape(ids.shape)
            keep_mask[np.arange(len(pieces)), column] = False
            pieces, column, best_rank = pieces[~done], column[~done], best_rank[~done]
            ids, ranks = (
                matrix[keep_mask].reshape(len(pieces), length - 1)
                for matrix in (ids, ranks)
            )
            ids[np.arange(len(pieces)), column] = self.merged_ids[best_rank]
            for left in (column - 1, column):
                row = np.flatnonzero((left >= 0) & (left < length - 2))
                ranks[row, left[row]] = self._rank(
                    ids[row, left[row]], ids[row, left[row] + 1]
                )
        return result[result >= 0].astype(ID_TYPE), counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge."""
        ranks = self._ranks.get_indexer((left << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)


def _byte_symbols() -> list[str]:
    """Return the byte-level BPE alphabet.

    Visible Latin-1 bytes map to their own character, and the rest to code points from 256 up.
    """
    substitutes = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1_chars
    ]
