"""Broadcast a trained tokenizer to executors to encode and decode short text chunks."""

import json
import os
from collections.abc import Sequence
from dataclasses import astuple
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barwright.llm.arrays import sizes_to_offsets
from barwright.llm.batches import as_list
from barwright.llm.word_merges import ID_TYPE, WordMerges


class Vocabulary:
    """A tokenizer loaded from a ``tokenizers`` JSON file, with truncation and padding disabled.

    A relative ``path`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``. The
    file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, folder: str | None = None):
        tokenizer_json = Path(
            folder or os.environ.get("TOKENIZER_DIR", "."), path
        ).read_text("utf-8")
        merges = WordMerges.of(json.loads(tokenizer_json))
        self._shared = spark.sparkContext.broadcast(
            (tokenizer_json, merges and astuple(merges))
        )

    def __getstate__(self) -> dict:
        """Pickle only the broadcast variable, so each task builds its own tokenizer."""
        return {"_shared": self._shared}

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids for one text, without adding special tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed ids, without adding special tokens."""
        if self._merges:
            return self._merges.encode(texts.cast(pa.string()), self._encode_each)
        return self._encode_each(texts)

    def decode(self, packed_ids: Sequence[bytes]) -> pa.Array:
        """Decode each value of packed token ids to text, skipping out-of-vocabulary ids."""
        ids = np.frombuffer(b"".join(packed_ids), ID_TYPE)
        offsets = sizes_to_offsets(
            [len(value) // ID_TYPE.itemsize for value in packed_ids]
        )
        if self._tokenizer.decoder is None and ids.max(initial=0) < len(
            self._spellings
        ):
            tokens = self._spellings.take(ids)
            if not tokens.null_count:
                return pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, tokens), " "
                )
        id_lists = (ids[start:end].tolist() for start, end in pairwise(offsets))
        texts = [
            self._tokenizer.decode(id_list, skip_special_tokens=False)
            for id_list in id_lists
        ]
        return pa.array(texts, pa.string())

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.ids(text).tobytes() for text in as_list(texts)], pa.binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._shared.value[0])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merges(self) -> WordMerges | None:
        merge_tables = self._shared.value[1]
        return merge_tables and WordMerges(*merge_tables)

    @cached_property
    def _spellings(self) -> pa.Array:
        ids = range(self._tokenizer.get_vocab_size())
        return pa.array(
            [self._tokenizer.id_to_token(token_id) for token_id in ids], pa.string()
        )
