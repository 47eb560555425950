"""Lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that tasks memory-map.

Each shard is one file of consecutive NumPy arrays. A key's leading bits select a directory bucket
of about eight entries, so only the following bits are stored and a lookup touches few pages. Most
entries share the same few rows of small counts, so the rows are dictionary-encoded.
"""

import hashlib
import io
import os
import shutil
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyarrow import fs
from pyspark import SparkFiles

from barwright.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    sizes_to_offsets,
    run_offsets,
)
from barwright.sources.paths import resolve_arrow_path, published_file

# By default Linux limits a process to 65,530 memory maps, including its libraries and heap.
MAX_MAPPED_SHARDS = 48_000
_ALIGNMENT = 64


class Shard(NamedTuple):
    """A table shard where entry ``i`` maps the key bits ``remainders[i]`` to ``rows[codes[i]]``."""

    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, columns: list[np.ndarray], remainder_dtype: type
    ) -> "Shard":
        """Build a shard from keys in ascending order. The false positive rate is about two per
        billion lookups with 32-bit remainders, and zero with 64-bit remainders."""
        prefix_bits = max((len(keys) // 16).bit_length(), 1)
        buckets, remainders = _split_keys(keys, prefix_bits, np.dtype(remainder_dtype))
        unique_hashes, codes = np.unique(hash_rows(*columns), return_inverse=True)
        unique_indices = np.zeros(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(keys))
        rows = np.column_stack(
            [downcast_unsigned(column[unique_indices]) for column in columns]
        )
        directory = sizes_to_offsets(np.bincount(buckets, minlength=1 << prefix_bits))
        return cls(
            downcast_unsigned(directory), remainders, downcast_unsigned(codes), rows
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each key's bucket and return the indices of matched keys and their rows."""
        prefix_bits = (len(self.directory) - 1).bit_length() - 1
        buckets, query_remainders = _split_keys(
            keys, prefix_bits, self.remainders.dtype
        )
        first = self.directory[buckets].astype(np.int64)
        last = self.directory[buckets + 1].astype(np.int64) - 1
        if not len(self.remainders):
            return first[:0], self.rows
        positions = first.copy()
        for power in reversed(range(int((last - first).max(initial=0)).bit_length())):
            probe = np.minimum(positions + (1 << power), last)
            positions += (probe - positions) * (
                self.remainders[probe] <= query_remainders
            )
        positions = np.minimum(positions, last)
        hits = np.flatnonzero(
            (first <= last) & (self.remainders[positions] == query_remainders)
        )
        return hits, self.rows.take(self.codes[positions[hits]], axis=0)


@dataclass
class ShardedHashTable:
    """A hash table stored in ``folder`` and partitioned by ``key % shards``.

    Shards on a mounted file system are memory-mapped in place. Remote shards are downloaded lazily,
    once per executor. At most ``max_mapped`` shards are mapped at a time. Lookups scan the shards
    in order, so the most recently mapped shard is the best one to evict.
    """

    folder: str
    shards: int
    width: int
    max_mapped: int = MAX_MAPPED_SHARDS
    _mapped: dict[int, Shard] = field(default_factory=dict, repr=False, compare=False)

    def write(self, shard_id: int, shard: Shard) -> None:
        """Write a shard atomically. Task retries are idempotent, as they write the same bytes."""
        with published_file(*resolve_arrow_path(self._path(shard_id))) as file:
            for array in shard:
                npy.write_array(file, array, version=(1, 0))
                file.write(bytes(-array.nbytes % _ALIGNMENT))

    def shard(self, shard_id: int) -> Shard:
        """Return a shard as views of its memory-mapped file."""
        if shard_id not in self._mapped:
            if len(self._mapped) >= self.max_mapped:
                self._mapped.popitem()
            with pa.memory_map(_ensure_local_file(self._path(shard_id))) as file:
                self._mapped[shard_id] = Shard(*_array_views(file.read_buffer()))
        return self._mapped[shard_id]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key, or zeros if the key is missing."""
        rows = np.zeros((len(keys), self.width), np.int64)
        shard_ids = downcast_unsigned(keys % self.shards)
        order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(run_offsets(shard_ids[order]).tolist()):
            key_indices = order[start:end]
            hits, values = self.shard(int(shard_ids[key_indices[0]])).find(
                keys[key_indices]
            )
            rows[key_indices[hits]] = values
        return rows

    def __getstate__(self) -> dict:
        return vars(self) | {"_mapped": {}}

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id:06d}.arrays"


def _split_keys(
    keys: np.ndarray, prefix_bits: int, remainder_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    remainders = keys << prefix_bits >> 64 - 8 * remainder_dtype.itemsize
    return (keys >> 64 - prefix_bits).view(np.int64), remainders.astype(remainder_dtype)


def _array_views(buffer: pa.Buffer) -> list[np.ndarray]:
    arrays, offset = [], 0
    while offset < buffer.size:
        header = io.BytesIO(buffer[offset : offset + 4 * _ALIGNMENT].to_pybytes())
        npy.read_magic(header)
        shape, _, dtype = npy.read_array_header_1_0(header)
        arrays.append(np.ndarray(shape, dtype, buffer, offset + header.tell()))
        offset += header.tell() + arrays[-1].nbytes + -arrays[-1].nbytes % _ALIGNMENT
    return arrays


def _ensure_local_file(path: str) -> str:
    filesystem, fs_path = resolve_arrow_path(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return fs_path
    local_fs = fs.LocalFileSystem()
    cache_key = hashlib.sha256(path.encode()).hexdigest()
    cache_path = os.path.join(os.path.abspath(SparkFiles.getRootDirectory()), cache_key)
    if not os.path.exists(cache_path):
        with filesystem.open_input_file(fs_path) as source, published_file(
            local_fs, cache_path
        ) as target:
            shutil.copyfileobj(source, target)
    return cache_path
