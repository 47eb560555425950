"""Distributed aggregation of counts by key that shuffles compressed blocks instead of rows.

A corpus has nearly as many distinct n-grams as words, so shuffling them as Spark rows would move
several times the corpus size. Instead, each task pre-aggregates its records, sorts them by shard
and serializes each shard's records into one binary block, at a few bytes per record. Spark shuffles
the blocks, and one task aggregates each shard. Records are hash-partitioned on the full key and
each key appears once per block, so hot keys do not cause skew.

The shard count grows with the corpus, so one block per shard would degenerate to single-record
blocks. Each task therefore writes a bounded number of blocks, each covering a range of shards, and
intermediate relay stages partition them further.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import hash_rows, downcast_unsigned, run_offsets
from barwright.llm.batches import as_list, split_batches

BLOCK_SCHEMA = "shard int, block binary"
_MAX_PENDING_RECORDS = 2 << 20
_RELAY_BYTES = 4 << 20


@dataclass
class Counts:
    """Columnar records of non-negative integers, split into key columns and columns to sum."""

    keys: list[np.ndarray]
    sums: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.keys[0])

    def summed(self) -> "Counts":
        """Aggregate to one record per key, ordered by key hash."""
        return self._merged(np.argsort(hash_rows(*self.keys)))[0]

    def to_blocks(self, shards: int, span: int) -> pa.RecordBatch:
        """Serialize the records into one ``BLOCK_SCHEMA`` row per range of ``span`` shards.

        Each row is keyed by the first shard in its range. Records are sorted by the first key
        column to improve compression.
        """
        hashes = hash_rows(*self.keys)
        range_ids = hashes % shards // span
        leading_key = np.minimum(self.keys[0].astype(np.uint64), (1 << 20) - 1)
        merged, source_indices = self._merged(
            np.argsort(range_ids << 44 | leading_key << 24 | hashes >> 40)
        )
        offsets = run_offsets(shard_ids := range_ids[source_indices] * span)
        blocks = pa.array(
            _serialize_blocks([*merged.keys, *merged.sums], offsets), pa.binary()
        )
        return pa.record_batch(
            {"shard": shard_ids[offsets[:-1]].astype(np.int32), "block": blocks}
        )

    def _merged(self, order: np.ndarray) -> tuple["Counts", np.ndarray]:
        """Sum runs of equal keys in ``order``, also returning each run's first source index."""
        keys = [column[order] for column in self.keys]
        starts = run_offsets(*keys)[:-1]
        sums = [
            downcast_unsigned(np.add.reduceat(column[order], starts, dtype=np.uint64))
            for column in self.sums
        ]
        return Counts([column[starts] for column in keys], sums), order[starts]


class ShufflePlan:
    """A shuffle into ``shards`` in the fewest stages, with a per-task fan-out up to ``fan_out``.

    ``spans`` holds the number of consecutive shards a block covers at each stage, ending at one.
    """

    def __init__(self, shards: int, fan_out: int):
        if fan_out < 2:
            raise ValueError("A hop must split its records at least two ways")
        num_stages = next(n for n in count(1) if fan_out**n >= shards)
        stage_fan_out = next(n for n in count(1) if n**num_stages >= shards)
        self.shards = shards
        self.spans = [stage_fan_out**n for n in reversed(range(num_stages))]

    def pack(self, records: Counts) -> pa.RecordBatch:
        """Serialize the records into blocks for the first shuffle stage."""
        return records.to_blocks(self.shards, self.spans[0])


def sum_by_shard(
    blocks: DataFrame,
    plan: ShufflePlan,
    column_counts: tuple[int, int],
    finalize: Callable[[int, Counts], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Aggregate each shard, pass its counts to ``finalize`` and return the blocks it yields.

    ``finalize`` is called once per shard, including empty shards. ``column_counts`` is the number
    of key columns and the number of sum columns in the records.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "block")
            for row in zip(
                as_list(batch["shard"]), as_list(batch["block"]), strict=True
            )
        )
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            yield from finalize(
                shard_id,
                _sum_blocks(
                    (block for _, block in shard_rows if block), *column_counts
                ),
            )

    shard_placeholders = blocks.sparkSession.range(plan.shards, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None).cast("binary")
    )
    shard_blocks = _relay_blocks(blocks, plan, column_counts).union(shard_placeholders)
    return shard_blocks.repartitionById(plan.shards, "shard").mapInArrow(
        aggregate_partition, BLOCK_SCHEMA
    )


def _relay_blocks(
    blocks: DataFrame, plan: ShufflePlan, column_counts: tuple[int, int]
) -> DataFrame:
    """Aggregate and split blocks until each covers one shard, using one relay task per shard.

    A record's relay depends only on its key and source partition, never on row order, so routing
    is deterministic across task retries.
    """

    def split_blocks(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "block", limit=_RELAY_BYTES):
            yield _sum_blocks(as_list(batch["block"]), *column_counts).to_blocks(
                plan.shards, span
            )

    for span, next_span in pairwise(plan.spans):
        num_relays = F.least(F.lit(span), plan.shards - F.col("shard"))
        salted = blocks.withColumn(
            "shard", F.col("shard") + F.spark_partition_id() % num_relays
        )
        repartitioned = salted.repartitionById(plan.shards, "shard")
        blocks = repartitioned.mapInArrow(
            partial(split_blocks, next_span), BLOCK_SCHEMA
        )
    return blocks


def _sum_blocks(blocks: Iterable[bytes], num_keys: int, num_sums: int) -> Counts:
    """Sum blocks by key incrementally, so memory scales with the shard's distinct key count."""

    def merge_chunks(chunks: list[list[np.ndarray]]) -> Counts:
        columns = [np.concatenate(column) for column in zip(*chunks, strict=True)]
        chunks.clear()
        return Counts(columns[:num_keys], columns[num_keys:]).summed()

    chunks, num_pending = [[np.empty(0, np.uint8)] * (num_keys + num_sums)], 0
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks:
        chunks.append(_deserialize_block(block, num_keys + num_sums, decompressor))
        num_pending += len(chunks[-1][0])
        if num_pending > max(_MAX_PENDING_RECORDS, len(chunks[0][0])):
            merged = merge_chunks(chunks)
            chunks, num_pending = [[*merged.keys, *merged.sums]], 0
    return merge_chunks(chunks)


def _serialize_blocks(columns: list[np.ndarray], offsets: np.ndarray) -> list[bytes]:
    """Serialize each row range as a row count, column widths and zstd-compressed byte planes.

    Each plane is flushed separately, so it is encoded in its own zstd blocks.
    """
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(columns, widths, strict=True)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in pairwise(offsets.tolist()):
        block = io.BytesIO()
        block.write((end - start).to_bytes(4, "little") + bytes(widths))
        with compressor.stream_writer(
            block, (end - start) * len(planes), closefd=False
        ) as stream:
            for plane in planes:
                stream.write(plane[start:end])
                stream.flush(zstandard.FLUSH_BLOCK)
        blocks.append(block.getvalue())
    return blocks


def _deserialize_block(
    block: bytes, num_columns: int, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    num_rows = int.from_bytes(block[:4], "little")
    widths = block[4 : 4 + num_columns]
    planes = np.frombuffer(
        decompressor.decompress(block[4 + num_columns :]), np.uint8
    ).reshape(-1, num_rows)
    columns, plane_iter = [], iter(planes)
    for width in widths:
        column = np.zeros(num_rows, np.min_scalar_type((1 << 8 * width) - 1))
        for byte in range(width):
            column |= next(plane_iter).astype(column.dtype) << 8 * byte
        columns.append(column)
    return columns
