"""Skew-resistant window functions over series of any length.

Spark processes each window partition in a single task. That works for most series, but raw tables
have no unique key: one symbol, the null symbol or duplicates of one row can make up a third of a
table. Such series are globally sorted, numbered and split into one equal-sized block per task.
Neighbouring blocks overlap by the few rows their window frames need, so the result matches that of
a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.frames import unbounded_window, expanding_window
from barwright.scaling.hot_keys import HotKeys, find_hot_keys
from barwright.session import checkpoint, get_shuffle_partitions

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and ordered by ``order``, ascending with nulls last."""

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    long: "_Blocks | None" = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> "Series":
        """Create a ``Series``, splitting off the hot keys to be processed in blocks.

        Pass ``hot`` if the hot keys can be detected from a table that is cheaper to scan.
        """
        if hot is None:
            hot = find_hot_keys(rows, keys)
        if not hot:
            return cls(keys, order, rows)
        regular_df, hot_df = hot.split(rows)
        return cls(
            keys, order, regular_df, _Blocks.of(hot.dispersed(hot_df), keys, order)
        )

    def in_key_ranges(self) -> "Series":
        """Range-partition by key so that the windows and ``select_sorted`` share one shuffle."""
        if self.long:
            return self
        return replace(
            self, short=self.short.repartitionByRange(*_asc_nulls_last(self.keys))
        )

    def with_columns(
        self, columns: WindowColumns, behind: int = 0, ahead: int = 0
    ) -> "Series":
        """Add window columns that use at most ``behind`` preceding and ``ahead`` following rows."""
        return replace(
            self,
            short=self.short.withColumns(columns(self._window())),
            long=self.long and self.long.with_columns(columns, behind, ahead),
        )

    def with_running_total(self, name: str, value: Column) -> "Series":
        """Add the cumulative sum of the non-null ``value`` column, including the current row."""
        return replace(
            self,
            short=self.short.withColumn(
                name, F.sum(value).over(expanding_window(self._window()))
            ),
            long=self.long and self.long.with_running_total(name, value),
        )

    def with_row_number(self, name: str, size: str = "series_rows") -> "Series":
        """Add the 1-based row number within each series and the row count of that series."""
        row_number = F.row_number().over(self._window()).cast("long")
        row_count = F.count("*").over(unbounded_window(self._window()))
        return replace(
            self,
            short=self.short.withColumns({name: row_number, size: row_count}),
            long=self.long and self.long.with_row_number(name, size),
        )

    def where(self, condition: Column) -> "Series":
        """Filter rows by ``condition``. Dropped rows are excluded from later window frames."""
        blocks = self.long and _Blocks(self.keys, self.long.rows.where(condition))
        return replace(self, short=self.short.where(condition), long=blocks)

    def select(self, *columns: Column | str) -> DataFrame:
        """Union all series back into one DataFrame and select ``columns``."""
        df = (
            self.short.unionByName(self.long.rows.drop("_block"))
            if self.long
            else self.short
        )
        return df.select(*columns)

    def select_sorted(self, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from all series, sorted by the keys and the first order column."""
        df = self.select("*")
        sort_cols = _asc_nulls_last([*self.keys, self.order[0]])
        if not self.long:
            return df.orderBy(*sort_cols).select(*columns)
        # Checkpoint because the sort samples its input, which would compute the windows twice.
        # The tie-breaker lets the sort split rows with equal keys across partitions.
        checkpointed = checkpoint(df).withColumn("_tie", F.spark_partition_id())
        return checkpointed.orderBy(*sort_cols, "_tie").drop("_tie").select(*columns)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*_asc_nulls_last(self.order))


@dataclass(frozen=True)
class _Blocks:
    """Series concatenated and split into blocks. Each ``_block`` is one sorted partition."""

    keys: Sequence[str]
    rows: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "_Blocks":
        """Range-partition ``rows`` into sorted blocks.

        The input partition ID breaks ties, so large numbers of identical rows can span blocks.
        """
        sort_cols = [*keys, *_asc_nulls_last(order)]
        sorted_df = (
            rows.withColumn("_block", F.spark_partition_id())
            .repartitionByRange(
                get_shuffle_partitions(rows.sparkSession), *sort_cols, "_block"
            )
            .sortWithinPartitions(*sort_cols)
        )
        return cls(keys, sorted_df.withColumn("_block", F.spark_partition_id()))

    def with_columns(
        self, columns: WindowColumns, behind: int, ahead: int
    ) -> "_Blocks":
        """Add window columns over equal-sized blocks, replicating rows to blocks that need them."""
        numbered, row_count = self._numbered
        num_blocks = get_shuffle_partitions(numbered.sparkSession)

        def block_at(offset: int) -> Column:
            block = F.floor(
                (F.col("_position") + offset) / (row_count // num_blocks + 1)
            )
            return F.greatest(F.least(block, F.lit(num_blocks - 1)), F.lit(0)).cast(
                "int"
            )

        window = Window.partitionBy("_block", *self.keys).orderBy("_position")
        return _Blocks(
            self.keys,
            numbered.withColumn(
                "_block", F.explode(F.sequence(block_at(-ahead), block_at(behind)))
            )
            .repartitionById(num_blocks, "_block")
            .sortWithinPartitions("_block", *self.keys, "_position")
            .withColumns(columns(window))
            .where(F.col("_block") == block_at(0))
            .drop("_position"),
        )

    def with_running_total(self, name: str, value: Column) -> "_Blocks":
        """Add a cumulative sum within each block, offset by the series' total in earlier blocks."""
        block_window = expanding_window(
            Window.partitionBy("_block", *self.keys).orderBy("_id")
        )
        return _Blocks(
            self.keys,
            self._with_tally(value)
            .repartitionById(get_shuffle_partitions(self.rows.sparkSession), "_block")
            .sortWithinPartitions("_block", *self.keys, "_id")
            .withColumn(name, F.col("_tally.earlier") + F.sum(value).over(block_window))
            .drop("_tally", "_id"),
        )

    def with_row_number(self, name: str, size: str) -> "_Blocks":
        """Add row numbers and series sizes. Consecutive IDs per block avoid another shuffle."""
        row_number = (
            F.col("_tally.earlier") + F.col("_id") - F.col("_tally.first_id") + 1
        )
        df = self._with_tally(F.lit(1)).withColumns(
            {name: row_number, size: F.col("_tally.total")}
        )
        return _Blocks(self.keys, df.drop("_tally", "_id"))

    def _with_tally(self, value: Column) -> DataFrame:
        """Join each row to its series' sums of ``value`` over earlier blocks and all blocks."""
        df = self._fixed.withColumn("_series", F.struct(*self.keys))
        series_window = Window.partitionBy("_series").orderBy("_block")
        stats_struct = F.struct(
            (F.sum("sum").over(expanding_window(series_window)) - F.col("sum")).alias(
                "earlier"
            ),
            F.sum("sum").over(unbounded_window(series_window)).alias("total"),
            "first_id",
        )
        block_stats = (
            df.groupBy("_series", "_block")
            .agg(F.sum(value).alias("sum"), F.min("_id").alias("first_id"))
            .select("_series", "_block", stats_struct.alias("_tally"))
        )
        # Safe to broadcast: at most one row per hot key plus one per block, and both counts are
        # bounded by the number of shuffle partitions.
        return df.join(F.broadcast(block_stats), ["_series", "_block"]).drop("_series")

    @cached_property
    def _fixed(self) -> DataFrame:
        """The rows with consecutive IDs per block, checkpointed so retries cannot renumber them."""
        return checkpoint(self.rows.withColumn("_id", F.monotonically_increasing_id()))

    @cached_property
    def _numbered(self) -> tuple[DataFrame, int]:
        """The rows with a global ``_position`` across all blocks, and the total row count."""
        offsets = [0] * get_shuffle_partitions(self.rows.sparkSession)
        row_count = 0
        # Collects only one row per block, i.e. one per shuffle partition.
        block_stats = self._fixed.groupBy("_block").agg(F.min("_id"), F.count("*"))
        for block, first_id, size in sorted(block_stats.collect()):
            offsets[block], row_count = row_count - first_id, row_count + size
        position = F.col("_id") + F.lit(offsets)[F.col("_block")]
        return (
            self._fixed.withColumn("_position", position).drop("_id", "_block"),
            row_count,
        )


def _asc_nulls_last(names: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in names]
