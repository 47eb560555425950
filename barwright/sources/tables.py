"""Merge-on-read Parquet tables with atomic overwrites and upserts.

An upsert writes only its new rows and a tombstone (flagged by ``_is_mark``) for each key whose
earlier rows are superseded. Reads scan the data and anti-join it with the tombstones. When a
partition accumulates too many folders, the most recent ones are compacted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.session import get_shuffle_partitions
from barwright.sources.commits import CommitLog

MAX_FOLDERS = 8
_PART = "part"
_VERSION = "_version"
_IS_MARK = "_is_mark"
_TIE = "_tie"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning (a low-cardinality SQL expression) and the sort order within files.

    Partitioning lets readers prune partitions. Sorting enables data skipping through Parquet
    statistics, which supports lookups by symbol or time without partitioning into many small files.
    """

    partition: str | None = None
    order: Sequence[str] = ()

    @classmethod
    def by_period(
        cls, period: str, column: str = "date", order: Sequence[str] = ()
    ) -> "Layout":
        """Create a layout partitioned by ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
        date_expr = f"CAST({column} AS DATE)"
        period_start = (
            date_expr if period == "day" else f"trunc({date_expr}, '{period}')"
        )
        return cls(period_start, order or ("symbol", column))


SYMBOL_DATE_LAYOUT = Layout(order=("symbol", "date"))


class Table:
    """A table at ``path``. A failed or interrupted write leaves the existing rows intact.

    Writes take an optional ``label`` as an idempotency key. A write whose label matches the latest
    commit is skipped, so batches can be retried and runs resumed safely. In an append-only table,
    ``condense`` may drop superseded rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.layout = layout
        self.condense = condense
        self.log = CommitLog(spark, path)

    def exists(self) -> bool:
        """Check whether the table has any commits."""
        return self.log.latest() is not None

    def has_files(self) -> bool:
        """Check whether a read would scan any files, using only commit metadata."""
        return any((self.log.latest() or {"parts": {}})["parts"].values())

    def holds(self, label: str | None) -> bool:
        """Check whether the latest commit has the given ``label``."""
        return label is not None and self.log.label() == label

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, read only the partitions its rows map to.

        The result is a snapshot and is unaffected by later commits.
        """
        state = self.log.latest()
        if state is None:
            raise FileNotFoundError(f"No table has been written to {self.log.path}")
        partitions = (
            state["parts"] if near is None else _collect_partition_names(near, state)
        )
        folders = [
            folder for name in partitions for folder in state["parts"].get(name, [])
        ]
        return self._current(state, folders).drop(_VERSION, _IS_MARK)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.log.commit(None, **self._blank(schema))

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, using this instance's layout."""
        if not self.holds(label):
            self._write(df, self._blank(df.schema), label)

    def append(
        self, df: DataFrame, label: str | None = None, in_ranges: bool = False
    ) -> None:
        """Append ``df``, creating the table if it does not exist."""
        self.upsert(df, None, label, in_ranges)

    def upsert(
        self,
        df: DataFrame,
        replaced: DataFrame | None,
        label: str | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Delete the rows matching ``replaced``, a DataFrame of keys, and insert ``df``.

        The key must determine a row's partition. New columns are null in existing rows. Set
        ``in_ranges`` to skip the shuffle if ``df`` is roughly range-partitioned by the sort order.
        """
        if self.holds(label):
            return
        state = self.log.latest() or self._blank(df.schema)
        changes = self._scan(state, []).unionByName(df, allowMissingColumns=True)
        state["schema"] = changes.drop(_VERSION, _IS_MARK).schema.jsonValue()
        if replaced is not None:
            # Always true, but fails analysis if the key is missing the partition columns.
            tombstones = replaced.withColumn(
                _IS_MARK, _partition_name(state).isNotNull()
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
            state["keys"] += (
                [] if replaced.columns in state["keys"] else [replaced.columns]
            )
        changes = changes.withColumn(_VERSION, F.lit(self.log.version).cast("long"))
        self._write(
            changes, state, label, has_marks=replaced is not None, in_ranges=in_ranges
        )
        self.compact(MAX_FOLDERS)

    def compact(self, max_folders: int = 1) -> None:
        """Compact the most recent folders of every partition with more than ``max_folders``."""
        state = self.log.latest()
        retained, to_merge, partial_merge_folders = {}, [], []
        for partition, folders in state["parts"].items():
            start = _find_compaction_start(
                [folder["bytes"] for folder in folders], max_folders
            )
            retained[partition] = folders[:start]
            to_merge += folders[start:]
            partial_merge_folders += folders[start:] if start else []
        if not to_merge:
            return
        df = self.condense(self._current(state, to_merge))
        if has_marks := any(folder["has_marks"] for folder in partial_merge_folders):
            key_cols = {name for key in state["keys"] for name in key}
            tombstones = self._marks(state, partial_merge_folders).groupBy(
                *sorted(key_cols), _IS_MARK
            )
            df = df.unionByName(tombstones.agg(F.max(_VERSION).alias(_VERSION)), True)
        self._write(df, state | {"parts": retained}, state["label"], has_marks)

    def cluster(self, rows_per_file: int) -> None:
        """Rewrite the table sorted across files by the layout's sort order, with nulls last.

        Each task writes a range of roughly two or more files, all full except the last. This is a
        no-op if the table is unchanged since it was clustered with the same limit.
        """
        if rows_per_file < 1 or not self.layout.order:
            raise ValueError(
                "Clustering needs an order and room for a row in each file"
            )
        df, state = self.read(), self.log.latest()
        clustering = [*self.layout.order, rows_per_file]
        if state.get("clustering") == clustering:
            return
        order = [*map(F.asc_nulls_last, self.layout.order)]
        folder = self.log.new_folder()
        num_tasks = min(
            df.count() // (2 * rows_per_file) + 1, get_shuffle_partitions(self.spark)
        )
        # Break ties by input partition ID so that a skewed key can span multiple tasks.
        salted_df = df.withColumn(_TIE, F.spark_partition_id())
        sorted_df = (
            salted_df.repartitionByRange(num_tasks, *order, _TIE)
            .drop(_TIE)
            .sortWithinPartitions(*order)
        )
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self.log.path}/{folder}"
        )
        partitions = {
            "all": [
                {"name": folder, "bytes": self.log.size(folder), "has_marks": False}
            ]
        }
        clustered_state = {
            "partition": None,
            "parts": partitions,
            "clustering": clustering,
        }
        self.log.commit(state["label"], **self._blank(df.schema) | clustered_state)

    def obsolete_folders(self) -> list[str]:
        """List folders unused by the latest commit, for a retention job to delete between runs."""
        partitions = (self.log.latest() or {"parts": {}})["parts"]
        active = {
            folder["name"] for folders in partitions.values() for folder in folders
        }
        all_folders = (
            folder
            for data_folder in self.log.subfolders("data")
            for folder in self.log.subfolders(data_folder) or [data_folder]
        )
        return sorted(
            f"{self.log.path}/{folder}"
            for folder in all_folders
            if folder not in active
        )

    def _blank(self, schema: StructType) -> dict:
        layout = {"partition": self.layout.partition, "order": list(self.layout.order)}
        return {**layout, "schema": schema.jsonValue(), "keys": [], "parts": {}}

    def _scan(self, state: dict, folders: list[dict]) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add(_VERSION, "long")
            .add(_IS_MARK, "boolean")
        )
        if not folders:
            null_cols = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in schema.toNullable()
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        paths = (f"{self.log.path}/{folder['name']}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _marks(self, state: dict, folders: list[dict]) -> DataFrame:
        return self._scan(
            state, [entry for entry in folders if entry["has_marks"]]
        ).where(_IS_MARK)

    def _current(self, state: dict, folders: list[dict]) -> DataFrame:
        """Return the rows in ``folders`` not superseded by a newer tombstone in those folders."""
        df = self._scan(state, folders)
        for key in state["keys"]:
            tombstones = self._marks(state, folders).select(
                F.struct(*key, _VERSION).alias("_mark")
            )
            is_older = F.coalesce(_VERSION, F.lit(0)) < F.col("_mark")[_VERSION]
            key_matches = [F.col(name) == F.col("_mark")[name] for name in key]
            df = df.where(F.isnull(_IS_MARK)).join(
                tombstones, [*key_matches, is_older], "left_anti"
            )
        return df

    def _write(
        self,
        df: DataFrame,
        state: dict,
        label: str | None,
        has_marks: bool = False,
        in_ranges: bool = False,
    ) -> None:
        """Write ``df`` to a new folder and commit it along with the folders listed in ``state``."""
        folder = self.log.new_folder()
        order = state["order"]
        if is_partitioned := state["partition"] is not None:
            df = df.withColumn(_PART, _partition_name(state))
            order = [_PART, *order]
        if order:
            # Rebalancing writes a small group to one file and splits a large one across tasks.
            balanced_df = df if in_ranges else df.hint("rebalance", order[0])
            df = balanced_df.sortWithinPartitions(*order)
        df.write.parquet(
            f"{self.log.path}/{folder}", partitionBy=_PART if is_partitioned else None
        )
        partitions = {
            name: list(folders) for name, folders in state["parts"].items() if folders
        }
        for name in self.log.subfolders(folder) if is_partitioned else [folder]:
            entry = {"name": name, "bytes": self.log.size(name), "has_marks": has_marks}
            partitions.setdefault(name.partition("=")[2] or "all", []).append(entry)
        self.log.commit(
            **state | {"label": label, "parts": partitions, "clustering": None}
        )


def overwrite_table(df: DataFrame, path: str, layout: Layout = Layout()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, layout)
    table.replace(df)
    return table.read()


def _find_compaction_start(sizes: list[int], max_folders: int) -> int:
    """Return the index of the first folder to compact: the smallest relative to all newer ones.

    This limits write amplification, because large, old folders are rarely rewritten. Over a
    thousand equal-sized writes, each row is rewritten about four times.
    """
    if len(sizes) <= max_folders:
        return len(sizes)
    return min(range(max_folders), key=lambda i: sizes[i] / sum(sizes[i + 1 :]))


def _partition_name(state: dict) -> Column:
    return F.coalesce(
        F.expr(state["partition"] or "'all'").cast("string"), F.lit("none")
    )


def _collect_partition_names(df: DataFrame, state: dict) -> set[str]:
    """Collect the partition names for ``df``. Partitions are date-based, so the result is small."""
    names = df.select(_partition_name(state))
    # Spark evaluates a simple projection of a local relation without launching a job.
    return {name for (name,) in (names if df.isLocal() else names.distinct()).collect()}
