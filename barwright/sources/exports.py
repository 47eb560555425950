"""CSV exports of a bar table for downstream tools: per-symbol files, a combined copy, or both.

The files are ``<path>/per_symbol/<SYMBOL>.csv`` and ``<path>/all_stocks/all_stocks-<n>.csv``. Spark
formats, repartitions and sorts the lines, but its writer cannot produce fixed file names, so tasks
write the files directly. A rerun therefore overwrites each file in place. Nothing is deleted: stale
files from a previous export are truncated to their header.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from barwright.session import get_shuffle_partitions, stage_as_parquet
from barwright.sources.commits import CommitLog
from barwright.sources.folders import COMBINED_NAME, PER_SYMBOL_NAME, RECORDS_NAME
from barwright.sources.paths import resolve_arrow_path, published_file, qualify_path

PER_SYMBOL = "per_symbol"
COMBINED = "combined"

_LAYOUT_FOLDERS = {PER_SYMBOL: PER_SYMBOL_NAME, COMBINED: COMBINED_NAME}

# Standard CSV that preserves symbols exactly, including leading and trailing whitespace.
_CSV_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvExport:
    """A CSV export at ``path``, with a soft limit of ``rows_per_file`` rows per file."""

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = 1_000_000):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.rows_per_file = rows_per_file
        self.log = CommitLog(spark, f"{self.path}/{RECORDS_NAME}")

    def write(
        self,
        df: DataFrame,
        layouts: Sequence[str] = (PER_SYMBOL, COMBINED),
        label: str | None = None,
    ) -> None:
        """Export all rows in each of ``layouts``, overwriting any previous export.

        An empty table creates no new CSV files. A manifest of file names is committed before any
        file is modified, so an interrupted write is safe to rerun.
        """
        bars = df.select(*BAR_COLUMNS).withColumn(
            "symbol", F.nullif("symbol", F.lit(""))
        )
        counts = stage_as_parquet(bars.groupBy("symbol").count())
        total_rows, max_rows = (
            n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
        )
        parts = counts.select(
            "symbol", F.ceil(F.col("count") / self.rows_per_file).alias("parts")
        )
        plans = {
            PER_SYMBOL: self._per_symbol(parts),
            COMBINED: self._combined(total_rows),
        }
        manifests, path_cols = map(
            list, zip(*(plans[layout] for layout in layouts), strict=True)
        )
        needs_split = PER_SYMBOL in layouts and max_rows > self.rows_per_file
        lines = _assign_lines_to_files(
            bars, path_cols, parts.where("parts > 1") if needs_split else None
        )
        if previous_state := self.log.latest():
            manifests.append(self._names(previous_state))

        state = {"names": self.log.new_folder(), "layouts": list(layouts)}
        _union_by_name(manifests).distinct().write.parquet(
            f"{self.log.path}/{state['names']}"
        )
        self.log.commit(None, **state)
        _write_files(
            _union_by_name([lines, self._names(state)]),
            qualify_path(self.spark, self.path),
        )
        self.log.commit(label, **state, rows=total_rows)

    def rows_written(self) -> int:
        """Return the input row count of the current export."""
        return self._state()["rows"]

    def folder(self, layout: str | None = None) -> str:
        """Return a layout's output folder, defaulting to per-symbol if that layout was exported."""
        state = self._state()
        layout = layout or (PER_SYMBOL if PER_SYMBOL in state["layouts"] else COMBINED)
        if layout not in state["layouts"]:
            raise FileNotFoundError(f"The export at {self.path} has no {layout} layout")
        return f"{self.path}/{_LAYOUT_FOLDERS[layout]}"

    def read(self, layout: str | None = None) -> DataFrame:
        """Read a single layout to avoid double-counting rows. A malformed line fails the job."""
        if not self.rows_written():
            return self.spark.createDataFrame([], BAR_SCHEMA)
        reader = self.spark.read.schema(BAR_SCHEMA).options(**_CSV_OPTIONS)
        return reader.csv(
            self.folder(layout), header=True, multiLine=True, mode="FAILFAST"
        )

    def _per_symbol(self, part_counts: DataFrame) -> tuple[DataFrame, Column]:
        """Return the manifest and each row's output path. Large symbols span multiple files."""
        parts = part_counts.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        return parts.select(_symbol_file_path(F.col("part"))), _symbol_file_path(
            _part_number(F.col("parts"))
        )

    def _combined(self, total_rows: int) -> tuple[DataFrame, Column]:
        num_parts = -(-total_rows // self.rows_per_file)
        parts = self.spark.range(num_parts, numPartitions=1)
        return parts.select(_combined_file_path(F.col("id"))), _combined_file_path(
            _part_number(F.lit(max(num_parts, 1)))
        )

    def _names(self, state: dict) -> DataFrame:
        return self.spark.read.schema("file string").parquet(
            f"{self.log.path}/{state['names']}"
        )

    def _state(self) -> dict:
        state = self.log.latest() or {}
        if "rows" not in state:
            raise FileNotFoundError(f"There is no finished export at {self.path}")
        return state


def _assign_lines_to_files(
    bars: DataFrame, path_cols: list[Column], large_symbols: DataFrame | None
) -> DataFrame:
    """Pair each bar's CSV ``line`` with every path in ``path_cols``, reading and formatting once.

    ``large_symbols`` holds the ``parts`` count of symbols that span multiple files. It has at most
    one row per full file, so it is small enough to broadcast.
    """
    # Salt the hash with the input partition ID to spread exact duplicates. It is stable on retry.
    hashed = bars.withColumn("draw", F.xxhash64(F.spark_partition_id(), *BAR_COLUMNS))
    if large_symbols is None:
        hashed = hashed.withColumn("parts", F.lit(1))
    else:
        large_symbols = F.broadcast(
            large_symbols.withColumnRenamed("symbol", "large_symbol")
        )
        hashed = hashed.join(
            large_symbols, F.col("symbol").eqNullSafe(F.col("large_symbol")), "left"
        )
        hashed = hashed.fillna(1, "parts")
    lines = hashed.select("draw", "parts", *_csv_line_columns())
    return lines.select(F.explode(F.array(*path_cols)).alias("file"), *BAR_KEY, "line")


def _combined_file_path(part: Column) -> Column:
    return F.format_string(f"{COMBINED_NAME}/{COMBINED_NAME}-%d.csv", part).alias(
        "file"
    )


def _symbol_file_path(part: Column) -> Column:
    """Build a symbol's file path, using its hash if the symbol is not a portable file name."""
    symbol = F.coalesce("symbol", F.lit(""))
    part = F.nullif(part, F.lit(0))
    is_safe = symbol.rlike(r"\A[A-Z0-9^][A-Z0-9.=^-]{0,63}\z")
    stem = F.when(is_safe, symbol).otherwise(F.concat(F.lit("~"), F.md5(symbol)))
    name = F.concat_ws("~", stem, part.cast("string"))
    return F.concat(F.lit(f"{PER_SYMBOL_NAME}/"), name, F.lit(".csv")).alias("file")


def _part_number(num_parts: Column) -> Column:
    return F.pmod("draw", num_parts)


def _csv_line_columns() -> list[Column | str]:
    line = F.concat(F.to_csv(F.struct(*BAR_COLUMNS), _CSV_OPTIONS), F.lit("\n"))
    return [*BAR_KEY, line.cast("binary").alias("line")]


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _write_files(lines: DataFrame, root: str) -> None:
    """Write the header and then every non-null ``line`` of each ``file``."""
    header = f"{','.join(BAR_COLUMNS)}\n".encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root)
        batch_arrays = (
            [col.to_numpy(zero_copy_only=False) for col in batch] for batch in batches
        )
        rows = (row for arrays in batch_arrays for row in zip(*arrays, strict=True))
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            with published_file(filesystem, f"{base_path}/{file_path}") as file:
                file.write(
                    header + b"".join(filter(None, map(itemgetter(1), file_rows)))
                )
        return iter(())

    partitioned = lines.repartition(get_shuffle_partitions(lines.sparkSession), "file")
    sorted_lines = partitioned.sortWithinPartitions("file", *BAR_KEY).select(
        "file", "line"
    )
    sorted_lines.mapInArrow(write_partition, "file string").collect()
