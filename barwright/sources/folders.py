"""Read landing folders as DataFrames of files and lines.

Spark's text source reads the lines, but it cannot be used for file discovery: it omits empty files
and empty folders, and both affect what gets loaded. Tasks therefore list the folders separately.
The text source also skips hidden files, so those few are read through Arrow.
"""

import os
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.functions.frames import expanding_window
from barwright.scaling.pruning import build_in_filter
from barwright.session import checkpoint, get_shuffle_partitions, stage_as_parquet
from barwright.sources.paths import resolve_arrow_path, published_file, qualify_path

# The name that identifies a combined copy of a folder's tickers, and the other export subfolders.
COMBINED_NAME = "all_stocks"
PER_SYMBOL_NAME = "per_symbol"
RECORDS_NAME = "_export"

_EXPORTED = rf"{PER_SYMBOL_NAME}/[^/]+|{COMBINED_NAME}/{COMBINED_NAME}-\d+\.csv"
_FOLDER_AND_FILE = rf"(?s)\A(?:(.+?)/)??({_EXPORTED}|[^/]*)\z"
_ENTRIES = "path string, modified_at timestamp_ntz, is_leaf boolean"
_ENTRIES_AT_ONCE = 10_000


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``root`` recursively in parallel, returning one row per file with its relative ``path``.

    An empty folder gets one row with a null file name, and ``modified_at`` is in UTC. The listing
    is materialized once, so all steps see the same snapshot. Subfolders are distributed across
    tasks at each level, and a single task lists each folder's immediate entries.
    """
    root = qualify_path(spark, root)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = zip(
                batch["path"].to_pylist(),
                batch["modified_at"].cast("int64").to_pylist(),
            )
            yield from _as_batches(
                child
                for entry in entries
                for child in _list_folder_entries(root, *entry)
            )

    folders = spark.range(1, numPartitions=1).select(
        F.lit("").alias("path"), F.lit(None).cast("timestamp_ntz").alias("modified_at")
    )
    levels = [checkpoint(folders.mapInArrow(list_children, _ENTRIES))]
    while not (folders := levels[-1].where("not is_leaf")).isEmpty():
        partitioned = folders.repartition(get_shuffle_partitions(spark), "path")
        levels.append(checkpoint(partitioned.mapInArrow(list_children, _ENTRIES)))
    listing = reduce(DataFrame.union, levels).where("is_leaf").drop("is_leaf")
    return stage_as_parquet(with_folder_and_name(listing))


def with_folder_and_name(files: DataFrame) -> DataFrame:
    """Split ``path`` into ``folder`` and ``file_name``.

    Files directly under the root get the folder ``.``. Both CSV export layouts are assigned to
    their parent folder, so their files have names such as ``per_symbol/ABC.csv``.
    """
    parts = (F.regexp_extract("path", _FOLDER_AND_FILE, group) for group in (1, 2))
    folder, name = (F.nullif(part, F.lit("")) for part in parts)
    return files.withColumns(
        {"folder": F.coalesce(folder, F.lit(".")), "file_name": name}
    )


def relative_path(root: str, uri: Column) -> Column:
    """Convert a Spark file URI to a decoded path relative to the fully qualified ``root``."""
    depth = len([segment for segment in root.split("/") if segment])
    encoded = F.regexp_replace(uri, rf"\A(?:[^/]+/+){{{depth}}}", "")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def is_hidden(path: Column) -> Column:
    """Check whether Spark's file sources may skip a path or fail to open it."""
    return path.rlike(r"(?:\A|/)[_.]|\._COPYING_/|:")


def scan_lines(files: DataFrame, root: str) -> DataFrame:
    """Read every ``line`` of the listed CSV files, as input for ``number_lines``.

    The result may include lines from unlisted files, although unlisted combined copies are pruned.
    Large files are split across tasks.
    """
    spark = files.sparkSession
    uri = F.col("_metadata.file_path")
    root = qualify_path(spark, root)
    path = relative_path(root, uri)
    combined = files.where(F.col("path").contains(COMBINED_NAME)).select("path")
    raw_lines = (
        spark.read.text(
            root, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        .where(
            ~is_hidden(path)
            & (~path.contains(COMBINED_NAME) | build_in_filter(combined, path))
        )
        .select(
            uri, "_metadata.file_block_start", F.monotonically_increasing_id(), "value"
        )
    )
    if not (hidden := files.where(is_hidden(F.col("path")))).isEmpty():
        encoded = F.replace(F.url_encode("path"), F.lit("+"), F.lit("%20"))
        hidden_uri = F.concat(F.lit(f"{root}/"), encoded)
        lines = F.posexplode(F.split(F.col("content").cast("string"), "\n"))
        raw_lines = raw_lines.union(
            read_file_contents(hidden, root).select(hidden_uri, F.lit(0), lines)
        )
    raw_lines = raw_lines.toDF("uri", "chunk", "line_id", "line")
    without_cr = F.when(
        F.col("line").endswith("\r"), F.left("line", F.length("line") - 1)
    )
    return raw_lines.withColumn("line", without_cr.otherwise(F.col("line")))


def number_lines(lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Filter lines to the listed files and add ``folder``, ``file_name`` and ``line_number``."""
    lines = stage_as_parquet(lines)
    root = qualify_path(files.sparkSession, root)
    running_count = F.sum("lines").over(
        expanding_window(Window.partitionBy("uri").orderBy("chunk"))
    )
    chunk_offsets = (
        lines.groupBy("uri", "chunk")
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .withColumn("shift", running_count - F.col("last_id"))
        .withColumn("path", relative_path(root, F.col("uri")))
        .join(files, "path")
        .select("uri", "chunk", "folder", "file_name", "shift")
    )
    return (
        lines.join(stage_as_parquet(chunk_offsets), ["uri", "chunk"])
        .withColumn("line_number", F.col("line_id") + F.col("shift"))
        .drop("uri", "chunk", "line_id", "shift")
    )


def read_file_contents(files: DataFrame, root: str) -> DataFrame:
    """Return the ``path`` and full ``content`` of each listed file under the qualified ``root``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})

    paths = files.select("path").repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return paths.mapInArrow(read_partition, "path string, content binary")


def unpack_archive(archive: DataFrame, root: str) -> None:
    """Extract a table of ``folder``, ``file_name`` and ``content`` to files under ``root``.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    root = qualify_path(archive.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root)
        for batch in batches:
            for row in batch.to_pylist():
                with published_file(
                    filesystem, f"{base_path}/{row['folder']}/{row['file_name']}"
                ) as file:
                    file.write(row["content"])
            yield batch.select(["folder"])

    def validate_name(column: str) -> Column:
        name = F.col(column)
        error = F.raise_error(
            F.concat(F.lit("Not a plain file or folder name: "), name)
        )
        return F.when(name.rlike(r"/|\A\.{0,2}\z"), error).otherwise(name).alias(column)

    filesystem, base_path = resolve_arrow_path(root)
    filesystem.create_dir(base_path)
    files = archive.select(
        validate_name("folder"),
        validate_name("file_name"),
        F.col("content").cast("binary"),
    )
    files.mapInArrow(write_partition, "folder string").count()


def _entries(root: str, folder: str) -> Iterator[tuple[str, int]]:
    """Yield each entry's path and mtime in microseconds. Subfolder paths have a trailing slash.

    Local and mounted folders are listed lazily. Other stores return a folder's listing all at once.
    """
    filesystem, folder_path = resolve_arrow_path(f"{root}/{folder}")
    if isinstance(filesystem, fs.LocalFileSystem):
        entries = _scan_local_folder(folder_path)
    else:
        file_infos = filesystem.get_file_info(fs.FileSelector(folder_path))
        entries = (
            (info.base_name, not info.is_file, info.mtime_ns or 0)
            for info in file_infos
        )
    for name, is_folder, mtime_ns in entries:
        if name != RECORDS_NAME:
            yield folder + name + "/" * is_folder, mtime_ns // 1000


def _scan_local_folder(folder: str) -> Iterator[tuple[str, bool, int]]:
    for entry in os.scandir(folder):
        # A temporary file may be renamed between the listing and the stat call.
        with suppress(FileNotFoundError):
            yield entry.name, entry.is_dir(), entry.stat().st_mtime_ns


def _list_folder_entries(
    root: str, folder: str, folder_mtime: int | None
) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(path, mtime, is_leaf)`` per entry. An empty subfolder yields itself as a leaf."""
    is_empty = True
    for path, mtime in _entries(root, folder):
        is_empty = False
        yield path, mtime, not path.endswith("/")
    if is_empty and folder:
        yield folder, folder_mtime, True


def _as_batches(entries: Iterator[tuple[str, int, bool]]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _ENTRIES_AT_ONCE):
        paths, mtimes, leaf_flags = zip(*batch, strict=True)
        mtimes = pa.array(mtimes, pa.timestamp("us"))
        yield pa.record_batch(
            {"path": paths, "modified_at": mtimes, "is_leaf": leaf_flags}
        )
