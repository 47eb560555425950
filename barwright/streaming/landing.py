"""Streaming ingestion of landing files into a bar table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.session import checkpoint
from barwright.sources import folders, landing
from barwright.sources.paths import qualify_path
from barwright.sources.tables import Table
from barwright.streaming.batches import for_each_batch
from barwright.streaming.feeds import read_csv_file_stream


def ingest_landing_files(
    spark: SparkSession,
    landing_root: str,
    path: str,
    files_per_batch: int = 10_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid ticker file lines to ``<path>/bars`` and invalid ones to ``<path>/quarantine``.

    Combined files are skipped because a stream cannot rule out a ticker file arriving later. Hidden
    files, such as ``.SPX.csv``, are discovered at startup and, if ``interval`` is set, after every
    batch. They are ingested under their original names like any other file.
    """
    root = qualify_path(spark, landing_root)
    alias_dir = f"{path}/{folders.RECORDS_NAME}/aliases"
    bars = Table(spark, f"{path}/bars")
    quarantine = Table(spark, f"{path}/quarantine")

    def process_batch(batch: DataFrame, label: str) -> None:
        lines = checkpoint(batch)
        quarantine.append(landing.bad_lines(lines), label)
        bars.append(landing.select_valid_bars(lines), label)
        if interval:
            _alias_hidden_files(spark, root, alias_dir)

    _alias_hidden_files(spark, root, alias_dir)
    content = F.col("content").cast("string").alias("content")
    relative_path = folders.relative_path(root, F.col("_metadata.file_path")).alias(
        "path"
    )
    original_path = F.url_decode(F.substring_index(content, ",", 1)).alias("path")
    incoming_files = (
        read_csv_file_stream(spark, root, files_per_batch)
        .select(relative_path, content)
        .where(~folders.is_hidden(F.col("path")))
        .union(
            read_csv_file_stream(spark, alias_dir, files_per_batch).select(
                original_path, content
            )
        )
    )
    ticker_files = folders.with_folder_and_name(incoming_files).where(
        landing.is_ticker_file()
    )
    lines = landing.read_parsed_lines(ticker_files).where(landing.is_data_line())
    bars.create(landing.select_valid_bars(lines).schema)
    return for_each_batch(lines, process_batch, path, interval)


def _alias_hidden_files(spark: SparkSession, root: str, alias_dir: str) -> None:
    """Copy hidden ticker files to names that the file source can discover.

    The original path is prepended to the first line. Aliases are deterministic, so the file
    source's metadata log prevents a file from being ingested twice.
    """
    files = folders.list_files(spark, root)
    hidden_files = files.where(
        folders.is_hidden(F.col("path")) & landing.is_ticker_file()
    )
    path_prefix = F.concat(F.url_encode("path"), F.lit(",")).cast("binary")
    aliased_files = folders.read_file_contents(hidden_files, root).select(
        F.lit("files").alias("folder"),
        F.concat(F.sha2("path", 256), F.lit(".csv")).alias("file_name"),
        F.concat(path_prefix, "content").alias("content"),
    )
    folders.unpack_archive(aliased_files, alias_dir)
