"""Read and write WARC 1.1 archives as seekable Zstandard bundles, indexed by record id.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index``. Each task
attempt writes uniquely named bundles and Spark commits the index, so bundles from failed attempts
are never read. Spark serializes and parses the records; Python only packs them into frames and
extracts them.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.batches import as_list, split_batches, to_utf8_bytes
from barwright.llm.seekable_zstd import FrameReader, FrameWriter
from barwright.session import get_shuffle_partitions, stage_as_parquet
from barwright.sources.paths import resolve_arrow_path, exists, qualify_path

_INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_TYPE = "text/html; charset=utf-8"
_PLACEHOLDER_URL = "about:blank"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)", re.IGNORECASE)
_FRAMES_PER_READ = 32


def write_archive(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 28,
    captured_at: datetime | None = None,
) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes a response record and the others become revisit records that refer to it.
    Smaller payloads are always written as responses. A payload larger than a frame closes the
    frame it is written to.

    A null ``html`` is written as an empty payload. A null ``page_id`` sorts lowest and, like a null
    ``url``, reads back as null. Line breaks in a URL are percent-encoded. Duplicate rows produce
    duplicate records with the same id. Other columns are ignored, and an empty input produces an
    empty archive. An interrupted write can be retried; writing to a completed archive raises
    ``ValueError``.
    """
    spark = pages.sparkSession
    if exists(spark, f"{path}/index/_SUCCESS"):
        raise ValueError(f"There is an archive at {path} already")
    df = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    df = df.withColumn("digest", F.sha1("payload")).withColumn(
        "record_id", _record_id()
    )
    digest_groups = (
        df.where(F.length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    df = df.join(stage_as_parquet(digest_groups.where("copies > 1")), "digest", "left")
    records = df.select(
        "record_id", _serialize_record(captured_at or datetime.now(UTC)).alias("record")
    )
    write_partition = partial(
        _write_bundles,
        qualify_path(spark, f"{path}/bundles"),
        frame_bytes,
        bundle_bytes,
    )
    index = records.mapInArrow(write_partition, _INDEX_SCHEMA).sortWithinPartitions(
        "record_id"
    )
    index.write.mode("append").parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records by scanning the frames of the archive's bundles in parallel.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record`` and
    ``payload``, which is null for revisit records. A corrupt frame or payload raises an error.
    """
    frames = _read_index(spark, path).select("bundle", "frame").distinct()
    return _read_records(frames.withColumn("offset", F.lit(None).cast("long")), path)


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Look up records by the ``record_id`` column, decompressing only the frames that hold them."""
    index = _read_index(record_ids.sparkSession, path)
    return _read_records(
        index.join(record_ids.select("record_id"), "record_id", "left_semi"), path
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id becomes ``refers_to``."""
    referenced_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    originals = records.join(referenced_ids, "record_id").dropDuplicates(["record_id"])
    originals = originals.select("record_id", F.struct("page_id", *columns))
    originals = stage_as_parquet(originals.toDF("refers_to_record", "original"))
    joined = records.join(originals, "refers_to_record")
    inherited_columns = {name: F.col("original")[name] for name in columns}
    revisits = joined.withColumns(
        inherited_columns | {"refers_to": F.col("original.page_id")}
    )
    responses = records.where(F.col("refers_to_record").isNull())
    return responses.unionByName(revisits.drop("original"), allowMissingColumns=True)


def _record_id() -> Column:
    """Build a name-based UUID for the page, so record ids are stable across task retries."""
    page_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(page_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_record(captured_at: datetime) -> Column:
    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        text = F.concat_ws(_LINE_END, F.lit(first_line), *lines)
        return F.concat(text.cast("binary"), F.lit(_BLANK_LINE))

    is_revisit = F.col("original.record_id") != F.col("record_id")
    http_header = {
        "Content-Type": F.lit(_PAYLOAD_TYPE),
        "Content-Length": F.length("payload"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_header)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(url, F.lit(_PLACEHOLDER_URL)),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        format_header("WARC/1.1", warc_fields), http_header, body, F.lit(_BLANK_LINE)
    )


def _write_bundles(
    folder: str, frame_bytes: int, bundle_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_arrow_path(folder)
    rows = _iter_rows(split_batches(batches, "record"))
    for first_row in rows:
        bundle, index_entries = f"{uuid.uuid4().hex}.warc.zst", []
        filesystem.create_dir(base_path)
        with filesystem.open_output_stream(
            f"{base_path}/{bundle}", compression=None
        ) as file:
            writer, size = FrameWriter(file, frame_bytes), 0
            for record_id, record in chain([first_row], rows):
                index_entries.append(
                    (record_id, bundle, *writer.append(record), len(record))
                )
                if (size := size + len(record)) >= bundle_bytes:
                    break
            writer.finish()
        columns = [pa.array(column) for column in zip(*index_entries, strict=True)]
        yield pa.record_batch(
            columns, names=["record_id", "bundle", "frame", "offset", "length"]
        )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _read_records(locations: DataFrame, path: str) -> DataFrame:
    """Read the record at each ``bundle``, ``frame`` and ``offset``.

    A null offset reads every record in the frame.
    """

    def get_field(name: str) -> Column:
        return F.get(F.regexp_extract_all("header", F.lit(f"\r\n{name}: ([^\r]*)")), 0)

    spark = locations.sparkSession
    frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
    raw_records = (
        locations.select(
            "bundle", "frame", F.coalesce("offset", F.lit(-1)).alias("offset")
        )
        .repartition(get_shuffle_partitions(spark), "bundle", frame_group)
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(
            partial(_read_frames, qualify_path(spark, f"{path}/bundles")),
            "header binary, body binary",
        )
        .withColumn("header", F.col("header").cast("string"))
    )
    digest_matches = get_field("WARC-Payload-Digest") == F.concat(
        F.lit("sha1:"), F.sha1("body")
    )
    digest_error = F.raise_error(
        F.concat(F.lit("Wrong payload digest in "), get_field("WARC-Record-ID"))
    )
    payload = F.when(digest_matches, F.col("body")).otherwise(digest_error)
    return raw_records.select(
        get_field("WARC-Record-ID").alias("record_id"),
        get_field("WARC-Type").alias("record_type"),
        get_field("WARC-Page-ID").cast("long").alias("page_id"),
        F.nullif(get_field("WARC-Target-URI"), F.lit(_PLACEHOLDER_URL)).alias("url"),
        get_field("WARC-Refers-To").alias("refers_to_record"),
        F.when(get_field("WARC-Type") == "response", payload).alias("payload"),
    )


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_arrow_path(folder)
    for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter(0)):
        with filesystem.open_input_file(f"{base_path}/{bundle}") as file:
            reader = FrameReader(file)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame, records = reader.frame(frame_index), []
                for _, _, offset in frame_rows:
                    record_iter = _parse_records(frame, max(offset, 0))
                    records += record_iter if offset < 0 else [next(record_iter)]
                columns = [
                    pa.array(column, pa.binary())
                    for column in zip(*records, strict=True)
                ]
                yield pa.record_batch(columns, names=["header", "body"])


def _parse_records(frame: bytes, offset: int) -> Iterator[tuple[bytes, bytes]]:
    """Yield the WARC header and HTTP body of each record, starting at ``offset``."""
    while offset < len(frame):
        header = frame[offset : frame.index(_BLANK_LINE, offset)]
        block_start = offset + len(header) + len(_BLANK_LINE)
        block_end = block_start + int(_CONTENT_LENGTH.search(header)[1])
        body_start = frame.index(_BLANK_LINE, block_start, block_end) + len(_BLANK_LINE)
        yield header, frame[body_start:block_end]
        offset = block_end + len(_BLANK_LINE)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(as_list, batch.columns), strict=True)
