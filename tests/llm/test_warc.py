import struct
from collections import Counter

import pytest
import zstandard

from barwright.llm import warc
from tests.llm import corpora
from tests.llm.corpora import generate_words

SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    *((n, f"https://example.com/{n}", "é" * 500) for n in range(100)),
    *((n, "https://example.com/small", "x" * 999) for n in (100, 101)),
    *(
        (n, f"https://example.org/{n}", " ".join(generate_words(n, 300)))
        for n in range(102, 140)
    ),
    (140, None, None),
    (141, "", ""),
    (142, "https://example.net/ü b", FAKE_WARC_HEADER),
    (143, "https://example.net/long", "long " * 1_000_000),
    *[(144, "https://example.net/twice", "y" * 2000)] * 2,
    (None, "https://example.net/no-id", "é" * 500),
]


@pytest.fixture(scope="module")
def archive(strained_spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    pages = corpora.with_conflicting_columns(
        strained_spark.createDataFrame(PAGES, SCHEMA), "payload"
    )
    warc.write_archive(pages, str(path), frame_bytes=4000, bundle_bytes=12_000)
    return path


def test_pages_round_trip_and_large_duplicates_refer_to_last_copy(
    strained_spark, archive
):
    records = warc.read_archive(strained_spark, str(archive))
    rows = warc.resolve_revisits(records, "payload").collect()
    assert Counter(
        (row.page_id, row.url, bytes(row.payload)) for row in rows
    ) == Counter((page_id, url, (html or "").encode()) for page_id, url, html in PAGES)
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([*range(99), None], 99)
    assert all(row.refers_to is None for row in rows if row.record_type == "response")


def test_bundles_are_valid_zstd_streams_and_index_locates_records(spark, archive):
    index = spark.read.parquet(str(archive / "index")).collect()
    assert len(index) == len(PAGES) and any(row.frame and row.offset for row in index)
    for row in index:
        data = (archive / "bundles" / row.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = [
            size
            for _, size in struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9])
        ]
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        decompressed = stream.read()
        record = decompressed[sum(frame_sizes[: row.frame]) + row.offset :][
            : row.length
        ]
        assert magic == 0x8F92EAB1 and len(decompressed) == sum(frame_sizes)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"\r\nWARC-Record-ID: {row.record_id}\r\n".encode() in record


def test_fetches_individual_records_by_id(spark, archive):
    requested_df = warc.read_archive(spark, str(archive)).where(
        "page_id in (7, 120, 142)"
    )
    assert sorted(warc.fetch_records(requested_df, str(archive)).collect()) == sorted(
        requested_df.collect()
    )


def test_ignores_orphaned_bundles_and_detects_corruption(spark, tmp_path):
    page = (1, "https://example.com/a\r\nb", " ".join(generate_words(1, 99)))
    pages = spark.createDataFrame([page], SCHEMA)
    warc.write_archive(pages, str(tmp_path))
    (bundle,) = (tmp_path / "bundles").iterdir()
    (tmp_path / "bundles" / "failed-attempt.warc.zst").write_bytes(bundle.read_bytes())
    (row,) = warc.read_archive(spark, str(tmp_path)).collect()
    assert row.url == "https://example.com/a%0D%0Ab"

    # Flip one bit to simulate corruption.
    data = bytearray(bundle.read_bytes())
    data[len(data) // 2] ^= 1
    bundle.write_bytes(data)
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="already"):
        warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
