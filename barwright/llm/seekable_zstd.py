"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a skippable frame with a seek table of their
sizes. Any Zstandard reader can stream it from the start; the seek table adds random access by frame.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from barwright.llm.arrays import sizes_to_offsets

# Magic numbers for the skippable frame and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Writes records to checksummed frames of about ``frame_bytes``, never splitting a record."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._open_frame:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
        self._open_frame = bytearray()


class FrameReader:
    """Reads frames by index. Raises ``ValueError`` if the seek table is missing or corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, footer_start).ljust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        table_start = footer_start - 4 * n_fields * n_frames
        if magic != _SEEKABLE_MAGIC or table_start < _HEADER_BYTES:
            raise ValueError("The file does not end in a seek table")
        entries = np.frombuffer(
            file.read_at(4 * n_fields * n_frames, table_start), "<u4"
        )
        self._offsets = sizes_to_offsets(entries[::n_fields]).tolist()
        if self._offsets[-1] != table_start - _HEADER_BYTES:
            raise ValueError("The seek table does not match the file's size")

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
