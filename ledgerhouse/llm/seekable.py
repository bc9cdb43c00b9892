"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table and file metadata are skippable frames, so plain ``zstd -d`` can still decompress the
whole file. A seekable reader fetches and decompresses only the frames it needs.
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, checksum flag and record layouts defined by the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY_DTYPE = np.dtype([("stored_size", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFile(ValueError):
    """Raised when a file is truncated, has the wrong format, or fails checksum validation."""


class SeekableWriter:
    """Appends frames to a binary stream. The stream does not need to be seekable."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the ``metadata`` describing the frames, with its own checksum, followed by the seek table."""
        self._write(
            _build_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._entries, _ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads individual frames. ``sizes`` holds their decompressed sizes, as recorded in the seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_seek_table()
        self._starts = np.concatenate(
            [[0], np.cumsum(self._entries["stored_size"], dtype=np.int64)]
        ).tolist()
        self.sizes = self._entries["size"][:-1].astype(np.int64)
        self.note = self._decompress(
            self._stored(len(self.sizes))[_SKIPPABLE_HEADER.size :], "The note"
        )

    def frame(self, index: int) -> bytes:
        content = self._decompress(self._stored(index), f"Frame {index}")
        if (
            len(content) != self.sizes[index]
            or _checksum(content) != self._entries["checksum"][index]
        ):
            raise CorruptFile(f"Frame {index} fails its checksum")
        return content

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._file.seek(0, io.SEEK_END) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        if magic != _SEEKABLE_MAGIC or flags != _HAS_CHECKSUMS:
            raise CorruptFile("The file does not end in a seek table with checksums")
        table_size = num_frames * _ENTRY_DTYPE.itemsize
        return np.frombuffer(
            self._read(footer_offset - table_size, table_size), _ENTRY_DTYPE
        )

    def _stored(self, index: int) -> bytes:
        return self._read(
            self._starts[index], self._starts[index + 1] - self._starts[index]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("The file is cut short")
        self._file.seek(offset)
        return self._file.read(size)

    def _decompress(self, frame: bytes, frame_label: str) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFile(f"{frame_label} cannot be decompressed") from error


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
