"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

Any zstd tool can decompress the whole file. The seek table lets a reader fetch and verify
individual frames. Files written here also store metadata in a skippable frame just before the table.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers, flag and record layouts from the format's specification.
_SKIPPABLE = 0x184D2A50
_SEEK_TABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file or a requested frame fails an integrity check."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream, holding only the seek table in memory."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = bytearray()

    def _put(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def add(self, content: bytes) -> None:
        self._put(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._put(_HEADER.pack(_SKIPPABLE, len(compressed)) + compressed, b"")
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _CHECKSUM_FLAG, _SEEKABLE
        )
        table = bytes(self._table) + footer
        self._stream.write(_HEADER.pack(_SEEK_TABLE, len(table)) + table)


class FrameReader:
    """Loads a file's seek table and metadata (`note`), then reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = file.size()
        footer = file.read_at(_FOOTER.size, max(0, file_size - _FOOTER.size)).ljust(
            _FOOTER.size
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        table_start = file_size - _FOOTER.size - num_frames * _ENTRY.size
        if (
            (magic, flags) != (_SEEKABLE, _CHECKSUM_FLAG)
            or not num_frames
            or table_start < 0
        ):
            raise CorruptFileError("the file does not end in a seek table")
        table = np.frombuffer(
            file.read_at(num_frames * _ENTRY.size, table_start), "<u4"
        )
        self._stored, sizes, self._checksums = table.reshape(-1, 3).astype(np.int64).T
        if self._stored.sum() + _HEADER.size != table_start:
            raise CorruptFileError("the seek table does not match the size of the file")
        self._starts = np.cumsum(self._stored) - self._stored
        self.sizes = sizes[:-1]
        self.note = self._decompress(num_frames - 1, skip=_HEADER.size)

    def _decompress(self, index: int, skip: int = 0) -> bytes:
        frame = self._file.read_at(
            self._stored[index] - skip, self._starts[index] + skip
        )
        try:
            return self._decompressor.decompressobj().decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error

    def read(self, index: int) -> bytes:
        content = self._decompress(index)
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self._checksums[index],
        ):
            raise CorruptFileError(f"frame {index} fails its checksum")
        return content
