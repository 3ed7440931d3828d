"""Read and write files in the Zstandard seekable format, with one independent frame per document.

    frame of document 1 | ... | frame of document n | index frame | seek table

The index is a skippable frame containing the document IDs. The seek table records the compressed size, decompressed
size and checksum of every frame. Standard Zstandard tools skip both, so `zstd -d` outputs the concatenated documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from watchstats.llm.arrays import lengths_to_offsets

# Magic numbers and layouts of the Zstandard seekable format, and of the index frame.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptFileError(OSError):
    """Raised when a file is truncated, has the wrong format or fails a checksum."""


class FrameWriter:
    """Appends documents to a stream. The output is not readable until `finish` writes the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._index = bytearray()

    def add(self, doc_id: int | None, content: bytes) -> None:
        self._write_frame(self._compressor.compress(content), content)
        self._index += struct.pack("<q?", doc_id or 0, doc_id is not None)

    def finish(self) -> None:
        index = zstandard.ZstdCompressor(write_checksum=True).compress(self._index)
        self._write_frame(_build_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = _FOOTER.pack(
            len(self._entries) // _SEEK_ENTRY_DTYPE.itemsize,
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads the seek table and index of a seekable stream, then reads individual frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER.size
        num_frames, descriptor, magic = _FOOTER.unpack(
            self._bytes(table_end, _FOOTER.size)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptFileError("The file does not end in a seek table.")
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._bytes(table_end - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._offsets = lengths_to_offsets(self._entries["stored"])
        if self._offsets[-1] + _SKIPPABLE_HEADER.size + table_size != table_end:
            raise CorruptFileError(
                "The seek table does not add up to the size of the file."
            )
        index = np.frombuffer(
            self._decompress(self._frame(num_frames - 1)[_SKIPPABLE_HEADER.size :]),
            _INDEX_ENTRY_DTYPE,
        )
        self.doc_ids: list[int | None] = [
            doc_id if has_id else None for doc_id, has_id in index.tolist()
        ]
        self.plain_offsets = lengths_to_offsets(self._entries["plain"][:-1])

    def read(self, frame_index: int) -> bytes:
        content = self._decompress(self._frame(frame_index))
        if (len(content), _checksum(content)) != self._entries[frame_index].item()[1:]:
            raise CorruptFileError(f"Frame {frame_index} fails its checksum.")
        return content

    def _frame(self, frame_index: int) -> bytes:
        return self._bytes(
            int(self._offsets[frame_index]), int(self._entries["stored"][frame_index])
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is too short.")
        self._stream.seek(offset)
        return self._stream.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
