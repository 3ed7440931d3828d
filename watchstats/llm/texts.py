"""Batches of texts stored in one contiguous byte buffer, for vectorized word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from watchstats.llm.arrays import splitmix64, lengths_to_offsets

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN_BYTES = 192

# Tables for `bytes.translate` that lowercase A-Z and map every word delimiter to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array, treating nulls as empty texts."""
        if not len(column):
            return cls.joined([])
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, texts: list[bytes]) -> "Texts":
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def decoded(self) -> list[str]:
        """Decode the texts to strings, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self]


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word `j` is `data[starts[j]:ends[j]]`. Text `i` contains words `offsets[i]` to `offsets[i + 1]` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, split_table: bytes) -> "Words":
        """Split `texts` into words using one of the `*_SPLIT_TABLE` tables, preserving byte offsets."""
        data = texts.data.translate(split_table)
        in_word = np.zeros(len(data) + 2, bool)
        np.not_equal(np.frombuffer(data, np.uint8), _SPACE, out=in_word[1:-1])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            data,
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of `data`."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. Short spans are hashed in a vectorized loop, eight bytes per iteration."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = splitmix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
    offset = 8
    while len(pending):
        remaining = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
        offset = offset + 8
    for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int, stride: int = 1) -> np.ndarray:
    """Hash each n-gram of `hashes` whose elements are `stride` apart. The result is indexed by start position."""
    count = max(len(hashes) - (n - 1) * stride, 0)
    combined = hashes[:count].copy()
    for shift in range(stride, n * stride, stride):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return splitmix64(combined)


def code_point_offsets(text: bytes, byte_offsets: list[int]) -> list[int]:
    """Convert byte offsets in a UTF-8 text to code point offsets."""
    if not byte_offsets or text.isascii():
        return byte_offsets
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    return (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).tolist()
