"""Text fingerprints based on polynomial prefix hashes.

A single pass over a text computes the hash of every prefix, modulo three primes. The hash of any span can then be
derived in constant time, so spans are compared without rescanning the text, and the longest common extension of two
positions is found by binary search. The probability of an accidental collision is about 2**-96. The bases are fixed,
so the hashes are not resistant to adversarial input.

Positions are zero-based, and positions and lengths are measured in code points. Null texts are treated as empty.
"""

from collections.abc import Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.arrays import lengths_to_offsets
from watchstats.llm.documents import CHUNK_BYTES, chunked_arrow_udf, with_struct_fields
from watchstats.llm.texts import Texts

# The three largest primes below 2**32, each with an arbitrary base.
_PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
_BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

_MODULI = np.array(_PRIMES, np.uint64)[:, None]
_BLOCK_SIZE = 2**14


class PrefixHashes:
    """Prefix hashes of concatenated texts. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: list[str]) -> None:
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        num_blocks = len(code_points) // _BLOCK_SIZE + 1
        self._block_inverses = _modular_powers(-_BLOCK_SIZE, num_blocks)
        block_powers = _modular_powers(_BLOCK_SIZE, num_blocks)
        self._prefixes = np.zeros((len(_PRIMES), len(code_points) + 1), np.uint32)
        for block, start in enumerate(range(0, len(code_points), _BLOCK_SIZE)):
            symbols = code_points[start : start + _BLOCK_SIZE].astype(np.uint64) + 1
            block_sums = (
                np.cumsum(
                    symbols * _block_powers(1)[:, : len(symbols)] % _MODULI, axis=1
                )
                % _MODULI
            )
            prefix_sums = (
                block_sums * block_powers[:, [block]] + self._prefixes[:, [start]]
            )
            self._prefixes[:, start + 1 : start + 1 + _BLOCK_SIZE] = (
                prefix_sums % _MODULI
            )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one row of span hashes per prime, divided by `base**start` to make them position-independent."""
        sums = (
            self._prefixes[:, starts + lengths] + _MODULI - self._prefixes[:, starts]
        ) % _MODULI
        inverses = (
            self._block_inverses[:, starts // _BLOCK_SIZE]
            * _block_powers(-1)[:, starts % _BLOCK_SIZE]
            % _MODULI
        )
        return sums * inverses % _MODULI

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans of the given `lengths` starting at `left` and `right` are equal."""
        return (
            self.span_hashes(left, lengths) == self.span_hashes(right, lengths)
        ).all(axis=0)

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the length of the longest match after (or before) `left` and `right`, capped at `max_lengths`."""
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_equal = self.equal(left - backward * mid, right - backward * mid, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low


def with_fingerprints(
    docs_df: DataFrame, compare_to: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Add a `fingerprint` column containing the hex-encoded length and hash of each text.

    For each `name` and text column in `compare_to`, also add that text's `<name>_fingerprint`, the lengths of the
    non-overlapping common prefix and suffix (`<name>_prefix`, `<name>_suffix`), and the fraction of the longer text
    they cover (`near_<name>`). This similarity is 1 only for equal texts, including two empty ones.
    """
    compare_cols = dict(compare_to or {})
    fields = ["fingerprint string"]
    for name in compare_cols:
        fields.append(
            f"`{name}_fingerprint` string, `{name}_prefix` long, `{name}_suffix` long, `near_{name}` double"
        )
    fingerprint_udf = chunked_arrow_udf(
        partial(_fingerprints_batch, list(compare_cols)),
        ", ".join(fields),
        CHUNK_BYTES * len(fields),
    )
    return with_struct_fields(docs_df, fingerprint_udf("text", *compare_cols.values()))


def common_prefix_length(
    left: Column, left_start: Column, right: Column, right_start: Column
) -> Column:
    """Return the common prefix length of two texts from the given positions, or 0 for null or out-of-range ones."""
    return chunked_arrow_udf(_common_prefix_length_batch, "long")(
        left, right, left_start.cast("long"), right_start.cast("long")
    )


def spans_equal(left: Column, right: Column, spans: Column) -> Column:
    """Return whether the two texts match at each (`left_start`, `right_start`, `length`) struct in `spans`.

    Spans that contain a null or are out of bounds in either text yield false. Each text is hashed once for all spans.
    """
    return F.when(
        spans.isNotNull(),
        chunked_arrow_udf(_spans_equal_batch, "array<boolean>")(left, right, spans),
    )


def _hash_columns(*columns: pa.Array) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return the combined prefix hashes of all texts, plus their starts and lengths indexed by column and row."""
    hashes = PrefixHashes(
        [text for column in columns for text in Texts.of(column).decoded()]
    )
    return (
        hashes,
        hashes.offsets[:-1].reshape(len(columns), -1),
        np.diff(hashes.offsets).reshape(len(columns), -1),
    )


def _fingerprints_batch(names: list[str], *columns: pa.Array) -> dict:
    hashes, starts, lengths = _hash_columns(*columns)
    ends = starts + lengths

    def format_fingerprints(col_index: int) -> list[str]:
        parts = [
            lengths[col_index].astype(np.uint64),
            *hashes.span_hashes(starts[col_index], lengths[col_index]),
        ]
        return [row.tobytes().hex() for row in np.column_stack(parts).astype(">u4")]

    result = {"fingerprint": format_fingerprints(0)}
    for other_index, name in enumerate(names, 1):
        min_length, max_length = np.sort(lengths[[0, other_index]], axis=0)
        prefix_length = hashes.extension(starts[0], starts[other_index], min_length)
        suffix_length = hashes.extension(
            ends[0], ends[other_index], min_length - prefix_length, backward=True
        )
        result |= {
            f"{name}_fingerprint": format_fingerprints(other_index),
            f"{name}_prefix": prefix_length,
            f"{name}_suffix": suffix_length,
            f"near_{name}": np.where(
                max_length > 0,
                (prefix_length + suffix_length) / np.maximum(max_length, 1),
                1.0,
            ),
        }
    return result


def _common_prefix_length_batch(
    left: pa.Array, right: pa.Array, *positions: pa.Array
) -> np.ndarray:
    hashes, starts, lengths = _hash_columns(left, right)
    offsets = np.array([column.fill_null(-1).to_numpy() for column in positions])
    offsets = np.where((offsets >= 0) & (offsets <= lengths), offsets, lengths)
    return hashes.extension(*(starts + offsets), (lengths - offsets).min(axis=0))


def _spans_equal_batch(
    left: pa.Array, right: pa.Array, spans: pa.Array
) -> list[np.ndarray]:
    hashes, starts, lengths = _hash_columns(left, right)
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(spans)), span_counts)
    fields = pa.RecordBatch.from_struct_array(spans.flatten()).select(
        ["left_start", "right_start", "length"]
    )
    field_values = np.array(
        [field.cast(pa.int64()).fill_null(-1).to_numpy() for field in fields.columns]
    )
    offsets = field_values[:2]
    span_lengths = field_values[2]
    in_bounds = (span_lengths >= 0) & (
        (offsets >= 0) & (span_lengths <= lengths[:, row_indices] - offsets)
    ).all(axis=0)
    return np.split(
        in_bounds
        & hashes.equal(
            *(starts[:, row_indices] + offsets * in_bounds), span_lengths * in_bounds
        ),
        np.cumsum(span_counts)[:-1],
    )


@cache
def _block_powers(sign: int) -> np.ndarray:
    return _modular_powers(sign, _BLOCK_SIZE)


def _modular_powers(step: int, count: int) -> np.ndarray:
    """Return `base ** (step * i)` modulo the corresponding prime, for each base and each `i` in `range(count)`."""
    powers = np.ones((len(_PRIMES), 1), np.uint64)
    while powers.shape[1] < count:
        factors = [
            [pow(base, step * powers.shape[1], prime)]
            for base, prime in zip(_BASES, _PRIMES)
        ]
        powers = np.hstack([powers, powers * np.array(factors, np.uint64) % _MODULI])
    return powers[:, :count]
