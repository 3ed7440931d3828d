"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in Egidi and Manzini,
"Lightweight BWT and LCP merging via the gap algorithm" (2017), it skips fully sorted blocks and derives the longest
common prefix (LCP) values from the passes in which blocks split.

Each symbol is a byte value plus one. Every string is terminated by `END_SYMBOL`, which sorts first and never matches
any symbol, including another `END_SYMBOL`.
"""

from collections.abc import Sequence

import numpy as np

from watchstats.llm.arrays import (
    distinct,
    run_start_values,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from watchstats.llm.texts import Texts

END_SYMBOL = 0
SYMBOL_DTYPE = np.dtype("<u2")

_PACKED_SYMBOLS = 7


def transform(strings: Texts) -> np.ndarray:
    """Return the BWT: the symbol preceding each sorted suffix. Row `i` is the `END_SYMBOL` suffix of string `i`."""
    symbols = np.insert(
        np.frombuffer(strings.data, np.uint8).astype(SYMBOL_DTYPE) + 1,
        strings.offsets[1:],
        END_SYMBOL,
    )
    return symbols[_sort_suffixes(symbols, np.diff(strings.offsets) + 1) - 1]


class MergedBWT:
    """The BWTs of several shards, merged to a context length of `depth` symbols without the original strings.

    *Rows* index the suffixes of the concatenated shards. `interleave` lists the rows in merged order, preserving the
    order within each shard. `common_prefixes` holds each position's LCP with the previous one, capped at `depth`.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int) -> None:
        self._depth = depth
        self._before = np.concatenate(transforms)
        offsets = lengths_to_offsets([len(shard) for shard in transforms])
        self._shorter = np.concatenate(
            [
                np.argsort(shard, kind="stable") + offset
                for shard, offset in zip(transforms, offsets)
            ]
        )
        self._longer = np.empty_like(self._shorter)
        self._longer[self._shorter] = np.arange(len(self._shorter))
        self._first_symbols = self._before[self._shorter]
        self.interleave, self.common_prefixes = self._refine()

    def transform(self) -> np.ndarray:
        """Return the merged BWT. It equals the BWT of the whole collection if `depth` exceeds every string length."""
        return self._before[self.interleave]

    def repeated_intervals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the interval-start flag, string index and offset of each suffix whose `depth`-symbol prefix repeats."""
        matches_previous = self.common_prefixes == self._depth
        positions = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        string_ids, offsets = self._locate_rows()
        return (
            ~matches_previous[positions],
            string_ids[self.interleave[positions]],
            offsets[self.interleave[positions]],
        )

    def _refine(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the interleave and LCP arrays, extending the context by one symbol per pass.

        A *block* is the set of rows that share a context, identified by its start position. A block can split only if
        its rows' successor suffixes were separated in the previous pass, so only those blocks are revisited. Their rows
        are already sorted within each shard, and the stable sort merges those runs.
        """
        num_rows = len(self._before)
        interleave = np.argsort(self._first_symbols, kind="stable")
        symbols = self._first_symbols[interleave]
        is_block_start = run_start_mask(symbols) | (symbols == END_SYMBOL)
        lcp = np.where(is_block_start, 0, self._depth)
        block_ids = np.empty(num_rows, np.int64)
        block_sizes = np.zeros(num_rows, np.int64)
        block_ids[interleave] = run_start_values(np.arange(num_rows), is_block_start)
        block_sizes[is_block_start] = np.diff(
            np.flatnonzero(is_block_start), append=num_rows
        )

        moved_rows = np.arange(num_rows)
        for context_length in range(1, self._depth):
            active_blocks = block_ids[self._longer[moved_rows]]
            active_blocks = distinct(active_blocks[block_sizes[active_blocks] > 1])
            if not len(active_blocks):
                break
            positions = concat_ranges(active_blocks, block_sizes[active_blocks])
            rows = interleave[positions]
            old_block_ids = np.repeat(active_blocks, block_sizes[active_blocks])
            sort_keys = old_block_ids << 32 | block_ids[self._shorter[rows]]
            order = np.argsort(sort_keys, kind="stable")
            rows = rows[order]
            is_block_start = run_start_mask(sort_keys[order])
            new_block_ids = run_start_values(positions, is_block_start)
            block_changed = new_block_ids != old_block_ids
            moved_rows = rows[block_changed]
            interleave[positions] = rows
            block_ids[moved_rows] = new_block_ids[block_changed]
            block_sizes[positions[is_block_start]] = np.diff(
                np.flatnonzero(is_block_start), append=len(is_block_start)
            )
            lcp[positions[is_block_start & block_changed]] = context_length
        return interleave, lcp

    def _locate_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string index and offset by traversing all strings backwards at once via LF-mapping."""
        string_ids, offsets_from_end = np.empty((2, len(self._before)), np.int32)
        rows = np.flatnonzero(self._first_symbols == END_SYMBOL)
        active_ids = np.arange(len(rows))
        lengths = np.zeros(len(rows), np.int32)
        steps = 0
        while len(rows):
            string_ids[rows], offsets_from_end[rows], lengths[active_ids] = (
                active_ids,
                steps,
                steps,
            )
            has_previous = self._before[rows] != END_SYMBOL
            rows = self._longer[rows[has_previous]]
            active_ids = active_ids[has_previous]
            steps = steps + 1
        return string_ids, lengths[string_ids] - offsets_from_end


def _sort_suffixes(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The sorts are stable, so equal suffixes stay in string order.
    """
    num_symbols = len(symbols)
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(num_symbols)
    padded = np.append(symbols, [END_SYMBOL] * _PACKED_SYMBOLS)
    keys = np.zeros(num_symbols, np.int64)
    for offset in range(_PACKED_SYMBOLS):
        keys = keys << 9 | padded[offset : offset + num_symbols] * (
            suffix_lengths > offset
        )

    suffix_array = np.arange(num_symbols)
    positions = np.arange(num_symbols)
    ranks = np.empty(num_symbols, np.int64)
    prefix_length = _PACKED_SYMBOLS
    while len(positions):
        order = np.argsort(keys, kind="stable")
        active_suffixes = suffix_array[positions][order]
        is_run_start = run_start_mask(keys[order])
        suffix_array[positions] = active_suffixes
        ranks[active_suffixes] = run_start_values(positions, is_run_start)
        is_unresolved = ~(is_run_start & np.roll(is_run_start, -1)) & (
            suffix_lengths[active_suffixes] > prefix_length
        )
        positions = positions[is_unresolved]
        active_suffixes = active_suffixes[is_unresolved]
        keys = ranks[active_suffixes] << 32 | ranks[active_suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
