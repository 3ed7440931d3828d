"""NumPy helpers shared by several operators."""

import numpy as np

_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_values(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Forward-fill the first value of each run across that run."""
    return values[is_run_start][np.cumsum(is_run_start) - 1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    equal_to_next = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[equal_to_next]] = is_duplicate[order[equal_to_next + 1]] = True
    return is_duplicate


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return their starts and ends in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]


class HashSet:
    """Sorted 64-bit hashes with a prefix filter that rejects most non-members without a binary search."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self.hashes = sorted_hashes
        prefix_bits = len(sorted_hashes).bit_length() + 3
        self._shift = 64 - prefix_bits
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that are in the set, and the first position of each in the set."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
