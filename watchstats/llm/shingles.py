"""Word shingle sets and their prefixes under multiple global orderings, for prefix filtering."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from watchstats.llm.arrays import HashSet, distinct, splitmix64
from watchstats.llm.texts import WHITESPACE_SPLIT_TABLE, Texts, Words, hash_ngrams

MIN_SKETCH_WORDS = 16

_BAND_BITS = 6


def compute_shingle_sets(texts: Texts, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than `shingle_size` words produces a single shingle. A text with no words produces none.
    """
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, shingle_size)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            yield distinct(shingles[start : end - shingle_size + 1])
        else:
            yield hash_ngrams(word_hashes[start:end], max(end - start, 1))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap with one bit per hash bucket, set if the bucket holds an odd number of shingles.

    The bucket count is a power of two greater than the shingle count. XOR-folding a sketch gives the sketch for fewer
    buckets. The Hamming distance between two equal-length sketches is a lower bound on the size of the symmetric
    difference of their sets.
    """
    n_bits = max(64 * MIN_SKETCH_WORDS, 1 << len(shingles).bit_length())
    return np.packbits(
        np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
    ).view(np.int64)


class GlobalOrderings:
    """Total orderings of all shingles: by frequency band, rarest first, then by a per-ordering hash within a band."""

    def __init__(
        self, frequent_shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
    ) -> None:
        order = np.argsort(frequent_shingles)
        self._frequent = HashSet(frequent_shingles[order])
        self._bands = np.log2(counts[order]).astype(np.uint64) << 64 - _BAND_BITS
        self._spare = 1 - threshold

    def prefixes(self, shingles: np.ndarray, ordering_ids: range) -> list[np.ndarray]:
        """Return the set's prefix under each of the given orderings.

        The prefix length is one more than the number of shingles that a similar set can be missing.
        """
        bands = np.zeros(len(shingles), np.uint64)
        matches, band_indices = self._frequent.find(shingles)
        bands[matches] = self._bands[band_indices]
        prefix_length = (
            len(shingles) * self._spare.numerator // self._spare.denominator + 1
        )
        return [
            np.sort(bands | splitmix64(shingles + seed) >> _BAND_BITS)[
                :prefix_length
            ].view(np.int64)
            for seed in ordering_ids
        ]
