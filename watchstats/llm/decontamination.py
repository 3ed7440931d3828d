"""Find and remove benchmark text in training documents.

The benchmark's word n-grams are hashed into a broadcast index. Every n-gram of every document is looked up in the
index, and each hit is verified word by word. The corpus is scanned in place, without a shuffle.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.llm.arrays import HashSet, merge_ranges, concat_ranges
from watchstats.llm.documents import (
    remove_spans,
    chunked_arrow_udf,
    temp_column_name,
    with_struct_fields,
)
from watchstats.llm.texts import PUNCTUATION_SPLIT_TABLE, Texts, Words, hash_ngrams
from watchstats.scratch import materialize

WINDOW_WORDS = 10
# The n-gram index takes about eight times as much memory as its source text.
MAX_BENCHMARK_BYTES = 16 * 2**20

_CONTAMINATION_DDL = "struct<n_words:long, n_hit:long, item_ids:array<string>, hit_spans:array<struct<start:int,end:int>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    ngram_size: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by a benchmark n-gram), the matched `item_ids` and the `hit_spans`.

    `benchmark` has `item_id` and `text` columns. Each item is split into overlapping n-grams of `ngram_size` words, and
    a shorter item forms a single n-gram. An item without words matches nothing; one with a null id can match but is
    omitted from `item_ids`. Ids are deduplicated and sorted as strings, and spans are byte offsets. Null and empty
    documents have no words and no hits.

    A benchmark larger than `max_bytes` is broadcast in chunks of that size, with one pass over the corpus per chunk.
    """
    scanned, result_col = _scan(docs, benchmark, ngram_size, max_bytes)
    return with_struct_fields(scanned, F.col(result_col)).drop(result_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: Literal["documents", "spans"] = "documents",
    ngram_size: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, or remove only the hit spans. Clean rows are unchanged."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned, result_col = _scan(docs, benchmark, ngram_size, max_bytes)
    is_contaminated = F.col(result_col)["n_hit"] > 0
    if remove == "documents":
        return scanned.filter(~is_contaminated).drop(result_col)
    cleaned_text = remove_spans(
        F.when(is_contaminated, F.col("text")), F.col(result_col)["hit_spans"]
    )["kept"].cast("string")
    return scanned.withColumn(
        "text", F.when(is_contaminated, cleaned_text).otherwise(F.col("text"))
    ).drop(result_col)


class NgramIndex:
    """A hash index of benchmark n-grams that retains their text to rule out hash collisions."""

    def __init__(self, items: list[tuple[str | None, bytes]], ngram_size: int) -> None:
        words = Words.of(
            Texts.joined([text for _, text in items]), PUNCTUATION_SPLIT_TABLE
        )
        word_hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        item_ngram_sizes = np.clip(word_counts, 1, ngram_size)
        ngram_counts = word_counts - item_ngram_sizes + 1
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        lengths = np.repeat(item_ngram_sizes, ngram_counts)

        self.lengths = np.unique(lengths).tolist()
        hashes = np.empty(len(starts), np.uint64)
        for length in self.lengths:
            hashes[lengths == length] = hash_ngrams(word_hashes, length)[
                starts[lengths == length]
            ]
        order = np.argsort(hashes)
        self.hash_set = HashSet(hashes[order])
        self._data = words.data
        self._item_ids = [item_id for item_id, _ in items]
        locations = (
            words.text_of(starts),
            words.starts[starts],
            words.ends[starts + lengths - 1],
        )
        self._places = np.column_stack(locations).astype(np.int32)[order]

    def items_with(self, ngram: tuple[bytes, ...], position: int) -> set[str | None]:
        """Return the ids of the items containing exactly `ngram`, among the entries with the hash at `position`."""
        end = np.searchsorted(
            self.hash_set.hashes, self.hash_set.hashes[position], "right"
        )
        return {
            self._item_ids[item_idx]
            for item_idx, start_byte, end_byte in self._places[position:end].tolist()
            if tuple(self._data[start_byte:end_byte].split()) == ngram
        }


def _scan(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_bytes: int
) -> tuple[DataFrame, str]:
    if ngram_size < 1:
        raise ValueError("window must be at least 1")
    result_col = temp_column_name()
    docs = docs.withColumn(result_col, F.lit(None).cast(_CONTAMINATION_DDL))
    for chunk_idx, items in enumerate(_slices(benchmark, max_bytes)):
        if chunk_idx:
            docs = materialize(docs)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            NgramIndex(items, ngram_size)
        )
        docs = docs.withColumn(
            result_col,
            chunked_arrow_udf(
                partial(_accumulate_hits, broadcast_index), _CONTAMINATION_DDL
            )("text", result_col),
        )
    return docs, result_col


def _slices(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the benchmark items in one or more chunks of at most `max_bytes`. An oversized item gets its own chunk."""
    non_empty_items = benchmark.filter(F.col("text") != "").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in non_empty_items.toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text)
    yield chunk


def _accumulate_hits(
    broadcast_index: Broadcast, text_array: pa.Array, previous_results: pa.Array
) -> list[dict]:
    """Find the hits for one benchmark chunk and merge them with the results of previous chunks."""
    texts = Texts.of(text_array)
    words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    hits, matched_ids = _find_verified_hits(broadcast_index.value, words)
    results = []
    for text_idx, (n_words, previous) in enumerate(
        zip(np.diff(words.offsets).tolist(), previous_results.to_pylist())
    ):
        text_offset = texts.offsets[text_idx]
        n_hit = 0
        spans = []
        if previous:
            matched_ids[text_idx].update(previous["item_ids"])
            for span in previous["hit_spans"]:
                hits[text_idx].append(
                    np.searchsorted(
                        words.starts,
                        [text_offset + span["start"], text_offset + span["end"]],
                    )
                )
        if hits[text_idx]:
            starts, ends = merge_ranges(*np.array(hits[text_idx]).T)
            n_hit = int((ends - starts).sum())
            spans = list(
                zip(
                    (words.starts[starts] - text_offset).tolist(),
                    (words.ends[ends - 1] - text_offset).tolist(),
                )
            )
        item_ids = sorted(matched_ids[text_idx] - {None})
        results.append(
            {
                "n_words": n_words,
                "n_hit": n_hit,
                "item_ids": item_ids,
                "hit_spans": spans,
            }
        )
    return results


def _find_verified_hits(
    index: NgramIndex, words: Words
) -> tuple[list[list], list[set]]:
    """Return, for each text, the word ranges that exactly match a benchmark n-gram and the ids of the matched items."""
    hits = [[] for _ in words.offsets[1:]]
    matched_ids = [set() for _ in words.offsets[1:]]
    word_hashes, ids_by_ngram = words.hashes(), {}
    for length in index.lengths:
        starts, positions = index.hash_set.find(hash_ngrams(word_hashes, length))
        text_indices = words.text_of(starts)
        candidates = np.column_stack(
            [
                text_indices,
                starts,
                positions,
                words.starts[starts],
                words.ends[starts + length - 1],
            ]
        )
        within_text = starts + length <= words.offsets[text_indices + 1]
        for text_idx, start, position, start_byte, end_byte in candidates[
            within_text
        ].tolist():
            ngram = tuple(words.data[start_byte:end_byte].split())
            if ngram not in ids_by_ngram:
                ids_by_ngram[ngram] = index.items_with(ngram, position)
            if ids_by_ngram[ngram]:
                hits[text_idx].append((start, start + length))
                matched_ids[text_idx] |= ids_by_ngram[ngram]
    return hits, matched_ids
