import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_docs_df, edge_case_docs, random_text, read_docs
from watchstats.llm import queries
from watchstats.llm.bin_evolution import Island, pack_best_fit, bin_count_lower_bound
from watchstats.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    pack,
    pack_documents,
)
from watchstats.llm.stages import PACKING_VOCABULARY
from watchstats.llm.tokenization import resolve_tokenizer_path


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids)


def count_gapless_sequences(rows, capacity):
    spans_by_sequence = defaultdict(list)
    for row in rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
    return len(spans_by_sequence)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 1000))
def test_crossover_assigns_each_item_once_within_capacity(sizes, seed):
    sizes, rng = np.array(sizes), np.random.default_rng(seed)
    parents = [pack_best_fit(sizes, rng.permutation(len(sizes)), 20) for _ in range(2)]
    bin_loads = np.bincount(Island(sizes, 20, 4, rng).crossover(*parents), sizes)
    assert (
        0 < bin_loads.min() and bin_loads.max() <= 20 and bin_loads.sum() == sizes.sum()
    )


@settings(max_examples=40)
@given(st.lists(st.integers(1, 10), min_size=1, max_size=5))
def test_lower_bound_never_exceeds_optimal_bin_count(sizes):
    packings = product(*[range(item + 1) for item in range(len(sizes))])
    optimal_bin_count = min(
        len(set(bins)) for bins in packings if np.bincount(bins, sizes).max() <= 10
    )
    assert (
        sum(sizes) / 10
        <= bin_count_lower_bound(np.array(sizes), 10)
        <= optimal_bin_count
    )


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    sizes = np.random.default_rng(0).integers(250, 450, 600)
    packed_df = pack(
        spark.createDataFrame([(int(size),) for size in sizes], "length long"),
        1000,
        GeneticSearchConfig(pool_size=300),
    )
    rows = packed_df.collect()
    assert sorted(row.length for row in rows) == sorted(sizes)
    assert count_gapless_sequences(rows, 1000) < 0.97 * (
        pack_best_fit(sizes, np.argsort(-sizes), 1000).max() + 1
    )


def test_search_on_large_pool_continues_while_improving():
    rng = np.random.default_rng(0)
    island = Island(
        rng.integers(500, 900, GeneticSearchConfig().pool_size), 2048, 4, rng
    )
    island.populate()
    initial_bin_count = island.packings()[0].max() + 1
    island.evolve(30)
    assert island.packings()[0].max() + 1 < 0.97 * initial_bin_count


def test_partially_filled_sequences_are_repacked_across_pools(spark):
    rows = pack(
        spark.createDataFrame([(1,)] * 400, "length long"),
        10,
        GeneticSearchConfig(pool_size=70),
    ).collect()
    assert len(rows) == 400 and count_gapless_sequences(rows, 10) == 40


def test_edge_case_documents_are_packed_without_token_loss(spark):
    docs = [
        *edge_case_docs(),
        *((i, random_text(i, i)) for i in range(80)),
        (80, "a " * 255),
        (81, "a " * 256),
    ]
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY)
    pieces_df = pack_documents(
        make_docs_df(spark, docs), tokenizer_path, end_id=0, capacity=256, with_ids=True
    )
    rows = pieces_df.collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(docs, 256))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert count_gapless_sequences(rows, 256) == len(sequences)
    for row in rows:
        assert (
            zlib.crc32(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            )
            == row.ids_crc32
        )


def test_packing_is_near_optimal_on_sample_data(spark, data_root):
    rows = queries.packed_sequences(spark, str(data_root / "sf0.01")).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        expected_pieces(read_docs(data_root / "sf0.01"), 2048),
    )
    assert (
        count_gapless_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )


def test_empty_input(spark):
    assert (
        pack_documents(
            make_docs_df(spark, []),
            resolve_tokenizer_path(PACKING_VOCABULARY),
            end_id=0,
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(spark.createDataFrame([(length,)], "length long"), 10)
