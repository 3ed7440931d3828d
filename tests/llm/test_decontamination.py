import re

import duckdb
import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
)
from watchstats.llm import decontamination, queries
from watchstats.llm.decontamination import NgramIndex, decontaminate, find_contamination

LONG_ITEM = random_text(1, 30)
ITEM_WORDS = LONG_ITEM.split()
BENCHMARK = [
    (10, LONG_ITEM),
    (9, " ".join(ITEM_WORDS[5:17])),
    (9, "What is 2+2?"),
    (11, "Zyzzyva"),
    (12, "?!"),
    (13, None),
    (None, "an item without an id"),
]
DOCS = [
    (1, f"Before. {LONG_ITEM} After."),
    (2, " ".join(ITEM_WORDS[:9])),
    (3, " ".join(ITEM_WORDS[9:12])),
    (4, "Start " + ",\n".join(ITEM_WORDS[3:13]).replace("k", "K") + " end"),
    (5, "so WHAT is 2 + 2 then, zyzzyva zyzzyvas"),
    (6, "An item without an id!"),
    (7, random_text(7, 300)),
    *edge_case_docs(),
]


def reference_contamination(docs, benchmark):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                    matched_positions.update(range(start, end))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            str(matched_id) for matched_id in matched_ids - {None}
        )


@pytest.fixture(scope="module")
def items(spark):
    return make_docs_df(spark, BENCHMARK).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_bytes", [2**20, 150], ids=["one broadcast", "slices"])
def test_find_contamination_matches_brute_force(spark, items, max_bytes):
    result_df = find_contamination(
        make_docs_df(spark, DOCS), items, max_bytes=max_bytes
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_contamination(DOCS, BENCHMARK),
    )
    assert_extra_columns_preserved(result_df)


def test_drops_contaminated_documents(spark, items):
    docs_df = make_docs_df(spark, DOCS)
    clean_df = decontaminate(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [doc for doc in DOCS if doc[0] not in (1, 4, 5, 6)],
    )


def test_removes_contaminated_spans(spark, items):
    cleaned_texts = {
        1: "Before.  After.",
        4: "Start  end",
        5: "so  then,  zyzzyvas",
        6: "!",
    }
    clean_df = decontaminate(make_docs_df(spark, DOCS), items, remove="spans")
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in DOCS],
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "hash_ngrams",
        lambda hashes, n: np.zeros(len(hashes), np.uint64),
    )
    index = NgramIndex([("1", b"one two"), ("2", b"three four")], 10)
    assert index.items_with((b"three", b"four"), 0) == {"2"}
    assert index.items_with((b"five", b"six"), 0) == set()


def test_handles_empty_inputs(spark, items):
    assert find_contamination(make_docs_df(spark, []), items).collect() == []
    assert decontaminate(make_docs_df(spark, DOCS), items.limit(0)).count() == len(DOCS)


def test_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = connection.sql(
            queries.load_reference_sql("benchmark_contamination")
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, str(data_dir)), expected)
