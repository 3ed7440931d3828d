"""Builders for small synthetic corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "value",
    "start",
    "length",
    "count",
    "token",
    "group",
    "pool",
    "all",
    "a.b",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text from a synthetic vocabulary in which some words contain non-ASCII letters."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def edge_case_docs() -> list[Doc]:
    """Return documents covering nulls, blanks, a very long text, duplicate rows, a duplicate ID and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "x"),
        (9005, random_text(9005, 60_000)),
        (9006, random_text(9006, 40)),
        (9006, random_text(9006, 40)),
        (9007, random_text(9007, 40)),
        (9007, random_text(9008, 40)),
        (-9008, "Ünï\u00a0cödé 漢字 😀 e\u0301 \x00 İ <|endoftext|> it's  done.\n\n"),
        (None, random_text(9009, 40)),
        (None, None),
    ]


def make_docs_df(
    spark: SparkSession, docs: list[Doc], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and the `CONFLICTING_COLUMNS`, each filled with its own name."""
    df = spark.createDataFrame(_make_docs_table(docs, "doc_id")).repartition(
        num_partitions
    )
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    assert result_df.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert (
        tuple(result_df.first())[2 : 2 + len(CONFLICTING_COLUMNS)]
        == CONFLICTING_COLUMNS
    )


def write_tables(
    data_dir: Path, docs: list[Doc], benchmark: list[Doc], labels: dict[int, int]
) -> str:
    docs_table = _make_docs_table(docs, "doc_id")
    lengths = pa.array(
        [None if text is None else len(text) for _, text in docs], pa.int64()
    )
    nulls = pa.nulls(len(docs), pa.string())
    docs_table = (
        docs_table.append_column("lang", nulls)
        .append_column("source", nulls)
        .append_column("n_chars", lengths)
    )
    pq.write_table(docs_table, data_dir / "documents.parquet")
    pq.write_table(
        _make_docs_table(benchmark, "item_id"), data_dir / "benchmark.parquet"
    )
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    return str(data_dir)


def read_docs(data_dir: Path | str, table: str = "documents") -> list[Doc]:
    """Read the first two columns of a sample table as tuples."""
    columns = pq.read_table(Path(data_dir, f"{table}.parquet")).columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def _make_docs_table(docs: list[Doc], id_col: str) -> pa.Table:
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    return pa.table({id_col: ids, "text": texts})


def _make_word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé", "qu")
    return "".join(syllables[int(digit)] for digit in str(word_id))
