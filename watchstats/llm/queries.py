"""Predefined reports, each applying one operator with production settings to a full table in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.llm import datasets, stages
from watchstats.llm.decontamination import find_contamination
from watchstats.llm.html_text import extract_text
from watchstats.llm.identifiers import IDENTIFIER_KINDS
from watchstats.llm.licenses import scan_licenses
from watchstats.llm.near_duplicates import find_near_duplicates
from watchstats.llm.personal_data import find_personal_data
from watchstats.llm.quality import fit_quality_model, score_quality
from watchstats.llm.repeats import remove_repeats
from watchstats.llm.token_files import read_token_files, write_token_files
from watchstats.llm.tokenization import resolve_tokenizer_path
from watchstats.scratch import scratch_path

TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_FILE_END_ID = 2


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that defines the expected output of the named report."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item IDs."""
    contamination = find_contamination(
        datasets.read_documents(spark, data_dir),
        datasets.read_benchmark(spark, data_dir),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and position assigned to each document chunk."""
    return stages.pack_sequences(
        spark, datasets.read_documents(spark, data_dir), data_dir
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licences, its count of altered licence texts, and all matches as JSON."""
    return scan_licenses(datasets.read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("licenses").cast("long").alias("n_licenses"),
        F.size(F.filter("license_matches", lambda match: ~match["confirmed"]))
        .cast("long")
        .alias("n_altered"),
        F.to_json("license_matches").alias("matches"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's location and contents."""
    path = scratch_path(spark, "tokens")
    docs = datasets.read_documents(spark, data_dir)
    write_token_files(
        docs,
        path,
        resolve_tokenizer_path(TOKEN_FILE_VOCABULARY),
        end_id=TOKEN_FILE_END_ID,
    )
    return read_token_files(spark, path, with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible text of each web page."""
    pages = extract_text(datasets.read_pages(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document duplicate earlier text, and a digest of the deduplicated text."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(datasets.read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicates(datasets.read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = datasets.read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, datasets.read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        datasets.is_held_out().alias("held_out"),
        "score",
        "predicted",
        "margin",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's direct identifier counts and digest, and all spans to redact as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(datasets.read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
