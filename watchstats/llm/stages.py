"""Pipeline stages from raw documents to packed training sequences, each taking `(spark, docs, data_dir)`.

Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.llm import datasets
from watchstats.llm.decontamination import decontaminate
from watchstats.llm.near_duplicates import drop_near_duplicates
from watchstats.llm.packing import pack_documents
from watchstats.llm.personal_data import sanitize
from watchstats.llm.quality import fit_quality_model, filter_by_quality
from watchstats.llm.tokenization import resolve_tokenizer_path

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 0


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and empty texts are always rejected."""
    return filter_by_quality(
        docs, fit_quality_model(docs, datasets.read_training_labels(spark, data_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster. Texts with no words never match."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, datasets.read_benchmark(spark, data_dir))


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII in `text` and recompute `n_chars` if that column exists. No rows are dropped."""
    sanitized_df = sanitize(docs)
    if "n_chars" not in docs.columns:
        return sanitized_df
    text_length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return sanitized_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into training sequences. A null or empty text becomes one end token."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), end_id=PACKING_END_ID
    )
