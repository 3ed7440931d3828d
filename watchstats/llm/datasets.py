"""Readers for the corpus tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human-annotated `quality` labels, excluding the holdout set."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 20% holdout set reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
