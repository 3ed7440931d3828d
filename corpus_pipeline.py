"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact PII and pack."""

from pyspark.sql import DataFrame, SparkSession

from watchstats.llm import datasets, stages
from watchstats.scratch import materialize

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.drop_benchmark_leaks),
    ("personal_data", stages.hide_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks of the retained documents.

    Each stage's output is materialized as Parquet in the shared scratch directory and read back by the next stage.
    """
    docs_df = datasets.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df
