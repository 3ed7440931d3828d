"""Apply Arrow functions to text columns and join the results back to the source rows."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from watchstats.llm.arrays import merge_ranges, lengths_to_offsets
from watchstats.llm.texts import Texts
from watchstats.operators.skew import prepare_lookup
from watchstats.scratch import materialize
from watchstats.shipping import ship_package

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 2**18
BATCH_BYTES = 6 * 2**20
MAX_LOOKUP_BYTES = 16 * 2**20
NULL_ID = 2**63 - 1

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Ship the package to the executors and set the default Arrow batch size.

    Batches are limited to `BATCH_BYTES` unless a size is already configured. Each task holds several off-heap copies
    of a batch, so Spark's default of 64 MB would exceed the typical executor memory overhead.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def document_key() -> Column:
    """Return a composite key that identifies and orders documents, even when ids are null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def chunk_by_size(sizes: np.ndarray, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunked_arrow_udf(
    func: Callable[..., object], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of rows, split by the byte size of the text arguments.

    `func` receives one Arrow array per argument and returns one value per row or, for a struct, a dict of columns.
    """
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values: object) -> pa.Array:
        if isinstance(values, dict):
            columns = [pa.array(values[field.name], field.type) for field in arrow_type]
            return pa.StructArray.from_arrays(columns, fields=list(arrow_type))
        return pa.array(values, arrow_type)

    def process_chunks(*columns: pa.Array) -> pa.Array:
        text_columns = [column for column in columns if column.type in _TEXT_TYPES]
        sizes = sum(
            map(byte_lengths, text_columns), np.zeros(len(columns[0]), np.int64)
        )
        results = [
            to_arrow_array(func(*[column[chunk] for column in columns]))
            for chunk in chunk_by_size(sizes, chunk_bytes)
        ]
        return pa.concat_arrays(results or [to_arrow_array([])])

    # The UDF is deterministic. Marking it nondeterministic stops Spark from inlining it into each filter on its result.
    return F.arrow_udf(process_chunks, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. `func` yields zero or more output batches as dicts of columns."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func`, which returns a dict of columns, to each group. The caller must keep group sizes bounded.

    Groups are distributed across all shuffle partitions because their cost depends on computation, not data size.
    """
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return (
        df.repartition(get_shuffle_partitions(df), *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_num_groups(total: int | None, group_size: int) -> int:
    """Return the number of groups of about `group_size` needed to hold `total`, with a minimum of one."""
    return max(math.ceil((total or 0) / group_size), 1)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    docs_df: DataFrame, lookup_df: DataFrame, *, sparse: bool = True
) -> tuple[DataFrame, str]:
    """Left join the `value` column of `lookup_df` on the document `key`. Return the result and the new column's name.

    The lookup is materialized. If `sparse` is set and the lookup is small enough, it is broadcast to avoid shuffling
    the texts. Otherwise both sides are plain scans, so adaptive query execution can split skewed partitions.
    """
    key_col = temp_column_name()
    value_col = temp_column_name()
    lookup_df = lookup_df.select("key", "value")
    materialized_df = (
        prepare_lookup(lookup_df, MAX_LOOKUP_BYTES)[0]
        if sparse
        else materialize(lookup_df)
    )
    return (
        docs_df.join(
            materialized_df.toDF(key_col, value_col),
            document_key() == F.col(key_col),
            "left",
        ).drop(key_col),
        value_col,
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte spans from a text, returning a struct of the remaining bytes (`kept`) and the merged `spans`."""
    remove_spans_udf = chunked_arrow_udf(
        _remove_spans_batch, "kept binary, spans array<struct<start:int,end:int>>"
    )
    return remove_spans_udf(text, spans)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(to_arrow_type(DataType.fromDDL(schema)))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list[dict]:
    flat_spans = spans.flatten()
    all_starts = flat_spans.field("start").to_numpy()
    all_ends = flat_spans.field("end").to_numpy()
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    results = []
    for text, row_start, row_end in zip(Texts.of(texts), offsets, offsets[1:]):
        starts, ends = [], []
        if row_end > row_start:
            starts, ends = (
                bounds.tolist()
                for bounds in merge_ranges(
                    all_starts[row_start:row_end], all_ends[row_start:row_end]
                )
            )
        remaining_text = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        results.append({"kept": remaining_text, "spans": list(zip(starts, ends))})
    return results
