"""Write a corpus as token ids in seekable Zstandard files, with random-access reads by document.

A dataset is a directory with token files under `data/` and a Parquet `manifest` that lists them. Each task attempt
writes to unique file names, and only successful attempts are recorded in the manifest, which is written last. A lost
executor therefore leaves at most orphaned files, and readers never see a partially written dataset.

Tasks access the files through Arrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchstats.llm.documents import (
    byte_lengths,
    chunk_by_size,
    map_batches,
    get_shuffle_partitions,
    configure_arrow_batch_size,
)
from watchstats.llm.seekable import FrameReader, FrameWriter
from watchstats.llm.texts import Texts
from watchstats.llm.tokenization import (
    TOKEN_ID_DTYPE,
    TOKENIZER_CHUNK_BYTES,
    broadcast_encoder,
)
from watchstats.scratch import materialize
from watchstats.sources import filesystem

TOKENS_PER_FILE = 2**28

_DOCUMENTS_PER_FILE = 2**20
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ("first_doc_id", "last_doc_id", "n_docs", "n_tokens"), pa.int64()
        ),
    }
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids in ascending `doc_id` order to a new dataset at `path`.

    Token ids are little-endian unsigned 32-bit integers. A null or empty text is encoded as just `end_id`. Duplicate
    rows are all written, and rows with a null `doc_id` come last. The writer rolls over to a new file after the
    document that reaches `tokens_per_file`.
    """
    spark = docs.sparkSession
    path = filesystem.qualify_path(spark, path)
    if filesystem.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files.")
    configure_arrow_batch_size(spark)
    write_fn = partial(
        _write_partition,
        path,
        broadcast_encoder(spark, tokenizer_path),
        end_id,
        tokens_per_file,
    )

    # The last sort key lets many identical rows span multiple range partitions, which limits skew.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    tie_breakers = F.xxhash64("text").alias("text_hash"), F.spark_partition_id().alias(
        "origin"
    )
    keyed_df = docs.select(F.col("doc_id").cast("long"), "text", *tie_breakers)
    sorted_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest_df = materialize(
        sorted_df.select("doc_id", "text").mapInArrow(
            write_fn, from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )

    # File names sort in document order. This unpartitioned window only processes one row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df.withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    ).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Read all documents, or only those in `doc_ids`, decompressing only the requested frames.

    Each row has `doc_id`, `start` (the token offset within the whole dataset), `n_tokens`, `ids_crc32` and, if
    `with_ids` is set, `ids`. A corrupt frame fails the read.
    """
    path = filesystem.qualify_path(spark, path)
    manifest_df = spark.read.parquet(filesystem.escape_glob(f"{path}/manifest"))
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    manifest_df = manifest_df.repartitionByRange(
        get_shuffle_partitions(manifest_df), "file"
    )
    docs = map_batches(
        manifest_df,
        partial(_read_files, path, requested_ids, with_ids),
        _DOCUMENT_SCHEMA,
    )
    return docs if with_ids else docs.drop("ids")


def _write_partition(
    path: str,
    encoder: Broadcast,
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, data_dir = _resolve_data_dir(path)
    fs.create_dir(data_dir)
    documents = _encode_documents(batches, encoder, end_id)
    for file_index, first_doc in enumerate(documents):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.zst"
        entry = {
            "file": file_name,
            "first_doc_id": first_doc[0],
            "last_doc_id": None,
            "n_docs": 0,
            "n_tokens": 0,
        }
        with fs.open_output_stream(
            f"{data_dir}/{file_name}", compression=None, buffer_size=2**20
        ) as stream:
            writer = FrameWriter(stream)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, token_ids)
                if doc_id is not None:
                    entry["last_doc_id"] = doc_id
                entry["n_docs"] += 1
                entry["n_tokens"] += len(token_ids) // TOKEN_ID_DTYPE.itemsize
                if (
                    entry["n_tokens"] >= tokens_per_file
                    or entry["n_docs"] == _DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), TOKENIZER_CHUNK_BYTES):
            token_ids = encoder.value.encode(Texts.of(batch["text"][chunk]), end_id)
            yield from zip(batch["doc_id"][chunk].to_pylist(), token_ids)


def _read_files(
    path: str, requested_ids: list[int] | None, with_ids: bool, files: pa.RecordBatch
) -> Iterator[dict]:
    fs, data_dir = _resolve_data_dir(path)
    for entry in files.to_pylist():
        candidate_ids = (
            None
            if requested_ids is None
            else _ids_in_range(
                requested_ids, entry["first_doc_id"], entry["last_doc_id"]
            )
        )
        if candidate_ids is not None and not candidate_ids:
            continue
        with fs.open_input_file(f"{data_dir}/{entry['file']}") as stream:
            reader = FrameReader(stream)
            token_offsets = reader.plain_offsets // TOKEN_ID_DTYPE.itemsize
            frames = np.flatnonzero(
                [
                    candidate_ids is None or doc_id in candidate_ids
                    for doc_id in reader.doc_ids
                ]
            )
            token_counts = np.diff(token_offsets)[frames]
            for chunk in chunk_by_size(token_counts):
                token_ids = [reader.read(frame) for frame in frames[chunk]]
                yield {
                    "doc_id": [reader.doc_ids[frame] for frame in frames[chunk]],
                    "start": entry["start"] + token_offsets[frames[chunk]],
                    "n_tokens": token_counts[chunk],
                    "ids_crc32": list(map(zlib.crc32, token_ids)),
                    "ids": token_ids if with_ids else [None] * len(token_ids),
                }


def _ids_in_range(
    sorted_ids: list[int], min_id: int | None, max_id: int | None
) -> set[int]:
    return (
        set()
        if min_id is None
        else set(
            sorted_ids[
                bisect_left(sorted_ids, min_id) : bisect_right(sorted_ids, max_id)
            ]
        )
    )


def _resolve_data_dir(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style dataset path to an Arrow filesystem and the path of its `data/` directory."""
    scheme, _, location = f"{path}/data".partition(":")
    if scheme == "file":
        return LocalFileSystem(), location
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
