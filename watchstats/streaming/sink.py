"""Helpers for writing micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchstats.sources.tables import KeyedTable, Table

# Process all available data, then stop. Pass `{"processingTime": "1 minute"}` instead to keep running.
AVAILABLE_NOW_TRIGGER: Mapping = {"availableNow": True}


def start_query(
    df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Mapping,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` per micro-batch, checkpointing under `path` next to its output tables."""
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the `with` block. Spark recomputes partitions lost with an executor."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def append_idempotent(
    table: Table, df: DataFrame, batch_id: int, marks: Mapping | None = None
) -> None:
    """Append a micro-batch, skipping replays of an already committed batch."""
    if _is_new_batch(table, df, batch_id):
        table.append(df, marks={"batch": batch_id, **(marks or {})})


def upsert_idempotent(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch, skipping replays of an already committed batch."""
    if _is_new_batch(table, df, batch_id):
        table.upsert(df, marks={"batch": batch_id})


def _is_new_batch(table: Table | KeyedTable, df: DataFrame, batch_id: int) -> bool:
    last_batch_id = table.marks.get("batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"The table holds batch {last_batch_id} but the stream is at {batch_id}; its checkpoint was lost."
        )
    if batch_id == last_batch_id:
        # Streaming state only advances if the batch is fully consumed, so write the replay to the noop sink.
        df.write.format("noop").mode("append").save()
    return batch_id > last_batch_id
