"""Streaming ingestion of log files and raw events."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchstats.operators.cleaning import clean_events
from watchstats.schema import EVENT_FIELDS, LANGUAGE_COLUMN
from watchstats.sources import filesystem, log_files
from watchstats.sources.event_logs import read_log_files
from watchstats.sources.tables import Table
from watchstats.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    append_idempotent,
    start_query,
)

_INGESTED_COLUMNS = (
    "folder_date",
    "file_name",
    "user_id",
    "content_id",
    "content_type",
    "mou",
    "local_time",
    "hour_segment",
    LANGUAGE_COLUMN,
)


class IngestedPlays:
    """Cleaned plays from all landed log files, partitioned by folder date. Each file is ingested once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = Table(spark, f"{path}/plays", partition_by="folder_date")

    def start(
        self,
        project_dir: str,
        *,
        files_per_batch: int = 10_000,
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start ingesting log files from a project's landing folder.

        Files must be written atomically. Files with the same name in different day folders are all ingested.

        The stream only discovers new files. The batch reader then loads them, so each file is parsed with its own
        header and large files are still split across tasks.
        """
        landing_dir = log_files.resolve_landing_folder(self.spark, project_dir)
        file_stream = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp_ltz, length long, content binary"
            )
            .option(
                "pathGlobFilter", f"{log_files.FILE_PREFIX}*{log_files.FILE_SUFFIX}"
            )
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .load(f"{filesystem.escape_glob(landing_dir)}/{log_files.DAY_FOLDER_GLOB}")
            .select(*log_files.parse_folder_and_file_name(F.col("_metadata.file_path")))
        )

        def process_batch(files: DataFrame, batch_id: int) -> None:
            paths = log_files.collect_file_paths(
                log_files.select_files(files, same_name="keep_all"), landing_dir
            )
            append_idempotent(self.table, self._plays(paths), batch_id)

        self.table.create_if_missing(self._plays([]).schema)
        return start_query(file_stream, self.path, process_batch, trigger)

    def read(self) -> DataFrame:
        return self.table.read()

    def _plays(self, paths: list[str]) -> DataFrame:
        return clean_events(read_log_files(self.spark, paths)).select(
            *_INGESTED_COLUMNS
        )


class DistinctEvents:
    """Deduplicated raw events. Duplicates are dropped no matter how often or how late a player resends them."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = Table(spark, f"{path}/events")

    def start(
        self, events: DataFrame, *, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Append each event in the micro-batch where it first appears. State holds 32 bytes per distinct event."""
        fingerprint = F.unhex(F.sha2(F.to_json(F.array(*EVENT_FIELDS)), 256))
        new_events = (
            events.select(*EVENT_FIELDS, fingerprint.alias("fingerprint"))
            .filter(_is_first_in_arrow_batch(F.col("fingerprint")))
            .dropDuplicates(["fingerprint"])
            .drop("fingerprint")
        )
        self.table.create_if_missing(new_events.schema)
        return start_query(
            new_events,
            self.path,
            lambda batch_df, batch_id: append_idempotent(
                self.table, batch_df, batch_id
            ),
            trigger,
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _is_first_in_arrow_batch(value: Column) -> Column:
    """Flag the first occurrence of each value within its Arrow batch (thousands of rows).

    Streaming deduplication has no map-side combine before its shuffle. Without this pre-filter, a player that resends
    one event in a loop would create a hot key and overload a single task.
    """

    def is_first(values: pa.Array) -> pa.Array:
        return pc.equal(
            pc.index_in(values, value_set=values),
            pa.array(range(len(values)), pa.int32()),
        )

    return F.arrow_udf(is_first, "boolean").asNondeterministic()(value)
