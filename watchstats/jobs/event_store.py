"""Raw event table, partitioned by folder date and loaded incrementally from the landing folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.operators.periods import collect_folder_dates
from watchstats.schema import EVENT_FIELDS, ORDER_COLUMN
from watchstats.scratch import materialize
from watchstats.sources import log_files
from watchstats.sources.event_logs import read_log_files
from watchstats.sources.tables import Table

_COLUMNS = (ORDER_COLUMN, "folder_date", *EVENT_FIELDS)


class EventStore:
    """A raw `events` table partitioned by `folder_date`, and a `loaded_files` manifest of its source files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.events = Table(spark, f"{path}/events", partition_by="folder_date")
        self.loaded_files = Table(spark, f"{path}/loaded_files")

    def read(self) -> DataFrame:
        """Return the raw events, ready for cleaning. `event_order` preserves the original read order."""
        return self.events.read()

    def start_from(self, events: DataFrame) -> None:
        """Seed a new store with existing events. Does nothing if the store already exists.

        Seeded events stay ordered by their numeric `event_order` and sort before all events loaded from logs.
        """
        if not self.events.version:
            order_expr = f"struct(date(NULL) AS folder_date, string(NULL) AS file_name, 0L AS block, bigint({ORDER_COLUMN}) AS row)"
            self.events.replace(
                events.withColumn(ORDER_COLUMN, F.expr(order_expr)).select(*_COLUMNS)
            )

    def load_logs(self, project_dir: str) -> list[date]:
        """Load the partitions with new or changed log files and return their dates.

        Each affected partition is fully overwritten, even if its files are empty; other partitions are untouched.
        The manifest is committed after the events, so a load interrupted between the two is repeated on the next run.
        """
        root = log_files.resolve_landing_folder(self.spark, project_dir)
        files = log_files.list_file_versions(self.spark, root)
        landed_files = materialize(log_files.select_files(files, same_name="keep_all"))
        self.loaded_files.create_if_missing(landed_files.schema)
        manifest = self.loaded_files.read()
        stale_files = manifest.exceptAll(landed_files).join(
            landed_files, "folder_date", "left_semi"
        )
        changed_dates = collect_folder_dates(
            landed_files.exceptAll(manifest).unionByName(stale_files)
        )
        if changed_dates or not self.events.version:
            is_changed_date = F.col("folder_date").isin(changed_dates)
            events = read_log_files(
                self.spark,
                log_files.collect_file_paths(
                    landed_files.filter(is_changed_date), root
                ),
            )
            self.events.replace_partitions(events.select(*_COLUMNS), changed_dates)
            self.loaded_files.replace(
                manifest.filter(~is_changed_date).unionByName(
                    landed_files.filter(is_changed_date)
                )
            )
        return changed_dates
