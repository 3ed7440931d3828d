"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before its replacement exists, so a job that fails midway leaves nothing to
read. Here every write goes to a new folder and is committed by a manifest listing the folders that make up the table:

    <path>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <path>/versions/<number>.json

The manifest also stores the writer's progress markers (`marks`), such as the deliveries merged so far. Rows and markers
are committed together, so a restarted job neither loses nor repeats work. Files are never deleted, and a table supports
only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchstats.sources import filesystem

DELETED_COLUMN = "_deleted"
MAX_WRITES = 32

_VERSION_COLUMN = "_version"


class ChangeSet(NamedTuple):
    """The rows removed and added between two table versions, and the values of the affected `partitions`."""

    removed: DataFrame
    added: DataFrame
    partitions: list[str]


class Table:
    """A versioned table, optionally partitioned by a column of dates, numbers or strings that need no path escaping."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        max_writes: int = MAX_WRITES,
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self.max_writes = max_writes
        self._newest_seen = 0

    @property
    def version(self) -> int:
        """The latest committed version, found by galloping search; 0 if the table does not exist yet."""
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._version_file(self._newest_seen + step)
            ):
                self._newest_seen += step
                step *= 2
            else:
                step //= 2
        return self._newest_seen

    @property
    def marks(self) -> dict:
        """The progress markers committed by writers."""
        return self._current()["marks"]

    def folders(self) -> list[str]:
        """Return the plain Parquet folders of the current version, for external readers."""
        return [f"{self.path}/data/{folder}" for folder in self._current()["folders"]]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted write folders, which a retention job may delete once no job uses them."""
        active_dirs = _get_write_dirs(self._current()["folders"])
        return [
            f"{self.path}/data/{name}"
            for name in self._children("data")
            if name not in active_dirs
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the returned DataFrame."""
        manifest = self._current()
        if not manifest["version"]:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._scan(manifest, manifest["folders"])

    def changes_since(self, version: int) -> ChangeSet:
        """Diff the current partitions against an earlier version, whose folders must still exist."""
        manifest = self._current()
        old_folders = self._state(version)["folders"]
        removed = set(old_folders).difference(manifest["folders"])
        added = set(manifest["folders"]).difference(old_folders)
        partitions = sorted({folder.rpartition("=")[2] for folder in removed | added})
        return ChangeSet(
            self._scan(manifest, removed), self._scan(manifest, added), partitions
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before its first write."""
        manifest = self._current()
        if not manifest["version"]:
            self._commit(manifest, schema, [], None)

    def set_marks(self, marks: Mapping) -> None:
        """Commit progress markers to an existing table without changing its rows."""
        manifest = self._current()
        self._commit(
            manifest,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            marks,
        )

    def replace(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(self._current(), df.schema, self._write(df), marks)

    def append(
        self,
        df: DataFrame,
        marks: Mapping | None = None,
        combine: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Append `df` as a new write. If the table has reached `max_writes`, compact its recent small writes first.

        `combine` may reduce the rows being compacted. Its second argument indicates whether they are the whole table.
        """
        manifest = self._current()
        folders = manifest["folders"]
        if len(_get_write_dirs(folders)) >= self.max_writes:
            dirs_to_compact = self._small_writes(_get_write_dirs(folders))
            retained_folders = [
                folder
                for folder in folders
                if folder.partition("/")[0] not in dirs_to_compact
            ]
            merged_df = self._scan(manifest, set(folders).difference(retained_folders))
            folders = retained_folders + self._write(
                combine(merged_df, not retained_folders) if combine else merged_df
            )
        self._commit(manifest, df.schema, folders + self._write(df), marks)

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable, marks: Mapping | None = None
    ) -> None:
        """Overwrite the given partitions with `df`. Listed partitions with no rows in `df` are dropped."""
        manifest = self._current()
        replaced_partitions = {
            f"{self.partition_by}={value}" for value in partition_values
        }
        retained_folders = [
            folder
            for folder in manifest["folders"]
            if folder.split("/")[-1] not in replaced_partitions
        ]
        self._commit(manifest, df.schema, retained_folders + self._write(df), marks)

    def _small_writes(self, write_dirs: list[str]) -> list[str]:
        """Select the trailing writes to compact.

        The selection starts at the first write no larger than all later ones combined, and always includes the last two.
        """
        sizes = [
            filesystem.get_total_bytes(self.spark, f"{self.path}/data/{write_dir}")
            for write_dir in write_dirs
        ]
        return write_dirs[
            next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                -2,
            ) :
        ]

    def _scan(self, manifest: dict, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            filesystem.escape_glob(f"{self.path}/data/{folder}") for folder in folders
        ]
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/data/{write_dir}", partitionBy=self.partition_by)
        if not self.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._children(f"data/{write_dir}")
            if "=" in name
        ]

    def _commit(
        self,
        previous_manifest: dict,
        schema: StructType,
        folders: list[str],
        marks: Mapping | None,
    ) -> None:
        version = previous_manifest["version"] + 1
        manifest = {
            "version": version,
            "schema": schema.jsonValue(),
            "folders": folders,
            "marks": {**previous_manifest["marks"], **(marks or {})},
        }
        filesystem.create_text(
            self.spark, self._version_file(version), json.dumps(manifest)
        )

    def _current(self) -> dict:
        return self._state(self.version)

    def _state(self, version: int) -> dict:
        if not version:
            return {"version": 0, "folders": [], "marks": {}}
        return json.loads(filesystem.read_text(self.spark, self._version_file(version)))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _children(self, folder: str) -> list[str]:
        path = f"{self.path}/{folder}"
        return (
            filesystem.list_folder(self.spark, path)
            if filesystem.exists(self.spark, path)
            else []
        )


class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, and reads deduplicate to the latest row per key. At most `compact_after` rows
    are stored per key. With `keep_lowest`, the row with the lowest value of that expression is kept instead of the latest,
    so writers need not read the existing rows. `partition_by` must be one of the `keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = MAX_WRITES,
        keep_lowest: Column | None = None,
        partition_by: str | None = None,
    ):
        self.keys = list(keys)
        self.precedence = (
            -F.col(_VERSION_COLUMN) if keep_lowest is None else keep_lowest
        )
        self.changes = Table(spark, path, partition_by, compact_after)

    @property
    def marks(self) -> dict:
        return self.changes.marks

    def create_if_missing(self, schema: StructType) -> None:
        self.changes.create_if_missing(
            StructType(list(schema))
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with `matching`, whose columns must be a subset of the keys.

        Filters on the key columns of the result are pushed down to the scan.
        """
        changes = self.changes.read()
        if matching is not None:
            changes = changes.join(matching, matching.columns, "left_semi").select(
                *changes.columns
            )
        return self._winners(changes, is_whole_table=True).drop(
            DELETED_COLUMN, _VERSION_COLUMN
        )

    def upsert(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Upsert `df`, which must have one row per key. A true value in the optional `DELETED_COLUMN` deletes the key."""
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        self.changes.append(
            df.withColumn(_VERSION_COLUMN, F.lit(self.changes.version).cast("long")),
            marks,
            self._winners,
        )

    def _winners(self, changes: DataFrame, is_whole_table: bool) -> DataFrame:
        """Deduplicate by key according to `precedence`. Keep tombstones while an older write may still contain the key."""
        value_columns = [name for name in changes.columns if name not in self.keys]
        deduplicated_df = changes.groupBy(*self.keys).agg(
            F.min_by(F.struct(*value_columns), self.precedence).alias("_row")
        )
        deduplicated_df = deduplicated_df.select(*self.keys, "_row.*").select(
            *changes.columns
        )
        return (
            deduplicated_df.filter(~F.col(DELETED_COLUMN))
            if is_whole_table
            else deduplicated_df
        )


def _get_write_dirs(folders: list[str]) -> list[str]:
    return list(dict.fromkeys(folder.partition("/")[0] for folder in folders))
