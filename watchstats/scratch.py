"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession

from watchstats.session import settings_changed
from watchstats.sources import filesystem

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_run_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path in this application's own folder under `spark.checkpoint.dir`, which ends with the application."""
    root = get_scratch_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        _run_folders[run_key] = filesystem.create_temporary_folder(spark, root)
    return f"{_run_folders[run_key]}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them as Parquet and read them back.

    This truncates lineage like a reliable checkpoint, but preserves column pruning and predicate pushdown and gives the
    optimizer accurate size statistics. The step's shuffle files are never read again, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    with settings_changed(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(
        filesystem.escape_glob(path)
    )
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_aggregates(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and return the result along with the given global aggregates."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(
            *[agg_expr.alias(name) for name, agg_expr in totals.items()]
        ).first(),
    )


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result, which must not be read again. No-op for any other DataFrame."""
    if path := _materialized_paths.pop(df, None):
        filesystem.remove_temporary(df.sparkSession, path)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate results. It must be configured unless Spark runs in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write."
    )
