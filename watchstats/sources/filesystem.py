"""Helpers for paths and small metadata files on any Hadoop-compatible file system available to the Spark session."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names. Calls the JVM per entry, so prefer `list_input_files` for large listings."""
    fs, hadoop_path = _resolve(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> list[str]:
    """Return `df.inputFiles()` in a single JVM call. Unlike the rows of a scan, this includes zero-byte files."""
    return (
        df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
        .mkString("\n")
        .splitlines()
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise `FileExistsError` if the target already exists."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise FileExistsError(target)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raise `FileExistsError` if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when the application exits."""
    path = qualify_path(spark, f"{parent}/watchstats-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Eagerly delete a path that this application wrote inside a folder from `create_temporary_folder`."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
