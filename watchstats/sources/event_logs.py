"""Read tab-separated log files as one table of raw events.

Exporters reorder, add and drop columns, so headers are read first to handle schema drift. All files are then read in a
single splittable text scan, and files with a nonstandard header get their field indices from a lookup table. Lines are
split by the same functions as in the audits. The files are never copied or moved.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.functions.lines import has_content, split_fields
from watchstats.operators.skew import MAX_BROADCAST_BYTES
from watchstats.schema import EVENT_FIELDS, LOG_HEADER, ORDER_COLUMN
from watchstats.shipping import ship_package
from watchstats.sources import filesystem, log_files
from watchstats.sources.first_lines import first_lines, opens_file

Header = tuple[str, ...]


class HeaderMismatchError(ValueError):
    """Raised when a log file has a nonstandard header and `align_by_name` is disabled."""


def read_event_logs(
    spark: SparkSession,
    project_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    same_name: str = "latest",
    align_by_name: bool = True,
) -> DataFrame:
    """Read raw events from the day folders from `start` to `end` inclusive, regardless of event time.

    Missing days are skipped, and a range with no files returns an empty DataFrame. See `log_files.classify_files` for
    the file selection rules and `read_log_files` for the output schema.
    """
    root = log_files.resolve_landing_folder(spark, project_dir)
    files = log_files.select_files(
        log_files.list_files(spark, root, start, end), start, end, same_name
    )
    return read_log_files(
        spark, log_files.collect_file_paths(files, root), align_by_name=align_by_name
    )


def read_log_files(
    spark: SparkSession, paths: Sequence[str], *, align_by_name: bool = True
) -> DataFrame:
    """Parse the data lines of files in day folders into `event_order`, `folder_date`, `file_name` and 17 string fields.

    Only blank lines (spaces and tabs only) are skipped. Empty and missing fields become null, extra fields are ignored
    and values are not trimmed. If `align_by_name` is false, a nonstandard header raises `HeaderMismatchError`.
    """
    ship_package(spark)
    # Deduplicate, because a file stream repeats a batch's files if any of their names looks like a glob pattern.
    paths = sorted(set(paths))
    files_by_header = find_nonstandard_headers(spark, paths)
    if files_by_header and not align_by_name:
        path, header = min(
            (min(files), header) for header, files in files_by_header.items()
        )
        raise HeaderMismatchError(
            f"{path} has the header {list(header)}, expected {list(LOG_HEADER)}."
        )

    lines, indices = _read_data_lines(spark, paths), range(len(LOG_HEADER))
    if files_by_header:
        lines = lines.join(
            _build_field_indices(spark, files_by_header),
            ["folder", "file_name"],
            "left",
        )
        indices = [f"coalesce(places[{index}], {index})" for index in indices]
    field_exprs = [
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in zip(indices, EVENT_FIELDS)
    ]
    order_expr = f"struct(folder_date, file_name, block, row) AS {ORDER_COLUMN}"
    return lines.selectExpr(order_expr, "folder_date", "file_name", *field_exprs)


def find_nonstandard_headers(
    spark: SparkSession, paths: Sequence[str]
) -> dict[Header, list[str]]:
    """Return the paths of files with a nonstandard header, grouped by header."""
    files_by_header = (
        _group_files_by_header(_read_headers_from_prefix(spark, paths)) if paths else {}
    )
    if unreadable_paths := files_by_header.pop((), None):
        for header, files in _group_files_by_header(
            _read_headers_full_scan(spark, unreadable_paths)
        ).items():
            files_by_header.setdefault(header, []).extend(files)
    return files_by_header


def file_position_columns() -> list[Column]:
    """Return two sort keys that restore the line order within each file of a text scan, regardless of input splits."""
    return [
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    ]


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines into a `value` column, dropping any leading byte-order mark. Only a line feed ends a line."""
    return spark.read.text(
        [filesystem.escape_glob(path) for path in paths], lineSep="\n"
    )


def _read_headers_from_prefix(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read headers in parallel, fetching only the first bytes of each file."""
    files = spark.createDataFrame(pa.table({"path": paths}))
    return files.select(
        "path",
        F.arrow_udf(first_lines, "string").asNondeterministic()("path").alias("line"),
    )


def _read_headers_full_scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read headers with a full scan, as a fallback for storage that only Spark's connectors can access."""
    return (
        scan_lines(spark, paths)
        .select(
            "_metadata.file_path",
            F.struct(*file_position_columns()).alias("position"),
            "value",
        )
        .filter(has_content(F.col("value")))
        .groupBy("file_path")
        .agg(F.min_by("value", "position").alias("line"))
        .select(
            F.concat_ws(
                "/", *log_files.parse_folder_and_file_name(F.col("file_path"))
            ).alias("path"),
            "line",
        )
    )


def _group_files_by_header(headers: DataFrame) -> dict[Header, list[str]]:
    """Collect paths by header, skipping standard and empty files. Files that could not be opened have the key `()`."""
    header = split_fields(F.col("line"))
    is_nonstandard = F.col("line").isNull() | (F.col("line") != "") & (
        header != F.lit(list(LOG_HEADER))
    )
    grouped_df = (
        headers.filter(is_nonstandard)
        .withColumn("header", header)
        .groupBy("header")
        .agg(F.collect_list("path"))
    )
    return {tuple(names or ()): files for names, files in grouped_df.collect()}


def _read_data_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    line = F.col("value")
    file_url = F.col("_metadata.file_path")
    folder, file_name = log_files.parse_folder_and_file_name(file_url)
    lines = scan_lines(spark, paths).filter(has_content(line))
    lines = lines.select(
        folder,
        file_name,
        *file_position_columns(),
        F.xxhash64(file_url).alias("file"),
        line,
    )
    is_header = F.arrow_udf(opens_file, "boolean").asNondeterministic()(
        F.when(F.col("block") == 0, F.col("file"))
    )
    derived_columns = {
        "folder_date": log_files.parse_folder_date(F.col("folder")),
        "fields": split_fields(line),
    }
    return lines.filter(~is_header).withColumns(derived_columns)


def _build_field_indices(
    spark: SparkSession, files_by_header: dict[Header, list[str]]
) -> DataFrame:
    """Build a lookup table with the index of each standard field in each file, or -1 if the field is missing."""
    rows = []
    for header, files in files_by_header.items():
        indices = [header.index(name) if name in header else -1 for name in LOG_HEADER]
        rows += [
            dict(zip(("folder", "file_name"), path.split("/")[-2:]), places=indices)
            for path in files
        ]
    schema = pa.schema(
        {
            "folder": pa.string(),
            "file_name": pa.string(),
            "places": pa.list_(pa.int32()),
        }
    )
    table = pa.Table.from_pylist(rows, schema)
    lookup_df = spark.createDataFrame(table)
    return F.broadcast(lookup_df) if table.nbytes <= MAX_BROADCAST_BYTES else lookup_df
