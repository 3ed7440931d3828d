"""Landing folder audits. Each takes the raw lines returned by `sources.log_lines.read_log_lines`."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.functions.lines import count_fields
from watchstats.schema import LOG_HEADER
from watchstats.scratch import materialize
from watchstats.sources.log_files import classify_files
from watchstats.sources.log_lines import (
    FILE_KEY_COLUMNS,
    select_data_lines,
    describe_files,
)


def file_selection(lines: DataFrame, start: date, end: date) -> DataFrame:
    """List each file with its `folder_date` and whether it is selected for the date range, or why it is skipped."""
    return classify_files(lines.select(*FILE_KEY_COLUMNS).distinct(), start, end)


def header_drift(lines: DataFrame) -> DataFrame:
    """Classify each file's header against the expected header as `empty`, `standard`, `reordered` or `different`."""
    expected_header = F.lit(list(LOG_HEADER))
    header = F.col("header")
    layout = (
        F.when(header.isNull(), "empty")
        .when(header == expected_header, "standard")
        .when(F.sort_array(header) == F.sort_array(expected_header), "reordered")
        .otherwise("different")
    )
    extra_columns = F.filter(header, lambda name: ~name.isin("", *LOG_HEADER))
    return describe_files(lines).select(
        *FILE_KEY_COLUMNS,
        layout.alias("layout"),
        F.coalesce(F.array_except(expected_header, header), F.array()).alias(
            "missing_columns"
        ),
        F.coalesce(extra_columns, F.array()).alias("extra_columns"),
        "data_lines",
    )


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Find data lines whose field count differs from the header's, which the reader would silently pad or truncate."""
    files = describe_files(lines).select(
        *FILE_KEY_COLUMNS, "header_no", F.array_size("header").alias("expected_fields")
    )
    expected = F.col("expected_fields")
    actual = F.col("found_fields")
    error_type = F.when(actual < expected, "short").otherwise("long")
    return (
        select_data_lines(lines, files)
        .withColumn("found_fields", count_fields(F.col("line")))
        .filter(actual != expected)
        .select(
            *FILE_KEY_COLUMNS,
            "line_no",
            error_type.alias("fault"),
            expected,
            actual,
            "line",
        )
    )


def day_coverage(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Report, for each date in the range, whether its folder exists and how many files and lines are read or replaced.

    `lines_lost` counts lines in replaced files that are missing from the later file that replaces them.
    """
    files = materialize(
        classify_files(describe_files(lines).drop("header"), start, end)
    )
    is_selected = F.col("status") == "selected"
    is_replaced = F.col("status") == "replaced"
    counts = {
        "files_read": F.count_if(is_selected),
        "files_replaced": F.count_if(is_replaced),
        "lines_read": F.sum(F.when(is_selected, F.col("data_lines"))),
        "lines_replaced": F.sum(F.when(is_replaced, F.col("data_lines"))),
    }
    daily_counts = files.groupBy("folder_date").agg(
        *[count.alias(name) for name, count in counts.items()]
    )

    conflicting_files = (
        files.filter(is_selected | is_replaced)
        .withColumn(
            "is_contested", F.bool_or(is_replaced).over(Window.partitionBy("file_name"))
        )
        .filter("is_contested")
    )
    lost_line_counts = (
        select_data_lines(lines, conflicting_files)
        .groupBy("file_name", "line", "folder_date", "status")
        .count()
        .withColumn(
            "survives",
            F.bool_or(is_selected).over(Window.partitionBy("file_name", "line")),
        )
        .filter(~F.col("survives"))
        .groupBy("folder_date")
        .agg(F.sum("count").alias("lines_lost"))
    )

    day_offsets = lines.sparkSession.range(max((end - start).days + 1, 0))
    return (
        day_offsets.select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("folder_date")
        )
        .join(daily_counts, "folder_date", "left")
        .join(lost_line_counts, "folder_date", "left")
        .select(
            "folder_date",
            F.col("files_read").isNotNull().alias("folder_present"),
            *[F.zeroifnull(name).alias(name) for name in (*counts, "lines_lost")],
        )
    )
