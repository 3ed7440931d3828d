"""Read the landing folder as a table of lines: `folder`, `file_name`, `line_no` and `line`.

Audits use raw lines rather than events because they check for the irregularities that the event reader normalizes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchstats.functions.lines import has_content, split_fields, strip_byte_order_mark
from watchstats.operators.skew import lookup_join
from watchstats.scratch import materialize
from watchstats.sources import log_files
from watchstats.sources.event_logs import file_position_columns, scan_lines

FILE_KEY_COLUMNS = ("folder", "file_name")


def read_log_lines(spark: SparkSession, project_dir: str) -> DataFrame:
    """Read all lines in the landing folder, numbered from 1 per file. An empty file yields one row with a null `line`."""
    root = log_files.resolve_landing_folder(spark, project_dir)
    files = log_files.list_files(spark, root)
    # Materialize because row IDs are only consistent within a single scan.
    lines = materialize(
        scan_lines(spark, log_files.collect_file_paths(files, root)).select(
            *log_files.parse_folder_and_file_name(F.col("_metadata.file_path")),
            *file_position_columns(),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy(*FILE_KEY_COLUMNS, "block").agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("block")
    )
    offsets = blocks.select(
        *FILE_KEY_COLUMNS, "block", (last_line_no - F.col("last_row")).alias("shift")
    )
    joined_df = lookup_join(
        lines, offsets, [*FILE_KEY_COLUMNS, "block"], spread_by=["row"]
    )
    return joined_df.select(
        *FILE_KEY_COLUMNS, (F.col("row") + F.col("shift")).alias("line_no"), "line"
    ).unionByName(
        files.join(blocks, list(FILE_KEY_COLUMNS), "left_anti").withColumn(
            "line_no", F.lit(1)
        ),
        allowMissingColumns=True,
    )


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with `header_no` and `header` (both null for an empty file) and the `data_lines` count.

    The header is the first non-blank line. A byte-order mark (BOM) at the start of the file does not count as content.
    """
    line, line_no = F.col("line"), F.col("line_no")
    file_stats = lines.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min(F.when(line.isNotNull(), line_no)).alias("opening_no"),
        F.min(F.when(has_content(line), F.struct(line_no, line))).alias("first"),
        F.min(
            F.when(has_content(strip_byte_order_mark(line)), F.struct(line_no, line))
        ).alias("first_past_mark"),
        F.count_if(has_content(line)).alias("filled_lines"),
    )
    first_line_no = F.col("opening_no")
    first_nonblank = F.col("first")
    first_ignoring_bom = F.col("first_past_mark")
    has_bom_only_line = (
        first_nonblank.line_no == first_line_no
    ) & ~first_nonblank.eqNullSafe(first_ignoring_bom)
    header = F.when(has_bom_only_line, first_ignoring_bom).otherwise(first_nonblank)
    header_text = F.when(
        header.line_no == first_line_no, strip_byte_order_mark(header.line)
    ).otherwise(header.line)
    return file_stats.select(
        *FILE_KEY_COLUMNS,
        header.line_no.alias("header_no"),
        split_fields(header_text).alias("header"),
        F.greatest(
            F.col("filled_lines") - F.when(has_bom_only_line, 2).otherwise(1), F.lit(0)
        ).alias("data_lines"),
    )


def select_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's `header_no`, joined with that file's columns from `files`."""
    nonblank_lines = lines.filter(has_content(F.col("line")))
    return lookup_join(
        nonblank_lines, files, FILE_KEY_COLUMNS, spread_by=["line_no"]
    ).filter(F.col("line_no") > F.col("header_no"))
