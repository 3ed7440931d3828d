"""List the files in the landing folder and select the ones a run reads.

Logs land as `<project>/events/overall_events/temp_<YYYYMMDD>_00001/events_*.csv`. Selection uses only folder and file
names. File contents and any date embedded in a file name are ignored.
"""

from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchstats.sources import filesystem

# The layout of a project folder.
LANDING_FOLDER = "events/overall_events"
DAY_FOLDER_PATTERN = r"\Atemp_(?!0000)\d{8}_00001\z"
DAY_FOLDER_GLOB = "temp_????????_00001"
FILE_PREFIX, FILE_SUFFIX = "events_", ".csv"

DUPLICATE_NAME_POLICIES = ("latest", "keep_all")


def resolve_landing_folder(spark: SparkSession, project_dir: str) -> str:
    """Return the qualified path of a project's landing folder. Raise `FileNotFoundError` if it is missing or empty."""
    root = filesystem.qualify_path(spark, f"{project_dir}/{LANDING_FOLDER}")
    if not filesystem.exists(spark, root):
        raise FileNotFoundError("overall_events folder not present")
    if not filesystem.list_folder(spark, root):
        raise FileNotFoundError("overall_events folder is empty")
    return root


def list_files(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return `folder` and `file_name` for each file in the subfolders of landing folder `root`, including empty files.

    Spark does the listing, on the executors if there are many folders. It skips hidden names, which start with
    `_` or `.`. Folders whose names sort outside the date range are pruned before listing.
    """
    return _list_scanned_files(_scan_folders(spark, root, start, end), root)


def list_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Return the `list_files` rows with `size` and `modified_ms` for change detection. Both are 0 for empty files."""
    scan_df = _scan_folders(spark, root)
    file_url = F.col("_metadata.file_path")
    versions = scan_df.filter(
        F.size(F.split(file_url, "/+")) == _depth(root) + 2
    ).select(
        *parse_folder_and_file_name(file_url),
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modified_ms"),
    )
    return (
        _list_scanned_files(scan_df, root)
        .join(versions, ["folder", "file_name"], "left")
        .fillna(0)
    )


def classify_files(
    files: DataFrame,
    start: date | None = None,
    end: date | None = None,
    same_name: str = "latest",
) -> DataFrame:
    """Add `folder_date` and `status` to distinct `(folder, file_name)` rows. Both dates are inclusive.

    The status is the first match among `wrong_folder`, `out_of_range`, `wrong_name`, `replaced` and `selected`.
    With `same_name="latest"`, a file is superseded by a file of the same name on a later day in the range, even an empty
    one. This loses events if exporters reuse names; `same_name="keep_all"` reads the files from every day.
    """
    if same_name not in DUPLICATE_NAME_POLICIES:
        raise ValueError(
            f"Unknown same_name rule {same_name!r}: expected one of {DUPLICATE_NAME_POLICIES}."
        )
    folder_date = F.col("folder_date")
    file_name = F.col("file_name")
    skip_reason = (
        F.when(folder_date.isNull(), "wrong_folder")
        .when((folder_date < F.lit(start)) | (folder_date > F.lit(end)), "out_of_range")
        .when(
            ~(file_name.startswith(FILE_PREFIX) & file_name.endswith(FILE_SUFFIX)),
            "wrong_name",
        )
    )
    if same_name == "latest":
        latest_date = F.max(F.when(skip_reason.isNull(), folder_date)).over(
            Window.partitionBy(file_name)
        )
        skip_reason = skip_reason.when(folder_date < latest_date, "replaced")
    folder = F.col("folder")
    dated_files = files.withColumn(
        "folder_date",
        F.when(folder.rlike(DAY_FOLDER_PATTERN), parse_folder_date(folder)),
    )
    return dated_files.withColumn("status", skip_reason.otherwise("selected"))


def select_files(
    files: DataFrame,
    start: date | None = None,
    end: date | None = None,
    same_name: str = "latest",
) -> DataFrame:
    """Return the rows of `files` that `classify_files` marks as `selected`."""
    return (
        classify_files(files, start, end, same_name)
        .filter(F.col("status") == "selected")
        .drop("status")
    )


def collect_file_paths(files: DataFrame, root: str) -> list[str]:
    """Collect the sorted full paths of the listed files, for use with a Spark reader."""
    return sorted(
        f"{root}/{folder}/{name}"
        for folder, name in files.select("folder", "file_name").collect()
    )


def parse_folder_date(folder: Column) -> Column:
    """Parse the date from a string that starts with a day folder name. Invalid dates become null."""
    year = F.substring(folder, 6, 4)
    month = F.substring(folder, 10, 2)
    day = F.substring(folder, 12, 2)
    return F.concat_ws("-", year, month, day).try_cast("date")


def parse_folder_and_file_name(file_url: Column) -> tuple[Column, Column]:
    """Extract the folder and the decoded file name from a percent-encoded path reported by Spark."""
    folder = F.substring_index(F.substring_index(file_url, "/", -2), "/", 1)
    file_name = F.url_decode(
        F.replace(F.substring_index(file_url, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return folder.alias("folder"), file_name.alias("file_name")


def _scan_folders(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    names = [
        name
        for name in filesystem.list_folder(spark, root)
        if not name.startswith(("_", "."))
    ]
    if start:
        names = [name for name in names if name >= _format_day_folder(start)]
    if end:
        names = [name for name in names if name <= _format_day_folder(end)]
    paths = [filesystem.escape_glob(f"{root}/{name}") for name in names]
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def _list_scanned_files(scan_df: DataFrame, root: str) -> DataFrame:
    file_depth = _depth(root) + 2
    path_parts = [
        url.split("/")[-2:]
        for url in filesystem.list_input_files(scan_df)
        if _depth(url) == file_depth
    ]
    folders, file_names = (
        pa.array([unquote(parts[i]) for parts in path_parts], pa.string())
        for i in (0, 1)
    )
    return scan_df.sparkSession.createDataFrame(
        pa.table({"folder": folders, "file_name": file_names})
    )


def _depth(path: str) -> int:
    return sum(map(bool, path.split("/")))


def _format_day_folder(day: date) -> str:
    return f"temp_{day.isoformat().replace('-', '')}_00001"
