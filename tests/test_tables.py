from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.failures import Stopped, stop_at_commit
from watchstats.operators.skew import HotKeys
from watchstats.operators.windows import KeyedRows
from watchstats.scratch import materialize, release_materialized, scratch_path
from watchstats.sources import filesystem
from watchstats.sources.tables import DELETED_COLUMN, KeyedTable, Table


def rows(spark, *pairs):
    return make_df(spark, pairs, "name string, amount int")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_preserves_existing_files_and_reader_snapshots(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of the table")
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    table.replace(snapshot_df.union(rows(spark, ("b", 2))))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 1), ("b", 2)])
    assert table.unused_folders() == snapshot_folders and unrelated_file.exists()


def test_append_commits_rows_and_marks_atomically(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(rows(spark, ("a", 1)), marks={"first": True})
    with pytest.raises(Stopped), stop_at_commit(1):
        table.append(rows(spark, ("lost", 0)), marks={"lost": True})
    table.append(rows(spark, ("b", 2)), marks={"second": True})
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert table.marks == {"first": True, "second": True}


def test_partitions_can_be_replaced_and_read_independently(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] x=1"), partition_by="name")
    table.replace(rows(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.replace_partitions(rows(spark, ("b", 20)), ["b", "c"])
    assert_same_rows(table.read(), [("a", 1), ("b", 20)])
    assert [Path(folder).name for folder in table.folders()] == ["name=a", "name=b"]
    assert_same_rows(
        spark.read.parquet(filesystem.escape_glob(table.folders()[1])), [(20,)]
    )


def test_version_file_is_never_overwritten(spark, tmp_path):
    filesystem.create_text(spark, str(tmp_path / "1.json"), "first")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, str(tmp_path / "1.json"), "second")
    assert filesystem.read_text(spark, str(tmp_path / "1.json")) == "first"


@pytest.mark.parametrize("compact_after", [2, 10])
def test_upserts_and_deletions_with_and_without_compaction(
    spark, tmp_path, compact_after
):
    table = KeyedTable(spark, str(tmp_path), ["name"], compact_after)
    table.upsert(rows(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(
        make_df(
            spark,
            [("a", 0, True), ("b", 0, True)],
            f"name string, amount int, {DELETED_COLUMN} boolean",
        )
    )
    table.upsert(rows(spark, (None, None), ("c", 3)))
    table.upsert(rows(spark, ("b", 4)))
    assert_same_rows(table.read(), [("b", 4), ("c", 3), (None, None)])
    assert_same_rows(
        table.read(matching=make_df(spark, [("a",), ("c",), ("c",)], "name string")),
        [("c", 3)],
    )
    assert len(table.changes.folders()) <= compact_after


def test_compaction_merges_small_appends_and_skips_large_write(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="name", max_writes=4)
    table.append(
        spark.range(50_000, numPartitions=1).selectExpr(
            "'old' AS name", "hash(id) AS amount"
        )
    )
    initial_folders = table.folders()
    for amount in range(12):
        table.append(rows(spark, ("a", amount), ("b", amount)).coalesce(1))
        assert (
            len(table.folders()) <= 1 + 3 * 2 and table.folders()[:1] == initial_folders
        )
    assert_same_rows(
        table.read().filter("name != 'old'"),
        [(name, amount) for name in "ab" for amount in range(12)],
    )
    assert Table(spark, str(tmp_path)).version == 13


def test_partial_compaction_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], compact_after=3)
    table.upsert(
        spark.range(50_000, numPartitions=1).selectExpr(
            "string(id) AS name", "hash(id) AS amount"
        )
    )
    initial_folders = table.changes.folders()
    table.upsert(
        make_df(
            spark,
            [("7", 0, True)],
            f"name string, amount int, {DELETED_COLUMN} boolean",
        )
    )
    for amount in range(3):
        table.upsert(rows(spark, ("8", amount)))
    assert_same_rows(table.read().filter("name IN ('7', '8')"), [("8", 2)])
    assert table.changes.folders()[:1] == initial_folders


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    external_df = spark.read.parquet(str(tmp_path / "mine"))
    materialized_df = materialize(spark.range(3))
    for df, should_exist in ((external_df, True), (materialized_df, False)):
        release_materialized(df)
        assert filesystem.exists(spark, df.inputFiles()[0]) == should_exist


def test_cluster_requires_checkpoint_dir_regardless_of_data_size():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        KeyedRows.of(
            SimpleNamespace(sparkSession=cluster_session), ["user_id"], hot=HotKeys({})
        )
