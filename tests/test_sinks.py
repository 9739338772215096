"""Tests that tables and exports stay consistent across reruns, failed writes and replayed batches."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tillscope.sinks.catalog import (
    TableWriteError,
    replace_table,
    publish_staged_tables,
    stage_table,
)
from tillscope.sinks.exports import export_json
from tillscope.sinks.tables import AppendTable, SnapshotTable
from tillscope.support import folders
from tillscope.support.frames import create_small_dataframe
from tillscope.support.workspace import Scratch, Workspace, get_checkpoint_folder

SCHEMA = "key bigint, value bigint"


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def make_failing_df(spark):
    value = when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    return spark.range(100).select(col("id").alias("key"), value.alias("value"))


def test_replace_table_does_not_affect_existing_readers(spark):
    table = Workspace(spark, "test").table("things")
    previous_df = replace_table(create_small_dataframe(spark, [(1, 1)], SCHEMA), table)
    replace_table(create_small_dataframe(spark, [(2, 2)], SCHEMA), table)
    assert collect_sorted_rows(spark.table(table)) == [(2, 2)]
    assert collect_sorted_rows(previous_df) == [(1, 1)]


def test_failed_write_raises_and_leaves_table_unchanged(spark):
    table = Workspace(spark, "test").table("things")
    replace_table(create_small_dataframe(spark, [(1, 1)], SCHEMA), table)
    with pytest.raises(TableWriteError, match=table):
        replace_table(make_failing_df(spark), table)
    assert collect_sorted_rows(spark.table(table)) == [(1, 1)]


def test_replace_table_rejects_unowned_table(spark):
    table = Workspace(spark, "test").table("things")
    create_small_dataframe(spark, [(1, 1)], SCHEMA).write.saveAsTable(table)
    with pytest.raises(TableWriteError):
        replace_table(create_small_dataframe(spark, [(2, 2)], SCHEMA), table)
    assert collect_sorted_rows(spark.table(table)) == [(1, 1)]


@pytest.mark.parametrize("layout", ["plain", "partitioned", "external", "files gone"])
def test_take_over_replaces_unowned_table_and_keeps_backup(
    spark, workspace, tmp_path, layout
):
    table = workspace.table("things")
    table_path = folders.OwnedPath(spark, workspace.path("tables/things"))
    options = {"partitioned": {"partitionBy": "b"}, "external": {"path": str(tmp_path)}}
    create_small_dataframe(spark, [(1, 1)], "a int, b int").write.saveAsTable(
        table, **options.get(layout, {})
    )
    if layout == "files gone":
        table_path.remove()
    for rows in ([(2, 2)], [(3, 3)]):
        replace_table(
            create_small_dataframe(spark, rows, SCHEMA), table, take_over=True
        )
        assert collect_sorted_rows(spark.table(table)) == rows
    database = table.split(".")[0]
    [backup] = spark.catalog.listTables(database, "things_replaced_*")
    assert spark.table(f"{database}.{backup.name}").count() == (layout != "files gone")


def test_failed_publish_rolls_back_all_tables(spark, workspace):
    owned, unowned, new, conflicting = map(
        workspace.table, ("own", "foreign", "new", "last")
    )
    old_df, new_df = (create_small_dataframe(spark, [(n, n)], SCHEMA) for n in (1, 2))
    replace_table(old_df, owned)
    old_df.write.saveAsTable(unowned)
    staged = [
        stage_table(new_df, name, take_over=True) for name in (owned, unowned, new)
    ]
    staged.append(stage_table(new_df, conflicting))
    old_df.write.saveAsTable(conflicting)
    with pytest.raises(TableWriteError, match=conflicting):
        publish_staged_tables(*staged)
    assert [
        collect_sorted_rows(spark.table(name)) for name in (owned, unowned, conflicting)
    ] == [[(1, 1)]] * 3
    assert len(spark.catalog.listTables(owned.split(".")[0])) == 3


def test_export_removes_stale_partitions(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    export_json(
        create_small_dataframe(spark, [(1, 1), (2, 2)], SCHEMA),
        str(tmp_path),
        divide_by="key",
    )
    result = export_json(
        create_small_dataframe(spark, [(-1, None)], SCHEMA),
        str(tmp_path),
        divide_by="key",
    )
    assert collect_sorted_rows(result) == [(-1, None)]
    assert [path.name for path in tmp_path.glob("key=*")] == ["key=-1"]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_json(create_small_dataframe(spark, [(1, 1)], SCHEMA), f"{tmp_path}/export/")
    with pytest.raises(PySparkException):
        export_json(make_failing_df(spark), f"{tmp_path}/export/")
    assert collect_sorted_rows(spark.read.json(f"{tmp_path}/export")) == [(1, 1)]


def test_export_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_json(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("working_moves", [[True, False, True], [True, False, False]])
def test_previous_export_is_restored_after_interrupted_swap(
    spark, tmp_path, monkeypatch, working_moves
):
    folder = f"{tmp_path}/export"
    original_move = folders.move
    move_outcomes = iter(working_moves)

    def flaky_move(*args):
        if not next(move_outcomes):
            raise OSError("crashed")
        original_move(*args)

    export_json(create_small_dataframe(spark, [(1, 1)], SCHEMA), folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(folders, "move", flaky_move)
        export_json(create_small_dataframe(spark, [(2, 2)], SCHEMA), folder)
    if not working_moves[-1]:
        with pytest.raises(PySparkException):
            export_json(make_failing_df(spark), folder)
    assert collect_sorted_rows(spark.read.json(folder)) == [(1, 1)]


def test_failed_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_small_dataframe(spark, [(1, 1)], SCHEMA), 0)
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark), 1)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.replace(create_small_dataframe(spark, [(2, 2)], SCHEMA), 1)
    assert collect_sorted_rows(table.read()) == [(2, 2)]


def test_append_writes_each_batch_exactly_once_as_plain_parquet_after_crash(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("crashed")

    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "create_marker", crash)
        table.append(create_small_dataframe(spark, [(1, 1)], SCHEMA), 0)
    for batch_id in (0, 1, 1):
        table.append(create_small_dataframe(spark, [(1, 1)], SCHEMA), batch_id)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, 1, 0),
        (1, 1, 1),
    ]
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 1)]


def test_snapshot_is_published_and_retains_only_recent_versions(
    spark, workspace, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(18):
        table.upsert(
            create_small_dataframe(spark, [(batch_id % 3, batch_id)], SCHEMA),
            batch_id,
            "key",
        )
        table.serve(workspace.table("things"))
    assert collect_sorted_rows(spark.table(workspace.table("things"))) == [
        (0, 15),
        (1, 16),
        (2, 17),
    ]
    assert collect_sorted_rows(table.read(before=17)) == [(0, 15), (1, 16), (2, 14)]
    assert len(list(tmp_path.glob("[0-9]*"))) == 16


def test_commits_from_previous_runs_are_retained(spark, tmp_path):
    for batch_id in range(18):
        table = SnapshotTable(spark, str(tmp_path), SCHEMA)
        table.replace(
            create_small_dataframe(spark, [(batch_id, batch_id)], SCHEMA), batch_id
        )
    assert len(list(tmp_path.glob("[0-9]*"))) == 18


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    with Scratch() as scratch:
        [file] = scratch.keep(spark.range(1, numPartitions=1)).inputFiles()
        assert get_checkpoint_folder(spark).removeprefix("file:") in file
    assert not folders.exists(spark, file)


def test_checkpoint_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
