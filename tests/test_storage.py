"""Tests for table storage, exports, SQL databases and scratch space."""

import csv
import os
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from starloom import filesystem, workspace
from starloom.session import run_concurrently, override_settings, create_small_dataframe
from starloom.sources import batches, export
from starloom.sources.batches import BatchTable, UpsertTable
from starloom.sources.export import SqlReport
from starloom.sources.sql import CatalogDatabase, JdbcDatabase
from starloom.sources.store import Store, Table
from tests.made_up_tables import EDGE_CASE_TEXTS
from tests.support import (
    Interrupted,
    InterruptedStore,
    column,
    get_executed_plan,
    collect_sorted,
)

UNPARTITIONED_TABLE = Table("plain", {"k": "bigint", "v": "string"}, key=("k",))
PARTITIONED_TABLE = Table(
    "by_tens",
    UNPARTITIONED_TABLE.columns,
    UNPARTITIONED_TABLE.key,
    partitions={"tens": "k div 10"},
    bucketed_by=UNPARTITIONED_TABLE.key,
)


@pytest.fixture
def rows(spark):
    return lambda value, *keys: create_small_dataframe(
        spark, [(key, value) for key in keys], UNPARTITIONED_TABLE.schema
    )


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def read_exported_records(folder: Path) -> list[list[str]]:
    records = []
    for path in sorted(list_data_files(folder)):
        with open(path, newline="", encoding="utf-8-sig") as file:
            records += list(csv.reader(file))[1:]
    return records


def test_missing_table_reads_as_empty(store):
    assert store.read(PARTITIONED_TABLE).dtypes == [("k", "bigint"), ("v", "string")]
    assert store.count(PARTITIONED_TABLE) == 0


def test_create_preserves_rows_and_rejects_schema_mismatch(store, rows):
    store.create([UNPARTITIONED_TABLE])
    store.append(UNPARTITIONED_TABLE, rows("a", 1))
    store.create([UNPARTITIONED_TABLE])
    assert store.count(UNPARTITIONED_TABLE) == 1
    with pytest.raises(ValueError, match="is stored as"):
        store.create([Table("plain", {"k": "string"})])


def test_only_new_keys_are_inserted(store, rows):
    assert store.insert_if_absent(PARTITIONED_TABLE, rows("a", 1, 12)) == 2
    assert store.insert_if_absent(PARTITIONED_TABLE, rows("b", 12, 13)) == 1
    files_before = list_data_files(store.root)
    assert store.insert_if_absent(PARTITIONED_TABLE, rows("c", 1, 13)) == 0
    assert list_data_files(store.root) == files_before
    assert collect_sorted(store.read(PARTITIONED_TABLE)) == [
        (1, "a"),
        (12, "a"),
        (13, "b"),
    ]


def test_failed_replace_preserves_table(spark, store, rows):
    store.replace(UNPARTITIONED_TABLE, rows("a", 1))
    failing_df = spark.range(8).selectExpr(
        "id AS k", "if(id = 7, raise_error('broken'), 'b') AS v"
    )
    with pytest.raises(Exception, match="broken"):
        store.replace(UNPARTITIONED_TABLE, failing_df)
    assert collect_sorted(store.read(UNPARTITIONED_TABLE)) == [(1, "a")]


def test_replace_rejects_appended_table(store, rows):
    store.append(UNPARTITIONED_TABLE, rows("a", 1))
    with pytest.raises(ValueError, match="cannot be replaced"):
        store.replace(UNPARTITIONED_TABLE, rows("b", 2))


def test_update_rewrites_only_affected_folders(store, rows):
    store.append(PARTITIONED_TABLE, rows("a", 1, 2, 11))
    store.append(PARTITIONED_TABLE, rows("a", 3))
    files_before = list_data_files(store.root)
    store.update(PARTITIONED_TABLE, rows("b", 2, 99))
    assert collect_sorted(store.read(PARTITIONED_TABLE)) == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (11, "a"),
    ]
    assert (
        len({path.parent for path in files_before - list_data_files(store.root)}) == 1
    )


@pytest.mark.parametrize("change", ["replace", "update"])
def test_failure_before_commit_preserves_table_and_retry_succeeds(store, rows, change):
    table = UNPARTITIONED_TABLE if change == "replace" else PARTITIONED_TABLE
    (store.replace if change == "replace" else store.append)(table, rows("a", 1, 11))
    with pytest.raises(Interrupted):
        getattr(InterruptedStore(store, before_publishing=table.name), change)(
            table, rows("b", 1, 11)
        )
    assert collect_sorted(store.read(table)) == [(1, "a"), (11, "a")]
    getattr(store, change)(table, rows("b", 1, 11))
    assert collect_sorted(store.read(table)) == [(1, "b"), (11, "b")]
    assert store.count(table) == 2


@pytest.mark.parametrize("length", [0, 30])
def test_truncated_manifest_falls_back_to_previous_version(store, rows, length):
    for value in "abc":
        store.replace(UNPARTITIONED_TABLE, rows(value, 1))
    manifest_path = Path(store.location(UNPARTITIONED_TABLE), "_contents-1.json")
    manifest_path.write_bytes(manifest_path.read_bytes()[:length])
    assert collect_sorted(store.read(UNPARTITIONED_TABLE)) == [(1, "b")]
    store.replace(UNPARTITIONED_TABLE, rows("d", 1))
    assert collect_sorted(store.read(UNPARTITIONED_TABLE)) == [(1, "d")]


def test_compaction_limits_folder_count_and_preserves_rows_on_failure(
    store, rows, monkeypatch
):
    monkeypatch.setattr("starloom.sources.store.MOST_LOADS", 3)
    table = BatchTable(store, PARTITIONED_TABLE)
    for batch_id in range(8):
        if batch_id == 3:
            failing_store = InterruptedStore(
                store, before_publishing=PARTITIONED_TABLE.name, spare=1
            )
            with pytest.raises(Interrupted):
                BatchTable(failing_store, PARTITIONED_TABLE).append(
                    rows("a", batch_id), batch_id
                )
        table.append(rows("a", batch_id), batch_id)
        assert column(table.appended_by(batch_id), "k") == [batch_id]
        assert len(store.contents(PARTITIONED_TABLE).folders) <= 3 + (batch_id == 3)
    assert (
        column(store.read(PARTITIONED_TABLE), "k")
        == list(range(8))
        == list(range(store.count(PARTITIONED_TABLE)))
    )
    assert column(store.unstored(PARTITIONED_TABLE, rows("b", *range(9))), "k") == [8]


def test_cleanup_deletes_only_folders_written_by_current_application(
    store, rows, monkeypatch
):
    store.append(UNPARTITIONED_TABLE, rows("a", 1))
    previous_folders = list(store.contents(UNPARTITIONED_TABLE).folders)
    monkeypatch.setattr("starloom.sources.store._loads_written_here", set())
    store.append(UNPARTITIONED_TABLE, rows("a", 2))
    store.compact(UNPARTITIONED_TABLE, store.contents(UNPARTITIONED_TABLE).folders)
    assert len(store.unused_folders(UNPARTITIONED_TABLE)) == 2
    store.discard_unused(UNPARTITIONED_TABLE)
    assert store.unused_folders(UNPARTITIONED_TABLE) == previous_folders
    assert column(store.read(UNPARTITIONED_TABLE), "k") == [1, 2]


def test_bucketed_table_supports_relative_path_with_special_characters(
    spark, tmp_path, rows
):
    store = Store(spark, os.path.relpath(tmp_path / "it's a, store"))
    store.append(PARTITIONED_TABLE, rows("a", 1, 12))
    assert collect_sorted(store.matching(PARTITIONED_TABLE, rows("b", 12, 12, 13))) == [
        (12, "a")
    ]


def test_old_snapshots_expire(store, rows, monkeypatch):
    monkeypatch.setattr(batches, "KEPT_SNAPSHOTS", 2)
    table = UpsertTable(store, UNPARTITIONED_TABLE, snapshot_every=2)
    for batch_id in (0, 1, 3, 4):
        table.upsert(rows("a", batch_id), batch_id)
    assert table.batches() == [3, 4]
    assert column(table.read(), "k") == [0, 1, 3, 4]
    assert column(table.read(before=4), "k") == [0, 1, 3]
    with pytest.raises(ValueError, match="no longer kept"):
        table.read(before=3)


def test_read_prunes_partitions(store, rows):
    store.append(PARTITIONED_TABLE, rows("a", 1, 11))
    pruned_df = store.read(PARTITIONED_TABLE, "tens = 1")
    assert column(pruned_df, "k") == [11]
    assert "PartitionFilters: [isnotnull(tens" in get_executed_plan(pruned_df)


@pytest.mark.parametrize("snapshot_every", [None, 1, 2])
def test_upserts_are_idempotent_and_support_time_travel(store, rows, snapshot_every):
    table = UpsertTable(store, UNPARTITIONED_TABLE, snapshot_every)
    updates_by_batch = {
        8: rows("a", 1, 2, None),
        9: rows("b", 2, 3),
        10: rows("c"),
        11: rows("d", 3, None),
    }
    for batch_id, updates_df in updates_by_batch.items():
        table.upsert(updates_df, batch_id)
        table.upsert(updates_df, batch_id)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "d"), (None, "d")]
    assert collect_sorted(table.read(before=11, keys=rows("", 3, None))) == [
        (3, "b"),
        (None, "a"),
    ]
    assert collect_sorted(table.read(before=8)) == []


def test_export_writes_standard_csv_in_order(spark, tmp_path):
    texts_df = create_small_dataframe(
        spark, enumerate(EDGE_CASE_TEXTS), UNPARTITIONED_TABLE.schema
    ).repartition(4)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert export.export_csv(texts_df.orderBy("k"), tmp_path, "many") == len(
            EDGE_CASE_TEXTS
        )
        export.export_csv(texts_df.orderBy("k"), tmp_path, "one.csv", single_file=True)
    expected = [[str(index), text or ""] for index, text in enumerate(EDGE_CASE_TEXTS)]
    assert (
        read_exported_records(tmp_path / "many.csv")
        == read_exported_records(tmp_path / "one.csv")
        == expected
    )
    assert (
        len(list_data_files(tmp_path / "many.csv"))
        > len(list_data_files(tmp_path / "one.csv"))
        == 1
    )
    assert all(
        path.read_bytes().startswith(b"k,v\n") for path in list_data_files(tmp_path)
    )


def test_exported_timestamps_are_compact_and_lossless(spark, tmp_path):
    timestamps = [datetime(2011, 12, 30, 1, 2, 3), datetime(2024, 1, 2, 3, 4, 5, 60)]
    df = create_small_dataframe(
        spark, enumerate(timestamps), "k long, `at.time` timestamp_ntz"
    )
    export.export_csv(df.orderBy("k"), tmp_path, "times")
    exported_values = [
        text for _, text in read_exported_records(tmp_path / "times.csv")
    ]
    assert exported_values == ["2011-12-30 01:02:03", "2024-01-02 03:04:05.00006"]
    assert collect_sorted(
        export.read_export(spark, tmp_path, "times", df.schema)
    ) == collect_sorted(df)


def test_export_does_not_overwrite_unrelated_file(tmp_path, rows):
    (tmp_path / "history.csv").write_text("kept")
    with pytest.raises(ValueError, match="not an earlier export"):
        export.export_csv(rows("a", 1), tmp_path, "history")
    assert (tmp_path / "history.csv").read_text() == "kept"


def test_reports_continue_after_failure_and_overwrite_only_written_outputs(
    spark, tmp_path
):
    output_folder = tmp_path / "new" / "folder"
    export.run_reports(spark, [SqlReport("SELECT 'old' AS v")] * 4, output_folder)
    reports = [
        SqlReport("SELECT * FROM no_such_table"),
        SqlReport("SELECT id AS v FROM range(3) ORDER BY id DESC"),
        SqlReport("SELECT 1 / id AS v FROM range(3) WHERE assert_true(id < 2) IS NULL"),
        SqlReport("SELECT 1 AS v WHERE false"),
        SqlReport("SELECT 'я' AS v", "named"),
        SqlReport("SELECT 1 AS v", "../outside"),
    ]
    assert export.run_reports(spark, reports, output_folder) == [
        (1, "failed", None, 0),
        (2, "written", "query_2.csv", 3),
        (3, "failed", None, 0),
        (4, "empty", None, 0),
        (5, "written", "named.csv", 1),
        (6, "failed", None, 0),
    ]
    assert read_exported_records(output_folder) == [
        ["я"],
        ["old"],
        ["2"],
        ["1"],
        ["0"],
        ["old"],
        ["old"],
    ]
    assert all(
        path.read_bytes().startswith(b"\xef\xbb\xbfv\n")
        for path in list_data_files(output_folder)
    )


def test_reports_are_loaded_from_sql_files(spark, tmp_path):
    for name in ("b.sql", "a.sql", "notes.txt"):
        (tmp_path / name).write_text(f"SELECT '{name}';")
    assert export.load_sql_reports(spark, tmp_path) == [
        SqlReport("SELECT 'a.sql';", "a"),
        SqlReport("SELECT 'b.sql';", "b"),
    ]


def test_catalog_database_supports_replace_append_and_query(spark, tmp_path, rows):
    database = CatalogDatabase(spark, "made_up", tmp_path)
    database.replace("t", rows("a", 1))
    database.replace("t", database.query("SELECT k + 1 AS k, 'b' AS v FROM t"))
    database.replace("t", rows("c"))
    database.append("t", rows("d", 3))
    assert collect_sorted(database.query("SELECT * FROM t")) == [(2, "b"), (3, "d")]
    assert spark.catalog.currentDatabase() == "default"


def test_jdbc_requests_are_passed_to_spark(spark, rows):
    # The JDBC URL is a placeholder; no connection is opened.
    database = JdbcDatabase(spark, "jdbc:made-up:shop", {"user": "reader"})
    with (
        mock.patch.object(DataFrameReader, "load") as mock_load,
        mock.patch.object(DataFrameWriter, "save") as mock_save,
    ):
        database.query("SELECT 1", numPartitions=4)
        database.replace("t", rows("a"))
        database.replace("t", rows("a", 1))
        database.append("t", rows("a", 2))
    expected_options = {
        "dbtable": "(SELECT 1) query_result",
        "numPartitions": 4,
        "user": "reader",
    }
    assert mock_load.call_args.kwargs.items() >= expected_options.items()
    assert [call.kwargs["mode"] for call in mock_save.call_args_list] == [
        "overwrite",
        "append",
    ]


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = ["%41", "a, b", "k=1", "two\nlines"]
    assert [
        *filesystem.list_names(spark, tmp_path),
        *filesystem.list_names(spark, tmp_path / "absent"),
    ] == []
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(filesystem.list_names(spark, tmp_path)) == names


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert column(materialized_df, "id") == [0, 1, 2]
    assert all(shared_folder in path for path in materialized_df.inputFiles())


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)


def test_concurrent_steps_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
