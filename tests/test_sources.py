"""Tests for CSV round trips, persisted tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    get_file_mtimes,
    create_df,
    get_physical_plan,
    read_csv_folder,
    to_sorted_tuples,
)
from watchfloor.errors import InvalidRequest, UnusableInput
from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.session import run_concurrently
from watchfloor.sources import files, keyed_table
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import read_csv, write_csv
from watchfloor.sources.scratch import (
    materialize,
    run_folder,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from watchfloor.sources.tables import needs_repartition, load_table, filter_to_window

KEY_VALUE_SCHEMA = "k string, v int"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        " outer ",
        "a,b",
        '"',
        '\\"',
        "\\",
        "a\rb",
        "a\r\nb",
        "\n",
        "#x",
        "é😀",
        "x" * 70_000,
    ]
    rows = sorted((text, text) for text in texts)
    path = str(tmp_path / "csv")
    write_csv(create_df(spark, "a string, b string", rows), path, {"a": "dotted.name"})
    assert read_csv_folder(path) == (["dotted.name", "b"], rows)
    column_types = {"a": "string", "b": "string"}
    assert (
        to_sorted_tuples(read_csv(spark, [path], column_types, {"a": "dotted.name"}))
        == rows
    )


def test_csv_writes_nulls_and_empty_strings_as_empty_fields(spark, tmp_path):
    write_csv(
        create_df(spark, "a string, b string, c int", [(None, "", None)]),
        str(tmp_path / "csv"),
    )
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == ["a,b,c\n,,\n"]


def test_json_documents_can_be_updated(spark, tmp_path):
    path = f"{tmp_path}/new folder/state.json"
    assert files.read_json(spark, path) is None
    for document in ({"name": "é"}, {}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document


def test_replace_fallback_for_filesystems_without_overwriting_rename(spark, tmp_path):
    path = f"{tmp_path}/state.json"
    temp_file = f"{tmp_path}/draft.json"
    files.write_json(spark, path, {"step": 1})
    files.write_json(spark, temp_file, {"step": 2})
    files._replace_from_temp_file(spark, temp_file, path)
    assert files.read_json(spark, path) == {"step": 2}


def test_keyed_table_applies_changes_in_order_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 3)
    initial_df = create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)])
    target_table = KeyedTable.working_copy(initial_df, str(tmp_path), ["k"])
    initial_snapshot_df = target_table.read()
    mtimes_before = get_file_mtimes(tmp_path)
    target_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("b", 2), ("c", 2)]))
    target_table.delete(
        create_df(spark, "k string", [("a",), ("c",), ("c",), ("unknown",)])
    )
    assert to_sorted_tuples(target_table.read()) == [("b", 2)]

    target_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("c", None)]))
    assert to_sorted_tuples(target_table.read()) == [("b", 2), ("c", None)]
    assert "Join" not in get_physical_plan(target_table.read())
    assert to_sorted_tuples(initial_snapshot_df) == [("a", 1), ("b", 1)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_snapshot_listing_is_cached_until_new_snapshot(spark, tmp_path, monkeypatch):
    reader = KeyedTable.working_copy(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), str(tmp_path), ["k"]
    )
    latest_version_spy = Mock(wraps=files.latest_version)
    monkeypatch.setattr(files, "latest_version", latest_version_spy)
    assert [to_sorted_tuples(reader.read()) for _ in range(3)] == [[("a", 1)]] * 3
    assert latest_version_spy.call_count == 1
    KeyedTable(spark, str(tmp_path), ["k"]).replace(
        create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)])
    )
    assert to_sorted_tuples(reader.read()) == [("b", 2)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    target_table = KeyedTable.working_copy(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), str(tmp_path), ["k"]
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        target_table.upsert(
            target_table.read().withColumn("v", F.raise_error("stopped").cast("int"))
        )
    assert to_sorted_tuples(target_table.read()) == [("a", 1)]
    target_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
    assert to_sorted_tuples(target_table.read()) == [("a", 2)]


def test_commits_are_visible_when_session_disables_success_markers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    assert KeyedTable.working_copy(session.range(1), str(tmp_path), ["id"]).exists()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(UnusableInput, match="no stored table"):
        KeyedTable(spark, str(tmp_path), ["k"]).read()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidRequest, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_outputs_and_intermediate_tables_use_separate_directories(spark):
    assert scratch_folder(spark, "stage").startswith(shared_folder(spark))
    assert run_folder(spark, "report").startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(before_df)
    after_df = materialize(before_df)
    files_exist = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_scratch_scope_cleans_up_after_concurrent_steps(spark):
    with scratch_scope(spark):
        materialized_dfs = run_concurrently(
            spark, *[lambda: materialize(spark.range(1))] * 2
        )
    assert not any(files.exists(spark, df.inputFiles()[0]) for df in materialized_dfs)


def test_time_window_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    telemetry_df = load_table(spark, sample_dir, "telemetry")
    plan = get_physical_plan(
        filter_to_window(telemetry_df, REPORT_DAY).select("pod_name")
    )
    assert "GreaterThanOrEqual(event_ts," in plan and "LessThan(event_ts," in plan
    assert "ReadSchema: struct<event_ts:timestamp,pod_name:string>" in plan


def test_repartition_is_needed_only_for_few_large_files(spark, tmp_path):
    hashes_df = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256))
    cores = spark.sparkContext.defaultParallelism

    def needs_repartition_after_write(name: str, df) -> bool:
        path = str(Path(tmp_path, f"{name} files"))
        df.write.parquet(path)
        return needs_repartition(spark.read.parquet(path))

    assert needs_repartition_after_write("one", hashes_df.coalesce(1)) == (cores >= 4)
    assert not needs_repartition_after_write("many", hashes_df.repartition(cores))
    assert not needs_repartition_after_write("tiny", hashes_df.limit(5))
