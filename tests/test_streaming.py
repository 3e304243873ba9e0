"""Tests that streaming jobs neither double-count after a failure nor drop late-arriving data."""

import os
import re
import time
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    at,
    to_multiset,
    fill_defaults,
    create_df,
    run_sql,
    table,
    to_sorted_tuples,
    write_table,
    write_tables,
    written_plans,
)
from watchfloor.operators.joins import BROADCAST_LIMIT_SETTING
from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.plans.report.counts import (
    count_node_processes,
    save_counts,
    with_node_counts,
)
from watchfloor.plans.report.rows import ReportSettings
from watchfloor.sources.scratch import shared_folder
from watchfloor.sources.tables import load_table, load_tables
from watchfloor.streaming import sql, telemetry
from watchfloor.streaming.alerts import AlertOutcomes, AlertFloodMonitor
from watchfloor.streaming.backfill import backfill
from watchfloor.streaming.indicators import IndicatorMonitor
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.slices import SliceProgressTracker

TABLES = generate_edge_case_tables(seed=3)
REFERENCE_SQL = {
    telemetry.IncrementalReport: sql.STREAM_PROCESS_REPORT,
    telemetry.HourlyNodeCounts: sql.STREAM_NODE_PROCESS_COUNTS,
    telemetry.CoverageWindows: sql.STREAM_COVERAGE_WINDOWS,
    telemetry.NonKubernetesContainerRegistry: sql.STREAM_NONK8S_CONTAINERS,
    SliceProgressTracker: sql.STREAM_SLICE_CHECKPOINTS,
    AlertOutcomes: sql.STREAM_ALERT_OUTCOMES,
    AlertFloodMonitor: sql.STREAM_ALERT_FLOOD_WATCH,
    IndicatorMonitor: sql.STREAM_INDICATOR_WATCH,
}


def make_job(
    job_class: type[StreamJob], spark, folder: str, data_dir: str
) -> StreamJob:
    if job_class is IndicatorMonitor:
        return job_class(
            spark, folder, *load_tables(spark, data_dir, "hash_requests", "hash_lines")
        )
    if job_class is telemetry.IncrementalReport:
        counts_df = count_node_processes(
            load_table(spark, data_dir, "telemetry"), REPORT_DAY
        )
        settings = ReportSettings(REPORT_DAY, "all", split_minutes=60)
        return job_class(spark, folder, settings, save_counts(counts_df, folder))
    return job_class(spark, folder)


@pytest.mark.parametrize("kind", REFERENCE_SQL)
def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path, kind):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    input_dir = tmp_path / "inbox"
    job = make_job(kind, spark, str(tmp_path / "job"), data_dir)
    rows = fill_defaults(kind.source_table, TABLES[kind.source_table])
    scratch_dir = Path(
        shared_folder(spark).removeprefix("file:"), spark.sparkContext.applicationId
    )
    initial_conf = spark.conf.getAll
    initial_scratch_tables = set(scratch_dir.glob("*"))

    def process_available_batches() -> list[int]:
        query = job.start(str(input_dir), state_partitions=2)
        query.awaitTermination()
        return [
            progress.batchId
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]

    for batch_id, batch_rows in enumerate(
        (rows[len(rows) // 2 :], rows[: len(rows) // 2])
    ):
        write_table(input_dir / f"{batch_id}.parquet", kind.source_table, batch_rows)
        assert process_available_batches() == [batch_id]

    # Delete the last commit log entry to simulate a crash between writing and committing the batch.
    for commit_file in Path(job.folder, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    assert process_available_batches() == [1]

    assert to_multiset(job.result()) == to_multiset(
        run_sql(data_dir, REFERENCE_SQL[kind])
    )
    assert spark.conf.getAll == initial_conf
    assert set(scratch_dir.glob("*")) == initial_scratch_tables


def test_processes_files_with_old_modification_times(spark, tmp_path):
    job = telemetry.CoverageWindows(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for name, age_days in (("new", 0), ("held_up", 30)):
        write_table(input_dir / f"{name}.parquet", "telemetry", [{}])
        mtime = time.time() - age_days * 86_400
        os.utime(input_dir / f"{name}.parquet", (mtime, mtime))
        job.start(str(input_dir), state_partitions=1).awaitTermination()
    assert set(to_multiset(job.result().select("k8s_events"))) == {(2,)}


@pytest.mark.parametrize(
    "kind", [AlertFloodMonitor, SliceProgressTracker, telemetry.HourlyNodeCounts]
)
def test_batch_reads_and_shuffles_only_affected_snapshot_rows(spark, tmp_path, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = table(session, kind.source_table, TABLES[kind.source_table])
    job = kind(session, str(tmp_path))
    backfill(job, history_df, deliveries=1)
    with written_plans() as plans:
        backfill(job, history_df, deliveries=1)

    lookup_plans = [plan for plan in plans if "/snapshots/" in plan]
    assert lookup_plans and not (tmp_path / "checkpoint" / "state").exists()
    for plan in lookup_plans:
        plan_above_scan, _, scan = plan.partition("/snapshots/")
        assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
        assert re.match(
            rf".*PushedFilters: .*GreaterThanOrEqual\({kind.cluster_by},", scan
        )


def test_state_partition_count_is_independent_of_backfill_size(spark, tmp_path):
    job = telemetry.NonKubernetesContainerRegistry(spark, str(tmp_path))
    backfill(job, table(spark, "telemetry", [{}]), deliveries=1)
    partitions = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_alert_outcomes_keep_no_streaming_state_per_alert(spark, tmp_path):
    response = {"alert_ids": [f"alert-{i}" for i in range(50)]}
    write_table(tmp_path / "inbox" / "0.parquet", "action_responses", [response])
    job = AlertOutcomes(spark, str(tmp_path / "job"))
    query = job.start(str(tmp_path / "inbox"), state_partitions=1)
    query.awaitTermination()
    assert {
        state.numRowsUpdated for state in query.recentProgress[0].stateOperators
    } == {1}
    assert job.result().count() == 50


def test_alert_outcomes_handle_late_duplicate_and_incomplete_responses(spark, tmp_path):
    def make_response(
        response_id: int, hour: int, alert_ids: list | None, **results: list
    ) -> dict:
        row = {
            "response_id": response_id,
            "received_at": at(hours=hour),
            "alert_ids": alert_ids,
        }
        return {**row, "actions": [results] if results else None}

    latest = make_response(
        5, 2, ["a", "a", "b"], success_ids=["a", None], skip_ids=["b"]
    )
    late = make_response(9, 1, ["a", None, ""], failure_ids=["a", "never sent"])
    same_timestamp = {**make_response(6, 2, ["b", None]), "result_type": None}
    rejected = {**make_response(7, 3, ["a"]), "result_type": "TriggerActionsError"}
    batches = [
        [latest, latest],
        [],
        [late, make_response(1, 0, [])],
        [latest, same_timestamp, rejected],
    ]
    job = AlertOutcomes(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for batch_id, rows in enumerate(batches):
        write_table(
            input_dir / f"{batch_id}.parquet",
            "action_responses",
            [*rows, make_response(2, 0, None)],
        )
        job.start(str(input_dir), state_partitions=1).awaitTermination()
    assert to_sorted_tuples(job.result()) == [
        (None, 6, "unknown", 2, 0),
        ("", 9, "unknown", 1, 0),
        ("a", 5, "resolved", 2, 1),
        ("b", 6, "unknown", 2, 0),
    ]


def test_state_store_disables_disk_preallocation(spark, tmp_path):
    recorded_values = []

    class ConfigRecordingJob(AlertOutcomes):
        def write_batch(self, batch, batch_id):
            config_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
            recorded_values.append(batch.sparkSession.conf.get(config_key, "true"))
            super().write_batch(batch, batch_id)

    history_df = table(spark, "action_responses", [{}])
    backfill(
        ConfigRecordingJob(spark, str(tmp_path)),
        history_df,
        deliveries=1,
        state_partitions=1,
    )
    assert recorded_values == ["false"]


def test_skewed_join_key_is_salted_when_counts_exceed_broadcast_limit(spark, tmp_path):
    spark = spark.newSession()
    input_dir = str(tmp_path / "inbox")
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    counts_df = create_df(
        spark, "agent_uuid string, event_count bigint", [("busy", 5000)]
    )
    spark.range(0, 800, 1, 8).selectExpr("'busy' AS agent_uuid").write.parquet(
        input_dir
    )
    stream_df = spark.readStream.schema("agent_uuid string").parquet(input_dir)
    joined_df = with_node_counts(stream_df, save_counts(counts_df, str(tmp_path)))
    writer = joined_df.selectExpr(
        "event_count", "spark_partition_id() AS task"
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.start(f"{tmp_path}/joined").awaitTermination()

    rows_per_task = to_multiset(spark.read.parquet(f"{tmp_path}/joined"))
    assert (
        rows_per_task.total() == 800
        and {count for count, _ in rows_per_task} == {5000}
        and len(rows_per_task) > 1
    )
