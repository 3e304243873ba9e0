"""Tests for container report output, checkpoint recovery and incremental refresh."""

import shutil
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    to_multiset,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    read_csv_folder,
    read_json,
    table,
    to_sorted_tuples,
    written_plans,
)
from watchfloor.errors import InvalidRequest, UnusableInput
from watchfloor.plans.report.checkpoint import MANIFEST_FILE
from watchfloor.plans.report.counts import find_saved_counts, read_counts, save_counts
from watchfloor.plans.report.delivery import (
    ROWS_FOLDER,
    write_report,
    load_or_create_checkpoint,
    read_report,
    write_slices,
)
from watchfloor.plans.report.landing import ingest_batch, read_landing_table
from watchfloor.plans.report.refresh import refresh_report
from watchfloor.plans.report.rows import ReportSettings
from watchfloor.plans.report.slicing import bisect_slices
from watchfloor.sources import files
from watchfloor.sources.tables import load_table, filter_to_window
from watchfloor.windows import TimeWindow

WINDOW = TimeWindow.between("2026-03-02", "2026-03-02T04:00")
HOURLY = ReportSettings(WINDOW, "all", split_minutes=60)
COUNTS_SCHEMA = "agent_uuid string, event_count bigint"
LABELS = ' a="x,y",\\\r\nb=é '

EVENTS = [
    {"event_id": 1, "pod_labels": LABELS},
    {"event_id": 1, "pod_labels": LABELS},
    {"event_ts": at(hours=1), "agent_uuid": None},
    {"event_ts": at(hours=1, minutes=5), "agent_uuid": "", "event_type": "Login"},
    {
        "event_ts": at(hours=3),
        "agent_uuid": "host",
        "endpoint_type": "server",
        "cluster_name": "",
    },
    {"event_ts": at(hours=4)},
]
EXPECTED_ROWS = [
    ("20260302T000000Z", "node", 2),
    ("20260302T000000Z", "node", 2),
    ("20260302T010000Z", "", 1),
    ("20260302T010000Z", "", 1),
    ("20260302T030000Z", "host", None),
]


@pytest.fixture
def telemetry(spark):
    return table(spark, "telemetry", EVENTS)


def read_output_rows(spark, folder: Path) -> list[tuple]:
    """Read the report rows via the manifest and assert that they match the CSV files on disk."""
    rows = to_sorted_tuples(
        read_report(spark, str(folder)), "interval_stamp", "agent_uuid", "event_count"
    )
    csv_rows = [
        (record[2], record[0]) for record in read_csv_folder(folder / ROWS_FOLDER)[1]
    ]
    assert sorted(csv_rows) == sorted(
        (node, str(count or "")) for _, node, count in rows
    )
    return rows


def test_writes_report_files_and_matching_manifest(spark, telemetry, tmp_path):
    report_df = write_report(telemetry, HOURLY, str(tmp_path)).rows
    assert read_output_rows(spark, tmp_path) == EXPECTED_ROWS
    written_df = read_report(spark, str(tmp_path))
    assert to_multiset(written_df) == to_multiset(report_df.select(written_df.columns))

    manifest = read_json(tmp_path / MANIFEST_FILE)
    assert manifest["complete"]
    assert manifest["totals"] == {"rows": 5, "slices": 4, "unmatchedRows": 1}
    assert [item["rows"] for item in manifest["files"]] == [2, 2, 1]
    assert len(list(tmp_path.rglob("interval_stamp=*"))) == 3
    header, records = read_csv_folder(tmp_path / manifest["files"][0]["name"])
    assert header[:4] == [
        "eventCount",
        "endpoint.name",
        "agent.uuid",
        "k8sCluster.containerImage",
    ]
    assert (
        records == [("2", "", "node", "web:1", "", "", "", "prod", "", LABELS, "")] * 2
    )
    counts = read_csv_folder(tmp_path / manifest["counts"])
    assert counts == (["agent.uuid", "eventCount"], [("", "1"), ("node", "2")])


@pytest.mark.parametrize("split_minutes", [0, 120])
def test_oldest_first_sorts_output_by_event_time(spark, tmp_path, split_minutes):
    minutes = Random(1).sample(range(240), 60)
    events = [
        {"event_ts": at(minutes=minute), "pod_name": str(minute)} for minute in minutes
    ]
    settings = ReportSettings(WINDOW, split_minutes=split_minutes, oldest_first=True)
    write_report(table(spark, "telemetry", events), settings, str(tmp_path))
    part_files = sorted((tmp_path / "container_report").rglob("*.csv"))
    lines = [line for part in part_files for line in part.read_text().splitlines()[1:]]
    assert [int(line.rsplit(",", 1)[1]) for line in lines] == sorted(minutes)


def test_broadcasts_small_counts_without_shuffling_events(spark, sample_dir, tmp_path):
    telemetry_df = load_table(spark, sample_dir, "telemetry")
    plan = get_physical_plan(
        write_report(telemetry_df, ReportSettings(WINDOW), str(tmp_path)).rows
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "options",
    [
        {"split_minutes": 90},
        {"split_minutes": -60},
        {"slice_minutes": 0},
        {"container_scope": "x"},
    ],
)
def test_rejects_invalid_settings(options):
    with pytest.raises(InvalidRequest):
        ReportSettings(WINDOW, **options)


def test_resume_does_not_drop_or_duplicate_rows(
    spark, telemetry, tmp_path, monkeypatch
):
    checkpoint = load_or_create_checkpoint(telemetry, HOURLY, str(tmp_path))
    first_slice, second_slice, *_ = checkpoint.pending()
    checkpoint.record(write_slices(telemetry, [first_slice], checkpoint))
    write_slices(telemetry, [second_slice], checkpoint)
    assert not read_json(tmp_path / MANIFEST_FILE)["complete"]
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.setattr(files, "_own_paths", set())

    write_report(telemetry, HOURLY, str(tmp_path), slices_per_write=2)
    assert read_output_rows(spark, tmp_path) == EXPECTED_ROWS
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()

    write_report(telemetry, HOURLY, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_resume_retries_failed_write(spark, telemetry, tmp_path):
    checkpoint = load_or_create_checkpoint(telemetry, HOURLY, str(tmp_path))
    failing_df = telemetry.repartition(1).withColumn(
        "pod_name", F.raise_error("x").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED"):
        write_slices(failing_df, checkpoint.pending(), checkpoint)
    write_report(telemetry, HOURLY, str(tmp_path))
    assert read_output_rows(spark, tmp_path) == EXPECTED_ROWS


def test_writes_one_output_per_interval_regardless_of_input_layout(spark, tmp_path):
    events_df = table(
        spark, "telemetry", [{"event_ts": at(hours=hour)} for hour in range(24)]
    )
    ingest_batch(events_df, f"{tmp_path}/telemetry.parquet", "all")
    settings = ReportSettings(
        TimeWindow.between("2026-03-02", "2026-03-03"), split_minutes=360
    )
    landing_df = load_table(spark, str(tmp_path), "telemetry")
    for name, input_df in (("plain", events_df), ("landed", landing_df)):
        write_report(input_df, settings, str(tmp_path / name), slices_per_write=16)
        manifest_entries = read_json(tmp_path / name / MANIFEST_FILE)["files"]
        assert [item["rows"] for item in manifest_entries] == [6] * 4


def test_rolling_report_resumes_with_counts_from_new_window(spark, tmp_path):
    events_df = table(
        spark, "telemetry", [{"event_ts": at(minutes=m)} for m in (10, 20, 100, 130)]
    )
    for end in ("02:00", "02:30", "02:30"):
        end_ms = TimeWindow.between("2026-03-02", f"2026-03-02T{end}").end_ms
        settings = ReportSettings(TimeWindow.ending(end_ms, 120))
        write_report(events_df, settings, str(tmp_path), rolling=True)
    assert (
        read_output_rows(spark, tmp_path) == [("", "node", 2)] + [("", "node", 3)] * 3
    )


def test_output_from_another_process_is_marked_obsolete_but_not_deleted(
    spark, telemetry, tmp_path, monkeypatch, caplog
):
    write_report(telemetry, HOURLY, str(tmp_path))
    previous_entries = read_json(tmp_path / MANIFEST_FILE)["files"]
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.setattr(files, "_own_paths", set())

    write_report(telemetry, ReportSettings(WINDOW), str(tmp_path), fresh=True)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert read_json(tmp_path / MANIFEST_FILE)["spent"] == [
        item["name"] for item in previous_entries
    ]
    assert read_report(spark, str(tmp_path)).count() == 4
    assert "3 folders of an earlier run" in caplog.text


def test_changing_settings_requires_fresh_run(spark, telemetry, tmp_path):
    write_report(telemetry, HOURLY, str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InvalidRequest, match="other settings"):
        write_report(telemetry, ReportSettings(WINDOW), str(tmp_path))

    write_report(telemetry, ReportSettings(WINDOW), str(tmp_path), fresh=True)
    assert (
        read_output_rows(spark, tmp_path) == [("", "", 1)] * 2 + [("", "node", 2)] * 2
    )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_refresh_rewrites_only_changed_intervals(spark, telemetry, tmp_path):
    write_report(telemetry, HOURLY, str(tmp_path))
    unchanged_entry = read_json(tmp_path / MANIFEST_FILE)["files"][1]
    updated_df = table(spark, "telemetry", [*EVENTS, {"event_ts": at(hours=2)}])

    with written_plans() as plans:
        changes_df = refresh_report(updated_df, str(tmp_path))
    assert not any(f"/{ROWS_FOLDER}/" in plan for plan in plans)
    assert to_sorted_tuples(changes_df) == [
        ("20260302T000000Z", 2, 2, 2, True),
        ("20260302T010000Z", 2, 2, 0, False),
        ("20260302T020000Z", 0, 1, 0, True),
        ("20260302T030000Z", 1, 1, 0, False),
    ]
    assert unchanged_entry in read_json(tmp_path / MANIFEST_FILE)["files"]
    write_report(updated_df, HOURLY, str(tmp_path / "at_once"))
    assert read_output_rows(spark, tmp_path) == read_output_rows(
        spark, tmp_path / "at_once"
    )


def test_save_counts_supersedes_previous_version(spark, tmp_path):
    save_counts(create_df(spark, COUNTS_SCHEMA, [("old", 1)]), str(tmp_path))
    path = save_counts(
        create_df(spark, COUNTS_SCHEMA, [("b", 1), ("", 2), ("a,\n", 3)]), str(tmp_path)
    )
    assert find_saved_counts(spark, str(tmp_path)) == path
    assert to_sorted_tuples(read_counts(spark, path)) == [
        ("", 2),
        ("a,\n", 3),
        ("b", 1),
    ]
    text = "".join(part.read_text() for part in sorted(Path(path).glob("*.csv")))
    assert text == 'agent.uuid,eventCount\n,2\n"a,\n",3\nb,1\n'


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, "run the count step first"),
        ("eventCount,agent.uuid\n1,a\n", "has the header"),
        ("agent.uuid,eventCount\na,1\na,2\n", "more than once"),
    ],
)
def test_missing_or_invalid_saved_counts_raise_descriptive_error(
    telemetry, tmp_path, text, message
):
    if text:
        counts_dir = tmp_path / "node_counts" / "v000001"
        counts_dir.mkdir(parents=True)
        (counts_dir / "counts.csv").write_text(text)
        (counts_dir / "_SUCCESS").touch()
    with pytest.raises(UnusableInput, match=message):
        write_report(telemetry, HOURLY, str(tmp_path), reuse_counts=True)


def test_bisection_stops_at_minimum_duration_and_preserves_rows(spark, caplog):
    window = TimeWindow(WINDOW.start_ms, WINDOW.start_ms + 3_600_000 + 180_001)
    burst_df = table(spark, "telemetry", [{"event_ts": at(minutes=61)}] * 5 + [{}])
    slices = to_sorted_tuples(
        bisect_slices(burst_df, ReportSettings(window), max_rows=2)
    )
    assert [(end - start, *rest) for start, end, *rest in slices] == [
        (3_600_000, 0, 1, False, 0),
        (45_000, 2, 0, False, 0),
        (45_000, 2, 5, True, 3),
        (90_001, 1, 0, False, 0),
    ]
    assert "1 slices exceed 2 rows" in caplog.text


def test_ingest_deduplicates_events_and_enables_partition_pruning(
    spark, telemetry, tmp_path
):
    path = f"{tmp_path}/telemetry.parquet"
    ingest_batch(telemetry.filter(F.col("event_id") <= 4), path, "first")
    ingest_batch(telemetry, path, "second")
    mtimes_before = get_file_mtimes(path)
    ingest_batch(telemetry, path, "again")

    assert get_file_mtimes(path) == mtimes_before
    assert to_multiset(
        read_landing_table(spark, path).select(telemetry.columns)
    ) == to_multiset(telemetry.distinct())
    one_hour_df = filter_to_window(
        load_table(spark, str(tmp_path), "telemetry"), WINDOW.slices(60)[1]
    )
    assert to_sorted_tuples(one_hour_df, "event_id") == [(3,), (4,)]
    assert "PartitionFilters: [isnotnull(event_hour_ms" in get_physical_plan(
        one_hour_df
    )


def test_ingest_with_late_event_reads_only_affected_partitions(spark, tmp_path):
    late_event, middle_event, new_event = (
        {"event_id": days, "event_ts": at(days=days)} for days in (-30, -10, 0)
    )
    ingest_batch(
        table(spark, "telemetry", [middle_event]), str(tmp_path / "table"), "first"
    )
    # Corrupt the middle partition so that the test fails if the next ingest reads it.
    for path in tmp_path.rglob("part-*.parquet"):
        path.write_text("unreadable")
    ingest_batch(
        table(spark, "telemetry", [late_event, new_event]),
        str(tmp_path / "table"),
        "second",
    )
    assert len(list(tmp_path.glob("table/event_hour_ms=*"))) == 3


def test_ingest_ignores_uncommitted_files_from_failed_load(spark, telemetry, tmp_path):
    path = tmp_path / "table"
    ingest_batch(telemetry, str(tmp_path / "other"), "died")
    # Simulate staged output from a completed task whose job never committed.
    shutil.copytree(
        tmp_path / "other", path / "_temporary" / "0" / "task_1_0001_m_000000"
    )
    ingest_batch(telemetry, str(path), "next")
    assert (
        to_sorted_tuples(read_landing_table(spark, str(path)), "load_name")
        == [("next",)] * 5
    )
