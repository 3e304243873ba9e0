"""Predefined container report queries over the tables in `data_dir`.

Output goes to a new directory under `out_dir`, which defaults to the session's output directory.
The resume, fresh-start and refresh queries simulate a scenario end to end and summarize its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.text import null_to_zero
from watchfloor.operators.columns import create_literal_df
from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.plans.report.checkpoint import MANIFEST_FILE, Checkpoint
from watchfloor.plans.report.counts import (
    count_node_processes,
    read_counts,
    save_counts,
)
from watchfloor.plans.report.delivery import (
    write_report,
    load_or_create_checkpoint,
    read_report_files,
    write_slices,
)
from watchfloor.plans.report.landing import ingest_batch, read_landing_table
from watchfloor.plans.report.lateness import compute_arrival_lag, is_late
from watchfloor.plans.report.refresh import refresh_report
from watchfloor.plans.report.rows import REPORT_TYPES, ReportSettings
from watchfloor.plans.report.saved_requests import plan_slices, compute_request_totals
from watchfloor.plans.report.slicing import bisect_slices
from watchfloor.plans.report.unmatched import explain_unmatched
from watchfloor.sources.scratch import run_folder
from watchfloor.sources.tables import HOUR_PARTITION, load_table, load_tables
from watchfloor.windows import ALL_TIME, HOUR_MS, MINUTE_MS, TimeWindow

# How far the split report's window extends into the previous and next day.
MARGIN_BEFORE_MS = 135 * MINUTE_MS
MARGIN_AFTER_MS = 150 * MINUTE_MS

_CHECKPOINT_SLICE_SCHEMA = """
    slice_start_ms bigint, slice_end_ms bigint, finished_in_run int, interval_stamp string"""
_MANIFEST_SCHEMA = """
    window struct<startMs bigint, endMs bigint, startUtc string, endUtc string>,
    totals struct<rows bigint, slices bigint, unmatchedRows bigint>,
    files array<struct<interval string, rows bigint>>"""


def node_process_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Run only the count step: save and return the day's process starts per Kubernetes node."""
    counts = count_node_processes(load_table(spark, data_dir, "telemetry"), day)
    return read_counts(spark, save_counts(counts, run_folder(spark, "report", out_dir)))


def process_report_k8s(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Write the day's Kubernetes container events, each with its node's process count."""
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    return write_report(telemetry, ReportSettings(day), folder).rows.select(
        *REPORT_TYPES
    )


def process_report_all_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Write the report for all runtimes over the day and its margins, in two-hour intervals."""
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    window = TimeWindow(day.start_ms - MARGIN_BEFORE_MS, day.end_ms + MARGIN_AFTER_MS)
    settings = ReportSettings(window, "all", split_minutes=120)
    return write_report(telemetry, settings, folder).rows.select(
        "interval_stamp", *REPORT_TYPES
    )


def process_report_from_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Save the day's counts, then reuse them to run only the detail step on all events."""
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    save_counts(count_node_processes(telemetry, day), folder)
    settings = ReportSettings(ALL_TIME, "all", slice_minutes=ALL_TIME.minutes)
    return write_report(telemetry, settings, folder, reuse_counts=True).rows.select(
        *REPORT_TYPES
    )


def process_report_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Write the hourly report for all runtimes and return its manifest as one row."""
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    write_report(telemetry, ReportSettings(day, "all", split_minutes=60), folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST_FILE}", multiLine=True
    )
    file_row_counts = F.transform(
        "files", lambda entry: F.concat_ws("=", entry["interval"], entry["rows"])
    )
    return manifest.select(
        F.col("window.startMs").alias("start_ms"),
        F.col("window.endMs").alias("end_ms"),
        F.col("window.startUtc").alias("start_utc"),
        F.col("window.endUtc").alias("end_utc"),
        F.col("totals.slices").alias("slice_count"),
        F.col("totals.rows").alias("total_rows"),
        F.col("totals.unmatchedRows").alias("unmatched_rows"),
        F.size("files").cast("bigint").alias("file_count"),
        F.array_join(file_row_counts, ",").alias("file_rows"),
    )


def process_report_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Simulate recovery from a worst-case failure and summarize each slice of the final output.

    The first run stops with its tenth slice committed but not checkpointed. The second resumes,
    and the third has no pending slices.
    """
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    settings = ReportSettings(day, split_minutes=60)
    checkpoint = load_or_create_checkpoint(telemetry, settings, folder)
    slices = checkpoint.pending()
    checkpoint.record(write_slices(telemetry, slices[:9], checkpoint))
    write_slices(telemetry, slices[9:10], checkpoint)
    write_report(telemetry, settings, folder)
    write_report(telemetry, settings, folder)

    slice_records = [
        {
            "slice_start_ms": slice_.start_ms,
            "slice_end_ms": slice_.end_ms,
            "finished_in_run": slice_.run_no,
            "interval_stamp": slice_.interval_stamp,
        }
        for slice_ in Checkpoint.load(spark, folder).slices()
    ]
    slices_df = create_literal_df(spark, slice_records, _CHECKPOINT_SLICE_SCHEMA)
    summary_df = slices_df.join(
        _compute_interval_totals(spark, folder), "interval_stamp", "left"
    )
    return summary_df.drop("interval_stamp").fillna(0)


def process_report_rolling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Simulate a scheduled rolling 24-hour report and return every row in its directory.

    It runs at noon, stopping after 21 slices, then 20 minutes later, and twice the next morning.
    """
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    first_settings, *later_settings = (
        ReportSettings(TimeWindow.ending(day.start_ms + minutes * MINUTE_MS, 24 * 60))
        for minutes in (12 * 60, 12 * 60 + 20, 30 * 60, 30 * 60)
    )
    checkpoint = load_or_create_checkpoint(telemetry, first_settings, folder)
    checkpoint.record(write_slices(telemetry, checkpoint.pending()[:21], checkpoint))
    for settings in later_settings:
        write_report(telemetry, settings, folder, rolling=True)
    return read_report_files(spark, folder).select(*REPORT_TYPES)


def process_report_fresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Overwrite an existing report with a fresh run and return the totals per interval."""
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    write_report(telemetry, ReportSettings(day, "all", split_minutes=60), folder)
    write_report(telemetry, ReportSettings(day, split_minutes=360), folder, fresh=True)
    return _compute_interval_totals(spark, folder).drop("count_sum")


def process_report_late_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Write the hourly report as of midnight, then refresh it with late-arriving events."""
    telemetry, folder = _inputs(spark, data_dir, out_dir)
    received_by_midnight = F.col("received_at") < F.timestamp_millis(F.lit(day.end_ms))
    write_report(
        telemetry.filter(received_by_midnight),
        ReportSettings(day, split_minutes=60),
        folder,
    )
    return refresh_report(telemetry, folder)


def process_report_bisected(
    spark: SparkSession, data_dir: str, day: TimeWindow = REPORT_DAY
) -> DataFrame:
    """Bisect the day's hourly slices until each has at most 1/200 of the report's rows."""
    return bisect_slices(load_table(spark, data_dir, "telemetry"), ReportSettings(day))


def report_slice_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the saved report requests, listing each slice with its interval and row count."""
    return plan_slices(*load_tables(spark, data_dir, "report_requests", "telemetry"))


def report_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved report requests and compute totals over each valid request's window."""
    return compute_request_totals(
        *load_tables(spark, data_dir, "report_requests", "telemetry")
    )


def unmatched_report_nodes(
    spark: SparkSession, data_dir: str, day: TimeWindow = REPORT_DAY
) -> DataFrame:
    """Return endpoints whose container rows have no process count for the day, with the reason."""
    return explain_unmatched(load_table(spark, data_dir, "telemetry"), day)


def telemetry_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Ingest two batches that overlap from 12:00 to 13:00 and summarize each hour partition."""
    telemetry = load_table(spark, data_dir, "telemetry")
    table_path = run_folder(spark, "landed", out_dir)
    overlap_start, overlap_end = (
        F.timestamp_millis(F.lit(day.start_ms + h * HOUR_MS)) for h in (12, 13)
    )
    ingest_batch(
        telemetry.filter(F.col("received_at") < overlap_end), table_path, "first"
    )
    ingest_batch(
        telemetry.filter(F.col("received_at") >= overlap_start), table_path, "second"
    )
    return (
        read_landing_table(spark, table_path)
        .groupBy(F.col(HOUR_PARTITION).alias("hour_start_ms"))
        .agg(
            F.count("*").alias("stored_events"),
            F.count_if(F.col("load_name") == "second").alias("second_load_events"),
            F.count_if(is_late()).alias("late_events"),
        )
    )


def telemetry_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's events not yet received at its end and at delays of up to six hours."""
    return compute_arrival_lag(load_table(spark, data_dir, "telemetry"))


def _inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, str]:
    return load_table(spark, data_dir, "telemetry"), run_folder(
        spark, "report", out_dir
    )


def _compute_interval_totals(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_report_files(spark, folder)
        .groupBy("interval_stamp")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("event_count").isNull()).alias("unmatched_rows"),
            null_to_zero(F.sum("event_count")).alias("count_sum"),
        )
    )
