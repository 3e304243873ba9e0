"""Backfill each streaming job from `data_dir`, in several micro-batches with restarts.

Each query keeps its input files, checkpoint and output in a new directory under `out_dir` (by
default the session's output directory) and returns the job's final result.
"""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.plans.report.counts import count_node_processes, save_counts
from watchfloor.plans.report.rows import ReportSettings
from watchfloor.sources.scratch import run_folder
from watchfloor.sources.tables import load_table, load_tables
from watchfloor.streaming.alerts import AlertOutcomes, AlertFloodMonitor
from watchfloor.streaming.backfill import backfill
from watchfloor.streaming.indicators import IndicatorMonitor
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.slices import SliceProgressTracker
from watchfloor.streaming.telemetry import (
    CoverageWindows,
    HourlyNodeCounts,
    IncrementalReport,
    NonKubernetesContainerRegistry,
)
from watchfloor.windows import TimeWindow


def stream_process_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Save the day's node counts, then write its hourly container report as events arrive."""
    folder = run_folder(spark, "incremental_report", out_dir)
    counts = count_node_processes(load_table(spark, data_dir, "telemetry"), day)
    settings = ReportSettings(day, "all", split_minutes=60)
    return _run(
        IncrementalReport(spark, folder, settings, save_counts(counts, folder)),
        data_dir,
    )


def stream_node_process_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count process starts per Kubernetes node and hour, deduplicating redelivered events."""
    return _run(
        HourlyNodeCounts(spark, run_folder(spark, "node_counts", out_dir)), data_dir
    )


def stream_coverage_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute runtime coverage over a four-hour window that slides every ten minutes."""
    return _run(
        CoverageWindows(spark, run_folder(spark, "coverage_windows", out_dir)), data_dir
    )


def stream_nonk8s_containers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the registry of containers seen outside Kubernetes."""
    return _run(
        NonKubernetesContainerRegistry(spark, run_folder(spark, "register", out_dir)),
        data_dir,
    )


def stream_slice_checkpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each report run's resume point from its incoming event pages."""
    return _run(
        SliceProgressTracker(spark, run_folder(spark, "slice_ledger", out_dir)),
        data_dir,
    )


def stream_alert_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest outcome of every alert submitted in a bulk action."""
    return _run(
        AlertOutcomes(spark, run_folder(spark, "alert_outcomes", out_dir)), data_dir
    )


def stream_alert_flood_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect floods of NEW alerts by account, alert name and hour."""
    return _run(
        AlertFloodMonitor(spark, run_folder(spark, "flood_watch", out_dir)), data_dir
    )


def stream_indicator_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return checked hashes found in a threat feed, flagging those first listed after the check."""
    requests, lines = load_tables(spark, data_dir, "hash_requests", "hash_lines")
    folder = run_folder(spark, "indicator_watch", out_dir)
    return _run(IndicatorMonitor(spark, folder, requests, lines), data_dir)


def _run(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(job, load_table(job.spark, data_dir, job.source_table))
