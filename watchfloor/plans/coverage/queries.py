"""Entry points for coverage queries over the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.plans.coverage.evidence import (
    write_evidence,
    evidence_rows,
    summarize_filter_coverage,
    preview_evidence,
)
from watchfloor.plans.coverage.fields import field_population
from watchfloor.plans.coverage.ladder import run_diagnostics
from watchfloor.plans.coverage.probes import (
    preview_probes,
    summarize_probes,
    summarize_windows,
)
from watchfloor.plans.coverage.rollup import roll_up_runtimes
from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.sources.tables import load_table, load_tables
from watchfloor.windows import TimeWindow
from watchfloor.windows import TimeWindow


def coverage_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the seven coverage probes and their two findings over all telemetry."""
    return summarize_probes(load_table(spark, data_dir, "telemetry"))


def coverage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest groups of each grouped probe and the number omitted."""
    return preview_probes(load_table(spark, data_dir, "telemetry"))


def coverage_summary_windows(
    spark: SparkSession, data_dir: str, day: TimeWindow = REPORT_DAY
) -> DataFrame:
    """Compute coverage findings for each ten-minute window of the day."""
    return summarize_windows(load_table(spark, data_dir, "telemetry"), day)


def nonk8s_evidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the table of container activity on non-Kubernetes endpoints."""
    return write_evidence(
        load_table(spark, data_dir, "telemetry"), out_dir=out_dir
    ).rows


def nonk8s_headline(
    spark: SparkSession, data_dir: str, day: TimeWindow = REPORT_DAY
) -> DataFrame:
    """Count events in and outside Kubernetes in the day's last 10 minutes, 4 hours and 24 hours."""
    windows = [TimeWindow.ending(day.end_ms, minutes) for minutes in (10, 240, 1440)]
    return summarize_filter_coverage(load_table(spark, data_dir, "telemetry"), windows)


def nonk8s_evidence_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 evidence rows by event count."""
    return preview_evidence(evidence_rows(load_table(spark, data_dir, "telemetry")))


def predicate_ladder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the report's diagnostic steps over all telemetry."""
    return run_diagnostics(load_table(spark, data_dir, "telemetry"), out_dir=out_dir)


def container_field_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each container and task field by endpoint type."""
    return field_population(load_table(spark, data_dir, "telemetry"))


def runtime_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate container activity by runtime for each scope, including its descendants."""
    telemetry, scopes = load_tables(spark, data_dir, "telemetry", "scopes")
    return roll_up_runtimes(telemetry, ScopeTree(scopes))
