"""Evidence of containers on endpoints that aren't Kubernetes nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import (
    SOURCE_FIELD_NAMES,
    is_container_outside_kubernetes,
)
from watchfloor.functions.text import null_to_zero, present
from watchfloor.operators.columns import stack_records
from watchfloor.sources.reports import JobResult, write_csv
from watchfloor.sources.scratch import materialize, run_folder
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import ALL_TIME, TimeWindow

EVIDENCE_COLUMNS = [
    "endpoint_name",
    "endpoint_type",
    "cluster_name",
    "pod_namespace",
    "pod_name",
    "container_name",
    "container_image",
]
PREVIEW_ROWS = 25


def evidence_rows(telemetry: DataFrame, window: TimeWindow = ALL_TIME) -> DataFrame:
    """Count non-Kubernetes events per endpoint and container, grouping null and '' separately."""
    non_k8s_events = filter_to_window(telemetry, window).filter(
        is_container_outside_kubernetes()
    )
    return non_k8s_events.groupBy(*EVIDENCE_COLUMNS).agg(
        F.count("*").alias("event_count")
    )


def write_evidence(
    telemetry: DataFrame, window: TimeWindow = ALL_TIME, out_dir: str | None = None
) -> JobResult:
    """Write the full evidence table as CSV."""
    folder = run_folder(telemetry.sparkSession, "evidence", out_dir)
    evidence = materialize(evidence_rows(telemetry, window))
    write_csv(evidence, f"{folder}/report", SOURCE_FIELD_NAMES)
    return JobResult(evidence, folder)


def preview_evidence(evidence: DataFrame) -> DataFrame:
    """Return the top `PREVIEW_ROWS` evidence rows by event count, for display."""
    return evidence.orderBy(F.desc("event_count"), *EVIDENCE_COLUMNS).limit(
        PREVIEW_ROWS
    )


def summarize_filter_coverage(
    telemetry: DataFrame, windows: Sequence[TimeWindow]
) -> DataFrame:
    """Count the container events matched and missed by the Kubernetes filter in each window.

    Events are scanned once, and each is counted in every window that contains it.
    """
    in_cluster = present("cluster_name")
    is_non_k8s = is_container_outside_kubernetes()
    count_exprs, records = [], []
    for index, window in enumerate(windows):
        in_window = F.unix_millis("event_ts").between(
            window.start_ms, window.end_ms - 1
        )
        count_exprs.append(F.count_if(in_window & in_cluster).alias(f"k8s_{index}"))
        count_exprs.append(F.count_if(in_window & is_non_k8s).alias(f"outside_{index}"))
        evidence_count = F.count_if(F.col(f"outside_{index}") > 0)
        records.append(
            {
                "window_minutes": window.minutes,
                "k8s_events": null_to_zero(F.sum(f"k8s_{index}")),
                "nonk8s_events": null_to_zero(F.sum(f"outside_{index}")),
                "evidence_rows": evidence_count,
                "more_rows": F.greatest(evidence_count - PREVIEW_ROWS, F.lit(0)),
            }
        )
    scan_window = TimeWindow(
        min(windows).start_ms, max(window.end_ms for window in windows)
    )
    return (
        filter_to_window(telemetry, scan_window)
        .filter(in_cluster | is_non_k8s)
        .groupBy(
            *(F.when(is_non_k8s, F.col(name)).alias(name) for name in EVIDENCE_COLUMNS)
        )
        .agg(*count_exprs)
        .select(stack_records(records))
    )
