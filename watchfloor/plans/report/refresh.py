"""Incrementally refresh an existing container report with late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import UnusableInput
from watchfloor.functions.text import null_to_zero
from watchfloor.plans.report.checkpoint import Checkpoint
from watchfloor.plans.report.counts import (
    count_node_processes,
    save_counts,
    with_node_counts,
)
from watchfloor.plans.report.delivery import write_slices
from watchfloor.plans.report.rows import select_report_events
from watchfloor.sources.scratch import materialize

_METRIC_COLUMNS = ("rows_before", "rows_after", "recounted_rows")


def refresh_report(telemetry: DataFrame, out_dir: str) -> DataFrame:
    """Rewrite the intervals affected by late events and return change metrics per interval.

    `telemetry` must contain all of the report's original events plus the late ones. A late event
    affects its own interval; a late process start affects every interval in which its node
    appears. Other intervals are left untouched. The report switches to the new rows in one step.
    Changes are detected from the saved row counts, without reading the report rows back.
    """
    checkpoint = Checkpoint.load(telemetry.sparkSession, out_dir)
    if checkpoint is None or checkpoint.pending():
        raise UnusableInput(f"{out_dir} holds no finished container report to refresh")
    if checkpoint.resume_ms is not None:
        raise UnusableInput(
            f"the report in {out_dir} spans several windows and can't be refreshed"
        )
    settings = checkpoint.settings
    checkpoint.counts_path = save_counts(
        count_node_processes(telemetry, settings.window), out_dir
    )

    changes = materialize(_compute_interval_changes(telemetry, checkpoint))
    # Safe to collect: there is at most one row per interval in the window.
    stale_stamps = {row.interval_stamp for row in changes.filter("rewritten").collect()}
    stale_slices = [
        slice_
        for slice_ in settings.slices()
        if settings.interval_stamp(slice_.start_ms) in stale_stamps
    ]
    checkpoint.record(
        write_slices(telemetry, stale_slices, checkpoint) if stale_slices else ()
    )
    return changes


def _compute_interval_changes(
    telemetry: DataFrame, checkpoint: Checkpoint
) -> DataFrame:
    previous_counts = (
        checkpoint.tallies(checkpoint.slices())
        .groupBy(
            "interval_stamp",
            "agent_uuid",
            F.col("event_count").alias("delivered_count"),
        )
        .agg(F.sum("rows").alias("rows_before"))
    )
    node_count_changed = ~F.col("event_count").eqNullSafe(F.col("delivered_count"))
    before_df = with_node_counts(previous_counts, checkpoint.counts_path).select(
        "interval_stamp",
        "rows_before",
        F.when(node_count_changed, F.col("rows_before")).alias("recounted_rows"),
    )
    after_df = select_report_events(telemetry, checkpoint.settings).select(
        "interval_stamp", F.lit(1).alias("rows_after")
    )
    needs_rewrite = (F.col("rows_after") != F.col("rows_before")) | (
        F.col("recounted_rows") > 0
    )
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("interval_stamp")
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in _METRIC_COLUMNS))
        .withColumn("rewritten", needs_rewrite)
    )
