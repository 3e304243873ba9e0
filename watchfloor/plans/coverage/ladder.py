"""Run counts with progressively stricter filters to find which step empties or breaks a report."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import UnusableInput
from watchfloor.functions.events import is_process_start, on_kubernetes_node
from watchfloor.functions.text import null_to_zero, present
from watchfloor.operators.columns import stack_records
from watchfloor.operators.joins import skew_join
from watchfloor.sources import files
from watchfloor.sources.scratch import materialize, run_folder, write_and_reload
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import ALL_TIME, TimeWindow

# The telemetry columns that diagnostic steps may filter and group on.
DIAGNOSTIC_COLUMNS = ("event_type", "endpoint_type", "agent_uuid", "cluster_name")


@dataclass(frozen=True)
class DiagnosticStep:
    """A count of the events that match all `filters`, grouped by `group_by`.

    `look_up` first joins the events to a saved lookup table on `agent_uuid`. `save_as` writes the
    counts as a lookup table and reads them back.
    """

    group_by: str
    filters: Sequence[Callable[[], Column]] = ()
    look_up: str | None = None
    save_as: str | None = None


def _in_cluster() -> Column:
    return present("cluster_name")


# Steps 3 and 5 duplicate 2 and 4 to match the numbering in the console, where their syntax differs.
# The last step must fail, to verify that a missing lookup table isn't treated as an empty one.
REPORT_STEPS = (
    DiagnosticStep("event_type"),
    DiagnosticStep("agent_uuid", [is_process_start]),
    DiagnosticStep("agent_uuid", [is_process_start]),
    DiagnosticStep("agent_uuid", [is_process_start, on_kubernetes_node]),
    DiagnosticStep("agent_uuid", [is_process_start, on_kubernetes_node]),
    DiagnosticStep("agent_uuid", [on_kubernetes_node]),
    DiagnosticStep(
        "agent_uuid", [is_process_start, on_kubernetes_node], save_as="node_counts"
    ),
    DiagnosticStep("cluster_name", [_in_cluster]),
    DiagnosticStep("cluster_name", [_in_cluster], look_up="never_saved"),
)


def run_diagnostics(
    telemetry: DataFrame,
    window: TimeWindow = ALL_TIME,
    out_dir: str | None = None,
    rungs: Sequence[DiagnosticStep] = REPORT_STEPS,
) -> DataFrame:
    """Return group and event counts per step; `culprit` flags the first failed or empty step.

    A failed step doesn't stop the run. Events are scanned once and pre-aggregated by
    `DIAGNOSTIC_COLUMNS`, and every step runs on those counts.
    """
    folder = run_folder(telemetry.sparkSession, "ladder", out_dir)
    base_counts = materialize(
        filter_to_window(telemetry, window)
        .groupBy(*DIAGNOSTIC_COLUMNS)
        .agg(F.count("*").alias("events"))
    )
    step_counts = base_counts.limit(0).select(F.lit(0).alias("rung_no"), "events")
    errors: dict[int, str | None] = {}
    for step_no, step in enumerate(rungs, start=1):
        try:
            counts = _run_step(base_counts, step, folder)
        except UnusableInput as error:
            errors[step_no] = str(error)
        else:
            errors[step_no] = None
            step_counts = step_counts.union(
                counts.select(F.lit(step_no), "event_count")
            )
    return _summarize_steps(step_counts, errors)


def _summarize_steps(
    step_counts: DataFrame, errors: dict[int, str | None]
) -> DataFrame:
    """Summarize all steps in one global aggregation, so steps with no groups still get a row."""
    records, failed_or_empty = [], []
    for step_no, error in errors.items():
        ok = F.lit(error is None)
        events = F.when(F.col("rung_no") == step_no, F.col("events"))
        records.append(
            {
                "rung_no": step_no,
                "ok": ok,
                "group_count": F.when(ok, F.count(events)),
                "matching_events": F.when(ok, null_to_zero(F.sum(events))),
                "detail": F.lit(error).cast("string"),
            }
        )
        failed_or_empty.append(F.when(F.count(events) == 0, step_no))
    results = step_counts.select(
        stack_records(records), F.coalesce(*failed_or_empty).alias("first_trouble")
    )
    is_first_failure = (
        F.col("rung_no").eqNullSafe(F.col("first_trouble")).alias("culprit")
    )
    return results.select(
        "rung_no", "ok", "group_count", "matching_events", is_first_failure, "detail"
    )


def _run_step(base_counts: DataFrame, step: DiagnosticStep, folder: str) -> DataFrame:
    spark = base_counts.sparkSession
    filtered = base_counts.filter(
        reduce(operator.and_, (predicate() for predicate in step.filters), F.lit(True))
    )
    if step.look_up:
        path = f"{folder}/{step.look_up}"
        if not files.exists(spark, path):
            raise UnusableInput(f"the lookup table {step.look_up!r} doesn't exist")
        filtered = skew_join(filtered, spark.read.parquet(path), ["agent_uuid"], "left")
    counts = filtered.groupBy(step.group_by).agg(F.sum("events").alias("event_count"))
    return (
        write_and_reload(counts, f"{folder}/{step.save_as}") if step.save_as else counts
    )
