"""Coverage probes: filtered counts that show which runtimes report container telemetry."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import is_process_start
from watchfloor.functions.text import empty_to_null, null_to_zero, present
from watchfloor.functions.times import floor_to
from watchfloor.operators.columns import stack_records
from watchfloor.operators.ranking import top_n_per_key
from watchfloor.sources.scratch import materialize
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import ALL_TIME, MINUTE_MS, TimeWindow


class Probe(NamedTuple):
    """A count of events with the `required` column populated, or of process starts if it's None."""

    label: str
    required: str | None
    group_by: str | None


PROBES = {
    1: Probe("process starts by endpoint type", None, "endpoint_type"),
    2: Probe("Kubernetes clusters", "cluster_name", "cluster_name"),
    3: Probe("container images", "container_image", "container_image"),
    4: Probe("ECS clusters", "task_cluster", "task_cluster"),
    5: Probe("ECS task events", "task_arn", None),
    6: Probe("ECS services", "task_service_name", "task_service_name"),
    7: Probe("events with a container image", "container_image", None),
}
_CLUSTER_PROBE = 2
_TASK_PROBE = 5
_IMAGE_PROBE = 7


def count_probe_groups(
    telemetry: DataFrame, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Compute (probe_no, group_value, event_count) rows for all probes in a single scan."""
    probe_rows = stack_records(
        [
            {
                "probe_no": probe_no,
                "taken": (
                    present(probe.required) if probe.required else is_process_start()
                ),
                "group_value": F.col(probe.group_by) if probe.group_by else None,
            }
            for probe_no, probe in PROBES.items()
        ]
    )
    matches = filter_to_window(telemetry, window).select(probe_rows).filter("taken")
    return matches.groupBy("probe_no", "group_value").agg(
        F.count("*").alias("event_count")
    )


def summarize_probes(telemetry: DataFrame, window: TimeWindow = ALL_TIME) -> DataFrame:
    """Return group and event counts per probe, with the `ecs_present` and `image_gap` flags."""

    def count_events(probe_no: int) -> Column:
        return null_to_zero(
            F.sum(F.when(F.col("probe_no") == probe_no, F.col("event_count")))
        )

    def count_groups(probe_no: int) -> Column:
        is_grouped = PROBES[probe_no].group_by is not None
        return (
            F.count_if(F.col("probe_no") == probe_no)
            if is_grouped
            else F.lit(1).cast("bigint")
        )

    findings = _findings(
        count_events(_CLUSTER_PROBE),
        count_events(_TASK_PROBE),
        count_events(_IMAGE_PROBE),
    )
    records = [
        {
            "probe_no": probe_no,
            "group_count": count_groups(probe_no),
            "total_events": count_events(probe_no),
        }
        for probe_no in PROBES
    ]
    return count_probe_groups(telemetry, window).select(
        stack_records(records), *findings
    )


def preview_probes(
    telemetry: DataFrame, window: TimeWindow = ALL_TIME, max_rows: int = 15
) -> DataFrame:
    """Return the `max_rows` largest groups of each grouped probe and the number omitted."""
    grouped_probes = [probe_no for probe_no, probe in PROBES.items() if probe.group_by]
    groups = materialize(
        count_probe_groups(telemetry, window).filter(
            F.col("probe_no").isin(grouped_probes)
        )
    )
    sort_order = [F.desc("event_count"), F.asc_nulls_first("group_value")]
    top_groups = top_n_per_key(groups, ["probe_no"], sort_order, max_rows, "rank_no")
    omitted_count = F.greatest(F.count("*") - max_rows, F.lit(0)).alias("more_rows")
    return top_groups.join(
        groups.groupBy("probe_no").agg(omitted_count), "probe_no"
    ).select("probe_no", "rank_no", "group_value", "event_count", "more_rows")


def summarize_windows(
    telemetry: DataFrame, window: TimeWindow, minutes: int = 10
) -> DataFrame:
    """Compute coverage findings for each tumbling window within `window`, including empty ones.

    Container activity is bursty, so this shows when probing a short window would be misleading.
    """
    width_ms = minutes * MINUTE_MS
    events = F.col("events")
    base_counts = (
        filter_to_window(telemetry, window)
        .groupBy(
            floor_to(F.unix_millis("event_ts"), width_ms, window.start_ms).alias(
                "window_start_ms"
            ),
            empty_to_null("cluster_name").alias("cluster"),
            empty_to_null("container_image").alias("image"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(present("task_arn")).alias("task_events"),
        )
    )
    window_counts = base_counts.groupBy("window_start_ms").agg(
        F.sum(F.when(F.col("cluster").isNotNull(), events)).alias("k8s_events"),
        F.sum("task_events").alias("ecs_events"),
        F.sum(F.when(F.col("image").isNotNull(), events)).alias("image_events"),
        F.count_distinct("cluster").alias("cluster_count"),
        F.count_distinct("image").alias("image_count"),
    )
    window_starts = telemetry.sparkSession.range(
        window.start_ms, window.end_ms, width_ms
    )
    return (
        window_starts.toDF("window_start_ms")
        .join(window_counts, "window_start_ms", "left")
        .fillna(0)
        .select(
            "*",
            *_findings(F.col("k8s_events"), F.col("ecs_events"), F.col("image_events"))
        )
    )


def _findings(
    cluster_events: Column, task_events: Column, image_events: Column
) -> list[Column]:
    """Build flags for ECS activity and for image events exceeding cluster events by over 10%.

    Either flag means that a Kubernetes-only report misses containers.
    """
    return [
        (task_events > 0).alias("ecs_present"),
        (image_events * 10 > cluster_events * 11).alias("image_gap"),
    ]
