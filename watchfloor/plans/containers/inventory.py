"""Build inventories of containers and ECS task containers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import is_process_start, node_key, on_kubernetes_node
from watchfloor.functions.text import (
    fill_null_strings,
    first_matching_label,
    empty_to_null,
    present,
)
from watchfloor.functions.times import timestamp_sort_key
from watchfloor.operators.joins import skew_join
from watchfloor.plans.report.counts import count_node_processes
from watchfloor.sources.reports import JobResult, write_csv
from watchfloor.sources.scratch import materialize, run_folder
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import ALL_TIME, TimeWindow

CONTAINER_KEY = [
    "agent_uuid",
    "cluster_name",
    "pod_namespace",
    "pod_name",
    "container_name",
    "container_image",
]
TASK_CONTAINER_KEY = [
    "agent_uuid",
    "task_cluster",
    "task_service_name",
    "task_arn",
    "container_name",
    "container_image",
]


def list_containers(telemetry: DataFrame, window: TimeWindow = ALL_TIME) -> DataFrame:
    """Return each container's runtime, lifetime, latest image digest and node process count."""
    digest = F.col("digest")
    digest_stats = (
        filter_to_window(telemetry, window)
        .filter(present("container_image"))
        .groupBy(
            *fill_null_strings(*CONTAINER_KEY),
            empty_to_null("container_image_sha256").alias("digest"),
        )
        .agg(
            F.count("*").alias("events"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            F.max(timestamp_sort_key("event_ts", "event_id")).alias("latest"),
            F.bool_or(on_kubernetes_node()).alias("on_node"),
            F.bool_or(present("task_arn")).alias("in_task"),
        )
    )
    runtime = first_matching_label(
        {
            "kubernetes": present("cluster_name") | F.bool_or("on_node"),
            "ecs": F.bool_or("in_task"),
        },
        otherwise="standalone",
    )
    latest_digest = F.max_by(digest, F.when(digest.isNotNull(), F.col("latest")))
    containers = digest_stats.groupBy(*CONTAINER_KEY).agg(
        runtime.alias("container_runtime"),
        F.sum("events").alias("container_events"),
        F.unix_millis(F.min("first_seen")).alias("first_seen_ms"),
        F.unix_millis(F.max("last_seen")).alias("last_seen_ms"),
        F.lower(latest_digest).alias("image_digest"),
    )
    node_counts = count_node_processes(telemetry, window).toDF(
        "agent_uuid", "node_process_count"
    )
    return skew_join(containers, node_counts, ["agent_uuid"], "left")


def list_task_containers(telemetry: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the containers of each ECS task, which the Kubernetes filter excludes.

    ECS hosts aren't Kubernetes nodes, so `host_process_count` covers all endpoint types.
    """
    events = filter_to_window(telemetry, window)
    containers = (
        events.filter(present("task_arn"))
        .groupBy(*fill_null_strings(*TASK_CONTAINER_KEY))
        .agg(F.count("*").alias("task_events"))
    )
    process_starts_by_host = events.filter(is_process_start()).groupBy(node_key())
    host_counts = process_starts_by_host.agg(F.count("*").alias("host_process_count"))
    return skew_join(containers, host_counts, ["agent_uuid"], "left")


def write_task_report(
    telemetry: DataFrame, window: TimeWindow, out_dir: str | None = None
) -> JobResult:
    """Write the ECS task containers as CSV."""
    folder = run_folder(telemetry.sparkSession, "ecs_tasks", out_dir)
    task_containers = materialize(list_task_containers(telemetry, window))
    write_csv(task_containers, f"{folder}/report")
    return JobResult(task_containers, folder)
