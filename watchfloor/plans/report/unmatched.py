"""Diagnose missing process counts in a container report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import (
    in_container_scope,
    is_node_process_start,
    node_key,
    on_kubernetes_node,
)
from watchfloor.functions.text import null_to_empty
from watchfloor.functions.times import timestamp_sort_key
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import TimeWindow


def explain_unmatched(
    telemetry: DataFrame, window: TimeWindow, container_scope: str = "all"
) -> DataFrame:
    """Return one row per endpoint that has report rows but no process count, with the reason.

    'no-process-events' means a Kubernetes node had no process starts in the window. 'not-a-node'
    covers all other endpoints, which are excluded from the count step.
    """
    in_scope = in_container_scope(container_scope)
    endpoint_stats = (
        filter_to_window(telemetry, window)
        .filter(in_scope | on_kubernetes_node())
        .groupBy(node_key(), "endpoint_name")
        .agg(
            F.count_if(in_scope).alias("rows"),
            F.max(F.when(in_scope, timestamp_sort_key("event_ts", "event_id"))).alias(
                "latest"
            ),
            F.bool_or(on_kubernetes_node()).alias("is_node"),
            F.bool_or(is_node_process_start()).alias("counted"),
        )
    )
    reason = F.when(F.bool_or("is_node"), "no-process-events").otherwise("not-a-node")
    return (
        endpoint_stats.groupBy("agent_uuid")
        .agg(
            null_to_empty(F.max_by("endpoint_name", "latest")).alias("endpoint_name"),
            F.sum("rows").alias("unmatched_rows"),
            reason.alias("reason"),
            F.bool_or("counted").alias("counted"),
        )
        .filter(~F.col("counted") & (F.col("unmatched_rows") > 0))
        .drop("counted")
    )
