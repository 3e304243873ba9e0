"""Parse pod labels and count the pods, events and process starts for each label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import is_process_start
from watchfloor.functions.text import (
    substring_after,
    substring_before,
    fill_null_strings,
    null_to_empty,
    present,
    trim_whitespace,
)

POD_KEY = ["cluster_name", "pod_namespace", "pod_name"]


def parse_labels(col_name: str) -> Column:
    """Parse strings like 'app=web, canary' into distinct (label_key, label_value) structs."""

    def parse_label(item: Column) -> Column:
        return F.struct(
            trim_whitespace(substring_before(item, "=")).alias("label_key"),
            trim_whitespace(null_to_empty(substring_after(item, "="))).alias(
                "label_value"
            ),
        )

    labels = F.transform(F.split(col_name, ","), parse_label)
    return F.array_distinct(F.filter(labels, lambda label: label["label_key"] != ""))


def label_usage(telemetry: DataFrame) -> DataFrame:
    """Count Kubernetes events, process starts and pods per label key and value.

    A pod's label string repeats on every event, so events are pre-aggregated by pod and label
    string to parse each string only once per pod.
    """
    pod_event_counts = (
        telemetry.filter(present("cluster_name") & present("pod_labels"))
        .groupBy(*fill_null_strings(*POD_KEY), "pod_labels")
        .agg(
            F.count("*").alias("events"), F.count_if(is_process_start()).alias("starts")
        )
    )
    return (
        pod_event_counts.select(
            *POD_KEY, "events", "starts", F.inline(parse_labels("pod_labels"))
        )
        .groupBy("label_key", "label_value")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("starts").alias("process_events"),
            F.count_distinct(*POD_KEY).alias("pod_count"),
        )
    )
