"""Approximate distinct counts from stored hourly HyperLogLog sketches, mergeable across hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import present
from watchfloor.functions.times import hour_start_ms, format_utc_timestamp
from watchfloor.operators.columns import stack_records
from watchfloor.windows import ALL_TIME, TimeWindow

SKETCHED_FIELDS = (
    "agent_uuid",
    "cluster_name",
    "container_image",
    "pod_name",
    "task_arn",
    "task_service_name",
)
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def hourly_sketches(telemetry: DataFrame) -> DataFrame:
    """Return (hour_start_ms, field_name, event_count, sketch) per hour and populated field."""
    values = {name: F.when(present(name), F.col(name)) for name in SKETCHED_FIELDS}
    field_aggs = [
        {
            "field_name": name,
            "event_count": F.count(value),
            "sketch": F.hll_sketch_agg(value, _REGISTER_BITS),
        }
        for name, value in values.items()
    ]
    by_hour = telemetry.groupBy(hour_start_ms("event_ts").alias("hour_start_ms"))
    return by_hour.agg(stack_records(field_aggs)).filter(F.col("event_count") > 0)


def estimate_hourly_cardinality(sketches: DataFrame) -> DataFrame:
    """Return the event count and approximate distinct count per hour and field."""
    return sketches.select(
        format_utc_timestamp("hour_start_ms").alias("period_stamp"),
        "field_name",
        "event_count",
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )


def estimate_window_cardinality(
    sketches: DataFrame, label: str, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Return the event count and approximate distinct count per field for the window.

    Merges the sketches of all hours that start in the window, without scanning any events.
    """
    return (
        sketches.filter(
            F.col("hour_start_ms").between(window.start_ms, window.end_ms - 1)
        )
        .groupBy(F.lit(label).alias("period_stamp"), "field_name")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
