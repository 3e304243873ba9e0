"""Detect bursts of standalone container activity and the idle gaps where probes find no events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.events import is_container_outside_kubernetes, node_key
from watchfloor.functions.text import present
from watchfloor.functions.times import floor_to
from watchfloor.windows import MINUTE_MS


def find_bursts(telemetry: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Sessionize events by endpoint and image, returning one row per burst.

    A gap longer than `gap_minutes` starts a new burst, so events in the same time bucket of that
    width always belong to one burst. Buckets are pre-aggregated to their first and last timestamps
    before sorting, so even the busiest container contributes only one row per bucket.
    """
    gap_micros = gap_minutes * MINUTE_MS * 1000
    time_buckets = (
        telemetry.filter(is_container_outside_kubernetes() & ~present("task_arn"))
        .groupBy(
            node_key(),
            "container_image",
            floor_to(F.unix_micros("event_ts"), gap_micros),
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("events"),
        )
    )
    window_spec = Window.partitionBy("agent_uuid", "container_image").orderBy(
        "first_ts"
    )
    idle_micros = F.unix_micros("first_ts") - F.unix_micros("previous_ts")
    is_burst_start = F.col("previous_ts").isNull() | (idle_micros > gap_micros)
    start_ms = F.unix_millis(F.min("first_ts"))
    previous_end_ms = F.unix_millis(F.max(F.when(is_burst_start, F.col("previous_ts"))))
    return (
        time_buckets.withColumn("previous_ts", F.lag("last_ts").over(window_spec))
        .withColumn("burst_no", F.count_if(is_burst_start).over(window_spec))
        .groupBy("agent_uuid", "container_image", "burst_no")
        .agg(
            start_ms.alias("start_ms"),
            F.unix_millis(F.max("last_ts")).alias("end_ms"),
            F.sum("events").alias("event_count"),
            (start_ms - previous_end_ms).alias("quiet_before_ms"),
        )
    )
