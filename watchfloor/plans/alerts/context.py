"""Enrich alerts with the container that was running on their endpoint at detection time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import present
from watchfloor.operators.asof import asof_join
from watchfloor.windows import MINUTE_MS

CONTEXT_COLUMNS = [
    "event_id",
    "container_image",
    "container_name",
    "cluster_name",
    "pod_name",
]

_MICROS_PER_SECOND = 1_000_000


def get_container_context(
    alerts: DataFrame, telemetry: DataFrame, lookback_minutes: int = 60
) -> DataFrame:
    """Return one row per alert with its endpoint's latest container event in the lookback window.

    Timestamp ties are broken by the highest event id. If no event qualifies, its columns are null.
    """
    detections = alerts.select(
        "alert_id", "asset.agent_uuid", F.unix_micros("detected_at").alias("micros")
    )
    micros = F.unix_micros("event_ts").alias("micros")
    events = telemetry.filter(
        present("container_image") & present("agent_uuid")
    ).select("agent_uuid", micros, F.struct(*CONTEXT_COLUMNS, micros).alias("event"))
    joined = asof_join(
        detections, events, ["agent_uuid"], "micros", "event", _MICROS_PER_SECOND
    )
    in_lookback = (
        F.col("micros") - F.col("event.micros") <= lookback_minutes * MINUTE_MS * 1000
    )
    return joined.withColumn("event", F.when(in_lookback, F.col("event"))).select(
        "alert_id", *(f"event.{name}" for name in CONTEXT_COLUMNS)
    )
