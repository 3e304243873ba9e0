"""Measure event arrival lag, which determines when a report can run or needs a refresh."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.times import hour_start_ms
from watchfloor.windows import HOUR_MS, MINUTE_MS

LATE_AFTER_MICROS = 10 * MINUTE_MS * 1000


def is_late() -> Column:
    """Return whether an event was received more than ten minutes after its event time."""
    return F.unix_micros("received_at") - F.unix_micros("event_ts") > LATE_AFTER_MICROS


def compute_arrival_lag(
    telemetry: DataFrame, delays_minutes: Sequence[int] = (0, 10, 60, 360)
) -> DataFrame:
    """Count, per event hour, the events a report would miss at each delay after the hour ends.

    `settled_after_ms` is the time from the end of the hour to its last arrival, or 0 if all its
    events arrived within the hour.
    """
    lag_ms = F.unix_millis("received_at") - (F.col("hour_start_ms") + HOUR_MS)
    missing_counts = (
        F.count_if(lag_ms >= minutes * MINUTE_MS).alias(f"missing_after_{minutes}_min")
        for minutes in delays_minutes
    )
    return (
        telemetry.withColumn("hour_start_ms", hour_start_ms("event_ts"))
        .groupBy("hour_start_ms")
        .agg(
            F.count("*").alias("event_count"),
            *missing_counts,
            F.greatest(F.max(lag_ms), F.lit(0)).alias("settled_after_ms"),
        )
    )
