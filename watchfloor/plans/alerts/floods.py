"""Detect alert floods: periods of unusually high volume for one alert name in one account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.text import null_safe_equals, empty_to_null
from watchfloor.functions.times import hour_start_ms
from watchfloor.operators.joins import skew_join
from watchfloor.sources.scratch import materialize_with_metrics
from watchfloor.windows import HOUR_MS

FLOOD_KEY = ["account_id", "alert_name"]
MIN_FLOOD_ALERTS = 10


def find_floods(
    alerts: DataFrame, min_alerts: int = MIN_FLOOD_ALERTS, baseline_multiplier: int = 5
) -> DataFrame:
    """Return one row per run of consecutive flood hours, including its count of open alerts.

    A flood hour has at least `min_alerts` alerts and at least `baseline_multiplier` times the
    hourly mean for that account and alert name over the table's full time range. The window
    functions run on hourly counts, so they process one row per hour regardless of flood size.
    """
    hour = F.col("hour_ms")
    agent_counts, metrics = materialize_with_metrics(
        alerts.dropna(subset=[*FLOOD_KEY, "detected_at"])
        .groupBy(
            *FLOOD_KEY,
            hour_start_ms("detected_at").alias("hour_ms"),
            empty_to_null("asset.agent_uuid").alias("agent"),
        )
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(null_safe_equals("alert_status", "NEW")).alias("new"),
        ),
        hours=((F.max(hour) - F.min(hour)) / HOUR_MS + 1).cast("bigint"),
    )
    key_window = Window.partitionBy(*FLOOD_KEY)
    hourly_count = F.col("in_hour")
    flood_hours = (
        agent_counts.groupBy(*FLOOD_KEY, hour)
        .agg(F.sum("alerts").alias("in_hour"))
        .withColumn("total", F.sum(hourly_count).over(key_window))
        .filter(hourly_count >= min_alerts)
        .filter(
            hourly_count * (metrics["hours"] or 0)
            >= F.col("total") * baseline_multiplier
        )
        # Gaps and islands: hour index minus row number is constant across consecutive hours.
        .withColumn(
            "run", hour / HOUR_MS - F.row_number().over(key_window.orderBy(hour))
        )
    )
    return (
        skew_join(agent_counts, flood_hours, [*FLOOD_KEY, "hour_ms"])
        .groupBy(*FLOOD_KEY, "run")
        .agg(
            F.min(hour).alias("start_ms"),
            (F.max(hour) + HOUR_MS).alias("end_ms"),
            F.sum("alerts").alias("alert_count"),
            F.max(hourly_count).alias("peak_hour_count"),
            F.sum("new").alias("new_alerts"),
            F.count_distinct("agent").alias("agent_count"),
        )
        .drop("run")
    )
