"""Streaming jobs for incoming alerts and the console's bulk action responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.text import null_safe_equals, null_to_zero
from watchfloor.functions.times import hour_start_ms
from watchfloor.operators.ranking import top_n_per_key
from watchfloor.plans.alerts import answers
from watchfloor.plans.alerts.floods import FLOOD_KEY, MIN_FLOOD_ALERTS
from watchfloor.sources.totals_table import TotalsTable
from watchfloor.streaming.job import UpsertJob, deduplicate_stream


class AlertOutcomes(UpsertJob):
    """Tracks each submitted alert's latest outcome; older responses never overwrite newer ones.

    The streaming state holds only response IDs; per-alert totals are stored only in the table.
    """

    source_table = "action_responses"
    source_columns = (
        "response_id",
        "received_at",
        "alert_ids",
        "result_type",
        "actions",
    )
    key = ("alert_id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = TotalsTable(
            spark,
            self.table.path,
            self.key,
            latest=F.max,
            attempts=F.sum,
            failed_attempts=F.sum,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter(~answers.is_rejected()), "response_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        alert_totals = (
            answers.explode_sent_alerts(batch)
            .groupBy(*self.key)
            .agg(
                answers.latest_accepted_response().alias("latest"),
                F.count("*").alias("attempts"),
                F.count_if(F.col("outcome") == "failed").alias("failed_attempts"),
            )
        )
        self.table.upsert(
            alert_totals.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *self.key,
            "latest.response_id",
            "latest.outcome",
            "attempts",
            "failed_attempts",
        )


class AlertFloodMonitor(UpsertJob):
    """Reports a flood once an account has ten NEW alerts of the same name within a clock hour.

    The trigger is the tenth alert by detection time, so late data can change it. The table stores
    only each hour's count and ten earliest alerts, which bounds row size regardless of volume.
    """

    source_table = "alerts"
    source_columns = ("alert_id", "detected_at", "alert_status", *FLOOD_KEY)
    key = (*FLOOD_KEY, "hour_start_ms")
    cluster_by = "hour_start_ms"

    def transform(self, stream: DataFrame) -> DataFrame:
        new_alerts = stream.filter(null_safe_equals("alert_status", "NEW")).dropna()
        return new_alerts.withColumn("hour_start_ms", hour_start_ms("detected_at"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        key = list(self.key)
        order_by = ["detected_at", "alert_id"]
        earliest = (
            top_n_per_key(batch, key, order_by, MIN_FLOOD_ALERTS, "place")
            .groupBy(*key)
            .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("earliest"))
        )
        increments = (
            batch.groupBy(*key)
            .agg(F.count("*").alias("alert_count"))
            .join(earliest, key)
        )
        merged = F.sort_array(
            F.concat("earliest", F.coalesce("stored.earliest", F.array()))
        )
        self.add_to_table(
            increments,
            batch_id,
            alert_count=F.col("alert_count") + null_to_zero("stored.alert_count"),
            earliest=F.slice(merged, 1, MIN_FLOOD_ALERTS),
        )

    def result(self) -> DataFrame:
        trigger_alert = F.col("earliest")[MIN_FLOOD_ALERTS - 1]
        floods = self.table.read().filter(F.col("alert_count") >= MIN_FLOOD_ALERTS)
        return floods.select(
            *self.key,
            "alert_count",
            trigger_alert["alert_id"].alias("trigger_alert_id"),
            F.unix_millis(trigger_alert["detected_at"]).alias("triggered_ms"),
        )
