"""Streaming jobs for incoming telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.errors import InvalidRequest
from watchfloor.functions.events import (
    DETAIL_COLUMNS,
    SOURCE_FIELD_NAMES,
    is_container_outside_kubernetes,
    is_node_process_start,
    node_key,
)
from watchfloor.functions.text import (
    fill_null_strings,
    null_to_empty,
    null_to_zero,
    present,
)
from watchfloor.functions.times import floor_to, hour_start_ms
from watchfloor.plans.report.delivery import read_intervals
from watchfloor.plans.report.rows import REPORT_TYPES, ReportSettings, report_rows
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import CSV_DIALECT, with_header
from watchfloor.streaming.job import StreamJob, UpsertJob
from watchfloor.windows import MINUTE_MS


class IncrementalReport(StreamJob):
    """Appends incoming events to the container report, using precomputed node counts.

    The file sink logs the files committed by each batch, which guarantees exactly-once output.
    """

    source_table = "telemetry"
    source_columns = ("event_id", "event_ts", *DETAIL_COLUMNS)

    _TYPES = {"event_id": "bigint", **REPORT_TYPES}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ReportSettings,
        counts_path: str,
    ) -> None:
        if not settings.split_minutes:
            raise InvalidRequest("an incremental report must be split into intervals")
        super().__init__(spark, folder)
        self._settings = settings
        self._counts_path = counts_path

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        rows = report_rows(stream, self._settings, self._counts_path)
        renamed = with_header(
            rows.select("interval_stamp", *self._TYPES), SOURCE_FIELD_NAMES
        )
        sink = renamed.writeStream.format("csv").partitionBy("interval_stamp")
        return sink.options(**CSV_DIALECT, path=f"{self.folder}/report")

    def result(self) -> DataFrame:
        return read_intervals(self.spark, [f"{self.folder}/report"], self._TYPES)


class HourlyNodeCounts(UpsertJob):
    """Counts process starts per Kubernetes node and hour, deduplicating redelivered events.

    The streaming query is stateless. Each batch is deduplicated against the stored event IDs for
    the hours it covers, and its new events are added to the stored counts.
    """

    source_table = "telemetry"
    source_columns = (
        "event_id",
        "event_ts",
        "event_type",
        "endpoint_type",
        "agent_uuid",
    )
    key = ("hour_start_ms", "agent_uuid")
    cluster_by = "hour_start_ms"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        event_key = [self.cluster_by, "event_id"]
        self._counted = KeyedTable(
            spark, f"{folder}/counted_events", event_key, self.cluster_by
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_node_process_start()).select(
            hour_start_ms("event_ts").alias("hour_start_ms"), "event_id", node_key()
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # On retry, events stored by a previous attempt at this batch must still count as new.
        is_new = F.coalesce("stored.batch_id", "batch_id") == batch_id
        new_rows = self._counted.upsert(
            self._counted.look_up(events).filter(is_new).drop("stored")
        )
        counts = new_rows.groupBy(*self.key).agg(F.count("*").alias("event_count"))
        total = F.col("event_count") + null_to_zero("stored.event_count")
        self.add_to_table(counts, batch_id, event_count=total)


class CoverageWindows(UpsertJob):
    """Computes runtime coverage over a four-hour window that slides every ten minutes.

    Each event is counted once in a ten-minute bucket rather than in all 24 of its windows. The
    state grows by 144 rows a day, and each batch sums the buckets into sliding windows.
    """

    source_table = "telemetry"
    source_columns = (
        "event_ts",
        "endpoint_type",
        "container_image",
        "cluster_name",
        "task_arn",
    )
    key = ("window_start_ms",)
    output_mode = "complete"

    window_ms = 240 * MINUTE_MS
    step_ms = 10 * MINUTE_MS

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(
            floor_to(F.unix_millis("event_ts"), self.step_ms).alias("step")
        ).agg(
            F.count_if(present("cluster_name")).alias("k8s_events"),
            F.count_if(present("task_arn")).alias("ecs_events"),
            F.count_if(is_container_outside_kubernetes()).alias("nonk8s_events"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        earliest_start = F.col("step") - self.window_ms + self.step_ms
        window_starts = F.explode(
            F.sequence(earliest_start, "step", F.lit(self.step_ms))
        )
        windows = batch.withColumn("window_start_ms", window_starts).groupBy(*self.key)
        self.table.upsert(
            windows.agg(*(F.sum(name).alias(name) for name in batch.columns[1:]))
        )


class NonKubernetesContainerRegistry(UpsertJob):
    """Records every container seen outside Kubernetes, so bursts between probes aren't missed."""

    source_table = "telemetry"
    key = ("agent_uuid", "container_name", "container_image")
    source_columns = ("event_id", "event_ts", "endpoint_name", "endpoint_type", *key)

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_name = F.max_by("endpoint_name", F.struct("event_ts", "event_id"))
        return (
            stream.filter(is_container_outside_kubernetes())
            .groupBy(*fill_null_strings(*self.key))
            .agg(
                null_to_empty(latest_name).alias("endpoint_name"),
                F.unix_millis(F.min("event_ts")).alias("first_seen_ms"),
                F.unix_millis(F.max("event_ts")).alias("last_seen_ms"),
                F.count("*").alias("event_count"),
            )
        )
