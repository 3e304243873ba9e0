"""Schemas and loaders for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.sources import files
from watchfloor.windows import ALL_TIME, HOUR_MS, TimeWindow

SCHEMAS = {
    "telemetry": """
        event_id bigint, event_ts timestamp, received_at timestamp, event_type string,
        agent_uuid string, endpoint_name string, endpoint_type string, group_id string,
        container_image string, container_image_sha256 string, container_labels string,
        container_name string, cluster_name string, pod_namespace string, pod_labels string,
        pod_name string, task_cluster string, task_arn string, task_service_name string""",
    "scopes": "scope_id string, parent_id string, scope_type string, scope_name string",
    "report_requests": """
        request_id bigint, requested_at timestamp, start_text string, end_text string,
        window_hours int, container_scope string, slice_minutes int, min_slice_minutes int,
        split_minutes int""",
    "alerts": """
        alert_id string, alert_name string, detected_at timestamp, alert_status string,
        analyst_verdict string, detection_product string, severity string, account_id string,
        site_id string, group_id string, asset struct<agent_uuid string, endpoint_name string>,
        notes array<string>""",
    "resolve_requests": """
        request_id bigint, scope_type string, scope_ids array<string>, product_filter string,
        status_filter string, filters array<string>, filter_json string, match_all boolean,
        do_resolve boolean, set_status string, verdict string, note string, batch_size int""",
    "filter_requests": """
        request_id bigint, scope_type string, scope_ids array<string>, filter_json string,
        match_all boolean""",
    "action_responses": """
        response_id bigint, run_id bigint, batch_no int, received_at timestamp,
        alert_ids array<string>, result_type string,
        actions array<struct<action_id string, success_ids array<string>,
                             failure_ids array<string>, skip_ids array<string>>>,
        error_messages array<string>""",
    "blocklist": """
        entry_id string, entry_type string, sha1_value string, sha256_value string,
        os_type string, scope_id string, scope_path string, scope_name string,
        entry_source string, description string, created_at timestamp, user_name string""",
    "indicators": """
        indicator_id bigint, ioc_value string, ioc_type string, feed_source string,
        ioc_name string, scope_id string, created_at timestamp""",
    "reputation": "sha1_value string, verdict string",
    "hash_requests": """
        request_id bigint, requested_at timestamp, command string, scope_ids array<string>,
        inline_hashes array<string>, os_types array<string>, include_parents boolean,
        include_children boolean, with_intel boolean, with_verdict boolean, do_apply boolean,
        description string, entry_source string""",
    "hash_lines": "request_id bigint, line_no int, line_text string",
    "api_responses": """
        response_id bigint, run_id bigint, fetch_id bigint, api_kind string, page_no int,
        request_cursor string, slice_start_ms bigint, slice_end_ms bigint, asked_hash string,
        asked_type string, received_at timestamp, http_status int, body string""",
}

# Partition column of ingested telemetry: the start of the event's hour in epoch milliseconds.
HOUR_PARTITION = "event_hour_ms"

_TRIVIAL_BYTES = 2 * 1024 * 1024
_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`."""
    return [load_table(spark, data_dir, name) for name in names]


def filter_to_window(telemetry: DataFrame, window: TimeWindow) -> DataFrame:
    """Filter events to the time window, with partition pruning if they are partitioned by hour."""
    if window == ALL_TIME:
        return telemetry
    if HOUR_PARTITION in telemetry.columns:
        hour = F.col(HOUR_PARTITION)
        telemetry = telemetry.filter(
            (hour > window.start_ms - HOUR_MS) & (hour < window.end_ms)
        )
    start, end = (
        F.timestamp_millis(F.lit(ms)) for ms in (window.start_ms, window.end_ms)
    )
    return telemetry.filter((F.col("event_ts") >= start) & (F.col("event_ts") < end))


def needs_repartition(df: DataFrame) -> bool:
    """Return whether to repartition before expensive per-row work, such as parsing.

    Parquet splits only at row group boundaries, so a few medium-sized files may keep one core busy
    and leave the rest idle. Large tables already have enough parallelism and need no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = files.input_bytes(df, max_files=cores // 4)
    return size is not None and _TRIVIAL_BYTES < size < cores * _SMALL_BYTES_PER_CORE
