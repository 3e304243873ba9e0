"""Reference implementations of the container queries, in DuckDB SQL over the input tables."""

from watchfloor.plans.sql_terms import (
    IN_REPORT_DAY,
    NODE_PROCESS_START,
    OUTSIDE_KUBERNETES,
    nulls_to_empty,
    to_epoch_ms,
    trim_whitespace,
)

_POD = nulls_to_empty("cluster_name", "pod_namespace", "pod_name")
_CONTAINER = nulls_to_empty("container_name", "container_image")

CONTAINER_INVENTORY = f"""
WITH containers AS (
    SELECT {nulls_to_empty("agent_uuid")}, {_POD}, {_CONTAINER},
        CASE WHEN bool_or(cluster_name <> '' OR endpoint_type = 'kubernetes node') THEN 'kubernetes'
            WHEN bool_or(task_arn <> '') THEN 'ecs' ELSE 'standalone' END AS container_runtime,
        count(*) AS container_events, {to_epoch_ms("min(event_ts)")} AS first_seen_ms,
        {to_epoch_ms("max(event_ts)")} AS last_seen_ms,
        last(lower(container_image_sha256) ORDER BY event_ts, event_id)
            FILTER (container_image_sha256 <> '') AS image_digest
    FROM telemetry WHERE container_image <> '' GROUP BY 1, 2, 3, 4, 5, 6)
SELECT * FROM containers LEFT JOIN (
    SELECT {nulls_to_empty("agent_uuid")}, count(*) AS node_process_count
    FROM telemetry WHERE {NODE_PROCESS_START} GROUP BY 1) USING (agent_uuid)"""

ECS_TASK_REPORT = f"""
SELECT * FROM (
    SELECT {nulls_to_empty("agent_uuid", "task_cluster", "task_service_name", "task_arn")}, {_CONTAINER},
        count(*) AS task_events
    FROM telemetry WHERE {IN_REPORT_DAY} AND task_arn <> '' GROUP BY 1, 2, 3, 4, 5, 6)
LEFT JOIN (
    SELECT {nulls_to_empty("agent_uuid")}, count(*) AS host_process_count
    FROM telemetry WHERE {IN_REPORT_DAY} AND event_type = 'Process Creation' GROUP BY 1)
USING (agent_uuid)"""

POD_LABEL_USAGE = f"""
WITH items AS (
    SELECT row_no, event_type, {_POD}, unnest(string_split(pod_labels, ',')) AS item
    FROM (SELECT *, row_number() OVER () AS row_no FROM telemetry WHERE cluster_name <> '')),
pairs AS (
    SELECT DISTINCT * EXCLUDE (item), {trim_whitespace("split_part(item, '=', 1)")} AS label_key,
        {trim_whitespace("regexp_extract(item, '(?s)=(.*)', 1)")} AS label_value
    FROM items)
SELECT label_key, label_value, count(*) AS event_count,
    count(*) FILTER (event_type = 'Process Creation') AS process_events,
    count(DISTINCT [cluster_name, pod_namespace, pod_name]) AS pod_count
FROM pairs WHERE label_key <> '' GROUP BY ALL"""

STANDALONE_CONTAINER_BURSTS = f"""
WITH instants AS (
    SELECT {nulls_to_empty("agent_uuid")}, container_image, epoch_us(event_ts) AS us, count(*) AS n
    FROM telemetry WHERE {OUTSIDE_KUBERNETES} AND coalesce(task_arn, '') = '' GROUP BY 1, 2, 3),
marked AS (
    SELECT *, coalesce(us - lag(us) OVER (
        PARTITION BY agent_uuid, container_image ORDER BY us) > 600000000, true) AS opens
    FROM instants),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agent_uuid, container_image ORDER BY us)
        AS burst_no
    FROM marked),
bursts AS (
    SELECT agent_uuid, container_image, burst_no, min(us) // 1000 AS start_ms,
        max(us) // 1000 AS end_ms, sum(n)::BIGINT AS event_count
    FROM numbered GROUP BY ALL)
SELECT *, start_ms - lag(end_ms) OVER (PARTITION BY agent_uuid, container_image ORDER BY burst_no)
    AS quiet_before_ms
FROM bursts"""
