"""DuckDB reference SQL for the coverage queries, run against the input tables."""

from watchfloor.plans.sql_terms import (
    ANCESTRY,
    NODE_PROCESS_START,
    OUTSIDE_KUBERNETES,
    REPORT_DAY_START_MS,
    to_epoch_ms,
)


def _counts(number: int, condition: str, group_key: str) -> str:
    return f"""SELECT {number} AS number, {group_key} AS group_value, count(*) AS n
        FROM telemetry WHERE {condition} GROUP BY {group_key}"""


_GROUPED_PROBES = " UNION ALL ".join(
    [
        _counts(1, "event_type = 'Process Creation'", "endpoint_type"),
        _counts(2, "cluster_name <> ''", "cluster_name"),
        _counts(3, "container_image <> ''", "container_image"),
        _counts(4, "task_cluster <> ''", "task_cluster"),
        _counts(6, "task_service_name <> ''", "task_service_name"),
    ]
)

COVERAGE_SURVEY = f"""
WITH probes AS (
    {_GROUPED_PROBES}
    UNION ALL SELECT 5, NULL, count(*) FROM telemetry WHERE task_arn <> ''
    UNION ALL SELECT 7, NULL, count(*) FROM telemetry WHERE container_image <> '')
SELECT i::INT AS probe_no, count(n) AS group_count, coalesce(sum(n), 0)::BIGINT AS total_events,
    EXISTS (FROM telemetry WHERE task_arn <> '') AS ecs_present,
    (SELECT 10 * count(nullif(container_image, '')) > 11 * count(nullif(cluster_name, ''))
        FROM telemetry) AS image_gap
FROM range(1, 8) r(i) LEFT JOIN probes ON number = i GROUP BY i"""

COVERAGE_PREVIEW = f"""
SELECT number AS probe_no,
    (row_number() OVER (PARTITION BY number ORDER BY n DESC, group_value NULLS FIRST))::INT
        AS rank_no,
    group_value, n AS event_count,
    greatest(count(*) OVER (PARTITION BY number) - 15, 0) AS more_rows
FROM ({_GROUPED_PROBES}) QUALIFY rank_no <= 15"""

COVERAGE_SUMMARY_WINDOWS = f"""
WITH counts AS (
    SELECT window_start_ms, count(nullif(cluster_name, '')) AS k8s_events,
        count(nullif(task_arn, '')) AS ecs_events,
        count(nullif(container_image, '')) AS image_events,
        count(DISTINCT nullif(cluster_name, '')) AS cluster_count,
        count(DISTINCT nullif(container_image, '')) AS image_count
    FROM (SELECT {REPORT_DAY_START_MS} + i * 600000 AS window_start_ms FROM range(144) r(i))
    LEFT JOIN telemetry ON {to_epoch_ms("event_ts")} // 600000 * 600000 = window_start_ms GROUP BY 1)
SELECT *, ecs_events > 0 AS ecs_present, 10 * image_events > 11 * k8s_events AS image_gap
FROM counts"""

_EVIDENCE = """endpoint_name, endpoint_type, cluster_name, pod_namespace, pod_name, container_name,
    container_image"""

NONK8S_EVIDENCE = f"""
SELECT {_EVIDENCE}, count(*) AS event_count
FROM telemetry WHERE {OUTSIDE_KUBERNETES} GROUP BY ALL"""

NONK8S_EVIDENCE_PREVIEW = f"""{NONK8S_EVIDENCE}
ORDER BY event_count DESC, {_EVIDENCE.replace(",", " NULLS FIRST,")} LIMIT 25"""

NONK8S_HEADLINE = f"""
WITH counts AS (
    SELECT window_minutes, count(nullif(cluster_name, '')) AS k8s_events,
        count(*) FILTER ({OUTSIDE_KUBERNETES}) AS nonk8s_events,
        count(DISTINCT [{_EVIDENCE}]) FILTER ({OUTSIDE_KUBERNETES}) AS evidence_rows
    FROM (VALUES (10), (240), (1440)) w(window_minutes)
    LEFT JOIN telemetry ON {REPORT_DAY_START_MS} + 86400000 - {to_epoch_ms("event_ts")}
        BETWEEN 1 AND window_minutes * 60000
    GROUP BY 1)
SELECT *, greatest(evidence_rows - 25, 0) AS more_rows FROM counts"""

_RUNGS = " UNION ALL ".join(
    [
        _counts(1, "true", "event_type"),
        *(
            _counts(number, "event_type = 'Process Creation'", "agent_uuid")
            for number in (2, 3)
        ),
        *(_counts(number, NODE_PROCESS_START, "agent_uuid") for number in (4, 5, 7)),
        _counts(6, "endpoint_type = 'kubernetes node'", "agent_uuid"),
        _counts(8, "cluster_name <> ''", "cluster_name"),
    ]
)

PREDICATE_LADDER = f"""
WITH rungs AS (
    SELECT i::INT AS rung_no, true AS ok, count(n) AS group_count,
        coalesce(sum(n), 0)::BIGINT AS matching_events
    FROM range(1, 9) r(i) LEFT JOIN ({_RUNGS}) ON number = i GROUP BY i
    UNION ALL SELECT 9, false, NULL, NULL)
SELECT *, rung_no = (SELECT min(rung_no) FROM rungs WHERE NOT ok OR group_count = 0) AS culprit,
    if(ok, NULL, 'the lookup table ''never_saved'' doesn''t exist') AS detail
FROM rungs"""

CONTAINER_FIELD_POPULATION = """
WITH cells AS (
    FROM telemetry UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        container_image, container_image_sha256, container_labels, container_name, cluster_name,
        pod_namespace, pod_labels, pod_name, task_cluster, task_arn, task_service_name))),
counts AS (
    SELECT coalesce(endpoint_type, '') AS endpoint_type, field_name,
        count(*) FILTER (cell IS NULL) AS null_rows, count(*) FILTER (cell = '') AS blank_rows,
        count(*) FILTER (cell <> '') AS present_rows
    FROM cells GROUP BY 1, 2)
SELECT *, sum(if(field_name LIKE 'task%', 0, present_rows)) OVER (PARTITION BY endpoint_type) = 0
    AS containers_all_blank
FROM counts"""

RUNTIME_COVERAGE_ROLLUP = f"""
WITH RECURSIVE {ANCESTRY},
taken AS (
    SELECT if(group_id IN (SELECT scope_id FROM scopes), group_id, '(none)') AS scope_id,
        agent_uuid,
        CASE WHEN cluster_name <> '' THEN 'k8s' WHEN task_arn <> '' THEN 'ecs'
            WHEN endpoint_type = 'kubernetes node' THEN 'node' ELSE 'standalone' END AS runtime
    FROM telemetry WHERE cluster_name <> '' OR task_arn <> '' OR container_image <> ''),
owned AS (
    FROM taken
    UNION ALL SELECT ancestor_id, agent_uuid, runtime FROM taken JOIN ancestry USING (scope_id))
SELECT scope_id, scope_type, count(*) FILTER (runtime = 'k8s') AS k8s_events,
    count(*) FILTER (runtime = 'ecs') AS ecs_events,
    count(*) FILTER (runtime = 'node') AS node_only_events,
    count(*) FILTER (runtime = 'standalone') AS standalone_events,
    count(DISTINCT nullif(agent_uuid, '')) AS agent_count
FROM (SELECT scope_id, scope_type FROM scopes UNION ALL SELECT '(none)', 'UNASSIGNED')
LEFT JOIN owned USING (scope_id) GROUP BY ALL"""
