"""Reference DuckDB SQL that computes each streaming query's final result from the input tables."""

from watchfloor.plans.report.sql import ALL_RUNTIMES_DAY
from watchfloor.plans.responses.sql import VALIDATED_RESPONSES
from watchfloor.plans.sql_terms import (
    DETAIL_TEXT,
    HASH_INDICATORS,
    NODE_PROCESS_START,
    OUTSIDE_KUBERNETES,
    REQUEST_HASHES,
    SENT_ALERTS,
    nulls_to_empty,
    hour_start_ms,
    to_epoch_ms,
    utc_stamp,
)

STREAM_PROCESS_REPORT = f"""
SELECT {utc_stamp(hour_start_ms("event_ts"))} AS interval_stamp, event_id, event_count,
    {DETAIL_TEXT}
FROM {ALL_RUNTIMES_DAY}"""

STREAM_NODE_PROCESS_COUNTS = f"""
SELECT {hour_start_ms("event_ts")} AS hour_start_ms, {nulls_to_empty("agent_uuid")},
    count(DISTINCT event_id) AS event_count
FROM telemetry WHERE {NODE_PROCESS_START} GROUP BY 1, 2"""

STREAM_COVERAGE_WINDOWS = f"""
SELECT ({to_epoch_ms("event_ts")} // 600000 - steps_back) * 600000 AS window_start_ms,
    count(nullif(cluster_name, '')) AS k8s_events, count(nullif(task_arn, '')) AS ecs_events,
    count(*) FILTER ({OUTSIDE_KUBERNETES}) AS nonk8s_events
FROM (SELECT *, unnest(range(24)) AS steps_back FROM telemetry) GROUP BY 1"""

STREAM_NONK8S_CONTAINERS = f"""
SELECT {nulls_to_empty("agent_uuid", "container_name", "container_image")},
    last(coalesce(endpoint_name, '') ORDER BY event_ts, event_id) AS endpoint_name,
    {to_epoch_ms("min(event_ts)")} AS first_seen_ms, {to_epoch_ms("max(event_ts)")} AS last_seen_ms,
    count(*) AS event_count
FROM telemetry WHERE {OUTSIDE_KUBERNETES} GROUP BY 1, 2, 3"""

STREAM_SLICE_CHECKPOINTS = f"""
WITH {VALIDATED_RESPONSES},
taken AS (
    SELECT *, slice_start_ms AS lo, slice_end_ms AS hi FROM judged
    WHERE api_kind = 'events' AND lo IS NOT NULL AND hi IS NOT NULL),
pages AS (
    SELECT run_id, lo, hi, page_no, last(len(items) ORDER BY response_id) AS n
    FROM taken WHERE gate_result = 'ok' GROUP BY ALL),
slices AS (
    SELECT run_id, lo, hi, sum(n) AS matches, coalesce(min(page_no) = 1
        AND max(page_no) = count(n) AND last(n ORDER BY page_no) = 0, false) AS finished
    FROM (SELECT DISTINCT run_id, lo, hi FROM taken) LEFT JOIN pages USING (run_id, lo, hi)
    GROUP BY run_id, lo, hi),
marked AS (
    SELECT *, NOT EXISTS (
        FROM slices o WHERE o.run_id = s.run_id AND NOT o.finished AND o.lo <= s.lo) AS safe
    FROM slices s)
SELECT run_id, count(*) AS slices_seen, count(*) FILTER (finished) AS slices_finished,
    coalesce(sum(matches), 0)::BIGINT AS row_count, max(hi) FILTER (safe) AS completed_until_ms
FROM marked GROUP BY run_id"""

STREAM_ALERT_OUTCOMES = f"""
WITH {SENT_ALERTS}
SELECT alert_id, response_id, outcome, attempts, failed_attempts
FROM answers JOIN (
    SELECT alert_id, count(*) AS attempts, count(*) FILTER (outcome = 'failed') AS failed_attempts
    FROM sent WHERE outcome <> 'refused' GROUP BY 1) USING (alert_id)"""

STREAM_ALERT_FLOOD_WATCH = f"""
SELECT account_id, alert_name, {hour_start_ms("detected_at")} AS hour_start_ms,
    count(*) AS alert_count, list(alert_id ORDER BY detected_at, alert_id)[10] AS trigger_alert_id,
    list({to_epoch_ms("detected_at")} ORDER BY detected_at)[10] AS triggered_ms
FROM alerts
WHERE alert_status = 'NEW' AND account_id IS NOT NULL AND alert_name IS NOT NULL
    AND detected_at IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 10"""

STREAM_INDICATOR_WATCH = f"""
WITH {HASH_INDICATORS}, {REQUEST_HASHES}
SELECT request_id, hash_value, count(DISTINCT indicator_id) AS indicator_count,
    first(indicator_id ORDER BY created_at, indicator_id) AS first_indicator_id,
    min(created_at) > min(requested_at) AS newly_covered
FROM request_hashes JOIN hash_requests USING (request_id)
JOIN hash_indicators USING (hash_value, hash_type)
WHERE command = 'check' AND list_contains(scope_ids, scope_id) GROUP BY 1, 2"""
