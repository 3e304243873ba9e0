"""Expected results of the container report queries, as DuckDB SQL over the input tables."""

from watchfloor.plans.sql_terms import (
    DETAIL_TEXT,
    IN_REPORT_DAY,
    NODE_PROCESS_START,
    REPORT_DAY_START_MS,
    hour_start_ms,
    parse_iso_timestamp,
    to_epoch_ms,
    utc_stamp,
)

_EVENT_MS = to_epoch_ms("event_ts")
_HOUR_MS = hour_start_ms("event_ts")


def counted_events(count_filter: str, report_filter: str) -> str:
    """Build a subquery that left-joins report events to per-node process start counts."""
    return f"""(
        SELECT t.*, c.event_count
        FROM (SELECT * FROM telemetry WHERE {report_filter}) t
        LEFT JOIN (
            SELECT coalesce(agent_uuid, '') AS node, count(*) AS event_count
            FROM telemetry WHERE {count_filter} AND {NODE_PROCESS_START} GROUP BY node
        ) c ON c.node = coalesce(t.agent_uuid, ''))"""


_KUBERNETES_DAY = counted_events(
    IN_REPORT_DAY, f"{IN_REPORT_DAY} AND cluster_name <> ''"
)
ALL_RUNTIMES_DAY = counted_events(
    IN_REPORT_DAY, f"{IN_REPORT_DAY} AND container_image <> ''"
)

NODE_PROCESS_COUNTS = f"""
SELECT coalesce(agent_uuid, '') AS agent_uuid, count(*) AS event_count
FROM telemetry WHERE {IN_REPORT_DAY} AND {NODE_PROCESS_START} GROUP BY 1"""

PROCESS_REPORT_K8S = f"SELECT event_count, {DETAIL_TEXT} FROM {_KUBERNETES_DAY}"


def _rolling_run_sql(report_start: str, run_time: str) -> str:
    end = f"TIMESTAMPTZ '{run_time}:00+00'"
    window_filter = f"event_ts >= {end} - INTERVAL 24 HOURS AND event_ts < {end}"
    start = f"TIMESTAMPTZ '{report_start}:00+00'"
    report_filter = f"{window_filter} AND event_ts >= {start} AND cluster_name <> ''"
    return f"SELECT event_count, {DETAIL_TEXT} FROM {counted_events(window_filter, report_filter)}"


PROCESS_REPORT_ROLLING = f"""
{_rolling_run_sql("2026-03-01 12:00", "2026-03-02 12:00")}
    WHERE event_ts < TIMESTAMPTZ '2026-03-02 09:00:00+00'
UNION ALL {_rolling_run_sql("2026-03-02 09:00", "2026-03-02 12:20")}
UNION ALL {_rolling_run_sql("2026-03-02 12:20", "2026-03-03 06:00")}"""

_EXTENDED_WINDOW_START_MS = "epoch_ms(TIMESTAMPTZ '2026-03-01 21:45:00+00')"
_IN_EXTENDED_WINDOW = f"{_EVENT_MS} >= {_EXTENDED_WINDOW_START_MS} AND event_ts < TIMESTAMPTZ '2026-03-03 02:30:00+00'"

PROCESS_REPORT_ALL_SPLIT = f"""
SELECT {utc_stamp(f"{_EVENT_MS} - ({_EVENT_MS} - {_EXTENDED_WINDOW_START_MS}) % 7200000")} AS interval_stamp,
    event_count, {DETAIL_TEXT}
FROM {counted_events(_IN_EXTENDED_WINDOW, _IN_EXTENDED_WINDOW + " AND container_image <> ''")}"""

PROCESS_REPORT_FROM_CACHE = f"""
SELECT event_count, {DETAIL_TEXT} FROM {counted_events(IN_REPORT_DAY, "container_image <> ''")}"""

PROCESS_REPORT_MANIFEST = f"""
WITH hours AS (
    SELECT {utc_stamp(_HOUR_MS)} AS stamp, count(*) AS n, count(*) - count(event_count) AS blank
    FROM {ALL_RUNTIMES_DAY} GROUP BY 1)
SELECT {REPORT_DAY_START_MS} AS start_ms, {REPORT_DAY_START_MS} + 86400000 AS end_ms,
    '2026-03-02T00:00:00+00:00' AS start_utc, '2026-03-03T00:00:00+00:00' AS end_utc,
    24::BIGINT AS slice_count, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(blank), 0)::BIGINT AS unmatched_rows, count(*) AS file_count,
    coalesce(string_agg(stamp || '=' || n, ',' ORDER BY stamp), '') AS file_rows
FROM hours"""

PROCESS_REPORT_RESUME = f"""
WITH slices AS (SELECT i, {REPORT_DAY_START_MS} + i * 3600000 AS start_ms FROM range(24) r(i))
SELECT start_ms AS slice_start_ms, start_ms + 3600000 AS slice_end_ms,
    if(i < 9, 1, 2) AS finished_in_run, count(event_id) AS row_count,
    count(event_id) - count(event_count) AS unmatched_rows,
    coalesce(sum(event_count), 0)::BIGINT AS count_sum
FROM slices LEFT JOIN {_KUBERNETES_DAY} ON {_HOUR_MS} = start_ms GROUP BY i, start_ms"""

PROCESS_REPORT_FRESH = f"""
SELECT {utc_stamp(f"{_EVENT_MS} // 21600000 * 21600000")} AS interval_stamp,
    count(*) AS row_count, count(*) - count(event_count) AS unmatched_rows
FROM {_KUBERNETES_DAY} GROUP BY 1"""

_ON_TIME = "received_at < TIMESTAMPTZ '2026-03-03 00:00:00+00'"

PROCESS_REPORT_LATE_REFRESH = f"""
WITH late_nodes AS (
    SELECT coalesce(agent_uuid, '') FROM telemetry
    WHERE {IN_REPORT_DAY} AND {NODE_PROCESS_START} AND NOT {_ON_TIME}),
hours AS (
    SELECT {utc_stamp(_HOUR_MS)} AS interval_stamp, count(*) FILTER ({_ON_TIME}) AS rows_before,
        count(*) AS rows_after,
        count(*) FILTER ({_ON_TIME} AND coalesce(agent_uuid, '') IN (FROM late_nodes))
            AS recounted_rows
    FROM telemetry WHERE {IN_REPORT_DAY} AND cluster_name <> '' GROUP BY 1)
SELECT *, rows_after > rows_before OR recounted_rows > 0 AS rewritten FROM hours"""

PROCESS_REPORT_BISECTED = f"""
WITH RECURSIVE times AS MATERIALIZED (
    SELECT {_EVENT_MS} AS ms FROM telemetry WHERE {IN_REPORT_DAY} AND cluster_name <> ''),
slices(lo, hi, depth, n, max_rows) AS (
    SELECT lo, lo + 3600000, 0, (SELECT count(*) FROM times WHERE ms >= lo AND ms < lo + 3600000),
        (SELECT (count(*) + 199) // 200 FROM times)
    FROM (SELECT {REPORT_DAY_START_MS} + i * 3600000 AS lo FROM range(24) r(i))
    UNION ALL
    SELECT a, b, depth + 1, (SELECT count(*) FROM times WHERE ms >= a AND ms < b), max_rows
    FROM (
        SELECT unnest([lo, lo + (hi - lo) // 2]) AS a, unnest([lo + (hi - lo) // 2, hi]) AS b,
            depth, max_rows
        FROM slices WHERE n > max_rows AND hi - lo > 60000))
SELECT lo AS slice_start_ms, hi AS slice_end_ms, depth, n AS row_count,
    n > max_rows AS unresolved, greatest(n - max_rows, 0) AS rows_over
FROM slices WHERE NOT (n > max_rows AND hi - lo > 60000)"""

_VALIDATED_REQUESTS = f"""bounded AS (
    SELECT *,
        if(start_text <> '', {to_epoch_ms(parse_iso_timestamp("start_text"))},
            {to_epoch_ms("requested_at")} - window_hours::BIGINT * 3600000) AS lo,
        if(start_text <> '' AND end_text <> '', {to_epoch_ms(parse_iso_timestamp("end_text"))},
            {to_epoch_ms("requested_at")}) AS hi
    FROM report_requests),
checked AS (
    SELECT *, CASE
        WHEN container_scope NOT IN ('k8s', 'all') THEN 'bad-scope'
        WHEN min_slice_minutes NOT BETWEEN 1 AND slice_minutes THEN 'bad-slice'
        WHEN split_minutes < 0 OR split_minutes % slice_minutes <> 0 THEN 'bad-split'
        WHEN lo IS NULL OR hi IS NULL THEN 'bad-bound'
        WHEN lo >= hi THEN 'empty-window' END AS problem
    FROM bounded)"""
_IN_SCOPE = "if(container_scope = 'k8s', cluster_name, container_image) <> ''"

REPORT_SLICE_PLAN = f"""
WITH {_VALIDATED_REQUESTS},
starts AS (
    SELECT *, unnest(range(lo, hi, slice_minutes::BIGINT * 60000)) AS a
    FROM checked WHERE problem IS NULL),
slices AS (SELECT *, least(a + slice_minutes::BIGINT * 60000, hi) AS b FROM starts)
SELECT request_id, a AS slice_start_ms, b AS slice_end_ms,
    if(split_minutes = 0, '', {utc_stamp("a - (a - lo) % (split_minutes::BIGINT * 60000)")})
        AS interval_stamp,
    count(*) FILTER ({_IN_SCOPE}) AS row_count
FROM slices LEFT JOIN telemetry ON {_EVENT_MS} >= a AND {_EVENT_MS} < b GROUP BY 1, 2, 3, 4"""

REPORT_REQUEST_TOTALS = f"""
WITH {_VALIDATED_REQUESTS},
nodes AS (
    SELECT request_id, count(*) FILTER ({_IN_SCOPE}) AS n,
        count(*) FILTER ({NODE_PROCESS_START}) AS starts
    FROM checked JOIN telemetry ON {_EVENT_MS} >= lo AND {_EVENT_MS} < hi
    GROUP BY request_id, coalesce(agent_uuid, ''))
SELECT request_id, problem, if(problem IS NULL, lo, NULL) AS start_ms,
    if(problem IS NULL, hi, NULL) AS end_ms,
    if(problem IS NULL, coalesce(sum(n), 0), NULL)::BIGINT AS total_rows,
    if(problem IS NULL, coalesce(sum(n) FILTER (starts = 0), 0), NULL)::BIGINT AS unmatched_rows
FROM checked LEFT JOIN nodes USING (request_id) GROUP BY request_id, problem, lo, hi"""

UNMATCHED_REPORT_NODES = f"""
SELECT coalesce(agent_uuid, '') AS agent_uuid,
    last(coalesce(endpoint_name, '') ORDER BY event_ts, event_id) FILTER (container_image <> '')
        AS endpoint_name,
    count(*) FILTER (container_image <> '') AS unmatched_rows,
    if(bool_or(endpoint_type = 'kubernetes node'), 'no-process-events', 'not-a-node') AS reason
FROM telemetry WHERE {IN_REPORT_DAY} GROUP BY 1
HAVING unmatched_rows > 0 AND count(*) FILTER ({NODE_PROCESS_START}) = 0"""

TELEMETRY_LANDING = f"""
SELECT {_HOUR_MS} AS hour_start_ms, count(*) AS stored_events,
    count(*) FILTER (received_at >= TIMESTAMPTZ '2026-03-02 13:00:00+00') AS second_load_events,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_ts) > 600000000) AS late_events
FROM (SELECT DISTINCT event_id, event_ts, received_at FROM telemetry) GROUP BY 1"""

TELEMETRY_ARRIVAL_LAG = f"""
SELECT hour_start_ms, count(*) AS event_count, count(*) FILTER (lag >= 0) AS missing_after_0_min,
    count(*) FILTER (lag >= 600000) AS missing_after_10_min,
    count(*) FILTER (lag >= 3600000) AS missing_after_60_min,
    count(*) FILTER (lag >= 21600000) AS missing_after_360_min,
    greatest(max(lag), 0) AS settled_after_ms
FROM (
    SELECT {_HOUR_MS} AS hour_start_ms, {to_epoch_ms("received_at")} - hour_start_ms - 3600000 AS lag
    FROM telemetry)
GROUP BY 1"""
