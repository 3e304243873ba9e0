"""Reference implementations of the alert queries, in DuckDB SQL over the input tables."""

from watchfloor.plans.sql_terms import (
    SENT_ALERTS,
    nulls_to_empty,
    hour_start_ms,
    concat_distinct,
    trim_whitespace,
)

_IS_MATCHED = """coalesce(detection_product = 'Identity' AND alert_status = 'NEW'
    AND account_id IN (SELECT scope_id FROM scopes WHERE scope_type = 'ACCOUNT'), false)"""
_FIELDS = f"""alert_id, {nulls_to_empty("alert_name")}, detected_at,
    {nulls_to_empty("alert_status", "analyst_verdict", "detection_product", "severity")}"""
_NOT_REJECTED = "result_type IS DISTINCT FROM 'TriggerActionsError'"

ALERTS_RESOLVE_PLAN = f"""
SELECT {_FIELDS}, 'would-resolve' AS outcome FROM alerts WHERE {_IS_MATCHED}"""

ALERTS_RESOLVE_APPLY = f"""
WITH {SENT_ALERTS}
SELECT {_FIELDS}, coalesce(outcome, 'unknown') AS outcome
FROM alerts LEFT JOIN answers USING (alert_id) WHERE {_IS_MATCHED}"""

ALERTS_RESOLVE_RESUME = f"""
WITH {SENT_ALERTS},
batches AS (
    SELECT alert_id, (row_number() OVER (ORDER BY alert_id) + 249) // 250 AS batch_no
    FROM alerts WHERE {_IS_MATCHED})
SELECT alert_id, batch_no, if(batch_no <= max(batch_no) OVER () // 2, 1, 2) AS finished_in_run,
    coalesce(outcome, 'unknown') AS outcome
FROM batches LEFT JOIN answers USING (alert_id)"""

ALERT_ACTION_RESULTS = f"""
WITH actions AS (
    SELECT response_id, alert_ids, unnest(actions) AS a FROM action_responses WHERE {_NOT_REJECTED}),
results AS (
    SELECT *, 'success' AS action_result, unnest(a.success_ids) AS alert_id FROM actions
    UNION ALL SELECT *, 'failure', unnest(a.failure_ids) FROM actions
    UNION ALL SELECT *, 'skip', unnest(a.skip_ids) FROM actions)
SELECT DISTINCT response_id, coalesce(a.action_id, '') AS action_id, action_result, alert_id,
    list_contains(alert_ids, alert_id) AS was_sent
FROM results"""

_NOTE = """'closed as "flood", in bulk'"""

ALERTS_RESOLVE_MERGE = f"""
WITH succeeded AS (
    SELECT alert_id, list(action_id) AS done FROM ({ALERT_ACTION_RESULTS})
    WHERE was_sent AND action_result = 'success'
        AND alert_id IN (SELECT alert_id FROM alerts WHERE {_IS_MATCHED})
    GROUP BY 1),
merged AS (
    SELECT *, if('statusUpdate' IN done, 'RESOLVED', alert_status) AS new_status,
        if('analystVerdictUpdate' IN done, 'FALSE_POSITIVE_USER_ERROR', analyst_verdict)
            AS new_verdict,
        if('addNote' IN done AND NOT list_contains(coalesce(notes, []), {_NOTE}),
            list_append(coalesce(notes, []), {_NOTE}), notes) AS new_notes
    FROM alerts LEFT JOIN succeeded USING (alert_id))
SELECT alert_id, new_status AS alert_status, new_verdict AS analyst_verdict,
    coalesce(len(new_notes), 0)::INT AS note_count, new_notes[-1] AS last_note,
    new_status IS DISTINCT FROM merged.alert_status OR new_notes IS DISTINCT FROM notes
        OR new_verdict IS DISTINCT FROM merged.analyst_verdict AS changed
FROM merged"""

ALERTS_EXPORT_FIELDS = f"""
SELECT alert_id, {nulls_to_empty("severity")}, coalesce(to_json(asset)::VARCHAR, '') AS asset,
    coalesce(to_json(notes)::VARCHAR, '') AS notes, {nulls_to_empty("alert_name")}, 'would-act' AS outcome
FROM alerts WHERE site_id IN (SELECT scope_id FROM scopes WHERE scope_type = 'SITE')"""

_SAVED_REQUESTS = f"""requests AS (
    SELECT *, if(do_resolve, 'RESOLVED', nullif(set_status, '')) AS new_status,
        if(json_valid(filter_json), filter_json, NULL)::JSON AS file
    FROM resolve_requests),
clauses AS (
    SELECT request_id, false AS from_file, 'detectionProduct' AS field, product_filter AS wanted
    FROM requests WHERE product_filter <> ''
    UNION ALL SELECT request_id, false, 'status', status_filter
    FROM requests WHERE status_filter <> ''
    UNION ALL SELECT request_id, false, {trim_whitespace("split_part(item, '=', 1)")},
        if(contains(item, '='), substr(item, instr(item, '=') + 1), NULL)
    FROM (SELECT request_id, unnest(filters) AS item FROM requests)
    UNION ALL SELECT request_id, true, item ->> 'fieldId',
        if(json_type(item, '$.stringEqual.value') = 'VARCHAR' AND len(json_keys(item)) = 2
            AND len(json_keys(item, '$.stringEqual')) = 1, item ->> '$.stringEqual.value', NULL)
    FROM (SELECT request_id, unnest(json_extract(file, '$[*]')) AS item FROM requests)),
checked AS (
    SELECT *, CASE
        WHEN coalesce(scope_type, '') NOT IN ('ACCOUNT', 'SITE', 'GROUP') OR len(scope_ids) = 0
            THEN 'bad-scope'
        WHEN batch_size < 1 THEN 'bad-batch'
        WHEN filter_json <> ''
            AND request_id IN (SELECT request_id FROM clauses WHERE NOT from_file)
            OR do_resolve AND set_status NOT IN ('', 'RESOLVED') THEN 'conflict'
        WHEN filter_json <> '' AND json_type(file) IS DISTINCT FROM 'ARRAY' OR request_id IN (
            SELECT request_id FROM clauses WHERE wanted IS NULL OR coalesce(field, '') NOT IN
                ('id', 'name', 'status', 'analystVerdict', 'detectionProduct', 'severity'))
            THEN 'bad-filter'
        WHEN NOT regexp_full_match(set_status, '([A-Za-z_][A-Za-z0-9_]*)?')
            OR NOT regexp_full_match(verdict, '([A-Za-z_][A-Za-z0-9_]*)?') THEN 'bad-enum'
        WHEN request_id NOT IN (SELECT request_id FROM clauses) AND NOT match_all THEN 'no-filter'
        WHEN concat(new_status, verdict, note) = '' THEN 'no-action' END AS problem
    FROM requests),
matches AS (
    SELECT r.request_id, a.alert_id, CASE WHEN new_status = 'RESOLVED' THEN 'would-resolve'
        ELSE coalesce('would-' || lower(new_status), 'would-act') END AS outcome
    FROM checked r JOIN alerts a ON list_contains(scope_ids, CASE scope_type
        WHEN 'ACCOUNT' THEN account_id WHEN 'SITE' THEN site_id ELSE group_id END)
    WHERE problem IS NULL AND NOT EXISTS (
        FROM clauses c WHERE c.request_id = r.request_id AND wanted IS DISTINCT FROM CASE field
            WHEN 'id' THEN alert_id WHEN 'name' THEN alert_name WHEN 'status' THEN alert_status
            WHEN 'analystVerdict' THEN analyst_verdict
            WHEN 'detectionProduct' THEN detection_product ELSE severity END))"""

ALERTS_MATCH_REQUESTS = f"WITH {_SAVED_REQUESTS} SELECT * FROM matches"

RESOLVE_REQUEST_AUDIT = f"""
WITH {_SAVED_REQUESTS}
SELECT request_id, problem, if(problem IS NULL, count(alert_id), NULL) AS matched_alerts,
    (matched_alerts + batch_size - 1) // batch_size AS batch_count
FROM checked LEFT JOIN matches USING (request_id) GROUP BY request_id, problem, batch_size"""

RESOLVE_REQUEST_CONFLICTS = f"""
WITH {_SAVED_REQUESTS}
SELECT alert_id, count(*) AS request_count, {concat_distinct("new_status")} AS new_statuses,
    {concat_distinct("verdict")} AS new_verdicts
FROM matches JOIN requests USING (request_id) GROUP BY alert_id
HAVING count(DISTINCT new_status) > 1 OR count(DISTINCT nullif(verdict, '')) > 1"""

ALERT_BATCH_TALLIES = f"""
WITH {SENT_ALERTS},
tallies AS (
    SELECT response_id, string_agg(outcome || '=' || n, ', ' ORDER BY outcome) AS text
    FROM (SELECT response_id, outcome, count(*) AS n FROM sent GROUP BY ALL) GROUP BY 1)
SELECT DISTINCT response_id, run_id, batch_no, len(list_distinct(alert_ids)) AS alert_count,
    NOT ({_NOT_REJECTED}) AS refused, if(refused, NULL, coalesce(text, '')) AS tally,
    if(refused, coalesce(array_to_string(error_messages, '; '), ''), NULL) AS error_text
FROM action_responses LEFT JOIN tallies USING (response_id)"""

ALERT_RUN_TALLIES = f"""
WITH {SENT_ALERTS},
final AS (
    SELECT run_id, last(outcome ORDER BY outcome <> 'refused', received_at, response_id) AS outcome
    FROM sent JOIN (SELECT DISTINCT response_id, run_id FROM action_responses) USING (response_id)
    GROUP BY run_id, alert_id)
SELECT run_id, sum(n)::BIGINT AS alert_count,
    string_agg(outcome || '=' || n, ', ' ORDER BY outcome) AS tally
FROM (SELECT run_id, outcome, count(*) AS n FROM final GROUP BY ALL) GROUP BY run_id"""

ALERTS_RETRY_SET = f"""
WITH {SENT_ALERTS}
SELECT alert_id, account_id, alert_status, coalesce(answers.outcome, 'refused') AS outcome, attempts
FROM alerts
JOIN (SELECT alert_id, count(*) AS attempts FROM sent GROUP BY 1) USING (alert_id)
LEFT JOIN answers USING (alert_id)
WHERE alert_status IS DISTINCT FROM 'RESOLVED'
    AND coalesce(answers.outcome, 'refused') IN ('failed', 'unknown', 'refused')"""

ALERT_FLOODS = f"""
WITH taken AS (
    SELECT *, {hour_start_ms("detected_at")} // 3600000 AS h FROM alerts
    WHERE account_id IS NOT NULL AND alert_name IS NOT NULL AND detected_at IS NOT NULL),
flooded AS (
    SELECT account_id, alert_name, h, count(*) AS n FROM taken GROUP BY 1, 2, 3
    QUALIFY n >= 10 AND n * (SELECT max(h) - min(h) + 1 FROM taken)
        >= 5 * sum(n) OVER (PARTITION BY account_id, alert_name)),
runs AS (
    SELECT *, h - row_number() OVER (PARTITION BY account_id, alert_name ORDER BY h) AS run
    FROM flooded)
SELECT account_id, alert_name, min(h) * 3600000 AS start_ms, (max(h) + 1) * 3600000 AS end_ms,
    count(*) AS alert_count, max(n) AS peak_hour_count,
    count(*) FILTER (alert_status = 'NEW') AS new_alerts,
    count(DISTINCT nullif(asset.agent_uuid, '')) AS agent_count
FROM taken JOIN runs USING (account_id, alert_name, h) GROUP BY account_id, alert_name, run"""

ALERT_CONTAINER_CONTEXT = """
SELECT alert_id, event_id, container_image, container_name, cluster_name, pod_name
FROM alerts LEFT JOIN (
    SELECT alert_id, t.* FROM alerts a JOIN telemetry t ON t.agent_uuid = a.asset.agent_uuid
    WHERE t.agent_uuid <> '' AND container_image <> ''
        AND epoch_us(detected_at) - epoch_us(event_ts) BETWEEN 0 AND 3600000000
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY event_ts DESC, event_id DESC) = 1
) USING (alert_id)"""
