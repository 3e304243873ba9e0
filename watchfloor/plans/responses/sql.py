"""DuckDB SQL equivalents of the response queries, run against the input tables."""

from watchfloor.functions.events import DETAIL_COLUMNS, SOURCE_FIELD_NAMES
from watchfloor.plans.sql_terms import (
    parse_iso_timestamp,
    concat_distinct,
    normalize_hash,
)

VALIDATED_RESPONSES = """parsed AS (
    SELECT *, if(json_type(j) = 'OBJECT', j, NULL) AS doc
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS j FROM api_responses)),
judged AS (
    SELECT *, json_extract_string(doc, '$.status') AS status,
        [json_extract_string(c, '$.name') FOR c IN json_extract(doc, '$.columns[*]')] AS header,
        CASE WHEN api_kind IN ('counts', 'detail') THEN json_extract(doc, '$.values[*]')
            WHEN api_kind = 'events' THEN json_extract(doc, '$.matches[*]')
            WHEN api_kind = 'alerts' THEN json_extract(doc, '$.data.alerts.edges[*]')
            ELSE json_extract(doc, '$.data[*]') END AS items,
        CASE WHEN api_kind NOT IN
                ('counts', 'detail', 'events', 'alerts', 'blocklist', 'indicators') THEN 'bad-kind'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http-error'
            WHEN doc IS NULL THEN 'bad-json'
            WHEN api_kind IN ('counts', 'detail') AND status IS DISTINCT FROM 'success'
                OR api_kind = 'events' AND starts_with(status, 'error') THEN 'error-status'
            WHEN api_kind IN ('alerts', 'blocklist', 'indicators')
                AND json_array_length(doc, '$.errors') > 0 THEN 'api-errors'
            WHEN api_kind = 'alerts' AND json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT'
                THEN 'no-data'
            WHEN api_kind IN ('counts', 'detail') AND NOT list_contains(header, 'agent.uuid')
                OR api_kind = 'counts' AND NOT list_contains(header, 'eventCount')
                THEN 'missing-column'
            ELSE 'ok' END AS gate_result
    FROM parsed)"""

_COMMON_CTES = f"""WITH {VALIDATED_RESPONSES},
good AS (FROM judged WHERE gate_result IN ('ok', 'missing-column')),
pages AS (
    FROM good QUALIFY row_number() OVER (
        PARTITION BY api_kind, fetch_id, page_no ORDER BY response_id DESC) = 1)"""


def _unnest_items(relation: str, api_kind: str) -> str:
    return f"""(
        SELECT * EXCLUDE (items, body, j, doc), unnest(items) AS item,
            generate_subscripts(items, 1)::INT AS item_no
        FROM {relation} WHERE api_kind = '{api_kind}')"""


def _json_text(expr: str, path: str) -> str:
    return f"json_extract_string({expr}, '$.{path}')"


def _cell_text(cell: str) -> str:
    return f"""CASE {_json_text(cell, "special")} WHEN '+infinity' THEN 'Infinity'
        WHEN '-infinity' THEN '-Infinity' WHEN 'NaN' THEN 'NaN'
        ELSE coalesce(json_extract_string({cell}, '$'), '') END"""


def _table_cell(field: str) -> str:
    return _cell_text(f"json_extract(item, '$[*]')[list_position(header, '{field}')]")


def _event_cell(field: str) -> str:
    path = f"""'$."{field}"'"""
    nested_path = f"""'$.attributes."{field}"'"""
    return _cell_text(
        f"if(json_exists(item, {path}), json_extract(item, {path}), json_extract(item, {nested_path}))"
    )


_TRUNCATED = f"coalesce({_json_text('doc', 'omittedEvents')}::DOUBLE > 0, false)"

RESPONSE_STATUS_GATE = f"""{_COMMON_CTES}
SELECT response_id, api_kind, gate_result, if(gate_result = 'ok', len(items), NULL) AS item_count
FROM judged"""

_PAGINATION_CTES = f"""{_COMMON_CTES},
cursors AS (
    SELECT *, coalesce(CASE api_kind WHEN 'events' THEN {_json_text("doc", "continuationToken")}
        WHEN 'alerts' THEN {_json_text("doc", "data.alerts.pageInfo.endCursor")}
        ELSE {_json_text("doc", "pagination.nextCursor")} END, '') AS next_cursor
    FROM pages),
links AS (
    SELECT *, coalesce(request_cursor, '') <> lag(next_cursor, 1, '')
            OVER (PARTITION BY fetch_id, api_kind ORDER BY page_no) AS mismatch,
        CASE api_kind WHEN 'events' THEN len(items) > 0
            WHEN 'alerts' THEN {_json_text("doc", "data.alerts.pageInfo.hasNextPage")} = 'true'
            ELSE next_cursor <> '' END AS has_more
    FROM cursors),
fetches AS (
    SELECT DISTINCT fetch_id, api_kind FROM api_responses
    WHERE api_kind IN ('events', 'alerts', 'blocklist', 'indicators'))"""

PAGE_CHAIN_COMPLETENESS = f"""{_PAGINATION_CTES}
SELECT fetch_id, api_kind, count(page_no) AS good_pages,
    CASE WHEN good_pages = 0 OR min(page_no) <> 1 OR max(page_no) <> good_pages THEN 'missing-page'
        WHEN bool_or(mismatch) THEN 'cursor-mismatch'
        WHEN last(has_more ORDER BY page_no) THEN 'unfinished' ELSE 'complete' END AS chain_state
FROM fetches LEFT JOIN links USING (fetch_id, api_kind) GROUP BY fetch_id, api_kind"""

RESPONSE_RESUME_POINTS = f"""{_PAGINATION_CTES},
offers AS (
    SELECT *, 1::BIGINT AS page_no, '' AS request_cursor, true AS due FROM fetches
    UNION ALL
    SELECT fetch_id, api_kind, page_no + 1, next_cursor, has_more FROM links WHERE page_no >= 1),
breaks AS (
    SELECT fetch_id, api_kind, page_no AS break_no,
        CASE WHEN due IS NOT true THEN 'stray-pages'
            WHEN page_no > 1 AND offers.request_cursor = '' THEN 'no-cursor'
            WHEN mismatch THEN 'cursor-mismatch'
            WHEN chain_state = 'unfinished' THEN 'unfinished' ELSE 'missing-page' END AS reason
    FROM offers LEFT JOIN links USING (fetch_id, api_kind, page_no)
        JOIN ({PAGE_CHAIN_COMPLETENESS}) USING (fetch_id, api_kind)
    WHERE chain_state <> 'complete' AND mismatch IS NOT false
    QUALIFY page_no = min(page_no) OVER (PARTITION BY fetch_id, api_kind)),
points AS (
    SELECT fetch_id, api_kind, page_no, request_cursor, reason
    FROM offers JOIN breaks USING (fetch_id, api_kind)
    WHERE (page_no = 1 OR request_cursor <> '')
        AND (page_no < break_no OR page_no = break_no AND due)
    QUALIFY page_no = max(page_no) OVER (PARTITION BY fetch_id, api_kind))
SELECT fetch_id, api_kind, points.page_no, points.request_cursor, count(response_id) AS attempts,
    reason
FROM points LEFT JOIN api_responses USING (fetch_id, api_kind, page_no) GROUP BY ALL"""

ALERTS_RESOLVE_VERIFY = f"""{_COMMON_CTES},
confirmed AS (
    SELECT alert_id, max(received_at) AS confirmed_at
    FROM (SELECT *, unnest(alert_ids) AS alert_id FROM action_responses)
    WHERE result_type IS DISTINCT FROM 'TriggerActionsError' AND len([
        a FOR a IN actions
        IF a.action_id = 'statusUpdate' AND list_contains(a.success_ids, alert_id)]) > 0
    GROUP BY alert_id),
sightings AS (
    SELECT received_at, response_id, item_no, {_json_text("item", "node.id")} AS id,
        {_json_text("item", "node.status")} AS shown
    FROM {_unnest_items("good", "alerts")})
SELECT alert_id, confirmed_at,
    last(shown ORDER BY received_at, response_id, item_no) AS seen_status,
    max(received_at) AS seen_at,
    CASE WHEN seen_status IS NULL THEN 'unseen' WHEN seen_status = 'RESOLVED' THEN 'resolved'
        WHEN bool_or(shown = 'RESOLVED') THEN 'reopened' ELSE 'still-open' END AS verify_state
FROM confirmed LEFT JOIN sightings ON id = alert_id AND shown <> '' AND received_at > confirmed_at
GROUP BY alert_id, confirmed_at"""

RESPONSE_RETRY_SUMMARY = f"""{_COMMON_CTES}
SELECT api_kind, results[1] AS first_result, count(*) AS page_count,
    count(*) FILTER ('ok' IN results) AS landed_pages, sum(len(results))::BIGINT AS attempts,
    max(len(results)) AS max_attempts
FROM (
    SELECT api_kind, list(gate_result ORDER BY response_id) AS results
    FROM judged GROUP BY api_kind, fetch_id, page_no)
GROUP BY 1, 2"""

REPORT_MISSING_SLICES = f"""{_COMMON_CTES},
asked AS (
    SELECT *, slice_start_ms AS lo, slice_end_ms AS hi FROM judged
    WHERE api_kind = 'detail' AND lo IS NOT NULL AND hi IS NOT NULL),
usable AS (
    FROM asked WHERE gate_result IN ('ok', 'missing-column')
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, lo, hi)
        AND gate_result = 'ok'),
halves AS (
    SELECT run_id, unnest([lo, lo + (hi - lo) // 2]) AS slice_start_ms,
        unnest([lo + (hi - lo) // 2, hi]) AS slice_end_ms
    FROM usable WHERE {_TRUNCATED} AND hi - lo > 60000)
SELECT *, 'never-fetched' AS reason
FROM halves ANTI JOIN asked USING (run_id, slice_start_ms, slice_end_ms)
UNION SELECT run_id, lo, hi, 'failed' FROM asked ANTI JOIN usable USING (run_id, lo, hi)"""

TABULAR_COUNT_TOTALS = f"""{_COMMON_CTES},
tables AS (
    SELECT *, [json_extract_string(item, '$[#-1]')::DOUBLE FOR item IN list_filter(items,
        lambda item: json_type(item, '$[#-1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))] AS numbers
    FROM good WHERE api_kind = 'counts')
SELECT response_id, coalesce(array_to_string(header, ', '), '') AS column_names,
    len(items) AS group_count, coalesce(list_sum(numbers), 0) AS total_events,
    len(items) - len(numbers) AS ignored_cells, {_TRUNCATED} AS truncated
FROM tables"""

_RUN_COUNTS = f"""{_COMMON_CTES},
count_tables AS (
    FROM good WHERE api_kind = 'counts'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id) AND gate_result = 'ok'),
counts AS (
    SELECT run_id, {_table_cell("agent.uuid")} AS agent_uuid,
        last({_table_cell("eventCount")} ORDER BY item_no) AS count_text
    FROM {_unnest_items("count_tables", "counts")} GROUP BY 1, 2)"""
_COUNTED_ROWS = f"""coalesce(count_text, '') AS event_count, {", ".join(DETAIL_COLUMNS)}
FROM report_rows SEMI JOIN count_tables USING (run_id)
LEFT JOIN counts USING (run_id, agent_uuid)"""
_EVENT_CELLS = ", ".join(
    f"{_event_cell(SOURCE_FIELD_NAMES[name])} AS {name}" for name in DETAIL_COLUMNS
)
_TABLE_CELLS = ", ".join(
    f"{_table_cell(SOURCE_FIELD_NAMES[name])} AS {name}" for name in DETAIL_COLUMNS
)

PROCESS_REPORT_FROM_PAGES = f"""{_RUN_COUNTS},
report_rows AS (
    SELECT run_id, response_id, item_no, {_EVENT_CELLS} FROM {_unnest_items("pages", "events")})
SELECT run_id, response_id, item_no, {_COUNTED_ROWS}"""

PROCESS_REPORT_FROM_TABLES = f"""{_RUN_COUNTS},
slices AS (
    SELECT *, {_TRUNCATED} AS truncated FROM good WHERE api_kind = 'detail'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY fetch_id) AND gate_result = 'ok'
        AND NOT (truncated AND coalesce(slice_end_ms - slice_start_ms, 0) > 60000)),
report_rows AS (
    SELECT run_id, response_id, item_no, truncated, {_TABLE_CELLS}
    FROM {_unnest_items("slices", "detail")})
SELECT run_id, response_id, item_no, truncated, {_COUNTED_ROWS}"""

_ALERT_TEXT_FIELDS = {
    "alert_status": "status",
    "analyst_verdict": "analystVerdict",
    "detection_product": "detectionProduct",
    "severity": "severity",
}


def _select_node_field(column: str, field: str) -> str:
    return f"coalesce({_json_text('item', 'node.' + field)}, '') AS {column}"


def _merged(column: str, field: str) -> str:
    raw_value = _json_text("item", f"node.{field}")
    value = parse_iso_timestamp(raw_value) if column == "detected_at" else raw_value
    return f"if(json_exists(item, '$.node.{field}'), {value}, a.{column}) AS {column}"


ALERT_PAGES_REPORT = f"""{_COMMON_CTES}
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, item_no) AS alert_no,
    {_select_node_field("alert_id", "id")}, {_select_node_field("alert_name", "name")},
    {_select_node_field("detected_at_text", "detectedAt")},
    {", ".join(_select_node_field(*pair) for pair in _ALERT_TEXT_FIELDS.items())}
FROM {_unnest_items("pages", "alerts")} WHERE len(json_keys(item, '$.node')) > 0"""

ALERT_FIELD_CATALOG = f"""{_COMMON_CTES}
SELECT member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS node_count, count(DISTINCT fetch_id) AS fetch_count
FROM {_unnest_items("good", "alerts")}, json_each(item, '$.node') AS member
WHERE member.key IS NOT NULL GROUP BY 1, 2"""

_ALERT_COLUMNS = f"alert_id, alert_name, detected_at, {', '.join(_ALERT_TEXT_FIELDS)}"

ALERT_PAGES_UPSERT = f"""{_COMMON_CTES},
latest AS (
    SELECT {_json_text("item", "node.id")} AS alert_id, item FROM {_unnest_items("good", "alerts")}
    WHERE alert_id <> '' QUALIFY row_number() OVER (
        PARTITION BY alert_id ORDER BY received_at DESC, response_id DESC, item_no DESC) = 1),
merged AS (
    SELECT alert_id, {_merged("alert_name", "name")}, {_merged("detected_at", "detectedAt")},
        {", ".join(_merged(*pair) for pair in _ALERT_TEXT_FIELDS.items())}
    FROM alerts a FULL JOIN latest USING (alert_id))
SELECT *, CASE WHEN alert_id NOT IN (SELECT alert_id FROM alerts) THEN 'inserted'
    WHEN alert_id IN (SELECT alert_id FROM (FROM merged EXCEPT SELECT {_ALERT_COLUMNS} FROM alerts))
    THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM merged"""

BLOCKLIST_PAGES_UPSERT = f"""{_COMMON_CTES},
latest AS (
    SELECT {_json_text("item", "id")} AS entry_id, {_json_text("item", "type")} AS entry_type,
        {_json_text("item", "value")} AS sha1_value, {_json_text("item", "sha256Value")} AS sha256_value,
        {_json_text("item", "osType")} AS os_type, {_json_text("item", "scopeId")} AS scope_id,
        {_json_text("item", "description")} AS description
    FROM {_unnest_items("good", "blocklist")}
    WHERE entry_type = 'black_hash' AND entry_id <> '' AND os_type <> '' AND scope_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY received_at DESC, response_id DESC, item_no DESC) = 1)
SELECT *, if(entry_id IN (SELECT entry_id FROM blocklist), 'replaced', 'inserted') AS change_kind
FROM latest
UNION ALL
SELECT entry_id, entry_type, sha1_value, sha256_value, os_type, scope_id, description, 'kept'
FROM blocklist ANTI JOIN latest USING (entry_id)"""

INDICATOR_PAGES_VERIFIED = f"""{_COMMON_CTES},
checked AS (
    SELECT fetch_id, item_no, if({normalize_hash(_json_text("item", "value"))} = asked_hash
        AND upper({_json_text("item", "type")}) = asked_type, item, NULL) AS verified
    FROM {_unnest_items("pages", "indicators")})
SELECT fetch_id, count(item_no) AS returned_items, count(verified) AS verified_items,
    CASE WHEN fetch_id NOT IN (SELECT fetch_id FROM good WHERE api_kind = 'indicators') THEN 'error'
        WHEN verified_items > 0 THEN 'yes' ELSE 'no' END AS in_threat_intel,
    {concat_distinct(_json_text("verified", "source"))} AS threat_intel_sources,
    {concat_distinct(_json_text("verified", "name"))} AS threat_intel_names
FROM (SELECT DISTINCT fetch_id FROM api_responses WHERE api_kind = 'indicators')
LEFT JOIN checked USING (fetch_id) GROUP BY fetch_id"""
