"""DuckDB reference SQL for the outbox query, run against the input tables."""

from watchfloor.plans.alerts.sql import ALERTS_MATCH_REQUESTS
from watchfloor.plans.blocklist.sql import BLOCKLIST_ADD_PLAN, BLOCKLIST_REMOVE_PLAN

CHANGE_OUTBOX = f"""
WITH items AS (
    SELECT 'resolve' AS change_kind, request_id, alert_id AS item, batch_size AS size
    FROM ({ALERTS_MATCH_REQUESTS}) JOIN resolve_requests USING (request_id)
    UNION
    SELECT 'add', request_id, os_type || ':' || hash_value, 1000
    FROM ({BLOCKLIST_ADD_PLAN}) JOIN hash_requests USING (request_id)
    WHERE do_apply AND outcome = 'would-add'
    UNION
    SELECT 'remove', request_id, matched_id, 1000
    FROM ({BLOCKLIST_REMOVE_PLAN}) JOIN hash_requests USING (request_id)
    WHERE do_apply AND outcome = 'would-remove'),
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY change_kind, request_id ORDER BY item) - 1)
        // size + 1 AS batch_no
    FROM items)
SELECT change_kind, request_id, batch_no, count(*)::INT AS item_count, min(item) AS first_item,
    max(item) AS last_item
FROM batched GROUP BY ALL"""
