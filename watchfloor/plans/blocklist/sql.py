"""Reference implementations of the blocklist queries, in DuckDB SQL over the input tables.

The ordered replay has no reference SQL; its tests compare it with a request-by-request run.
"""

from watchfloor.plans.sql_terms import (
    ANCESTRY,
    EXPLODED_HASHES,
    HASH_INDICATORS,
    REQUEST_HASHES,
    hash_type,
    concat_distinct,
    normalize_hash,
)

_SYSTEMS = "['windows', 'macos', 'linux', 'windows_legacy']"
_ENTRY_SCOPE = "coalesce(nullif(e.scope_path, ''), e.scope_name, '')"

# The `seen` CTE maps each request to its own scopes, their ancestors and their descendants.
_COMMON = f"""WITH RECURSIVE {ANCESTRY}, {EXPLODED_HASHES}, {HASH_INDICATORS}, {REQUEST_HASHES},
own AS (SELECT DISTINCT request_id, unnest(scope_ids) AS scope_id FROM hash_requests),
seen AS (
    SELECT request_id, scope_id, 'own' AS relation FROM own
    UNION SELECT request_id, ancestor_id, 'parent' FROM own JOIN ancestry USING (scope_id)
    UNION SELECT request_id, a.scope_id, 'child'
    FROM own JOIN ancestry a ON a.ancestor_id = own.scope_id),
systems AS (
    SELECT request_id, os_type, min(place) AS place FROM (
        SELECT request_id, unnest(listed) AS os_type, generate_subscripts(listed, 1) AS place
        FROM (SELECT *, flatten([if(os = 'all', {_SYSTEMS}, [os]) FOR os IN os_types]) AS listed
            FROM hash_requests WHERE command = 'add')
        WHERE list_has_all({_SYSTEMS}, listed))
    GROUP BY ALL)"""

HASH_LIST_LOAD = f"""
WITH {REQUEST_HASHES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY origin, place) AS input_no
    FROM inputs)
SELECT request_id, min(input_no) AS input_no, hash_value, hash_type, NULL::VARCHAR AS skipped_text
FROM numbered WHERE hash_type IS NOT NULL GROUP BY request_id, hash_value, hash_type
UNION ALL
SELECT request_id, input_no, NULL, NULL, input_text FROM numbered WHERE hash_type IS NULL"""

HASH_REQUEST_AUDIT = f"""{_COMMON},
counts AS (
    SELECT request_id, count(DISTINCT hash_value) FILTER (hash_type IS NOT NULL) AS hash_count,
        count(DISTINCT hash_value) FILTER (hash_type = 'md5') AS md5_count,
        count(hash_type) - hash_count AS repeat_count,
        count(input_text) - count(hash_type) AS skip_count
    FROM hash_requests LEFT JOIN inputs USING (request_id) GROUP BY request_id)
SELECT counts.*, os_list, CASE
    WHEN command NOT IN ('check', 'add', 'remove') THEN 'bad-command'
    WHEN len(scope_ids) = 0 THEN 'no-scope'
    WHEN hash_count = 0 OR command = 'add' AND hash_count = md5_count THEN 'no-hashes'
    WHEN command = 'add' AND os_list IS NULL THEN 'bad-os' END AS problem
FROM counts JOIN hash_requests USING (request_id) LEFT JOIN (
    SELECT request_id, string_agg(os_type, ',' ORDER BY place) AS os_list FROM systems GROUP BY 1
) USING (request_id)"""

_CHECKS = f"""{_COMMON},
checks AS (FROM hash_requests WHERE command = 'check' AND len(scope_ids) > 0),
visible AS (
    SELECT DISTINCT request_id, scope_id FROM seen JOIN checks USING (request_id)
    WHERE relation = 'own' OR relation = 'parent' AND include_parents
        OR relation = 'child' AND include_children),
intel AS (
    SELECT request_id, scope_id FROM own JOIN checks USING (request_id)
    WHERE with_intel AND scope_id NOT IN (SELECT scope_id FROM scopes WHERE scope_type = 'GROUP')),
entry_hits AS (
    SELECT request_id, hash_value, {concat_distinct("os_type")} AS os_list,
        {concat_distinct(_ENTRY_SCOPE)} AS scope_list, {concat_distinct("entry_source")} AS source_list
    FROM request_hashes JOIN visible USING (request_id) JOIN carried e USING (hash_value, scope_id)
    GROUP BY 1, 2),
feed_hits AS (
    SELECT request_id, hash_value, {concat_distinct("feed_source")} AS feed_list,
        {concat_distinct("ioc_name")} AS name_list
    FROM request_hashes JOIN intel USING (request_id)
    JOIN hash_indicators USING (hash_value, hash_type, scope_id) GROUP BY 1, 2),
layered AS (
    SELECT *, CASE WHEN NOT with_verdict THEN '' WHEN hash_type <> 'sha1' THEN 'n/a(not-sha1)'
        ELSE coalesce(nullif(verdict, ''), 'unknown') END AS reputation_verdict
    FROM request_hashes JOIN checks USING (request_id)
    LEFT JOIN entry_hits USING (request_id, hash_value)
    LEFT JOIN feed_hits USING (request_id, hash_value)
    LEFT JOIN reputation ON sha1_value = hash_value),
results AS (
    SELECT request_id, hash_value, hash_type,
        CASE WHEN os_list IS NOT NULL OR feed_list IS NOT NULL THEN 'blocked'
            WHEN reputation_verdict = 'malicious' THEN 'reputation-flagged'
            WHEN hash_type = 'md5' THEN 'unknown-md5' ELSE 'not-blocked' END AS coverage,
        if(hash_type = 'md5', 'n/a', if(os_list IS NULL, 'no', 'yes')) AS on_blocklist,
        coalesce(os_list, '') AS blocklist_os_types, coalesce(scope_list, '') AS blocklist_scopes,
        coalesce(source_list, '') AS blocklist_sources,
        if(request_id IN (SELECT request_id FROM intel), if(feed_list IS NULL, 'no', 'yes'),
            'skipped') AS in_threat_intel,
        coalesce(feed_list, '') AS threat_intel_sources,
        coalesce(name_list, '') AS threat_intel_names, reputation_verdict
    FROM layered)"""

BLOCKLIST_CHECK = f"{_CHECKS} SELECT * FROM results"

BLOCKLIST_CHECK_OUTAGE = f"""
WITH no_rows AS (FROM indicators WHERE false), {REQUEST_HASHES},
firsts AS (
    SELECT request_id, first(hash_value ORDER BY origin, place) AS first_hash
    FROM inputs WHERE hash_type IS NOT NULL GROUP BY request_id)
SELECT request_id, hash_value, hash_type,
    if(coverage = 'reputation-flagged', 'not-blocked', coverage) AS coverage, on_blocklist,
    if(in_threat_intel <> 'skipped' AND hash_value = first_hash, 'error', 'skipped')
        AS in_threat_intel,
    if(reputation_verdict <> '' AND hash_type = 'sha1', 'verdict-error', reputation_verdict)
        AS reputation_verdict
FROM (WITH indicators AS (FROM no_rows) FROM ({BLOCKLIST_CHECK})) JOIN firsts USING (request_id)"""

BLOCKLIST_CHECK_MANIFEST = f"""{_CHECKS}
SELECT request_id, sum(n)::BIGINT AS hashes_checked,
    (SELECT count(*) FROM visible v JOIN blocklist USING (scope_id)
        WHERE v.request_id = t.request_id AND entry_type = 'black_hash') AS entries_in_scope,
    if(request_id IN (SELECT request_id FROM intel), 'checked', 'disabled') AS intel_layer,
    string_agg(coverage || '=' || n, ', ' ORDER BY coverage) AS coverage_tally
FROM (SELECT request_id, coverage, count(*) AS n FROM results GROUP BY ALL) t GROUP BY request_id"""

_INHERITED = """inherited AS (
    SELECT DISTINCT request_id, hash_value, os_type, true AS found
    FROM request_hashes JOIN seen USING (request_id) JOIN carried USING (hash_value, scope_id)
    WHERE relation <> 'child')"""

_ADD_PLAN = f"""{_COMMON}, {_INHERITED},
planned AS (
    SELECT request_id, hash_value, hash_type, os_type,
        if(found, 'already-blocked', 'would-add') AS outcome,
        if(found, 'present in scope', '') AS detail
    FROM request_hashes JOIN systems USING (request_id)
    LEFT JOIN inherited USING (request_id, hash_value, os_type)
    WHERE hash_type <> 'md5' AND request_id IN (SELECT request_id FROM own))"""

BLOCKLIST_ADD_PLAN = f"{_ADD_PLAN} SELECT * FROM planned"

BLOCKLIST_ADD_APPLY = f"""{_ADD_PLAN}
SELECT entry_id AS prior_entry_id, NULL::BIGINT AS request_id, entry_type, sha1_value, sha256_value,
    os_type, scope_id, description, entry_source
FROM blocklist
UNION ALL
SELECT NULL, request_id, 'black_hash', if(hash_type = 'sha1', hash_value, NULL),
    if(hash_type = 'sha256', hash_value, NULL), os_type, scope_id, nullif(description, ''),
    nullif(entry_source, '')
FROM planned JOIN own USING (request_id) JOIN hash_requests USING (request_id)
WHERE do_apply AND outcome = 'would-add'
QUALIFY row_number() OVER (PARTITION BY hash_value, os_type, scope_id ORDER BY request_id) = 1"""

_REMOVE_PLAN = f"""{_COMMON},
removes AS (FROM hash_requests WHERE command = 'remove' AND len(scope_ids) > 0),
hits AS (
    SELECT DISTINCT request_id, hash_value, do_apply, entry_id, os_type, {_ENTRY_SCOPE} AS label
    FROM request_hashes JOIN removes USING (request_id) JOIN seen USING (request_id)
    JOIN carried e USING (hash_value, scope_id)
    WHERE relation = 'own' OR relation = 'child' AND include_children)"""

BLOCKLIST_REMOVE_PLAN = f"""{_REMOVE_PLAN}
SELECT request_id, hash_value, hash_type, coalesce(os_type, '') AS os_type,
    if(entry_id IS NULL, 'not-found', 'would-remove') AS outcome,
    coalesce(entry_id, '') AS matched_id, coalesce(label, '') AS entry_scope
FROM request_hashes SEMI JOIN removes USING (request_id)
LEFT JOIN hits USING (request_id, hash_value)"""

BLOCKLIST_REMOVE_APPLY = f"""{_REMOVE_PLAN}
SELECT entry_id, entry_type, sha1_value, sha256_value, os_type, scope_id
FROM blocklist WHERE entry_id NOT IN (SELECT entry_id FROM hits WHERE do_apply)"""

BLOCKLIST_REMOVE_RESIDUALS = f"""{_REMOVE_PLAN},
blockers AS (
    SELECT request_id, hash_value, scope_id
    FROM request_hashes JOIN seen USING (request_id) JOIN carried USING (hash_value, scope_id)
    ANTI JOIN hits USING (request_id, entry_id) WHERE relation = 'parent'
    UNION ALL
    SELECT request_id, hash_value, NULL FROM request_hashes JOIN own USING (request_id)
    JOIN hash_indicators USING (hash_value, hash_type, scope_id)
    WHERE scope_id NOT IN (SELECT scope_id FROM scopes WHERE scope_type = 'GROUP'))
SELECT request_id, hash_value, {concat_distinct("scope_id")} AS inherited_from,
    bool_or(scope_id IS NULL) AS in_threat_intel
FROM blockers SEMI JOIN removes USING (request_id) GROUP BY 1, 2"""

ADVISORY_CHECK_THEN_ADD = f"""{_COMMON}, {_INHERITED},
blocked AS (
    SELECT request_id, hash_value, found FROM inherited
    UNION
    SELECT request_id, hash_value, true FROM request_hashes JOIN own USING (request_id)
    JOIN hash_indicators USING (hash_value, hash_type, scope_id)
    WHERE scope_id NOT IN (SELECT scope_id FROM scopes WHERE scope_type = 'GROUP'))
SELECT request_id, count(*) AS hash_count, count(found) AS blocked_before,
    count(*) FILTER (found IS NULL AND hash_type <> 'md5') AS added_hashes,
    blocked_before + added_hashes AS blocked_after, hash_count - blocked_after AS unblocked_md5
FROM request_hashes JOIN hash_requests USING (request_id)
LEFT JOIN blocked USING (request_id, hash_value)
WHERE command = 'check' AND len(scope_ids) > 0 GROUP BY request_id"""

BLOCKLIST_HASH_INDEX = f"""
WITH {EXPLODED_HASHES}
SELECT hash_value, {hash_type("hash_value")} AS hash_type, count(*) AS entry_count,
    count(DISTINCT scope_id) AS scope_count, {concat_distinct("os_type")} AS os_types,
    {concat_distinct("entry_source")} AS entry_sources, min(created_at) AS first_created_at
FROM carried GROUP BY hash_value"""


def _is_self_or_ancestor(ancestor_col: str, scope_col: str) -> str:
    return f"""({ancestor_col} = {scope_col}
        OR [{scope_col}, {ancestor_col}] IN (SELECT [scope_id, ancestor_id] FROM ancestry))"""


SCOPE_ENTRY_VISIBILITY = f"""{_COMMON},
entries AS (FROM blocklist WHERE entry_type = 'black_hash'),
lineage AS (FROM ancestry UNION ALL SELECT scope_id, scope_id FROM scopes)
SELECT scope_id, scope_type,
    (SELECT count(*) FROM ancestry a WHERE a.scope_id = s.scope_id)::INT AS depth,
    (SELECT count(*) FROM entries e WHERE e.scope_id = s.scope_id) AS own_entries,
    (SELECT count(*) FROM ancestry a JOIN entries e ON e.scope_id = a.ancestor_id
        WHERE a.scope_id = s.scope_id) AS inherited_entries,
    (SELECT count(*) FROM ancestry a JOIN entries e ON e.scope_id = a.scope_id
        WHERE a.ancestor_id = s.scope_id) AS child_entries,
    (SELECT count(DISTINCT hash_value) FROM lineage a JOIN carried e ON e.scope_id = a.ancestor_id
        WHERE a.scope_id = s.scope_id) AS effective_hashes
FROM scopes s"""

BLOCKLIST_REDUNDANT_ENTRIES = f"""{_COMMON},
covered AS (
    SELECT e.entry_id, e.hash_value,
        if(bool_or(o.scope_id <> e.scope_id), 'inherited', 'duplicate') AS reason,
        first(o.entry_id ORDER BY o.scope_id = e.scope_id, o.entry_id) AS covered_by
    FROM carried e JOIN carried o ON o.hash_value = e.hash_value AND o.os_type = e.os_type
    WHERE {_is_self_or_ancestor("o.scope_id", "e.scope_id")}
        AND (o.scope_id <> e.scope_id OR o.entry_id < e.entry_id)
    GROUP BY 1, 2)
SELECT *, entry_id NOT IN (
    SELECT entry_id FROM carried ANTI JOIN covered USING (entry_id, hash_value)) AS removable
FROM covered"""

BLOCKLIST_OS_GAPS = f"""{_COMMON},
blocked AS (
    SELECT e.scope_id, e.hash_value, list(o.os_type) AS os_list
    FROM carried e JOIN carried o ON o.hash_value = e.hash_value
    WHERE {hash_type("e.hash_value")} <> 'md5' AND {_is_self_or_ancestor("o.scope_id", "e.scope_id")}
    GROUP BY 1, 2)
SELECT scope_id, hash_value, array_to_string(missing, ',') AS missing_os_types,
    len(missing)::INT AS missing_count
FROM (SELECT *, [os FOR os IN {_SYSTEMS} IF NOT list_contains(os_list, os)] AS missing FROM blocked)
WHERE len(missing) > 0"""

HASH_ALIAS_GROUPS = f"""{_COMMON},
valid AS (SELECT entry_id, hash_value FROM carried WHERE {hash_type("hash_value")} <> 'md5'),
links AS (
    SELECT DISTINCT x.hash_value AS a, y.hash_value AS b
    FROM valid x JOIN valid y USING (entry_id)),
connected(a, b) AS (
    FROM links UNION SELECT c.a, l.b FROM connected c JOIN links l ON l.a = c.b)
SELECT a AS hash_value, min(b) AS group_hash, count(*) FILTER (length(b) = 40) AS sha1_count,
    count(*) FILTER (length(b) = 64) AS sha256_count,
    sha1_count > 1 OR sha256_count > 1 AS mispaired
FROM connected GROUP BY a"""

HASH_LAYER_AGREEMENT = f"""{_COMMON},
known AS (
    SELECT hash_value FROM carried UNION SELECT hash_value FROM hash_indicators
    UNION SELECT sha1_value FROM reputation),
described AS (
    SELECT hash_value IN (SELECT hash_value FROM carried) AS on_blocklist,
        hash_value IN (SELECT hash_value FROM hash_indicators) AS in_threat_intel,
        coalesce(nullif(verdict, ''), 'unknown') AS reputation_verdict
    FROM known LEFT JOIN reputation ON sha1_value = hash_value
    WHERE {hash_type("hash_value")} = 'sha1')
SELECT *, count(*) AS hash_count FROM described GROUP BY ALL"""

INDICATOR_FEED_GAP = f"""{_COMMON},
listed AS (
    SELECT DISTINCT coalesce(feed_source, '') AS feed_source, hash_type, hash_value, scope_id
    FROM hash_indicators),
covered AS (
    SELECT DISTINCT i.hash_value, i.scope_id, true AS found
    FROM listed i JOIN carried e ON e.hash_value = i.hash_value
    WHERE {_is_self_or_ancestor("e.scope_id", "i.scope_id")})
SELECT feed_source, hash_type, count(*) AS scoped_hashes, count(found) AS on_blocklist,
    count(*) - count(found) AS feed_only
FROM listed LEFT JOIN covered USING (hash_value, scope_id) GROUP BY 1, 2"""

INDICATOR_FEED_OVERLAP = f"""
WITH {HASH_INDICATORS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY feed_source) AS n
    FROM (SELECT DISTINCT feed_source, hash_value FROM hash_indicators WHERE feed_source <> ''))
SELECT a.feed_source AS feed_a, b.feed_source AS feed_b, a.n AS hashes_a, b.n AS hashes_b,
    count(*) AS shared_hashes, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.hash_value = b.hash_value AND a.feed_source < b.feed_source
GROUP BY 1, 2, 3, 4"""

CONTAINER_IMAGE_HASH_CHECK = f"""{_COMMON},
running AS (
    SELECT coalesce(group_id, '') AS group_id,
        {normalize_hash("container_image_sha256")} AS image_digest, count(*) AS event_count,
        count(DISTINCT nullif(agent_uuid, '')) AS agent_count
    FROM telemetry WHERE regexp_full_match(image_digest, '[0-9a-f]{{64}}') GROUP BY 1, 2),
flagged AS (
    SELECT *,
        EXISTS (FROM carried e WHERE e.hash_value = image_digest
            AND {_is_self_or_ancestor("e.scope_id", "group_id")}) AS on_blocklist,
        EXISTS (FROM hash_indicators i WHERE i.hash_value = image_digest
            AND {_is_self_or_ancestor("i.scope_id", "group_id")}) AS in_threat_intel
    FROM running)
SELECT *, if(on_blocklist OR in_threat_intel, 'blocked', 'not-blocked') AS coverage FROM flagged"""
