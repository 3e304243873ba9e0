"""DuckDB SQL fragments shared across the plan packages."""

REPORT_DAY_START_MS = "epoch_ms(TIMESTAMPTZ '2026-03-02 00:00:00+00')"
IN_REPORT_DAY = """(event_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
    AND event_ts < TIMESTAMPTZ '2026-03-03 00:00:00+00')"""
NODE_PROCESS_START = (
    "(event_type = 'Process Creation' AND endpoint_type = 'kubernetes node')"
)
OUTSIDE_KUBERNETES = (
    "(container_image <> '' AND endpoint_type IS DISTINCT FROM 'kubernetes node')"
)

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_ISO_INSTANT = (
    r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?)?(?:Z|([+-]\d\d:\d\d))?$"
)


def nulls_to_empty(*columns: str) -> str:
    """Build a select list that replaces nulls with '' in the given columns."""
    return ", ".join(f"coalesce({column}, '') AS {column}" for column in columns)


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def normalize_hash(expr: str) -> str:
    """Build SQL that trims and lowercases a hash."""
    return f"lower({trim_whitespace(expr)})"


def hash_type(expr: str) -> str:
    """Build SQL that returns the type of a normalized hash, or null if unrecognized."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9a-f]+') THEN
        CASE length({expr}) WHEN 32 THEN 'md5' WHEN 40 THEN 'sha1' WHEN 64 THEN 'sha256' END END"""


def concat_distinct(expr: str) -> str:
    """Build SQL that aggregates distinct non-empty values into a sorted, comma-separated string."""
    value = f"nullif({expr}, '')"
    return f"coalesce(string_agg(DISTINCT {value}, ',' ORDER BY {value}), '')"


def to_epoch_ms(timestamp: str) -> str:
    """Build SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"(epoch_us({timestamp}) // 1000)"


def hour_start_ms(timestamp: str) -> str:
    """Build SQL that truncates a timestamp to its UTC hour, in epoch milliseconds."""
    return f"({to_epoch_ms(timestamp)} // 3600000 * 3600000)"


def utc_stamp(epoch_ms: str) -> str:
    """Build SQL that formats epoch milliseconds as a UTC timestamp, e.g. 20260302T090000Z."""
    return f"strftime(make_timestamp(({epoch_ms})::BIGINT * 1000), '%Y%m%dT%H%M%SZ')"


def parse_iso_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a timestamp, or returns null if invalid."""

    def extract_group(group: int, default: str) -> str:
        extracted = (
            f"regexp_extract({trim_whitespace(expr)}, '{_ISO_INSTANT}', {group})"
        )
        return f"coalesce(nullif({extracted}, ''), '{default}')"

    normalized = f"{extract_group(1, '?')} || ' ' || {extract_group(2, '00:00')} || {extract_group(3, ':00')} || {extract_group(4, '+00')}"
    return f"try_cast({normalized} AS TIMESTAMPTZ)"


DETAIL_TEXT = nulls_to_empty(
    "endpoint_name",
    "agent_uuid",
    "container_image",
    "container_image_sha256",
    "container_labels",
    "container_name",
    "cluster_name",
    "pod_namespace",
    "pod_labels",
    "pod_name",
)

# Common table expressions. ANCESTRY requires WITH RECURSIVE.
ANCESTRY = """ancestry(scope_id, ancestor_id) AS (
    SELECT scope_id, parent_id FROM scopes WHERE parent_id IS NOT NULL
    UNION
    SELECT a.scope_id, s.parent_id
    FROM ancestry a JOIN scopes s ON s.scope_id = a.ancestor_id WHERE s.parent_id IS NOT NULL)"""

EXPLODED_HASHES = f"""carried AS (
    SELECT DISTINCT * FROM (
        SELECT *, unnest([{normalize_hash("sha1_value")}, {normalize_hash("sha256_value")}]) AS hash_value
        FROM blocklist WHERE entry_type = 'black_hash')
    WHERE hash_value <> '')"""

HASH_INDICATORS = f"""hash_indicators AS (
    SELECT * FROM (
        SELECT *, {normalize_hash("ioc_value")} AS hash_value, lower(ioc_type) AS hash_type
        FROM indicators)
    WHERE hash_type = {hash_type("hash_value")})"""

REQUEST_HASHES = f"""raw_inputs AS (
    SELECT request_id, 0 AS origin, generate_subscripts(inline_hashes, 1) AS place,
        unnest(inline_hashes) AS input_text
    FROM hash_requests
    UNION ALL
    SELECT request_id, 1, line_no, {trim_whitespace("split_part(line_text, '#', 1)")} AS input_text
    FROM hash_lines SEMI JOIN hash_requests USING (request_id) WHERE input_text <> ''),
inputs AS (
    SELECT *, {hash_type("hash_value")} AS hash_type
    FROM (SELECT *, {normalize_hash("input_text")} AS hash_value FROM raw_inputs)),
request_hashes AS (
    SELECT DISTINCT request_id, hash_value, hash_type FROM inputs WHERE hash_type IS NOT NULL)"""

# One row per response and distinct submitted alert ID, with the outcome reported for that ID.
SENT_ALERTS = """sent AS (
    SELECT DISTINCT response_id, received_at, alert_id,
        CASE WHEN result_type = 'TriggerActionsError' THEN 'refused'
            WHEN len([a FOR a IN actions IF list_contains(a.failure_ids, alert_id)]) > 0
                THEN 'failed'
            WHEN len([a FOR a IN actions IF list_contains(a.skip_ids, alert_id)]) > 0
                THEN 'skipped'
            WHEN len([a FOR a IN actions IF list_contains(a.success_ids, alert_id)]) > 0
                THEN 'resolved'
            ELSE 'unknown' END AS outcome
    FROM (SELECT *, unnest(alert_ids) AS alert_id FROM action_responses)),
answers AS (
    SELECT * FROM sent WHERE outcome <> 'refused'
    QUALIFY row_number() OVER (
        PARTITION BY alert_id ORDER BY received_at DESC, response_id DESC) = 1)"""
