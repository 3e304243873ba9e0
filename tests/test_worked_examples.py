"""Query tests on small synthetic tables, with expected results computed by hand rather than SQL."""

import json

import pytest

from tests.support import (
    MD5_D,
    SCOPES,
    SHA1_A,
    SHA1_B,
    SHA256_C,
    at,
    to_sorted_tuples,
    write_tables,
)
from tests.test_responses import make_alert_page, response, make_tabular_response
from watchfloor.catalog import discover_queries

T0 = 1_772_409_600_000
MINUTE = 60_000
HOUR = 3_600_000
SERVER = {"endpoint_type": "server", "cluster_name": None}
ACTION_ERROR = {"result_type": "TriggerActionsError"}
A1, A2, A3, A4, A5 = (f"alert-00{n}" for n in range(1, 6))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a built-in query on the given tables and returns sorted rows."""

    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path / query_name, **{"scopes": SCOPES, **tables})
        return to_sorted_tuples(
            discover_queries()[query_name](spark, data_dir), *columns
        )

    return run_query


def answer(alert_ids: list[str], **columns) -> dict:
    id_lists = {
        name: columns.pop(name) for name in list(columns) if name.endswith("_ids")
    }
    return {
        "alert_ids": alert_ids,
        "actions": [{"action_id": "statusUpdate", **id_lists}],
        **columns,
    }


def make_indicator(
    value: str, ioc_type: str, feed: str | None = None, scope: str = "site"
) -> dict:
    return {
        "ioc_value": value,
        "ioc_type": ioc_type,
        "feed_source": feed,
        "scope_id": scope,
    }


def test_saved_report_requests_are_sliced_and_aggregated(run):
    window = {"start_text": " 2026-03-02T01:00+01:00", "end_text": "2026-03-02 02:30"}
    tables = {
        "report_requests": [
            {**window, "split_minutes": 120},
            {**window, "split_minutes": 90},
            {"start_text": "2026-02-30"},
            {"start_text": "2026-03-03"},
        ],
        "telemetry": [
            {},
            {"event_ts": at(hours=2), "agent_uuid": "idle", "event_type": "Login"},
            {"event_ts": at(minutes=150), "agent_uuid": "idle"},
            SERVER,
        ],
    }
    assert run("report_slice_plan", **tables) == [
        (1, T0, T0 + HOUR, "20260302T000000Z", 1),
        (1, T0 + HOUR, T0 + 2 * HOUR, "20260302T000000Z", 0),
        (1, T0 + 2 * HOUR, T0 + 150 * MINUTE, "20260302T020000Z", 1),
    ]
    assert run("report_request_totals", **tables) == [
        (1, None, T0, T0 + 150 * MINUTE, 2, 1),
        (2, "bad-split", None, None, None, None),
        (3, "bad-bound", None, None, None, None),
        (4, "empty-window", None, None, None, None),
    ]


def test_unmatched_nodes_include_reason_for_missing_count(run):
    login_event = {"agent_uuid": "quiet", "event_type": "Login"}
    events = [
        {},
        {**login_event, "event_ts": at(hours=1), "endpoint_name": "new"},
        login_event,
    ]
    events += [
        {**SERVER, "agent_uuid": None},
        {"agent_uuid": "quiet", "event_ts": at(days=1)},
    ]
    assert run("unmatched_report_nodes", telemetry=events) == [
        ("", "", 1, "not-a-node"),
        ("quiet", "new", 2, "no-process-events"),
    ]


def test_arrival_lag_counts_late_events_per_threshold(run):
    events = [{"received_at": at(minutes=minutes)} for minutes in (59, 60, 75, 120)]
    assert run("telemetry_arrival_lag", telemetry=events) == [(T0, 4, 3, 2, 1, 0, HOUR)]


def test_evidence_preview_returns_top_containers_by_event_count(run):
    events = [
        {**SERVER, "container_name": f"c{n:02d}"}
        for n in range(1, 28)
        for _ in range(n)
    ]
    actual = run(
        "nonk8s_evidence_preview",
        "container_name",
        "event_count",
        telemetry=[{}, *events],
    )
    assert actual == [(f"c{n:02d}", n) for n in range(3, 28)]


def test_inventory_has_one_row_per_container(run):
    events = [
        {"container_image_sha256": "OLD"},
        {"container_image_sha256": "NEW", "event_ts": at(minutes=1)},
        {
            "container_image_sha256": "",
            "event_ts": at(minutes=2),
            "event_type": "Login",
        },
        {**SERVER, "agent_uuid": "host", "task_arn": "task"},
        {**SERVER, "agent_uuid": None},
    ]
    assert run("container_inventory", telemetry=events) == [
        ("", "", "", "", "", "web:1", "standalone", 1, T0, T0, None, None),
        ("host", "", "", "", "", "web:1", "ecs", 1, T0, T0, None, None),
        (
            "node",
            "prod",
            "",
            "",
            "",
            "web:1",
            "kubernetes",
            3,
            T0,
            T0 + 2 * MINUTE,
            "new",
            2,
        ),
    ]


def test_pod_labels_count_once_per_event(run):
    events = [
        {"pod_labels": "app = web,app=web, canary,=x,q=a=b", "pod_name": "one"},
        {"pod_labels": "app=web", "pod_name": "two", "event_type": "Login"},
        {"pod_labels": "app=web", **SERVER},
    ]
    assert run("pod_label_usage", telemetry=events) == [
        ("app", "web", 2, 1, 2),
        ("canary", "", 1, 1, 1),
        ("q", "a=b", 1, 1, 1),
    ]


def test_ecs_tasks_are_joined_to_host_process_counts(run):
    task = {**SERVER, "task_arn": "task", "event_type": "Login"}
    events = [task, task, SERVER, {**task, "agent_uuid": "idle"}]
    assert run("ecs_task_report", telemetry=events) == [
        ("idle", "", "", "task", "", "web:1", 1, None),
        ("node", "", "", "task", "", "web:1", 2, 1),
    ]


def test_runtime_coverage_rolls_up_scope_hierarchy(run):
    events = [
        {"group_id": "group"},
        {"group_id": "group", "cluster_name": ""},
        {**SERVER, "group_id": "lab", "task_arn": "task", "agent_uuid": "host"},
        {**SERVER, "group_id": "gone", "agent_uuid": ""},
    ]
    assert run("runtime_coverage_rollup", telemetry=events) == [
        ("(none)", "UNASSIGNED", 0, 0, 0, 1, 0),
        ("account", "ACCOUNT", 1, 1, 1, 0, 2),
        ("group", "GROUP", 1, 0, 1, 0, 1),
        ("lab", "SITE", 0, 1, 0, 0, 1),
        ("orphan", "GROUP", 0, 0, 0, 0, 0),
        ("other", "ACCOUNT", 0, 0, 0, 0, 0),
        ("site", "SITE", 1, 0, 1, 0, 1),
        ("tenant", "TENANT", 1, 1, 1, 0, 2),
    ]


def test_consecutive_alert_flood_hours_are_merged(run):
    def make_alerts(hour: int, count: int, **columns) -> list[dict]:
        return [
            {"alert_name": "Logon", "detected_at": at(hours=hour), **columns}
        ] * count

    alerts = make_alerts(0, 10, asset={"agent_uuid": "node"}) + make_alerts(
        1, 12, alert_status="RESOLVED"
    )
    assert run(
        "alert_floods", alerts=[*alerts, *make_alerts(2, 9), *make_alerts(23, 10)]
    ) == [
        ("account", "Logon", T0, T0 + 2 * HOUR, 22, 12, 10, 1),
        ("account", "Logon", T0 + 23 * HOUR, T0 + 24 * HOUR, 10, 10, 10, 0),
    ]


def test_alert_is_joined_to_latest_container_event_in_preceding_hour(run):
    events = [
        {"pod_name": "lost tie"},
        {"pod_name": "won tie"},
        {"event_ts": at(hours=2)},
    ]
    timestamps = (at(), at(hours=1), at(hours=1, microseconds=1), None)
    alerts = [{"detected_at": ts, "asset": {"agent_uuid": "node"}} for ts in timestamps]
    actual = run(
        "alert_container_context",
        "alert_id",
        "pod_name",
        alerts=alerts,
        telemetry=events,
    )
    assert actual == [(A1, "won tie"), (A2, "won tie"), (A3, None), (A4, None)]


def test_saved_resolve_requests_are_matched_audited_and_checked_for_conflicts(run):
    filter_json = json.dumps([{"fieldId": "severity", "stringEqual": {"value": "Low"}}])
    tables = {
        "alerts": [
            {"severity": "Low"},
            {},
            {},
            {"alert_status": "new"},
            {"account_id": None},
        ],
        "resolve_requests": [
            {"status_filter": "NEW", "batch_size": 2},
            {
                "filter_json": filter_json,
                "do_resolve": False,
                "set_status": "IN_PROGRESS",
            },
            {"filter_json": filter_json, "status_filter": "NEW"},
            {"filters": ["account_id=account"]},
            {},
        ],
    }
    assert run("alerts_match_requests", **tables) == [
        *((1, alert_id, "would-resolve") for alert_id in (A1, A2, A3)),
        (2, A1, "would-in_progress"),
    ]
    assert run("resolve_request_audit", **tables) == [
        (1, None, 3, 2),
        (2, None, 1, 1),
        (3, "conflict", None, None),
        (4, "bad-filter", None, None),
        (5, "no-filter", None, None),
    ]
    assert run("resolve_request_conflicts", **tables) == [
        (A1, 2, "IN_PROGRESS,RESOLVED", "")
    ]


def test_latest_response_determines_outcome_counts_and_retries(run):
    tables = {
        "alerts": [{}, {}, {}, {"alert_status": None}, {"alert_status": "RESOLVED"}],
        "action_responses": [
            answer([A1, A2, A3, A5], failure_ids=[A1, A2, A5]),
            answer([A1], success_ids=[A1]),
            answer([A2, A4], **ACTION_ERROR),
        ],
    }
    assert run("alert_run_tallies", **tables) == [
        (1, 5, "failed=2, refused=1, resolved=1, unknown=1")
    ]
    assert run("alert_batch_tallies", **tables) == [
        (1, 1, 1, 4, False, "failed=3, unknown=1", None),
        (2, 1, 2, 1, False, "resolved=1", None),
        (3, 1, 3, 2, True, None, ""),
    ]
    assert run("alerts_retry_set", **tables) == [
        (A2, "account", "NEW", "failed", 2),
        (A3, "account", "NEW", "unknown", 1),
        (A4, "account", None, "refused", 1),
    ]


def test_confirmed_updates_are_verified_against_later_pages(run):
    def make_page(minutes: int, statuses: dict) -> dict:
        nodes = [
            {"id": alert_id, "status": status} for alert_id, status in statuses.items()
        ]
        return make_alert_page(nodes, received_at=at(minutes=minutes))

    pages = [
        make_page(0, {A1: "NEW"}),
        make_page(1, {A2: "NEW", A3: "RESOLVED", A4: "resolved", A5: "NEW"}),
        make_page(2, {A2: "RESOLVED", A3: "NEW", A4: ""}),
    ]
    confirmation = answer([A1, A2, A3, A4], success_ids=[A1, A2, A3, A4, A5])
    assert run(
        "alerts_resolve_verify", action_responses=[confirmation], api_responses=pages
    ) == [
        (A1, at(), None, None, "unseen"),
        (A2, at(), "RESOLVED", at(minutes=2), "resolved"),
        (A3, at(), "NEW", at(minutes=2), "reopened"),
        (A4, at(), "resolved", at(minutes=1), "still-open"),
    ]


def test_outbox_includes_all_change_types(run):
    hashes = {"inline_hashes": [SHA1_A, SHA1_B]}
    assert run(
        "change_outbox",
        alerts=[{}] * 3,
        resolve_requests=[{"match_all": True, "batch_size": 2}],
        blocklist=[{"sha1_value": SHA1_A}],
        hash_requests=[
            {**hashes, "command": "add", "os_types": ["windows", "linux"]},
            {**hashes, "command": "remove"},
            {**hashes, "command": "remove", "do_apply": False},
        ],
    ) == [
        ("add", 1, 1, 3, f"linux:{SHA1_A}", f"windows:{SHA1_B}"),
        ("remove", 2, 1, 1, "entry-1", "entry-1"),
        ("resolve", 1, 1, 2, A1, A2),
        ("resolve", 1, 2, 1, A3, A3),
    ]


def test_advisory_adds_eligible_hashes_and_remove_keeps_inherited_entries(run):
    hashes = {"inline_hashes": [SHA1_A, SHA1_B, SHA256_C, MD5_D]}
    tables = {
        "hash_requests": [hashes, {**hashes, "command": "remove"}],
        "blocklist": [
            {"sha1_value": SHA1_A, "scope_id": scope} for scope in ("site", "tenant")
        ],
        "indicators": [
            make_indicator(SHA256_C, "SHA256"),
            make_indicator(SHA1_B, "SHA1", scope="account"),
        ],
    }
    assert run("advisory_check_then_add", **tables) == [(1, 4, 2, 1, 3, 1)]
    assert run("blocklist_remove_residuals", **tables) == [
        (2, SHA1_A, "tenant", False),
        (2, SHA256_C, "", True),
    ]


ENTRIES = [
    {"sha1_value": SHA1_A, "scope_id": "account"},
    {"sha1_value": f" {SHA1_A.upper()}", "sha256_value": SHA256_C},
    {"sha256_value": SHA256_C},
    {
        "sha1_value": SHA1_B,
        "sha256_value": SHA256_C,
        "scope_id": "group",
        "os_type": "linux",
    },
    {"sha1_value": SHA1_B, "scope_id": "tenant", "entry_type": "white_hash"},
]


def test_scope_visibility_counts_own_inherited_and_child_entries(run):
    assert run("scope_entry_visibility", blocklist=ENTRIES) == [
        ("account", "ACCOUNT", 1, 1, 0, 3, 1),
        ("group", "GROUP", 3, 1, 3, 0, 3),
        ("lab", "SITE", 2, 0, 1, 0, 1),
        ("orphan", "GROUP", 1, 0, 0, 0, 0),
        ("other", "ACCOUNT", 1, 0, 0, 0, 0),
        ("site", "SITE", 2, 2, 1, 1, 2),
        ("tenant", "TENANT", 0, 0, 0, 4, 0),
    ]


def test_detects_redundant_entries_os_gaps_and_hash_aliases(run):
    assert run("blocklist_redundant_entries", blocklist=ENTRIES) == [
        ("entry-2", SHA1_A, "inherited", "entry-1", False),
        ("entry-3", SHA256_C, "duplicate", "entry-2", True),
    ]
    assert run("blocklist_os_gaps", blocklist=ENTRIES) == [
        ("account", SHA1_A, "macos,linux,windows_legacy", 3),
        ("group", SHA1_B, "windows,macos,windows_legacy", 3),
        ("group", SHA256_C, "macos,windows_legacy", 2),
        ("site", SHA1_A, "macos,linux,windows_legacy", 3),
        ("site", SHA256_C, "macos,linux,windows_legacy", 3),
    ]
    assert run("hash_alias_groups", blocklist=[*ENTRIES, {"sha1_value": "e" * 40}]) == [
        *((value, SHA1_A, 2, 1, True) for value in (SHA1_A, SHA1_B, SHA256_C)),
        ("e" * 40, "e" * 40, 1, 0, False),
    ]


def test_feeds_are_compared_with_the_blocklist_and_each_other(run):
    tables = {
        "blocklist": ENTRIES,
        "indicators": [
            make_indicator(SHA1_A, "SHA1", "north"),
            make_indicator(SHA1_A.upper(), "sha1", "north"),
            make_indicator(SHA1_A, "SHA1", "south", scope="tenant"),
            make_indicator(MD5_D, "MD5", "south"),
            make_indicator(SHA1_B, "SHA256", "south"),
        ],
        "reputation": [
            {"sha1_value": SHA1_A, "verdict": "malicious"},
            {"sha1_value": "e" * 40},
        ],
    }
    assert run("indicator_feed_gap", **tables) == [
        ("north", "sha1", 1, 1, 0),
        ("south", "md5", 1, 0, 1),
        ("south", "sha1", 1, 0, 1),
    ]
    assert run("indicator_feed_overlap", **tables) == [("north", "south", 1, 2, 1, 0.5)]
    assert run("hash_layer_agreement", **tables) == [
        (False, False, "unknown", 1),
        (True, False, "unknown", 1),
        (True, True, "malicious", 1),
    ]


def test_container_image_hashes_are_checked_per_group_scope(run):
    groups = ("group", "group", "orphan")
    events = [
        {"container_image_sha256": SHA256_C.upper(), "group_id": group}
        for group in groups
    ]
    assert run("container_image_hash_check", telemetry=events, blocklist=ENTRIES) == [
        ("group", SHA256_C, 2, 1, True, False, "blocked"),
        ("orphan", SHA256_C, 1, 1, False, False, "not-blocked"),
    ]


def test_indicator_lookup_ignores_partial_matches(run):
    def make_lookup_response(*items: tuple, **body) -> dict:
        data = [dict(zip(("value", "type", "source", "name"), item)) for item in items]
        return response(
            "indicators", {"data": data, **body}, asked_hash=SHA1_A, asked_type="SHA1"
        )

    partial = [(f"{SHA1_A}ff", "SHA1", "longer"), (SHA1_A, "DNS", "other type")]
    exact = (f" {SHA1_A.upper()}", "sha1", "feed", "Dropper")
    responses = [
        make_lookup_response(exact, *partial),
        make_lookup_response(*partial),
        make_lookup_response(exact, errors=[{"detail": "denied"}]),
    ]
    assert run("indicator_pages_verified", api_responses=responses) == [
        (1, 3, 1, "yes", "feed", "Dropper"),
        (2, 2, 0, "no", "", ""),
        (3, 0, 0, "error", "", ""),
    ]


def test_every_pagination_failure_has_valid_resume_point(run):
    def make_page(
        fetch_id: int,
        page_no: int,
        request_cursor: str | None,
        has_next: bool,
        next_cursor: str | None,
    ) -> dict:
        return make_alert_page(
            [],
            has_next,
            next_cursor,
            fetch_id=fetch_id,
            page_no=page_no,
            request_cursor=request_cursor,
        )

    responses = [
        *(make_page(fetch_id, 1, None, True, "c1") for fetch_id in range(1, 6)),
        make_page(1, 2, "c1", False, None),
        {**make_page(2, 2, "c1", False, None), "http_status": 500},
        make_page(3, 3, "c2", False, None),
        make_page(4, 2, "wrong", False, None),
        make_page(5, 2, "c1", True, ""),
        make_page(6, 1, None, False, None),
        make_page(6, 3, "c2", False, None),
        make_page(7, 2, "c1", False, None),
    ]
    assert run("response_resume_points", api_responses=responses) == [
        (2, "alerts", 2, "c1", 1, "unfinished"),
        (3, "alerts", 2, "c1", 0, "missing-page"),
        (4, "alerts", 2, "c1", 1, "cursor-mismatch"),
        (5, "alerts", 2, "c1", 1, "no-cursor"),
        (6, "alerts", 1, "", 1, "stray-pages"),
        (7, "alerts", 1, "", 0, "missing-page"),
    ]


def test_retries_are_summarized_by_the_first_failure(run):
    failed_responses = [
        make_alert_page([], fetch_id=fetch_id, http_status=503)
        for fetch_id in (1, 1, 2)
    ]
    responses = [
        *failed_responses,
        make_alert_page([], fetch_id=1),
        make_alert_page([], fetch_id=3),
    ]
    assert run("response_retry_summary", api_responses=responses) == [
        ("alerts", "http-error", 2, 1, 4, 3),
        ("alerts", "ok", 1, 1, 1, 1),
    ]


def test_failed_slices_and_unfetched_subslices_are_reported_missing(run):
    def make_detail_response(
        start_minute: int, end_minute: int, omitted: int = 0, **columns
    ) -> dict:
        bounds = {
            "slice_start_ms": start_minute * MINUTE,
            "slice_end_ms": end_minute * MINUTE,
        }
        return make_tabular_response(
            "detail", ["agent.uuid"], [], omitted, **bounds, **columns
        )

    responses = [
        make_detail_response(0, 2, omitted=5),
        make_detail_response(0, 1, omitted=5),
        make_detail_response(2, 4, http_status=500),
    ]
    assert run("report_missing_slices", api_responses=responses) == [
        (1, MINUTE, 2 * MINUTE, "never-fetched"),
        (1, 2 * MINUTE, 4 * MINUTE, "failed"),
    ]
