"""Tests for writing, quarantining and upserting raw API responses. All payloads are synthetic."""

import json
import re

import pytest

from tests.support import (
    SHA1_A,
    at,
    to_multiset,
    get_physical_plan,
    read_csv_folder,
    read_json_lines,
    table,
    to_sorted_tuples,
)
from watchfloor.plans.blocklist.entries import open_blocklist_table
from watchfloor.plans.responses.alert_pages import (
    report_alert_pages,
    upsert_alert_pages,
)
from watchfloor.plans.responses.chains import get_pagination_states
from watchfloor.plans.responses.container_report import (
    report_from_pages,
    report_from_tables,
)
from watchfloor.plans.responses.gate import write_validated_responses
from watchfloor.plans.responses.list_pages import upsert_blocklist_pages
from watchfloor.sources.keyed_table import KeyedTable


def response(kind: str, body: dict, **columns) -> dict:
    return {"api_kind": kind, "body": json.dumps(body), **columns}


def make_tabular_response(
    kind: str, names: list[str], values: list, omitted: int = 0, **columns
) -> dict:
    header = [{"name": name} for name in names]
    body = {
        "status": "success",
        "columns": header,
        "values": values,
        "omittedEvents": omitted,
    }
    return response(kind, body, **columns)


def make_alert_page(
    nodes: list, more: bool = False, cursor: str | None = None, **columns
) -> dict:
    page = {"pageInfo": {"hasNextPage": more, "endCursor": cursor}}
    edges = [{"node": node} for node in nodes]
    return response("alerts", {"data": {"alerts": {**page, "edges": edges}}}, **columns)


COUNTS_RESPONSE = make_tabular_response(
    "counts", ["eventCount", "agent.uuid"], [[1, "a"], [2.0, "a"], [3, None]]
)


def test_validation_quarantines_rejected_responses_with_reason(spark, tmp_path):
    error_response = response(
        "blocklist", {"errors": [{"detail": "denied"}], "data": []}
    )
    responses_df = table(
        spark, "api_responses", [response("blocklist", {"errors": []}), error_response]
    )
    folder = write_validated_responses(responses_df, str(tmp_path)).folder
    valid_df, rejected_df = (
        spark.read.parquet(f"{folder}/gate={name}") for name in ("good", "rejected")
    )
    assert to_sorted_tuples(valid_df, "response_id", "item_count") == [(1, 0)]
    assert to_sorted_tuples(rejected_df, "gate_result", "body") == [
        ("api-errors", error_response["body"])
    ]


def test_pagination_state_follows_api_specific_rules(spark):
    responses = [
        make_alert_page([], more=True, cursor="c1", fetch_id=1),
        make_alert_page([], fetch_id=1, page_no=2, request_cursor="c1"),
        make_alert_page([], more=True, fetch_id=2),
        response("events", {"matches": [], "continuationToken": "stale"}, fetch_id=3),
        response("events", {"matches": [{}]}, fetch_id=4),
        response("blocklist", {}, fetch_id=5, request_cursor="unexpected"),
        response("indicators", {}, fetch_id=6, page_no=2),
    ]
    states = to_sorted_tuples(
        get_pagination_states(table(spark, "api_responses", responses)),
        "fetch_id",
        "chain_state",
    )
    expected = "complete unfinished complete unfinished cursor-mismatch missing-page"
    assert [state for _, state in states] == expected.split()


def test_top_level_field_takes_precedence_even_when_null(spark, tmp_path, caplog):
    base_event = {"attributes": {"agent.uuid": "a"}}
    events = [base_event, {**base_event, "agent.uuid": None}]
    responses = [
        COUNTS_RESPONSE,
        response("events", {"matches": events}),
        response("events", {"status": "error/server"}),
        response("events", {"matches": events}, run_id=2),
    ]
    report_df, folder = report_from_pages(
        table(spark, "api_responses", responses), str(tmp_path)
    )

    assert to_sorted_tuples(report_df, "item_no", "agent_uuid", "event_count") == [
        (1, "a", "2.0"),
        (2, "", "3"),
    ]
    assert "k8sCluster.podName" in read_csv_folder(f"{folder}/report")[0]
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder}/quarantine/responses"), "response_id"
    ) == [(3,)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder}/quarantine/runs_without_counts")
    ) == [(2, 1)]
    assert "blank in 1 runs" in caplog.text


def test_truncated_slice_is_superseded_by_its_subslices(spark, tmp_path):
    def make_detail(start_ms: int, end_ms: int, omitted: int) -> dict:
        bounds = {"slice_start_ms": start_ms, "slice_end_ms": end_ms}
        return make_tabular_response(
            "detail", ["agent.uuid"], [["a"]], omitted, **bounds
        )

    responses = [
        COUNTS_RESPONSE,
        make_detail(0, 120_000, 9),
        make_detail(0, 60_000, 0),
        make_detail(60_000, 120_000, 8),
    ]
    report_df, folder = report_from_tables(
        table(spark, "api_responses", responses), str(tmp_path)
    )
    assert to_sorted_tuples(report_df, "response_id", "truncated") == [
        (3, False),
        (4, True),
    ]
    manifest = {"run_id": 1, "slices": 2, "truncated_slices": 1, "omitted_rows": 8}
    assert read_json_lines(f"{folder}/run_manifests") == [manifest]


def test_alerts_are_numbered_across_pages(spark, tmp_path):
    responses = [
        make_alert_page([{"id": "c"}], fetch_id=1, page_no=1200),
        make_alert_page([{"id": "superseded"}], fetch_id=1),
        make_alert_page([{"id": "a"}, None, {}, {"id": "b"}], fetch_id=1),
    ]
    folder = report_alert_pages(
        table(spark, "api_responses", responses), str(tmp_path)
    ).folder
    _, records = read_csv_folder(f"{folder}/report")
    assert [record[1:3] for record in records] == [("1", "a"), ("2", "b"), ("3", "c")]


def test_alert_upsert_distinguishes_null_from_missing_and_is_idempotent(
    spark, tmp_path
):
    initial_df = table(spark, "alerts", [{"alert_name": "kept", "severity": "cleared"}])
    target_table = KeyedTable.working_copy(
        initial_df, str(tmp_path / "table"), ["alert_id"]
    )
    nodes = [{"id": "alert-001", "severity": None}, {"id": "new"}, {"name": "no id"}]
    responses_df = table(spark, "api_responses", [make_alert_page(nodes)])

    folder = upsert_alert_pages(target_table, responses_df, str(tmp_path)).folder
    assert upsert_alert_pages(target_table, responses_df, str(tmp_path)).rows.isEmpty()
    assert to_sorted_tuples(
        target_table.read(), "alert_id", "alert_name", "severity", "account_id"
    ) == [
        ("alert-001", "kept", None, "account"),
        ("new", None, None, None),
    ]
    assert spark.read.parquet(f"{folder}/quarantine/nodes_without_id").count() == 1


def test_blocklist_upsert_replaces_whole_entries_and_is_idempotent(spark, tmp_path):
    initial_df = table(spark, "blocklist", [{"user_name": "dropped"}])
    target_table = open_blocklist_table(initial_df, str(tmp_path / "table"))
    entry = {
        "id": "entry-1",
        "type": "black_hash",
        "osType": "linux",
        "scopeId": "site",
    }
    items = [
        {**entry, "value": SHA1_A, "createdAt": "2026-03-02T00:00:00Z"},
        {**entry, "id": ""},
    ]
    responses_df = table(
        spark, "api_responses", [response("blocklist", {"data": items})]
    )

    folder = upsert_blocklist_pages(target_table, responses_df, str(tmp_path)).folder
    first_result = to_multiset(target_table.read())
    upsert_blocklist_pages(target_table, responses_df, str(tmp_path))
    assert to_multiset(target_table.read()) == first_result
    assert to_sorted_tuples(
        target_table.read(), "sha1_value", "created_at", "user_name"
    ) == [(SHA1_A, at(), None)]
    assert spark.read.parquet(f"{folder}/quarantine/incomplete_items").count() == 1


@pytest.mark.parametrize(
    "report", [report_from_pages, report_from_tables, report_alert_pages]
)
def test_reports_scan_staged_pages_without_shuffle(spark, report):
    responses = [
        COUNTS_RESPONSE,
        make_alert_page([{"id": "a"}]),
        make_tabular_response("detail", ["agent.uuid"], [["a"]]),
    ]
    plan = get_physical_plan(report(table(spark, "api_responses", responses)).rows)
    assert re.search(r"FileScan parquet \[[^]]*doc#", plan)
    assert "Exchange hashpartitioning" not in plan
