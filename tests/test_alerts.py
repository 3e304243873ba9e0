"""Tests for bulk alert resolution: validation, filters, reports, merges and checkpoint recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    at,
    get_physical_plan,
    read_csv_folder,
    read_json,
    table,
    to_sorted_tuples,
    write_tables,
)
from watchfloor.errors import InvalidRequest
from watchfloor.plans.alerts import batches
from watchfloor.plans.alerts.batches import CHECKPOINT_FILE, BatchRun
from watchfloor.plans.alerts.clauses import (
    equality_clause,
    filter_condition,
    parse_clause_file,
    parse_shorthand,
)
from watchfloor.plans.alerts.fields import parse_field_list
from watchfloor.plans.alerts.queries import (
    alerts_raw_operator_filter,
    alerts_resolve_replay,
    alerts_saved_filters,
)
from watchfloor.plans.alerts.request import ResolveRequest
from watchfloor.plans.alerts.resolve import bulk_resolve, merge_resolve
from watchfloor.sources.keyed_table import KeyedTable

IDS = GOOD, BAD, PASSED, UNHEARD, REFUSED = [f"alert-00{n}" for n in range(1, 6)]
OUTCOMES = ["resolved", "failed", "skipped", "unknown", "unknown"]
REQUEST = ResolveRequest(
    "ACCOUNT",
    ["account"],
    clauses=[equality_clause("status", "NEW")],
    status="RESOLVED",
)
IS_LOW = equality_clause("severity", "Low")
VARIED_ALERTS = [
    {"alert_name": "Burst of Logons", "severity": "High", "detected_at": at()},
    {"alert_name": "Odd ticket", "severity": "Low", "detected_at": at(hours=1)},
    {
        "severity": "Critical",
        "analyst_verdict": "FALSE_POSITIVE",
        "asset": {"endpoint_name": "desk"},
    },
    {
        "alert_name": "",
        "analyst_verdict": "TRUE_POSITIVE_CONTAINED",
        "notes": ["seen", "5% done"],
    },
]


@pytest.fixture
def alerts(spark):
    return table(
        spark, "alerts", [{}] * 5 + [{"alert_status": "new"}, {"account_id": "other"}]
    )


@pytest.fixture
def responses(spark):
    actions = [
        {
            "action_id": "statusUpdate",
            "success_ids": [GOOD, BAD, REFUSED],
            "skip_ids": [PASSED],
        },
        {"action_id": "addNote", "success_ids": [GOOD, PASSED], "failure_ids": [BAD]},
    ]
    error_response = {
        "result_type": "TriggerActionsError",
        "error_messages": ["too many", "try later"],
    }
    response_rows = [
        {"alert_ids": [GOOD, BAD, PASSED, UNHEARD], "actions": actions},
        {"alert_ids": [GOOD, REFUSED], **error_response},
    ]
    return table(spark, "action_responses", response_rows)


@pytest.mark.parametrize(
    "change",
    [
        {"scope_type": "TENANT"},
        {"scope_ids": []},
        {"clauses": []},
        {"status": None},
        {"status": "RESOLVED } x"},
        {"verdict": "1st"},
        {"batch_size": 0},
    ],
)
def test_rejects_unsafe_requests(change):
    with pytest.raises(InvalidRequest):
        replace(REQUEST, **change)


def test_shorthand_splits_on_first_equals_sign():
    assert parse_shorthand(" name = a=b") == equality_clause("name", " a=b")
    for text in ("name", " =x"):
        with pytest.raises(InvalidRequest):
            parse_shorthand(text)


def test_field_list_always_includes_id():
    assert parse_field_list(" severity,,name ,severity") == ("id", "severity", "name")
    assert parse_field_list("name,id") == ("name", "id")


@pytest.mark.parametrize(
    ("clause", "matched"),
    [
        ({"fieldId": "severity", "stringIn": {"values": ["Low", "High"]}}, [1, 2]),
        ({"fieldId": "severity", "stringIn": {"values": []}}, []),
        ({"fieldId": "name", "match": {"value": "LOGON"}}, [1]),
        (
            {
                "fieldId": "name",
                "stringEndsWith": {"value": "ticket"},
                "isNegated": True,
            },
            [1, 3, 4],
        ),
        (
            {
                "fieldId": "detectedAt",
                "dateTimeRange": {"start": 0, "end": 1772413200000},
            },
            [1],
        ),
        ({"fieldId": "detectedAt", "dateTimeRange": {"end": 10**30}}, [1, 2]),
        ({"or": [equality_clause("name", ""), {"and": [IS_LOW]}]}, [2, 4]),
        ({**IS_LOW, "isNegated": False}, [2]),
        (equality_clause("asset.endpoint_name", "desk"), [3]),
        ({"fieldId": "notes", "stringStartsWith": {"value": "5%"}}, [4]),
    ],
)
def test_clause_operators(spark, clause, matched):
    result_df = table(spark, "alerts", VARIED_ALERTS).filter(filter_condition([clause]))
    assert to_sorted_tuples(result_df, "alert_id") == [(IDS[n - 1],) for n in matched]


@pytest.mark.parametrize(
    "text",
    [
        "[",
        "{}",
        "[null]",
        '[{"fieldId": "colour", "stringEqual": {"value": "red"}}]',
        '[{"fieldId": "name", "soundsLike": {"value": "x"}}]',
        '[{"fieldId": "name", "stringEqual": {"value": 1}}]',
        '[{"fieldId": "detectedAt", "dateTimeRange": {"from": 1}}]',
        '[{"or": {}}]',
        '[{"and": []}]',
        '[{"fieldId": "name", "stringIn": {"value": "x"}}]',
        '[{"fieldId": "detectedAt", "dateTimeRange": {"start": true}}]',
        *(json.dumps([{**IS_LOW, "isNegated": flag}]) for flag in ("true", 1, None)),
        json.dumps([{"or": [IS_LOW], "isNegated": True}]),
    ],
)
def test_rejects_invalid_clause_files(spark, text):
    with pytest.raises(InvalidRequest):
        filter_condition(parse_clause_file(text))


def test_invalid_saved_clause_file_does_not_block_other_requests(spark, tmp_path):
    not_low_clauses = [{**IS_LOW, "isNegated": True}]
    nested_clauses = [
        {
            "or": [
                {"fieldId": "name", "match": {"value": "odd"}},
                equality_clause("id", GOOD),
            ]
        }
    ]
    requests = [
        {
            "filter_json": json.dumps(not_low_clauses),
            "scope_ids": ["account", "account"],
        },
        {"filter_json": json.dumps(nested_clauses)},
        {"filter_json": json.dumps(nested_clauses), "scope_ids": ["other"]},
        {"filter_json": json.dumps(nested_clauses), "do_resolve": False},
        {"filter_json": '[{"fieldId": "name", "soundsLike": {}}]'},
        {"filter_json": "[]"},
    ]
    data_dir = write_tables(tmp_path, alerts=VARIED_ALERTS, resolve_requests=requests)
    result_df = alerts_raw_operator_filter(spark, data_dir)
    assert to_sorted_tuples(
        result_df, "request_id", "alert_id", "needs_review", "problem"
    ) == [
        (1, IDS[0], True, None),
        (1, IDS[2], False, None),
        (1, IDS[3], True, None),
        (2, IDS[0], True, None),
        (2, IDS[1], False, None),
        (4, None, False, "no-action"),
        (5, None, False, "bad-filter"),
        (6, None, False, "no-filter"),
    ]


def test_saved_filters_return_matching_alerts_or_rejection_reason(spark, tmp_path):
    defaults = {"scope_type": "ACCOUNT", "scope_ids": ["account"], "match_all": False}
    requests = [
        {"filter_json": json.dumps([IS_LOW])},
        {"filter_json": json.dumps([{"or": [{**IS_LOW, "isNegated": "true"}]}])},
        {"filter_json": "[]"},
        {"filter_json": "[]", "match_all": True},
        {"filter_json": json.dumps([IS_LOW]), "scope_ids": []},
    ]
    requests = [
        {**defaults, "request_id": n, **row} for n, row in enumerate(requests, start=1)
    ]
    data_dir = write_tables(
        tmp_path, alerts=VARIED_ALERTS[:2], filter_requests=requests
    )
    assert to_sorted_tuples(alerts_saved_filters(spark, data_dir)) == [
        (1, IDS[1], None, None),
        (2, None, "bad-filter", "isNegated must be true or false, not 'true'"),
        (3, None, "no-filter", None),
        (4, IDS[0], None, None),
        (4, IDS[1], None, None),
        (5, None, "bad-scope", None),
    ]


def test_many_and_deeply_nested_filters_scan_alerts_once(spark, tmp_path):
    nested_clause = IS_LOW
    for _ in range(30):
        nested_clause = {
            "or": [equality_clause("name", "none"), {"and": [nested_clause, IS_LOW]}]
        }
    clauses = [
        nested_clause,
        *({"or": [equality_clause("name", f"name {n}"), IS_LOW]} for n in range(210)),
    ]
    defaults = {"scope_type": "ACCOUNT", "scope_ids": ["account"], "match_all": False}
    requests = [
        {**defaults, "request_id": n, "filter_json": json.dumps([clause])}
        for n, clause in enumerate(clauses)
    ]
    data_dir = write_tables(tmp_path, alerts=VARIED_ALERTS, filter_requests=requests)
    result_df = alerts_saved_filters(spark, data_dir)
    assert get_physical_plan(result_df).count("alerts.parquet") == 1
    assert to_sorted_tuples(result_df, "request_id", "alert_id") == [
        (n, IDS[1]) for n in range(len(clauses))
    ]


def test_replayed_requests_see_earlier_updates(shuffling_spark, tmp_path):
    site_request = {
        "scope_type": "SITE",
        "scope_ids": ["site", "site"],
        "do_resolve": False,
    }
    requests = [
        {
            "request_id": 4,
            "status_filter": "NEW",
            "do_resolve": False,
            "note": "still new",
        },
        {
            "request_id": 1,
            **site_request,
            "status_filter": "NEW",
            "set_status": "IN_PROGRESS",
        },
        {
            "request_id": 2,
            "status_filter": "IN_PROGRESS",
            "verdict": "BENIGN",
            "note": "done",
        },
        {"request_id": 3, "match_all": True, "batch_size": 0},
        {
            "request_id": 5,
            **site_request,
            "filters": ["analystVerdict=BENIGN"],
            "note": "done",
        },
    ]
    alert_rows = [{"site_id": "site", "notes": ["old"]}, {}]
    alert_rows += [{"alert_status": None}, {"account_id": None}]
    data_dir = write_tables(
        tmp_path / "data", alerts=alert_rows, resolve_requests=requests
    )
    assert to_sorted_tuples(
        alerts_resolve_replay(shuffling_spark, data_dir, str(tmp_path / "out"))
    ) == [
        (IDS[0], "RESOLVED", "BENIGN", 3, "done", 3),
        (IDS[1], "NEW", None, 1, "still new", 1),
        (IDS[2], None, None, 0, None, 0),
        (IDS[3], "NEW", None, 0, None, 0),
    ]
    assert read_csv_folder(tmp_path / "out")[1] == [("3", "bad-batch")]


def test_dry_run_overrides_apply(alerts, responses, tmp_path):
    request = replace(REQUEST, status="IN_PROGRESS", fields=("status", "id"))
    options = {
        "responses": responses,
        "apply": True,
        "dry_run": True,
        "out_dir": str(tmp_path),
    }
    folder = Path(bulk_resolve(alerts, request, **options).folder)
    expected = [("NEW", alert_id, "would-in_progress") for alert_id in IDS]
    assert read_csv_folder(folder / "report") == (["status", "id", "outcome"], expected)
    manifest = read_json(folder / "manifest.json")
    assert (manifest["dryRun"], manifest["totals"]) == (True, {"matched": 5})
    assert manifest["filters"] == request.clauses


def test_writes_report_when_no_alerts_match(alerts, tmp_path):
    request = replace(REQUEST, scope_ids=["nowhere"])
    folder = Path(bulk_resolve(alerts, request, out_dir=str(tmp_path)).folder)
    assert read_csv_folder(folder / "report") == ([*request.fields, "outcome"], [])
    assert read_json(folder / "manifest.json")["totals"] == {"matched": 0}


def test_unknown_field_error_lists_valid_fields(alerts):
    with pytest.raises(InvalidRequest, match="colour.*detectionProduct.*notes"):
        bulk_resolve(alerts, replace(REQUEST, fields=("id", "colour")))


def test_outcome_precedence_is_failure_then_skip_then_success(
    alerts, responses, tmp_path
):
    result = bulk_resolve(
        alerts, REQUEST, responses=responses, apply=True, out_dir=str(tmp_path)
    )
    assert to_sorted_tuples(result.rows, "alert_id", "outcome") == list(
        zip(IDS, OUTCOMES)
    )
    totals = read_json(f"{result.folder}/manifest.json")["totals"]
    assert totals == {
        "matched": 5,
        "failed": 1,
        "resolved": 1,
        "skipped": 1,
        "unknown": 2,
    }
    _, rejected_batches = read_csv_folder(f"{result.folder}/refused_batches")
    assert rejected_batches == [("2", "1", "2", "2", "too many; try later")]


def test_merge_applies_confirmed_actions_idempotently(alerts, responses, tmp_path):
    target_table = KeyedTable.working_copy(alerts, str(tmp_path), ["alert_id"])
    request = replace(REQUEST, note='a "note"')
    merge_resolve(target_table, request, responses)
    assert merge_resolve(target_table, request, responses).isEmpty()

    rows = sorted(target_table.read().collect())
    assert [(row.alert_status, row.notes) for row in rows[:3]] == [
        ("RESOLVED", ['a "note"']),
        ("RESOLVED", None),
        ("NEW", ['a "note"']),
    ]
    assert rows[3:] == sorted(alerts.collect())[3:]


def test_interrupted_run_resumes_and_keeps_earlier_outcomes(
    alerts, responses, tmp_path
):
    request = replace(REQUEST, batch_size=2)
    interrupted_run = BatchRun(request.match(alerts), request, str(tmp_path))
    interrupted_run.advance(responses, up_to=1)
    with pytest.raises(InvalidRequest, match="1 of 3"):
        interrupted_run.finish()

    resumed_run = BatchRun(request.match(alerts), request, str(tmp_path))
    resumed_run.advance(responses.limit(0), batches_per_step=1)
    result = resumed_run.finish()
    expected_outcomes = ["resolved", "failed", "unknown", "unknown", "unknown"]
    assert to_sorted_tuples(result.rows) == list(
        zip(IDS, [1, 1, 2, 2, 3], [1, 1, 2, 2, 2], expected_outcomes)
    )
    assert [
        record[-1] for record in read_csv_folder(result.folder)[1]
    ] == expected_outcomes
    assert not (tmp_path / CHECKPOINT_FILE).exists()


def test_failed_run_keeps_completed_batches(alerts, responses, tmp_path, monkeypatch):
    request = replace(REQUEST, batch_size=2)
    successful_calls = iter([batches.with_outcomes] * 2)
    monkeypatch.setattr(
        batches, "with_outcomes", lambda *args: next(successful_calls)(*args)
    )
    with pytest.raises(StopIteration):
        BatchRun(request.match(alerts), request, str(tmp_path)).advance(responses)
    assert BatchRun(request.match(alerts), request, str(tmp_path)).finished_batches == 2


def test_checkpoint_is_ignored_when_alerts_or_request_change(
    alerts, responses, tmp_path
):
    matched_df = REQUEST.match(alerts)
    folder = str(tmp_path)
    BatchRun(matched_df, REQUEST, folder).advance(responses)
    other_alerts_df = alerts.filter("alert_id > 'alert-002'")
    assert BatchRun(matched_df, REQUEST, folder).finished_batches == 1
    assert BatchRun(other_alerts_df, REQUEST, folder).finished_batches == 0
    assert (
        BatchRun(matched_df, replace(REQUEST, batch_size=9), folder).finished_batches
        == 0
    )
