"""Tests for outbox batching and delivery, using a fake console that writes each call to a file."""

import json
import os
import uuid

import pytest

from tests.support import read_json, table, to_sorted_tuples
from watchfloor.plans.alerts.saved_requests import audit_requests
from watchfloor.plans.outbox.batches import alert_changes, build_outbox
from watchfloor.plans.outbox.push import push_outbox


def test_outbox_and_audit_batch_counts_match_for_large_batches(spark):
    requests_df = table(
        spark, "resolve_requests", [{"match_all": True, "batch_size": 5000}]
    )
    alerts_df = table(spark, "alerts", [{}] * 2500)
    assert to_sorted_tuples(audit_requests(requests_df, alerts_df), "batch_count") == [
        (1,)
    ]
    outbox_df = build_outbox(alert_changes(requests_df, alerts_df))
    assert to_sorted_tuples(outbox_df.selectExpr("batch_no", "size(items)")) == [
        (1, 2500)
    ]


def test_push_preserves_committed_batches_after_worker_crash(spark, tmp_path):
    requests_df = table(
        spark, "resolve_requests", [{"match_all": True, "batch_size": 1}]
    )
    outbox_df = build_outbox(
        alert_changes(requests_df, table(spark, "alerts", [{}] * 3))
    )

    def crash_on_third_batch(batch: dict) -> None:
        if batch["batch_no"] == 3:
            os._exit(1)

    def always_fail(batch: dict) -> None:
        raise OSError("asked again")

    with pytest.raises(Exception, match="worker exited"):
        push_outbox(
            outbox_df,
            crash_on_third_batch,
            str(tmp_path),
            connections=1,
            batches_per_commit=2,
        )
    outcomes = to_sorted_tuples(
        push_outbox(outbox_df, always_fail, str(tmp_path), 1), "batch_no", "outcome"
    )
    assert outcomes == [(1, "sent"), (2, "sent"), (3, "failed")]


@pytest.mark.parametrize("failure", [TimeoutError, ValueError])
def test_second_push_retries_only_failed_batches(spark, tmp_path, failure):
    request = {"match_all": True, "batch_size": 2, "note": '"é"'}
    requests_df = table(spark, "resolve_requests", [request])
    outbox_df = build_outbox(
        alert_changes(requests_df, table(spark, "alerts", [{}] * 5))
    )
    calls_dir = tmp_path / "calls"
    ledger_dir = str(tmp_path / "ledger")
    calls_dir.mkdir()

    def record_batch(batch: dict) -> None:
        (calls_dir / uuid.uuid4().hex).write_text(json.dumps(batch))

    def fail_on_second_batch(batch: dict) -> None:
        if batch["batch_no"] == 2:
            raise failure("no answer")
        record_batch(batch)

    columns = ("batch_no", "item_count", "outcome", "detail")
    first_outcomes = to_sorted_tuples(
        push_outbox(outbox_df, fail_on_second_batch, ledger_dir, connections=2),
        *columns,
    )
    assert first_outcomes == [
        (1, 2, "sent", ""),
        (2, 2, "failed", "no answer"),
        (3, 1, "sent", ""),
    ]
    assert (
        to_sorted_tuples(
            push_outbox(outbox_df, record_batch, ledger_dir, connections=2), "outcome"
        )
        == [("sent",)] * 3
    )

    received = sorted(
        map(read_json, calls_dir.iterdir()), key=lambda batch: batch["batch_no"]
    )
    assert [item for batch in received for item in batch["items"]] == [
        f"alert-00{n}" for n in range(1, 6)
    ]
    assert json.loads(received[0]["options"])["note"] == '"é"'
