"""Replay saved bulk resolves with sequential semantics in a single pass over the alerts.

A request's effect on an alert depends only on that alert, so each alert is joined to the requests
for its scopes, which are then applied in order with a per-row array aggregation.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import null_to_empty_array
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.joins import prepare_lookup, skew_join
from watchfloor.plans.alerts.request import SCOPE_ID_COLUMNS
from watchfloor.plans.alerts.saved_requests import (
    validate_requests,
    plan_updates,
    explode_scopes,
    matches_expected_values,
)
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult, write_csv_with_counts
from watchfloor.sources.scratch import materialize, run_folder

log = logging.getLogger(__name__)

_STATE_COLUMNS = ("alert_status", "analyst_verdict", "notes", "request_count")


def replay_resolves(
    requests: DataFrame, alerts: DataFrame, out_dir: str | None = None
) -> JobResult:
    """Apply the requests in ascending id order, and write the alerts with their `request_count`.

    Requests that fail validation are written to `skipped_requests` and do not fail the job.
    """
    folder = run_folder(alerts.sparkSession, "replayed_resolves", out_dir)
    validated = materialize(validate_requests(requests))
    path = f"{folder}/skipped_requests"
    num_skipped, _ = write_csv_with_counts(
        validated.select("request_id", "problem").dropna(), path
    )
    if num_skipped:
        log.warning("%d requests were skipped; see %s", num_skipped, path)

    step = F.struct("request_id", "wanted", "new_status", "new_verdict", "new_note")
    by_scope = explode_scopes(plan_updates(validated)).groupBy("scope_type", "scope_id")
    steps_lookup = prepare_lookup(by_scope.agg(F.collect_list(step).alias("steps")))
    joined = alerts
    for scope_type, name in SCOPE_ID_COLUMNS.items():
        scope_steps = steps_lookup.filter(F.col("scope_type") == scope_type).drop(
            "scope_type"
        )
        joined = skew_join(
            joined, scope_steps.toDF(name, f"steps_of_{name}"), [name], "left"
        )

    steps = F.concat(
        *(null_to_empty_array(f"steps_of_{name}") for name in SCOPE_ID_COLUMNS.values())
    )
    initial_state = _state(*map(F.col, _STATE_COLUMNS[:-1]), F.lit(0).cast("bigint"))
    replayed = with_expensive_column(
        joined, "after", F.aggregate(F.sort_array(steps), initial_state, _apply_step)
    )
    updated = replayed.withColumns(
        {name: F.col("after")[name] for name in _STATE_COLUMNS}
    )
    table = KeyedTable(alerts.sparkSession, f"{folder}/alerts", ["alert_id"])
    return JobResult(
        table.replace(updated.select(*alerts.columns, "request_count")), folder
    )


def _state(*values: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in zip(_STATE_COLUMNS, values)))


def _apply_step(before: Column, step: Column) -> Column:
    status, verdict, notes, count = (before[name] for name in _STATE_COLUMNS)
    updated_notes = F.concat(null_to_empty_array(notes), F.array(step["new_note"]))
    after = _state(
        F.coalesce(step["new_status"], status),
        F.coalesce(step["new_verdict"], verdict),
        F.when(step["new_note"].isNull(), notes).otherwise(updated_notes),
        count + 1,
    )
    matches = matches_expected_values(
        step["wanted"], alert_status=status, analyst_verdict=verdict
    )
    return F.when(matches, after).otherwise(before)
