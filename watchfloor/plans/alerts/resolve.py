"""Run a bulk resolve: report the matched alerts, and merge the changes into a stored table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.functions.arrays import null_to_empty_array
from watchfloor.operators.columns import stack_records
from watchfloor.plans.alerts import answers
from watchfloor.plans.alerts.fields import FIELD_NAMES, flatten_fields
from watchfloor.plans.alerts.request import ResolveRequest, dry_run_outcome
from watchfloor.session import run_concurrently
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult, write_manifest, write_csv_with_counts
from watchfloor.sources.scratch import materialize, run_folder

log = logging.getLogger(__name__)


def bulk_resolve(
    alerts: DataFrame,
    request: ResolveRequest,
    *,
    scopes: DataFrame | None = None,
    responses: DataFrame | None = None,
    apply: bool = False,
    dry_run: bool = False,
    out_dir: str | None = None,
) -> JobResult:
    """Write a CSV report with the outcome for each matched alert, plus a run manifest.

    Defaults to a dry run unless `apply` is set; `dry_run` takes precedence over `apply`. When
    applying, outcomes come from the console's `responses`. The report shows the alerts before any
    changes; use `merge_resolve` to update a stored table.
    """
    spark = alerts.sparkSession
    folder = run_folder(spark, "bulk_resolve", out_dir)
    matched = request.match(alerts, scopes).select(
        *flatten_fields(alerts, request.fields)
    )
    if dry_run or not apply:
        rows = matched.select(
            "*", dry_run_outcome(F.lit(request.status or None).cast("string"))
        )
        write_resolve_report(rows, request, folder, dry_run=True)
        return JobResult(rows, folder)
    if responses is None:
        raise InvalidRequest("applying a bulk resolve needs the console's responses")

    def write_report() -> DataFrame:
        rows = materialize(answers.with_outcomes(matched, responses))
        write_resolve_report(rows, request, folder, dry_run=False)
        return rows

    rows, _ = run_concurrently(
        spark, write_report, lambda: write_rejected_batches(responses, folder)
    )
    return JobResult(rows, folder)


def write_resolve_report(
    df: DataFrame, request: ResolveRequest, folder: str, dry_run: bool
) -> None:
    """Write the per-alert CSV and a manifest with totals collected during the same write."""
    outcomes = () if dry_run else answers.OUTCOMES
    total, counts = write_csv_with_counts(
        df, f"{folder}/report", FIELD_NAMES, "outcome", outcomes
    )
    manifest = {
        **request.describe(),
        "dryRun": dry_run,
        "totals": {"matched": total, **counts},
    }
    write_manifest(df.sparkSession, folder, manifest)


def write_rejected_batches(responses: DataFrame, folder: str) -> None:
    """Write rejected batches and their error messages to CSV, and log a warning if any exist."""
    path = f"{folder}/refused_batches"
    count, _ = write_csv_with_counts(answers.refused_batches(responses), path)
    if count:
        log.warning("the console refused %d batches; see %s", count, path)


def merge_resolve(
    table: KeyedTable,
    request: ResolveRequest,
    responses: DataFrame,
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Upsert the request's changes into the alerts table, and return the changed alerts.

    Actions can fail independently, so status, verdict and notes are each updated only where the
    console confirmed that action for a submitted alert id. The merge is idempotent.
    """
    alerts = table.read()
    targets = {}
    if request.status:
        targets["alert_status"] = answers.STATUS_ACTION, F.lit(request.status)
    if request.verdict:
        targets["analyst_verdict"] = answers.VERDICT_ACTION, F.lit(request.verdict)
    if request.note:
        new_notes = F.array_except(
            F.array(F.lit(request.note)), null_to_empty_array("notes")
        )
        targets["notes"] = answers.NOTE_ACTION, F.concat(
            null_to_empty_array("notes"), new_notes
        )

    confirmed = _confirmed_actions(
        responses, [action for action, _ in targets.values()]
    )
    updates = {
        name: F.when(F.col(action), value).otherwise(F.col(name))
        for name, (action, value) in targets.items()
    }
    new_state = F.struct(*(value.alias(name) for name, value in updates.items()))
    changed = (
        request.match(alerts, scopes)
        .join(confirmed, "alert_id")
        .filter(~new_state.eqNullSafe(F.struct(*updates)))
        .withColumns(updates)
    )
    return table.upsert(changed.select(*alerts.columns))


def _confirmed_actions(responses: DataFrame, action_ids: list[str]) -> DataFrame:
    """Return one row per alert, with a flag for each action that succeeded at least once."""
    successes = [
        {
            "action_id": name,
            "ids": answers.ids_with_result(
                answers.actions_with_id(F.lit(name)), "success"
            ),
        }
        for name in action_ids
    ]
    return (
        responses.filter(~answers.is_rejected())
        .select("alert_ids", stack_records(successes))
        .select(
            "action_id",
            F.explode(F.array_intersect("ids", "alert_ids")).alias("alert_id"),
        )
        .groupBy("alert_id")
        .agg(
            *(F.bool_or(F.col("action_id") == name).alias(name) for name in action_ids)
        )
    )
