"""Predefined alert queries over the tables in `data_dir`.

Queries that write output create a new folder under `out_dir`, which defaults to the session's
output folder. Input tables are never modified.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.arrays import item_count
from watchfloor.functions.text import present
from watchfloor.plans.alerts import answers, saved_requests
from watchfloor.plans.alerts.batches import BatchRun
from watchfloor.plans.alerts.clause_files import match_clause_files
from watchfloor.plans.alerts.clauses import equality_clause, filter_condition
from watchfloor.plans.alerts.context import get_container_context
from watchfloor.plans.alerts.fields import parse_field_list
from watchfloor.plans.alerts.floods import find_floods
from watchfloor.plans.alerts.replay import replay_resolves
from watchfloor.plans.alerts.request import RESOLVED, ResolveRequest, dry_run_outcome
from watchfloor.plans.alerts.resolve import (
    bulk_resolve,
    merge_resolve,
    write_rejected_batches,
)
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import run_folder
from watchfloor.sources.tables import load_table, load_tables

RESOLVE_NEW_IDENTITY_ALERTS = ResolveRequest(
    "ACCOUNT",
    every_scope=True,
    clauses=(
        equality_clause("detectionProduct", "Identity"),
        equality_clause("status", "NEW"),
    ),
    status=RESOLVED,
)
CLOSE_IDENTITY_FLOOD = replace(
    RESOLVE_NEW_IDENTITY_ALERTS,
    verdict="FALSE_POSITIVE_USER_ERROR",
    note='closed as "flood", in bulk',
)
NOTE_ALL_SITE_ALERTS = ResolveRequest(
    "SITE", every_scope=True, match_all=True, note="exported"
)

# Alerts that need manual review before being closed in bulk: true positives, and high or critical
# severity alerts that are not marked as false positives.
NEEDS_REVIEW = [
    {
        "or": [
            {
                "fieldId": "analystVerdict",
                "stringStartsWith": {"value": "TRUE_POSITIVE"},
            },
            {
                "and": [
                    {
                        "fieldId": "severity",
                        "stringIn": {"values": ["High", "Critical"]},
                    },
                    {
                        "fieldId": "analystVerdict",
                        "stringStartsWith": {"value": "FALSE_POSITIVE"},
                        "isNegated": True,
                    },
                ]
            },
        ]
    }
]


def alerts_resolve_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run a bulk resolve of all new Identity alerts."""
    alerts, scopes = load_tables(spark, data_dir, "alerts", "scopes")
    return bulk_resolve(
        alerts, RESOLVE_NEW_IDENTITY_ALERTS, scopes=scopes, out_dir=out_dir
    ).rows


def alerts_resolve_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a bulk resolve to all new Identity alerts, and report the outcome for each alert."""
    alerts, scopes, responses = _load_resolve_inputs(spark, data_dir)
    request = RESOLVE_NEW_IDENTITY_ALERTS
    return bulk_resolve(
        alerts, request, scopes=scopes, responses=responses, apply=True, out_dir=out_dir
    ).rows


def alerts_resolve_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close the Identity alert flood in a working copy of the alerts, and return the full table."""
    alerts, scopes, responses = _load_resolve_inputs(spark, data_dir)
    table = KeyedTable.working_copy(
        alerts, run_folder(spark, "alerts", out_dir), ["alert_id"]
    )
    changed = merge_resolve(table, CLOSE_IDENTITY_FLOOD, responses, scopes)
    change_flags = changed.select("alert_id", F.lit(True).alias("changed"))
    flagged_alerts = (
        table.read().join(change_flags, "alert_id", "left").fillna(False, ["changed"])
    )
    return _select_alert_states(flagged_alerts, "changed")


def alerts_resolve_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the saved bulk resolves in order, each on the prior result, and write the alerts."""
    requests, alerts = load_tables(spark, data_dir, "resolve_requests", "alerts")
    return _select_alert_states(
        replay_resolves(requests, alerts, out_dir).rows, "request_count"
    )


def alerts_resolve_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: stop after half of the batches, then resume from the checkpoint."""
    alerts, scopes, responses = _load_resolve_inputs(spark, data_dir)
    request = RESOLVE_NEW_IDENTITY_ALERTS
    folder = run_folder(spark, "batched_resolve", out_dir)
    first_run = BatchRun(request.match(alerts, scopes), request, folder)
    first_run.advance(responses, up_to=first_run.batch_count // 2)
    second_run = BatchRun(request.match(alerts, scopes), request, folder)
    second_run.advance(responses)
    return second_run.finish().rows


def alerts_export_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    field_list: str = " severity, asset,,notes ,name",
) -> DataFrame:
    """Export the given fields for all alerts in existing sites, with nested fields as JSON."""
    alerts, scopes = load_tables(spark, data_dir, "alerts", "scopes")
    request = replace(NOTE_ALL_SITE_ALERTS, fields=parse_field_list(field_list))
    return bulk_resolve(alerts, request, scopes=scopes, out_dir=out_dir).rows


def alerts_match_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run every saved bulk-resolve request against all alerts."""
    requests, alerts = load_tables(spark, data_dir, "resolve_requests", "alerts")
    rows = saved_requests.write_request_reports(requests, alerts, out_dir).rows
    return rows.select("request_id", "alert_id", "outcome")


def resolve_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every saved request, and count the alerts matched by each valid one."""
    requests, alerts = load_tables(spark, data_dir, "resolve_requests", "alerts")
    return saved_requests.audit_requests(requests, alerts)


def resolve_request_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts for which the saved requests set conflicting statuses or verdicts."""
    requests, alerts = load_tables(spark, data_dir, "resolve_requests", "alerts")
    return saved_requests.find_conflicts(requests, alerts)


def alerts_raw_operator_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run requests with a clause file, flagging rejections and matches that need review."""
    requests, alerts = load_tables(spark, data_dir, "resolve_requests", "alerts")
    clause_file_requests = requests.filter(present("filter_json"))
    validated = saved_requests.validate_requests(
        clause_file_requests, any_operator=True
    )
    filter_requests = validated.select(
        *(
            "request_id",
            "scope_type",
            "scope_ids",
            "filter_json",
            "match_all",
            "problem",
        ),
        dry_run_outcome(saved_requests.new_status()),
    )
    return match_clause_files(filter_requests, alerts).select(
        "request_id",
        "alert_id",
        F.when(F.col("problem").isNull(), F.col("outcome"))
        .otherwise("refused")
        .alias("outcome"),
        filter_condition(NEEDS_REVIEW).eqNullSafe(True).alias("needs_review"),
        "problem",
        "detail",
    )


def alerts_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts matched by each saved filter, or the reason the filter was rejected."""
    requests, alerts = load_tables(spark, data_dir, "filter_requests", "alerts")
    rows = match_clause_files(
        requests.withColumn("problem", F.lit(None).cast("string")), alerts
    )
    return rows.select("request_id", "alert_id", "problem", "detail")


def alert_action_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one audit row per action, result and alert, and write rejected batches separately."""
    responses = load_table(spark, data_dir, "action_responses")
    write_rejected_batches(responses, run_folder(spark, "action_results", out_dir))
    return answers.action_results(responses)


def alert_batch_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome counts, or the rejection, for each submitted batch."""
    return answers.count_batch_outcomes(load_table(spark, data_dir, "action_responses"))


def alert_run_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome counts for each bulk resolve, counting each alert once."""
    return answers.count_run_outcomes(load_table(spark, data_dir, "action_responses"))


def alerts_retry_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts to retry: open alerts that no batch has successfully handled."""
    return answers.find_alerts_to_retry(
        *load_tables(spark, data_dir, "alerts", "action_responses")
    )


def alert_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert floods per account and alert name, which are candidates for a bulk resolve."""
    return find_floods(load_table(spark, data_dir, "alerts"))


def alert_container_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its endpoint's latest container event in the hour before detection."""
    return get_container_context(*load_tables(spark, data_dir, "alerts", "telemetry"))


def _load_resolve_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "alerts", "scopes", "action_responses")


def _select_alert_states(alerts: DataFrame, extra_column: str) -> DataFrame:
    return alerts.select(
        "alert_id",
        "alert_status",
        "analyst_verdict",
        item_count("notes").alias("note_count"),
        F.try_element_at("notes", F.lit(-1)).alias("last_note"),
        extra_column,
    )
