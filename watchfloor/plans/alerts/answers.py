"""Process the console's responses to batches of alert actions.

The console reports success, failure and skip for each action separately. An alert's outcome is
its most severe result: `failed` if any action failed, else `skipped` if any was skipped, else
`resolved` if any succeeded. An alert that was sent but has no result is `unknown`, not assumed
resolved.

Batches are small, so their id arrays are compared within each row and only results are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import null_to_empty_array
from watchfloor.functions.text import (
    ColumnOrName,
    to_column,
    null_safe_equals,
    null_to_empty,
    format_counts,
)
from watchfloor.operators.columns import stack_records
from watchfloor.plans.alerts.request import RESOLVED

STATUS_ACTION = "statusUpdate"
VERDICT_ACTION = "analystVerdictUpdate"
NOTE_ACTION = "addNote"
RESULTS = ("success", "failure", "skip")
OUTCOMES = ("failed", "skipped", "resolved", "unknown")


def is_rejected() -> Column:
    """Return whether the console rejected the entire batch."""
    return null_safe_equals("result_type", "TriggerActionsError")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`."""
    return responses.dropDuplicates(["response_id"])


def explode_sent_alerts(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per response and distinct alert id sent, with the alert's `outcome`."""
    groups = stack_records(
        [{"outcome": name, "ids": ids} for name, ids in _ids_by_outcome().items()]
    )
    return (
        responses.select(
            *extra_cols,
            "response_id",
            "received_at",
            is_rejected().alias("refused"),
            groups,
        )
        .withColumn("alert_id", F.explode("ids"))
        .drop("ids")
    )


def latest_accepted_response() -> Column:
    """Aggregate `explode_sent_alerts` rows to the latest accepted response and its outcome."""
    return F.max(
        F.when(~F.col("refused"), F.struct("received_at", "response_id", "outcome"))
    )


def with_outcomes(alerts: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each alert's `outcome` from its latest accepted response, defaulting to `unknown`."""
    by_alert = explode_sent_alerts(responses.filter(~is_rejected())).groupBy("alert_id")
    outcomes = by_alert.agg(latest_accepted_response()["outcome"].alias("outcome"))
    return alerts.join(outcomes, "alert_id", "left").select(
        *alerts.columns, F.coalesce("outcome", F.lit("unknown")).alias("outcome")
    )


def ids_with_result(actions: ColumnOrName, result: str) -> Column:
    """Return the alert ids that any action lists under `result`: 'success', 'failure' or 'skip'."""
    id_arrays = F.array_compact(to_column(actions)[f"{result}_ids"])
    return null_to_empty_array(F.array_compact(F.flatten(id_arrays)))


def actions_with_id(action_id: Column) -> Column:
    """Return the response's actions that match `action_id`, treating their null ids as ''."""
    return F.filter(
        "actions", lambda action: null_to_empty(action["action_id"]) == action_id
    )


def action_results(responses: DataFrame) -> DataFrame:
    """Build the audit trail, with one row per response, action, result and alert.

    Rejected batches are excluded. `was_sent` is false when the console returned a result for an
    alert id that wasn't in the batch.
    """
    action_ids = F.transform(
        "actions", lambda action: null_to_empty(action["action_id"])
    )
    per_action = deduplicate_responses(responses.filter(~is_rejected())).withColumn(
        "action_id", F.explode(F.array_distinct(action_ids))
    )
    matching_actions = actions_with_id(F.col("action_id"))
    groups = [
        {
            "action_result": result,
            "was_sent": was_sent,
            "ids": set_op(ids_with_result(matching_actions, result), "alert_ids"),
        }
        for result in RESULTS
        for was_sent, set_op in ((True, F.array_intersect), (False, F.array_except))
    ]
    return per_action.select("response_id", "action_id", stack_records(groups)).select(
        "response_id",
        "action_id",
        "action_result",
        F.explode("ids").alias("alert_id"),
        "was_sent",
    )


def count_batch_outcomes(responses: DataFrame) -> DataFrame:
    """Build the progress log: outcome counts per batch, or error messages for rejected batches."""
    rejected = is_rejected()
    outcome_counts = format_counts(
        {name: F.size(ids) for name, ids in _ids_by_outcome().items()}
    )
    return responses.select(
        "response_id",
        "run_id",
        "batch_no",
        F.size(F.array_distinct("alert_ids")).cast("bigint").alias("alert_count"),
        rejected.alias("refused"),
        F.when(~rejected, outcome_counts).alias("tally"),
        F.when(rejected, null_to_empty(F.array_join("error_messages", "; "))).alias(
            "error_text"
        ),
    ).distinct()


def count_run_outcomes(responses: DataFrame) -> DataFrame:
    """Count outcomes per bulk resolve run, using each alert's latest accepted response in it."""
    outcome = F.coalesce(latest_accepted_response()["outcome"], F.lit("refused")).alias(
        "outcome"
    )
    per_alert = (
        explode_sent_alerts(responses, "run_id")
        .groupBy("run_id", "alert_id")
        .agg(outcome)
    )
    counts = {
        name: F.count_if(F.col("outcome") == name) for name in (*OUTCOMES, "refused")
    }
    return per_alert.groupBy("run_id").agg(
        F.count("*").alias("alert_count"), format_counts(counts).alias("tally")
    )


def refused_batches(responses: DataFrame) -> DataFrame:
    """Return the batches that the console rejected, with their error messages."""
    return count_batch_outcomes(responses.filter(is_rejected())).drop(
        "refused", "tally"
    )


def find_alerts_to_retry(alerts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the open alerts whose previous attempts failed, went unconfirmed or were rejected."""
    retryable = (
        explode_sent_alerts(deduplicate_responses(responses))
        .groupBy("alert_id")
        .agg(
            F.coalesce(latest_accepted_response()["outcome"], F.lit("refused")).alias(
                "outcome"
            ),
            F.count("*").alias("attempts"),
        )
        .filter(F.col("outcome").isin("failed", "unknown", "refused"))
    )
    open_alerts = alerts.filter(~null_safe_equals("alert_status", RESOLVED))
    return open_alerts.select("alert_id", "account_id", "alert_status").join(
        retryable, "alert_id"
    )


def _ids_by_outcome() -> dict[str, Column]:
    """Split a response's distinct sent alert ids into one array per outcome."""
    successes, failures, skips = (
        ids_with_result("actions", result) for result in RESULTS
    )
    return {
        "failed": F.array_intersect("alert_ids", failures),
        "skipped": F.array_except(F.array_intersect("alert_ids", skips), failures),
        "resolved": F.array_except(
            F.array_intersect("alert_ids", successes), F.concat(failures, skips)
        ),
        "unknown": F.array_except("alert_ids", F.concat(failures, skips, successes)),
    }
