"""Verify that alerts reported as resolved by the console remain resolved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import first_matching_label, present
from watchfloor.operators.joins import skew_join
from watchfloor.plans.alerts import answers
from watchfloor.plans.alerts.request import RESOLVED
from watchfloor.plans.responses.alert_pages import extract_valid_nodes
from watchfloor.plans.responses.gate import parse_responses
from watchfloor.sources.scratch import materialize


def verify_alert_resolutions(
    action_responses: DataFrame, api_responses: DataFrame
) -> DataFrame:
    """Return each alert's latest status in pages fetched after its last confirmed status update.

    `verify_state` is `unseen` if no such page has a status for the alert, `resolved` if the latest
    status is resolved, `reopened` if only an earlier one is, and `still-open` otherwise.
    """
    updated_ids = answers.ids_with_result(
        answers.actions_with_id(F.lit(answers.STATUS_ACTION)), "success"
    )
    confirmed_updates = materialize(
        action_responses.filter(~answers.is_rejected())
        .select(
            "received_at",
            F.explode(F.array_intersect(updated_ids, "alert_ids")).alias("alert_id"),
        )
        .groupBy("alert_id")
        .agg(F.max("received_at").alias("confirmed_at"))
    )
    status_history = (
        extract_valid_nodes(parse_responses(api_responses, "alerts"))
        .withColumn("status", F.col("node")["status"])
        .filter(present("status"))
        .drop("node")
    )
    latest_statuses = (
        skew_join(status_history, confirmed_updates, ["alert_id"])
        .filter(F.col("received_at") > F.col("confirmed_at"))
        .groupBy("alert_id")
        .agg(
            F.max(F.struct("received_at", "response_id", "place", "status")).alias(
                "last"
            ),
            F.bool_or(F.col("status") == RESOLVED).alias("was_resolved"),
        )
    )
    state_conditions = {
        "unseen": F.col("last").isNull(),
        "resolved": F.col("last.status") == RESOLVED,
        "reopened": F.col("was_resolved"),
    }
    return confirmed_updates.join(latest_statuses, "alert_id", "left").select(
        "alert_id",
        "confirmed_at",
        F.col("last.status").alias("seen_status"),
        F.col("last.received_at").alias("seen_at"),
        first_matching_label(state_conditions, "still-open").alias("verify_state"),
    )
