"""Tests that evaluate the models on held-out data."""

import pytest

from tests.support import at, to_sorted_tuples, write_tables
from watchfloor.plans.models.queries import (
    alert_false_positive_model,
    endpoint_type_model,
)


def test_false_positive_model_meets_auc_threshold(spark, sample_dir):
    predictions = to_sorted_tuples(
        alert_false_positive_model(spark, sample_dir), "is_spurious", "spurious_score"
    )
    fp_scores = [score for label, score in predictions if label is True]
    tp_scores = [score for label, score in predictions if label is False]
    u_statistic = sum(
        (fp > tp) + (fp == tp) / 2 for fp in fp_scores for tp in tp_scores
    )
    assert u_statistic / (len(fp_scores) * len(tp_scores)) >= 0.85
    assert all(0 <= score <= 1 for _, score in predictions)


@pytest.mark.parametrize(
    "verdicts", [[], ["FALSE_POSITIVE"], ["FALSE_POSITIVE", "TRUE_POSITIVE"]]
)
def test_alerts_are_scored_with_any_history_and_no_label_leakage(
    spark, tmp_path, verdicts
):
    training_alerts = [
        {"detected_at": at(days=-1), "analyst_verdict": verdict} for verdict in verdicts
    ]
    unseen_features = {"alert_name": "never seen", "detection_product": None}
    new_alerts = [
        {
            **unseen_features,
            "detected_at": at(),
            "analyst_verdict": "TRUE_POSITIVE",
            "notes": ["real"],
        },
        {
            **unseen_features,
            "analyst_verdict": "false_positive",
            "alert_status": "RESOLVED",
        },
    ]
    scored_df = alert_false_positive_model(
        spark, write_tables(tmp_path, alerts=training_alerts + new_alerts)
    )
    (first_label, first_score), (second_label, second_score) = to_sorted_tuples(
        scored_df, "is_spurious", "spurious_score"
    )
    assert (first_label, second_label) == (None, False)
    assert 0 < first_score == second_score < 1


def test_endpoint_type_model_meets_holdout_accuracy_threshold(spark, sample_dir):
    holdout_df = endpoint_type_model(spark, sample_dir).filter(
        "held_out AND known_type IS NOT NULL"
    )
    pairs = to_sorted_tuples(holdout_df, "known_type", "predicted_type")
    assert len(pairs) >= 20
    assert sum(label == prediction for label, prediction in pairs) >= 0.8 * len(pairs)


@pytest.mark.parametrize(("reported", "learned"), [("Server", "server"), ("", None)])
def test_endpoint_type_model_predicts_only_training_labels(
    spark, tmp_path, reported, learned
):
    events = [
        {"agent_uuid": "0-held", "endpoint_type": "Laptop"},
        {"agent_uuid": "0-held", "endpoint_type": "desktop", "event_type": None},
        {"agent_uuid": "trainer", "endpoint_type": reported},
        {"agent_uuid": ""},
    ]
    assert to_sorted_tuples(
        endpoint_type_model(spark, write_tables(tmp_path, telemetry=events))
    ) == [
        ("0-held", "desktop", True, learned),
        ("trainer", learned, False, learned),
    ]
