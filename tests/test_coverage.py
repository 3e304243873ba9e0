"""Tests for coverage probes, evidence export, diagnostic steps and container summaries."""

import pytest

from tests.support import (
    at,
    get_physical_plan,
    read_csv_folder,
    table,
    to_sorted_tuples,
)
from watchfloor.plans.containers.bursts import find_bursts
from watchfloor.plans.coverage import queries
from watchfloor.plans.coverage.evidence import write_evidence
from watchfloor.plans.coverage.ladder import DiagnosticStep, run_diagnostics
from watchfloor.plans.coverage.probes import summarize_probes


@pytest.mark.parametrize(("without_cluster", "gap"), [(1, False), (2, True)])
def test_image_gap_is_flagged_above_ten_percent(spark, without_cluster, gap):
    events_df = table(
        spark, "telemetry", [{}] * 10 + [{"cluster_name": ""}] * without_cluster
    )
    assert (
        to_sorted_tuples(summarize_probes(events_df), "ecs_present", "image_gap")
        == [(False, gap)] * 7
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.coverage_survey,
        queries.nonk8s_headline,
        queries.container_field_population,
    ],
)
def test_multiple_counts_use_single_file_scan(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_evidence_excludes_sensor_container_on_nodes(spark, tmp_path):
    events = [{"cluster_name": None}, {"cluster_name": None, "endpoint_type": None}]
    result = write_evidence(table(spark, "telemetry", events), out_dir=str(tmp_path))
    header, records = read_csv_folder(result.folder)
    assert (header[0], header[2], header[-1]) == (
        "endpoint.name",
        "k8sCluster.name",
        "eventCount",
    )
    assert records == [("", "", "", "", "", "", "web:1", "1")]


def test_first_empty_diagnostic_step_is_flagged_as_root_cause(spark, tmp_path):
    server_events_df = table(spark, "telemetry", [{"endpoint_type": "server"}])
    results = to_sorted_tuples(
        run_diagnostics(server_events_df, out_dir=str(tmp_path)),
        "rung_no",
        "ok",
        "culprit",
    )
    assert [step_no for step_no, _, is_root_cause in results if is_root_cause] == [4]
    assert [step_no for step_no, ok, _ in results if not ok] == [9]


def test_diagnostics_continue_after_missing_lookup(spark, tmp_path):
    lookup_step = DiagnosticStep("cluster_name", look_up="counts")
    steps = [lookup_step, DiagnosticStep("agent_uuid", save_as="counts"), lookup_step]
    result_df = run_diagnostics(
        table(spark, "telemetry", [{}, {}]), out_dir=str(tmp_path), rungs=steps
    )
    assert to_sorted_tuples(result_df.drop("detail")) == [
        (1, False, None, None, True),
        (2, True, 1, 2, False),
        (3, True, 1, 2, False),
    ]


def test_gap_equal_to_threshold_does_not_start_new_burst(spark):
    timestamps = [at(), at(minutes=10), at(minutes=20, microseconds=1)]
    events_df = table(
        spark,
        "telemetry",
        [{"event_ts": ts, "endpoint_type": "server"} for ts in timestamps],
    )
    bursts = to_sorted_tuples(
        find_bursts(events_df), "burst_no", "event_count", "quiet_before_ms"
    )
    assert bursts == [(1, 2, None), (2, 1, 600_000)]
