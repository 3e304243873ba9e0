"""End-to-end CLI tests, from argument parsing to output files."""

import json

import pytest

from tests.support import (
    SCOPES,
    SHA1_A,
    at,
    read_csv_folder,
    read_json,
    read_json_lines,
    to_sorted_tuples,
    write_tables,
)
from watchfloor.catalog import discover_queries
from watchfloor.cli import main
from watchfloor.sources.keyed_table import KeyedTable

WINDOW = "--start 2026-03-02 --end 2026-03-02T02:00"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner on a small dataset that returns output; `{tmp}` expands to tmp_path."""
    events = [
        {},
        {"event_ts": at(hours=1), "endpoint_type": "server", "cluster_name": None},
    ]
    successful_action = {"action_id": "statusUpdate", "success_ids": ["alert-001"]}
    data_dir = write_tables(
        tmp_path / "data",
        scopes=SCOPES,
        telemetry=events,
        alerts=[{}, {"detection_product": "Cloud", "asset": {"endpoint_name": "desk"}}],
        action_responses=[{"alert_ids": ["alert-001"], "actions": [successful_action]}],
    )

    def run_command(line: str, status: int = 0) -> str:
        argv = [*line.format(tmp=tmp_path).split(), "--data-dir", data_dir]
        assert main(argv, spark) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_report_supports_dry_run_and_separate_count_and_detail_steps(run, tmp_path):
    report_cmd = f"report {WINDOW} --container-scope all --split-minutes 60 --out-dir {{tmp}}/out"
    assert "20260302T010000Z" in run(f"{report_cmd} --dry-run")
    assert not (tmp_path / "out").exists()
    assert "count step first" in run(f"{report_cmd} --detail-only", status=1)
    run(f"{report_cmd} --counts-only")
    assert json.loads(run(f"{report_cmd} --detail-only"))["totals"]["rows"] == 2
    assert "true" not in run("refresh --out-dir {tmp}/out")


def test_report_ending_now_resumes_in_same_output_dir(run):
    first, second = (
        json.loads(run("report --hours 2 --out-dir {tmp}/out")) for _ in range(2)
    )
    assert (first["totals"]["slices"], second["totals"]["slices"]) == (2, 3)
    assert second["firstSliceStartMs"] == first["window"]["startMs"]


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        (f"coverage {WINDOW}", "prod"),
        ("evidence --hours 1 --end 2026-03-02T02:00 --out-dir {tmp}", "server"),
        (f"ladder {WINDOW} --out-dir {{tmp}}", "doesn't exist"),
        (f"slices {WINDOW} --min-slice-minutes 30 --out-dir {{tmp}}", "Output"),
        ("fields", "detectionProduct"),
        (f"hashes --hash {SHA1_A.upper()} --out-dir {{tmp}}", SHA1_A),
        ("query node_process_counts --out-dir {tmp}", " node|"),
        (
            "query process_report_manifest --day 2026-04-01 --out-dir {tmp}",
            "2026-04-02T00:00",
        ),
    ],
)
def test_commands_print_expected_output(run, line, printed):
    assert printed in run(line)


def test_landed_events_can_be_read_as_stream(spark, run, tmp_path):
    run("land --load-name first --out-dir {tmp}/landed")
    input_dir = f"{tmp_path}/landed/telemetry.parquet"
    output_dir = f"{tmp_path}/register"
    assert (
        main(
            ["stream", "containers", "--inbox", input_dir, "--out-dir", output_dir],
            spark,
        )
        == 0
    )
    registry_df = KeyedTable(spark, f"{output_dir}/table", ["agent_uuid"]).read()
    assert to_sorted_tuples(registry_df, "container_image", "event_count") == [
        ("web:1", 1)
    ]


def test_streaming_report_uses_saved_counts(spark, run, tmp_path):
    run("land --load-name first --out-dir {tmp}/landed")
    run(f"report {WINDOW} --counts-only --out-dir {{tmp}}/live")
    path_args = [
        "--inbox",
        f"{tmp_path}/landed/telemetry.parquet",
        "--out-dir",
        f"{tmp_path}/live",
    ]
    assert main(["stream", "report", *path_args, *WINDOW.split()], spark) == 0
    header, [record] = read_csv_folder(tmp_path / "live" / "report")
    assert header[:4] == ["event_id", "eventCount", "endpoint.name", "agent.uuid"]
    assert record[:4] == ("1", "1", "", "node")


def test_filter_file_replaces_shorthand_filters(run, tmp_path):
    resolve_cmd = (
        "resolve --scope-type ACCOUNT --scope-id account --note x --out-dir {tmp}"
    )
    resolve_cmd += " --filter-file {tmp}/clauses.json"
    assert "No such file" in run(resolve_cmd, status=1)
    clause = {"fieldId": "detectionProduct", "stringStartsWith": {"value": "Clo"}}
    (tmp_path / "clauses.json").write_text(json.dumps([clause]))
    assert 'Totals: {"matched": 1}' in run(resolve_cmd)
    assert "replaces" in run(f"{resolve_cmd} --status NEW", status=1)


def test_alerts_can_be_filtered_by_endpoint(run):
    resolve_cmd = (
        "resolve --scope-type ACCOUNT --scope-id account --note x --out-dir {tmp}"
    )
    output = run(f"{resolve_cmd} --filter asset.endpoint_name=desk")
    assert "alert-002" in output and "alert-001" not in output


def test_missing_table_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["fields", "--data-dir", str(tmp_path)], spark) == 1
    assert "alerts.parquet" in capsys.readouterr().err


def test_resolve_updates_table_only_on_apply_without_dry_run(spark, run, tmp_path):
    resolve_cmd = "resolve --scope-type ACCOUNT --every-scope --resolve --table {tmp}/t --out-dir {tmp}"
    assert "match-all" in run(resolve_cmd, status=1)
    assert "contradicts" in run(f"{resolve_cmd} --match-all --set-status NEW", status=1)
    assert "would-resolve" in run(f"{resolve_cmd} --product Identity --apply --dry-run")
    assert not (tmp_path / "t").exists()

    run(
        f"{resolve_cmd} --filter detectionProduct=Identity --apply --resumable --batches-per-step 1"
    )
    alerts_df = KeyedTable(spark, f"{tmp_path}/t", ["alert_id"]).read()
    statuses = to_sorted_tuples(alerts_df, "alert_id", "alert_status")
    assert statuses == [("alert-001", "RESOLVED"), ("alert-002", "NEW")]


def test_added_hash_is_blocked_in_descendant_scopes_until_removed(run, tmp_path):
    (tmp_path / "shared.txt").write_text(f"# advisory\n{SHA1_A}\n")
    common_args = "--hash-file {tmp}/shared.txt --table {tmp}/table --out-dir {tmp}/out"
    run(f"add {common_args} --scope-id account --os-type all --apply")
    run(f"check {common_args} --scope-id group")
    run(f"remove {common_args} --scope-id tenant --include-children --apply")

    [check_dir], [remove_dir] = (
        tmp_path.glob(f"out/blocklist_{name}_*") for name in ("check", "remove")
    )
    [record] = read_csv_folder(check_dir / "report")[1]
    assert record[3:7] == (
        "blocked",
        "yes",
        "linux,macos,windows,windows_legacy",
        "Account",
    )
    assert read_json(remove_dir / "manifest.json")["totals"]["outcomes"] == {
        "removed": 4
    }
    assert "no-hashes" in run(
        "check --hash junk --scope-id site --out-dir {tmp}/out", status=1
    )


def test_check_accepts_tenant_flag_and_tolerates_missing_optional_tables(
    run, tmp_path, caplog
):
    for name in ("indicators", "reputation"):
        (tmp_path / "data" / f"{name}.parquet").unlink()
    check_cmd = f"check --tenant --hash {SHA1_A} --out-dir {{tmp}}/out"
    assert "not-blocked" in run(f"{check_cmd} --no-threat-intel")
    assert "checking without" not in caplog.text
    [record] = read_json_lines(next(tmp_path.glob("out/*/request_manifests")))
    assert record["scope"]["scope_ids"] == ["tenant"]

    assert "verdict-error" in run(f"{check_cmd} --with-verdict")
    assert "checking without the indicators layer: [PATH_NOT_FOUND]" in caplog.text
    assert "no-scope" in run(check_cmd.replace("--tenant", ""), status=1)


def test_every_builtin_query_is_listed_with_description(spark, capsys):
    assert main(["queries"], spark) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())
