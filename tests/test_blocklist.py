"""Tests for blocklist check, add and remove: layers, inheritance, table updates and outputs."""

import pytest

from tests.support import (
    MD5_D,
    SCOPES,
    SHA1_A,
    SHA1_B,
    SHA256_C,
    to_multiset,
    read_csv_folder,
    read_json,
    read_json_lines,
    table,
    to_sorted_tuples,
    write_tables,
)
from watchfloor.errors import InvalidRequest
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.plans.blocklist.add import run_add
from watchfloor.plans.blocklist.check import run_check
from watchfloor.plans.blocklist.entries import build_hash_index, open_blocklist_table
from watchfloor.plans.blocklist.inputs import HashBatch, load_hash_lists, read_hash_file
from watchfloor.plans.blocklist.layers import READ_ERRORS, Layers, OptionalLayer
from watchfloor.plans.blocklist.queries import blocklist_check
from watchfloor.plans.blocklist.remove import run_remove


@pytest.fixture(scope="module")
def tree(spark):
    return ScopeTree(table(spark, "scopes", SCOPES))


def make_hash_batch(spark, *requests: dict) -> HashBatch:
    return HashBatch(
        table(spark, "hash_requests", list(requests)), table(spark, "hash_lines", [])
    )


def test_hash_file_is_normalized_and_deduplicated_in_input_order(spark, tmp_path):
    path = tmp_path / "advisory.txt"
    path.write_text(f"# advisory\r\n{SHA1_A}\n\n garbage \n{SHA256_C}  # inline\n")
    requests_df = table(spark, "hash_requests", [{"inline_hashes": [SHA1_A.upper()]}])
    output_dir = load_hash_lists(
        requests_df, read_hash_file(spark, str(path), 1), str(tmp_path)
    ).folder
    _, hashes = read_csv_folder(f"{output_dir}/hashes")
    assert hashes == [("1", "1", SHA1_A, "sha1"), ("1", "4", SHA256_C, "sha256")]
    assert read_csv_folder(f"{output_dir}/skipped")[1] == [("1", "3", "garbage")]


def test_check_reports_every_layer(spark, tree, tmp_path):
    hashes = [SHA1_A, SHA1_B, SHA256_C, MD5_D]
    batch = make_hash_batch(
        spark,
        {"inline_hashes": [*hashes, "garbage"], "with_verdict": True},
        {"inline_hashes": hashes[:3], "scope_ids": ["group"], "include_parents": False},
        {"inline_hashes": hashes, "scope_ids": []},
    )
    indicators = [
        {"ioc_value": SHA256_C, "ioc_type": "SHA256"},
        {"ioc_value": MD5_D, "ioc_type": "SHA1"},
    ]
    verdicts = [{"sha1_value": SHA1_B, "verdict": "malicious"}]
    layers = Layers(
        table(
            spark, "blocklist", [{"sha1_value": SHA1_A.upper(), "scope_id": "tenant"}]
        ),
        OptionalLayer("indicators", lambda: table(spark, "indicators", indicators)),
        OptionalLayer("reputation", lambda: table(spark, "reputation", verdicts)),
    )
    result_df, output_dir = run_check(batch, tree, layers, str(tmp_path))

    columns = (
        "request_id",
        "hash_value",
        "coverage",
        "on_blocklist",
        "in_threat_intel",
    )
    assert to_sorted_tuples(result_df, *columns, "reputation_verdict") == [
        (1, SHA1_A, "blocked", "yes", "no", "unknown"),
        (1, SHA1_B, "reputation-flagged", "no", "no", "malicious"),
        (1, SHA256_C, "blocked", "no", "yes", "n/a(not-sha1)"),
        (1, MD5_D, "unknown-md5", "n/a", "no", "n/a(not-sha1)"),
        *((2, value, "not-blocked", "no", "skipped", "") for value in hashes[:3]),
    ]
    header, records = read_csv_folder(f"{output_dir}/report")
    assert header[:5] == ["requestId", "hash", "hashType", "coverage", "onBlocklist"]
    assert records == [
        (str(request_id), *rest) for request_id, *rest in to_sorted_tuples(result_df)
    ]
    assert read_csv_folder(f"{output_dir}/invalid_requests")[1] == [("3", "no-scope")]
    assert read_csv_folder(f"{output_dir}/skipped_inputs")[1][0][:2] == ("1", "garbage")
    assert (
        read_json(f"{output_dir}/manifest.json")["totals"]["coverage"]["not-blocked"]
        == 3
    )
    manifests = {
        item["request_id"]: item
        for item in read_json_lines(f"{output_dir}/request_manifests")
    }
    assert manifests[1]["totals"]["entries_in_scope"] == 1
    assert manifests[2]["totals"]["intel_layer"] == "disabled"
    assert manifests[2]["scope"]["scope_ids"] == ["group"]


def test_add_inserts_only_missing_entries_and_is_idempotent(spark, tree, tmp_path):
    initial_df = table(
        spark, "blocklist", [{"sha1_value": SHA1_A, "scope_id": "account"}]
    )
    blocklist_table = open_blocklist_table(initial_df, str(tmp_path / "table"))
    request = {
        "inline_hashes": [SHA1_A, SHA256_C, MD5_D],
        "os_types": ["windows", "linux"],
    }
    batch = make_hash_batch(spark, {"command": "add", **request})
    result_df, output_dir = run_add(
        batch, tree, blocklist_table, apply=True, out_dir=str(tmp_path)
    )

    inserted_df = blocklist_table.read().filter("request_id = 1")
    assert to_sorted_tuples(
        inserted_df, "sha1_value", "sha256_value", "os_type", "scope_name"
    ) == [
        (None, SHA256_C, "linux", "Site"),
        (None, SHA256_C, "windows", "Site"),
        (SHA1_A, None, "linux", "Site"),
    ]
    assert to_sorted_tuples(
        result_df.filter("outcome = 'added'"), "matched_id"
    ) == to_sorted_tuples(inserted_df, "entry_id")
    totals = read_json(f"{output_dir}/manifest.json")["totals"]
    assert (totals["outcomes"], totals["skippedInputs"]) == (
        {"added": 3, "already-blocked": 1},
        1,
    )

    first_run_rows = to_multiset(blocklist_table.read())
    run_add(batch, tree, blocklist_table, apply=True, out_dir=str(tmp_path))
    assert to_multiset(blocklist_table.read()) == first_run_rows


def test_remove_deletes_direct_entries_and_preserves_inherited_entries(
    spark, tree, tmp_path
):
    hash_fields = {"sha1_value": SHA1_A, "sha256_value": SHA256_C}
    entries = [
        {**hash_fields, "scope_id": scope_id}
        for scope_id in ("account", "site", "group")
    ]
    blocklist_table = open_blocklist_table(
        table(spark, "blocklist", entries), str(tmp_path / "table")
    )
    batch = make_hash_batch(
        spark, {"command": "remove", "inline_hashes": [SHA1_A, SHA1_B, SHA256_C]}
    )

    run_remove(
        batch, tree, blocklist_table, apply=True, dry_run=True, out_dir=str(tmp_path)
    )
    assert blocklist_table.read().count() == 3
    result_df = run_remove(
        batch, tree, blocklist_table, apply=True, out_dir=str(tmp_path)
    ).rows
    assert to_sorted_tuples(blocklist_table.read(), "scope_id") == [
        ("account",),
        ("group",),
    ]
    assert to_sorted_tuples(result_df, "hash_value", "outcome", "matched_id") == [
        (SHA1_A, "removed", "entry-2"),
        (SHA1_B, "not-found", ""),
        (SHA256_C, "removed", "entry-2"),
    ]


def test_apply_requires_stored_table(spark, tree):
    with pytest.raises(InvalidRequest, match="stored blocklist"):
        run_add(make_hash_batch(spark), tree, table(spark, "blocklist", []), apply=True)


def test_hash_index_maps_sha1_and_sha256_to_entry_id(spark, tmp_path):
    entries = [
        {"sha1_value": SHA1_A.upper(), "sha256_value": SHA256_C},
        {"sha1_value": SHA1_A},
    ]
    output_dir = build_hash_index(
        table(spark, "blocklist", entries), str(tmp_path)
    ).folder
    index = to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/index"), "hash_value", "entry_id"
    )
    assert index == [(SHA1_A, "entry-1"), (SHA1_A, "entry-2"), (SHA256_C, "entry-1")]


def test_check_tolerates_corrupt_feed_but_fails_on_corrupt_blocklist(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        scopes=SCOPES,
        hash_requests=[{"inline_hashes": ["junk", SHA1_B], "with_verdict": True}],
        hash_lines=[{"line_text": SHA1_A}, {"line_text": SHA1_B}],
        blocklist=[{"sha1_value": SHA1_A}],
        reputation=[{"sha1_value": SHA1_B, "verdict": "malicious"}],
    )
    # Deliberately corrupt the Parquet files to trigger read errors.
    (tmp_path / "indicators.parquet").write_text("not Parquet")
    result_df = blocklist_check(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_tuples(
        result_df, "hash_value", "coverage", "in_threat_intel", "reputation_verdict"
    ) == [
        (SHA1_A, "blocked", "skipped", "unknown"),
        (SHA1_B, "reputation-flagged", "error", "malicious"),
    ]
    [manifest] = map(read_json, tmp_path.glob("out/*/manifest.json"))
    assert list(manifest["unavailableLayers"]) == ["indicators"]

    (tmp_path / "blocklist.parquet").write_text("not Parquet")
    with pytest.raises(READ_ERRORS):
        blocklist_check(spark, data_dir)
