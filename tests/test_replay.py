"""Tests that parallel replay of add and remove requests matches sequential execution."""

import re
from collections import Counter
from random import Random

import pytest

from tests.awkward_tables import generate_hash_tables
from tests.support import (
    SCOPES,
    SHA1_A,
    SHA256_C,
    to_multiset,
    read_table,
    to_sorted_tuples,
    write_tables,
)
from watchfloor.operators.claims import MAX_SEQUENTIAL_CLAIMS
from watchfloor.plans.blocklist.entries import OS_TYPES
from watchfloor.plans.blocklist.queries import blocklist_change_replay

HASH_COLUMNS = ("sha1_value", "sha256_value")


def replay_sequentially(data_dir: str) -> Counter:
    """Apply requests one at a time and return the final blocklist entries as a multiset.

    Each entry is a tuple of (entry_id, request_id, sha1, sha256, os_type, scope_id).
    """
    parent_ids = {
        scope["scope_id"]: scope["parent_id"]
        for scope in read_table(data_dir, "scopes")
    }
    entries = read_table(data_dir, "blocklist")
    lines = read_table(data_dir, "hash_lines")

    def get_scope_and_ancestors(scope_id: str | None) -> set[str]:
        return (
            {scope_id, *get_scope_and_ancestors(parent_ids.get(scope_id))}
            if scope_id
            else set()
        )

    def find_entries_by_hash(hash_value: str) -> list[dict]:
        return [
            entry
            for entry in entries
            if entry["entry_type"] == "black_hash"
            and any(
                (entry[name] or "").strip().lower() == hash_value
                for name in HASH_COLUMNS
            )
        ]

    def remove_hash(request: dict, hash_value: str) -> None:
        for entry in find_entries_by_hash(hash_value):
            scope_id = entry["scope_id"]
            owning_scopes = (
                get_scope_and_ancestors(scope_id)
                if request["include_children"]
                else {scope_id}
            )
            if owning_scopes & set(request["scope_ids"]):
                entries.remove(entry)

    def add_hash(request: dict, hash_value: str) -> None:
        os_types = set(request["os_types"])
        if not os_types <= {*OS_TYPES, "all"}:
            return
        visible_scopes = set().union(
            *map(get_scope_and_ancestors, request["scope_ids"])
        )
        blocked = {
            entry["os_type"]
            for entry in find_entries_by_hash(hash_value)
            if entry["scope_id"] in visible_scopes
        }
        entries.extend(
            {
                "request_id": request["request_id"],
                "entry_type": "black_hash",
                "sha1_value": hash_value if len(hash_value) == 40 else None,
                "sha256_value": hash_value if len(hash_value) == 64 else None,
                "os_type": os_type,
                "scope_id": scope_id,
            }
            for os_type in (set(OS_TYPES) if "all" in os_types else os_types) - blocked
            for scope_id in set(request["scope_ids"])
        )

    requests = [
        request
        for request in read_table(data_dir, "hash_requests")
        if request["do_apply"]
    ]
    for request in sorted(
        requests, key=lambda item: (item["requested_at"], item["request_id"])
    ):
        request_lines = (
            line for line in lines if line["request_id"] == request["request_id"]
        )
        raw_hashes = request["inline_hashes"] + [
            line["line_text"].split("#")[0] for line in request_lines
        ]
        for hash_value in {raw_hash.strip().lower() for raw_hash in raw_hashes}:
            hex_length = len(hash_value) if re.fullmatch("[0-9a-f]+", hash_value) else 0
            if request["command"] == "remove" and hex_length in (32, 40, 64):
                remove_hash(request, hash_value)
            elif request["command"] == "add" and hex_length in (40, 64):
                add_hash(request, hash_value)
    output_columns = (
        "entry_id",
        "request_id",
        "sha1_value",
        "sha256_value",
        "os_type",
        "scope_id",
    )
    return Counter(tuple(map(entry.get, output_columns)) for entry in entries)


def test_replay_matches_sequential_on_sample_data(spark, sample_dir):
    assert to_multiset(
        blocklist_change_replay(spark, sample_dir)
    ) == replay_sequentially(sample_dir)


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_sequential_with_many_requests_per_hash(
    shuffling_spark, tmp_path, seed
):
    data_dir = write_tables(
        tmp_path, scopes=SCOPES, **generate_hash_tables(Random(seed), requests=250)
    )
    assert to_multiset(
        blocklist_change_replay(shuffling_spark, data_dir)
    ) == replay_sequentially(data_dir)


def test_removing_entry_by_sha1_unblocks_its_sha256(spark, tmp_path):
    add_request = {
        "command": "add",
        "inline_hashes": [SHA256_C],
        "os_types": ["windows"],
    }
    data_dir = write_tables(
        tmp_path,
        scopes=SCOPES,
        blocklist=[{"sha1_value": SHA1_A, "sha256_value": SHA256_C}],
        hash_requests=[
            add_request,
            {"command": "remove", "inline_hashes": [SHA1_A]},
            add_request,
            add_request,
        ],
    )
    final_entries = to_sorted_tuples(blocklist_change_replay(spark, data_dir))
    assert final_entries == [(None, 3, None, SHA256_C, "windows", "site")]


def test_replay_handles_hot_key_above_sequential_claim_limit(spark, tmp_path, caplog):
    caplog.set_level("INFO", "watchfloor")
    tables = generate_hash_tables(Random(3), requests=6 * MAX_SEQUENTIAL_CLAIMS)
    for request in tables["hash_requests"]:
        request.update(inline_hashes=[SHA1_A], os_types=["linux"])
    data_dir = write_tables(
        tmp_path, scopes=SCOPES, hash_requests=tables["hash_requests"]
    )
    assert to_multiset(blocklist_change_replay(spark, data_dir)) == replay_sequentially(
        data_dir
    )
    assert 1 <= caplog.text.count("too large to fold") <= 5
