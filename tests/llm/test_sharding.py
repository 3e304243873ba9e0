"""Tests for sharding with a fixed number of virtual slots."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_document_rows, documents
from tests.support import to_sorted_tuples
from watchfloor.errors import InvalidRequest
from watchfloor.llm.sharding import (
    assign_shards,
    balance_slots,
    number_within_shards,
    read_slot_map,
)

TEXTS = [f"{n} " + "é" * random.Random(n).randrange(200) for n in range(3000)]


def shard_bytes(docs_df, slot_map) -> list[int]:
    sizes = [0] * slot_map.shards
    for shard, text in to_sorted_tuples(
        assign_shards(docs_df, slot_map), "shard", "text"
    ):
        sizes[shard] += len((text or "").encode()) + 8
    return sizes


def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark, tmp_path):
    docs_df = documents(spark, [*TEXTS, *["hot " * 50] * 1500, *["few"] * 9])
    slot_map = balance_slots(docs_df, str(tmp_path), 12)
    sizes = shard_bytes(docs_df, slot_map)
    assert sizes == slot_map.shard_bytes()
    assert max(sizes) < 1.01 * min(sizes)
    assert (
        len(
            set(
                to_sorted_tuples(
                    assign_shards(docs_df.filter("text = 'few'"), slot_map), "shard"
                )
            )
        )
        == 1
    )


def test_rebalancing_limits_data_movement_and_keeps_slot_map_versions(spark, tmp_path):
    docs_df = documents(spark, TEXTS)
    folder = str(tmp_path)
    versions = [
        balance_slots(docs_df, folder, num_shards, slots=2048)
        for num_shards in (8, 9, 7)
    ]
    initial_map, scaled_up_map, scaled_down_map = versions
    slots = zip(scaled_up_map.slot_bytes, initial_map.shard_of, scaled_up_map.shard_of)
    moved_bytes = sum(
        size for size, old_shard, new_shard in slots if old_shard != new_shard
    )
    assert moved_bytes < 1.05 * sum(scaled_up_map.slot_bytes) / 9
    for slot_map in versions:
        assert max(slot_map.shard_bytes()) < 1.02 * min(slot_map.shard_bytes())
    assert (read_slot_map(spark, folder, 0), read_slot_map(spark, folder)) == (
        initial_map,
        scaled_down_map,
    )


def test_positions_are_contiguous_with_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, TEXTS[:100], odd=True)
    numbered_df = number_within_shards(
        assign_shards(docs_df, balance_slots(docs_df, str(tmp_path), 5))
    )
    positions_by_shard = defaultdict(list)
    for shard, position in to_sorted_tuples(numbered_df, "shard", "position"):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert sum(map(len, positions_by_shard.values())) == len(
        make_document_rows(TEXTS[:100], odd=True)
    )


@pytest.mark.parametrize("copy_id", ["id", "NULL"])
def test_skewed_slot_is_numbered_across_multiple_tasks(spark, tmp_path, copy_id):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(0, 3000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {copy_id}, id) AS doc_id",
        "if(id % 3 = 0, '', repeat(id, 99)) AS text",
    )
    numbered_df = number_within_shards(
        assign_shards(docs_df, balance_slots(docs_df, str(tmp_path), 4))
    )
    [(shard, _)] = set(
        to_sorted_tuples(numbered_df.filter("text = ''"), "shard", "virtual_slot")
    )
    positions = to_sorted_tuples(numbered_df.filter(f"shard = {shard}"), "position")
    assert positions == [(n,) for n in range(len(positions))]
    assert (
        max(pq.read_metadata(path).num_rows for path in numbered_df.inputFiles()) < 500
    )


def test_empty_table_distributes_slots_evenly(spark, tmp_path):
    empty_df = documents(spark, [])
    slot_map = balance_slots(empty_df, str(tmp_path), 4, slots=64)
    assert [slot_map.shard_of.count(shard) for shard in range(4)] == [16] * 4
    assert number_within_shards(assign_shards(empty_df, slot_map)).count() == 0
    with pytest.raises(InvalidRequest):
        balance_slots(empty_df, str(tmp_path), 65)
