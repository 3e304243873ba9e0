"""Balance shards by byte size using fixed virtual slots and only built-in functions.

Records are hashed to slots by content, and a small persisted map assigns each slot to a shard.
Rebalancing updates that map, so only the records in reassigned slots have to move.
"""

import heapq
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.corpus import (
    nest_input_columns,
    unnest_input_columns,
    text_or_empty,
)
from watchfloor.operators.columns import create_literal_df
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.ranking import with_global_row_number
from watchfloor.sources import files
from watchfloor.sources.scratch import (
    materialize,
    materialize_with_metrics,
    write_and_reload,
)

_UNASSIGNED = -1
_MAP_SCHEMA = (
    "shards int, shard_of array<int>, slot_bytes array<bigint>, scattered array<bigint>"
)


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    `shard_of` and `slot_bytes` have one entry per slot. Identical texts share a slot unless their
    hash is in `scattered`, the list of hot keys that are salted with `doc_id`.
    """

    shards: int
    shard_of: list[int]
    slot_bytes: list[int]
    scattered: list[int]

    def shard_bytes(self) -> list[int]:
        """Return each shard's size in bytes at the time the map was built."""
        sizes = [0] * self.shards
        for shard, size in zip(self.shard_of, self.slot_bytes):
            sizes[shard] += size
        return sizes

    def slot(self, text_hash: Column, doc_id: Column) -> Column:
        """Return a record's virtual slot."""
        salted_hash = F.when(
            text_hash.isin(self.scattered), F.xxhash64(text_hash, doc_id)
        )
        return F.pmod(salted_hash.otherwise(text_hash), F.lit(len(self.shard_of))).cast(
            "int"
        )


def record_size() -> Column:
    """Return the size of a document's text in UTF-8 bytes, plus eight for its id."""
    return F.octet_length(text_or_empty()).cast("long") + 8


def balance_slots(
    documents: DataFrame,
    map_dir: str,
    shards: int,
    slots: int = 8192,
    tolerance: float = 0.02,
) -> SlotMap:
    """Rebalance slots by byte size and write the next version of the map to `map_dir`.

    The first call fixes the number of `slots`; allow a few dozen per shard at the largest shard
    count you expect. Later calls update the latest version: a slot moves only if its shard was
    removed or exceeds the target size (total bytes / `shards`). Duplicate texts are co-located
    unless together they exceed the target. If a shard is still more than `tolerance` over the
    target, all duplicate groups larger than `tolerance` times the target are salted.

    Null is treated as empty text. Duplicate rows are each counted, and share a slot. Ties go to
    the lower slot and shard, other columns are ignored, and empty input gives a uniform map. Only
    the slot totals and at most `shards / tolerance` hashes are collected to the driver. Records are
    never split, so one that is larger than the target makes its shard oversized.
    """
    spark = documents.sparkSession
    current_map = read_slot_map(spark, map_dir) or SlotMap(
        shards, [_UNASSIGNED] * slots, [], []
    )
    if not (0 < shards <= len(current_map.shard_of) and tolerance > 0):
        raise InvalidRequest(
            "need from one shard to as many as slots, and a positive tolerance"
        )

    records, metrics = materialize_with_metrics(
        documents.select(
            "doc_id", _text_hash().alias("text_hash"), record_size().alias("size")
        ),
        size=F.sum("size"),
    )
    target_bytes = (metrics["size"] or 0) / shards
    groups = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    hot_keys = groups.filter(
        (F.col("n") > 1) & (F.col("size") > tolerance * target_bytes)
    ).collect()

    for threshold in (target_bytes, tolerance * target_bytes):
        keys_to_salt = {
            *current_map.scattered,
            *(row.text_hash for row in hot_keys if row.size > threshold),
        }
        salted_map = replace(current_map, shards=shards, scattered=sorted(keys_to_salt))
        new_map = _rebalance(
            replace(salted_map, slot_bytes=_compute_slot_bytes(records, salted_map))
        )
        if max(new_map.shard_bytes()) <= (1 + tolerance) * target_bytes:
            break
    write_and_reload(
        create_literal_df(spark, [asdict(new_map)], _MAP_SCHEMA),
        files.next_version_path(spark, map_dir),
    )
    return new_map


def read_slot_map(
    spark: SparkSession, map_dir: str, version: int = -1
) -> SlotMap | None:
    """Read a map version (zero-based, latest by default), or return None if no versions exist."""
    paths = files.list_committed_versions(spark, map_dir)
    if not paths:
        return None
    return SlotMap(
        **spark.read.schema(_MAP_SCHEMA).parquet(paths[version]).first().asDict()
    )


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or overwrite the `virtual_slot` and `shard` columns, without a shuffle.

    Documents that arrived after the map was built are also assigned a shard.
    """
    shard_by_slot = F.from_json(F.lit(str(slot_map.shard_of)), "array<int>")
    with_slots = documents.withColumn(
        "virtual_slot", slot_map.slot(_text_hash(), F.col("doc_id"))
    )
    return with_slots.withColumn("shard", shard_by_slot[F.col("virtual_slot")])


def number_within_shards(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a gapless, zero-based row number within each shard, ordered by slot and then `doc_id`.

    The sort is range-partitioned by row count, so no task has to process a whole shard or slot:
    duplicates of a short text can be a third of the rows yet small enough in bytes to share one.
    The input is materialized first, so select only the columns you need. An existing column named
    `output_col` is overwritten.
    """
    sort_keys = {key: F.col(key) for key in ("shard", "virtual_slot", "doc_id")}
    # Break ties by input partition so the sort can split large groups of duplicate rows.
    sort_keys["input_partition"] = F.spark_partition_id()
    numbered = with_global_row_number(
        materialize(nest_input_columns(df, **sort_keys)), list(sort_keys), "number"
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    position = (F.col("number") - F.col("first")).alias(output_col)
    return unnest_input_columns(
        lookup_join(numbered, shard_offsets, ["shard"]).select("row", position),
        output_col,
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _compute_slot_bytes(records: DataFrame, slot_map: SlotMap) -> list[int]:
    slot = slot_map.slot(F.col("text_hash"), F.col("doc_id"))
    sizes = dict(records.groupBy(slot.alias("slot")).agg(F.sum("size")).collect())
    return [sizes.get(slot_id, 0) for slot_id in range(len(slot_map.shard_of))]


def _rebalance(slot_map: SlotMap) -> SlotMap:
    """Keep slots that fit their shard's target load and move the rest to the least-loaded shards.

    Every slot gets a small extra weight so that empty slots are spread evenly for future documents.
    """
    weights = [size + 1 / len(slot_map.slot_bytes) for size in slot_map.slot_bytes]
    target_load = sum(weights) / slot_map.shards
    shard_by_slot = list(slot_map.shard_of)
    loads = [0.0] * slot_map.shards
    unassigned = []
    for slot in sorted(range(len(weights)), key=lambda slot: -weights[slot]):
        shard, weight = shard_by_slot[slot], weights[slot]
        if 0 <= shard < slot_map.shards and (
            loads[shard] + weight <= target_load or not loads[shard]
        ):
            loads[shard] += weight
        else:
            unassigned.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned:
        load, shard_by_slot[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], shard_by_slot[slot]))
    return replace(slot_map, shard_of=shard_by_slot)
