"""The advisory workflow: check shared hashes, add the unblocked ones, and verify the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.hashes import is_blockable
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.plans.blocklist.add import EntryFactory
from watchfloor.plans.blocklist.entries import OS_TYPES
from watchfloor.plans.blocklist.inputs import HashBatch
from watchfloor.plans.blocklist.reach import (
    LOCATION_KEY,
    find_hash_locations,
    with_visible_locations,
)
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import materialize

_KEY = ["request_id", "hash_value"]


def check_then_add(
    batch: HashBatch, tree: ScopeTree, table: KeyedTable, indicators: DataFrame
) -> DataFrame:
    """Block each request's unblocked hashes on all OS types and return before and after counts.

    Per-request options are ignored: inherited entries and feeds are always included. The second
    check rereads the stored table to verify that the new entries took effect. Only MD5 hashes can
    remain unblocked, because the blocklist does not support them.
    """

    def find_blocked_hashes(hashes: DataFrame) -> DataFrame:
        probes = hashes.select(*_KEY, F.inline("reach"))
        hash_locations = find_hash_locations(batch, table.read(), indicators)
        matches = skew_join(
            probes, hash_locations, ["hash_value", *LOCATION_KEY], "left_semi"
        )
        return matches.select(*_KEY, F.lit(True).alias("blocked")).distinct()

    requests = batch.requests.select("request_id", "scope_ids")
    scoped_requests = with_visible_locations(requests, tree, parents=True, intel=True)
    requested_hashes = skew_join(batch.hashes, scoped_requests, ["request_id"])
    checked_hashes = materialize(
        requested_hashes.join(find_blocked_hashes(requested_hashes), _KEY, "left")
    )

    should_add = F.col("blocked").isNull() & is_blockable("hash_type")
    additions = checked_hashes.filter(should_add).withColumn(
        "os_type", F.explode(F.lit(OS_TYPES))
    )
    table.upsert(EntryFactory(batch.requests, tree).entries(additions))

    counts_before = checked_hashes.groupBy("request_id").agg(
        F.count("*").alias("hash_count"),
        F.count("blocked").alias("blocked_before"),
        F.count_if(should_add).alias("added_hashes"),
    )
    counts_after = (
        find_blocked_hashes(checked_hashes)
        .groupBy("request_id")
        .agg(F.count("*").alias("blocked_after"))
    )
    counts = counts_before.join(counts_after, "request_id", "left").fillna(0)
    return counts.withColumn(
        "unblocked_md5", F.col("hash_count") - F.col("blocked_after")
    )
