"""Replay a backlog of add and remove requests in one batch, as if they had run sequentially.

The only complex order dependency is whether an add creates entries. Everything else follows from
each request's sequence number (`turn`):

* An existing entry is deleted by the first remove that matches either of its hashes in its scope.
* A new entry is retained unless a later remove matches it.
* The removes of a hash split each scope's history into *epochs*. An entry created at a scope blocks
  only those later adds that see the scope in the same epoch. An add therefore requires the current
  epoch of its scopes and their ancestors to be unclaimed (`needs`), and claims the current epoch
  of its own scopes (`takes`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import null_to_empty_array
from watchfloor.functions.hashes import is_blockable
from watchfloor.functions.text import null_to_zero
from watchfloor.operators.asof import asof_join
from watchfloor.operators.claims import resolve_claims
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.operators.ranking import with_global_row_number
from watchfloor.plans.blocklist.add import EntryFactory
from watchfloor.plans.blocklist.entries import OS_TYPES, explode_entry_hashes
from watchfloor.plans.blocklist.inputs import HashBatch, requested_os_types
from watchfloor.plans.blocklist.reach import (
    LOCATION_KEY,
    explode_locations,
    with_visible_locations,
)
from watchfloor.session import run_concurrently
from watchfloor.sources.scratch import materialize

_HASH_LOCATION_KEY = ["hash_value", *LOCATION_KEY]
_STEP_KEY = ["hash_value", "turn"]
_MAX_SEQUENCE_NO = 2**63 - 1
_SEQUENCE_BUCKET_WIDTH = 100_000


def replay_changes(
    batch: HashBatch, tree: ScopeTree, blocklist: DataFrame
) -> DataFrame:
    """Return the blocklist after the batch's adds and removes, ordered by `requested_at`, then id.

    New entries have the `request_id` that created them; retained existing entries are unchanged.
    """
    steps = materialize(_build_steps(batch, tree))
    adds = steps.filter(F.col("systems").isNotNull() & is_blockable("hash_type"))
    removes = steps.filter(F.col("command") == "remove").select(
        *_STEP_KEY, F.inline("reach")
    )
    remove_bounds = removes.groupBy(*_HASH_LOCATION_KEY).agg(
        F.min("turn").alias("first_remove"), F.max("turn").alias("last_remove")
    )
    exploded_entries = batch.narrow(explode_entry_hashes(blocklist))
    existing = exploded_entries.select("entry_id", "hash_value", "os_type", "scope_id")
    deleted, histories = run_concurrently(
        blocklist.sparkSession,
        lambda: materialize(_find_deleted_entries(existing, remove_bounds, tree)),
        lambda: _build_removal_histories(adds, removes, remove_bounds, tree),
    )

    checked_adds = adds.join(
        _find_blocked_by_existing(adds, existing, deleted), _STEP_KEY, "left"
    )
    add_plan = materialize(_plan_adds(checked_adds.join(histories, _STEP_KEY, "left")))
    claims = add_plan.select(
        *_STEP_KEY, "needs", "takes", F.explode("open_systems").alias("os_type")
    )
    additions = resolve_claims(claims, ["hash_value", "os_type"]).join(
        add_plan, _STEP_KEY
    )
    new_entries = EntryFactory(batch.requests, tree).entries(additions)
    retained_entries = blocklist.join(deleted, "entry_id", "left_anti")
    return retained_entries.unionByName(new_entries, allowMissingColumns=True)


def _build_steps(batch: HashBatch, tree: ScopeTree) -> DataFrame:
    """Return one row per request and hash, with its `turn`, `reach` and, for adds, OS types."""
    is_add = F.col("command") == "add"
    requests = batch.requests.select(
        "request_id",
        "requested_at",
        "command",
        "scope_ids",
        (~is_add & F.col("include_children")).alias("children"),
        F.when(is_add, requested_os_types()).alias("systems"),
    )
    ordered = with_global_row_number(requests, ["requested_at", "request_id"], "turn")
    scoped = with_visible_locations(
        ordered, tree, parents=is_add, children=F.col("children")
    )
    return skew_join(batch.hashes, scoped, ["request_id"])


def _find_deleted_entries(
    existing: DataFrame, remove_bounds: DataFrame, tree: ScopeTree
) -> DataFrame:
    matched = skew_join(
        explode_locations(existing, tree), remove_bounds, _HASH_LOCATION_KEY
    )
    return matched.groupBy("entry_id").agg(F.min("first_remove").alias("deleted_at"))


def _find_blocked_by_existing(
    adds: DataFrame, existing: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Per add and hash, collect the OS types still blocked by a visible existing entry."""
    validity = (
        existing.filter(F.col("os_type").isin(OS_TYPES))
        .join(deleted, "entry_id", "left")
        .groupBy("hash_value", "scope_id", "os_type")
        .agg(F.max(F.coalesce("deleted_at", F.lit(_MAX_SEQUENCE_NO))).alias("until"))
    )
    return (
        skew_join(
            adds.select(*_STEP_KEY, F.inline("reach")),
            validity,
            ["hash_value", "scope_id"],
        )
        .filter(F.col("turn") < F.col("until"))
        .groupBy(*_STEP_KEY)
        .agg(F.collect_set("os_type").alias("blocked_systems"))
    )


def _build_removal_histories(
    adds: DataFrame, removes: DataFrame, remove_bounds: DataFrame, tree: ScopeTree
) -> DataFrame:
    """Per add and hash, build a `history` map of the visible scopes affected by any remove.

    Each scope maps to the sequence numbers of the latest remove before the add (`previous`) and
    the latest remove overall (`last`).
    """
    visible = adds.select(*_STEP_KEY, F.inline("reach")).withColumn(
        "seen_id", F.col("scope_id")
    )
    affected = materialize(
        skew_join(explode_locations(visible, tree), remove_bounds, _HASH_LOCATION_KEY)
    )
    events = removes.withColumn("previous", F.col("turn"))
    seq_nos = F.struct(
        F.max("previous").alias("previous"), F.max("last_remove").alias("last")
    )
    return (
        asof_join(
            affected,
            events,
            _HASH_LOCATION_KEY,
            "turn",
            "previous",
            _SEQUENCE_BUCKET_WIDTH,
        )
        .groupBy(*_STEP_KEY, "seen_id")
        .agg(seq_nos.alias("turns"))
        .groupBy(*_STEP_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("seen_id", "turns"))).alias(
                "history"
            )
        )
    )


def _plan_adds(adds: DataFrame) -> DataFrame:
    """Compute each add's claims, and filter `scope_ids` to those unaffected by a later remove."""
    history = F.col("history")

    def build_epoch_key(scope_id: Column) -> Column:
        return F.concat_ws(":", null_to_zero(history[scope_id]["previous"]), scope_id)

    def has_no_later_remove(scope_id: Column) -> Column:
        return null_to_zero(history[scope_id]["last"]) < F.col("turn")

    return adds.select(
        *_STEP_KEY,
        "request_id",
        "hash_type",
        F.array_except("systems", null_to_empty_array("blocked_systems")).alias(
            "open_systems"
        ),
        F.transform("reach.scope_id", build_epoch_key).alias("needs"),
        F.transform("scope_ids", build_epoch_key).alias("takes"),
        F.filter("scope_ids", has_no_later_remove).alias("scope_ids"),
    )
