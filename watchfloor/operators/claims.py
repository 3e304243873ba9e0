"""Resolve conflicting claims in order, where an earlier granted claim can block later ones."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.joins import skew_join
from watchfloor.operators.ranking import top_n_per_key
from watchfloor.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MAX_SEQUENTIAL_CLAIMS = 1000


def resolve_claims(
    claims: DataFrame, keys: Sequence[str], batch_size: int = MAX_SEQUENTIAL_CLAIMS
) -> DataFrame:
    """Return the `keys` and `turn` of the claims granted when processed in `turn` order.

    Claims are grouped by `keys`. Each has a bigint `turn`, unique within its group, and two arrays
    of slot names: `needs` and `takes`. A claim is granted unless an earlier granted claim in its
    group took a slot that it needs.

    Groups of up to `batch_size` claims are collected into a sorted array and resolved sequentially.
    Larger groups are never collected in full. Each iteration resolves their first `batch_size`
    claims sequentially, and uses aggregations and joins to resolve all later claims that don't
    depend on a pending one. Even a chain in which every claim depends on the previous one
    therefore takes only one iteration per `batch_size` claims.
    """
    keys = list(keys)
    claims = _deduplicate_claims(claims, keys)
    granted = []
    while True:
        claims = materialize(claims)
        hot_keys, metrics = materialize_with_metrics(
            claims.groupBy(*keys).count().filter(F.col("count") > batch_size),
            groups=F.count("*"),
        )
        if not metrics["groups"]:
            return reduce(
                DataFrame.unionByName, granted, _resolve_sequentially(claims, keys)
            )
        log.info("%d groups of claims are too large to fold yet", metrics["groups"])
        granted.append(
            _resolve_sequentially(skew_join(claims, hot_keys, keys, "left_anti"), keys)
        )
        hot_key_claims = materialize(skew_join(claims, hot_keys, keys, "left_semi"))
        newly_granted, claims = _resolve_frontier(hot_key_claims, keys, batch_size)
        granted.append(newly_granted)


def _deduplicate_claims(claims: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate claims whose `needs` and `takes` overlap, as only the first can be granted."""
    dedup_key = F.when(~F.arrays_overlap("needs", "takes"), F.col("turn")).alias(
        "_apart"
    )
    slots = (F.sort_array(name).alias(name) for name in ("needs", "takes"))
    return (
        claims.groupBy(*keys, *slots, dedup_key)
        .agg(F.min("turn").alias("turn"))
        .drop("_apart")
    )


def _resolve_sequentially(claims: DataFrame, keys: list[str]) -> DataFrame:
    def make_state(taken_slots: Column, granted_turns: Column) -> Column:
        return F.struct(taken_slots.alias("taken"), granted_turns.alias("turns"))

    def merge(acc: Column, claim: Column) -> Column:
        updated = make_state(
            F.concat(acc["taken"], claim["takes"]),
            F.concat(acc["turns"], F.array(claim["turn"])),
        )
        return F.when(F.arrays_overlap(acc["taken"], claim["needs"]), acc).otherwise(
            updated
        )

    initial = make_state(
        F.array().cast("array<string>"), F.array().cast("array<bigint>")
    )
    queue = F.sort_array(F.collect_list(F.struct("turn", "needs", "takes")))
    granted = claims.groupBy(*keys).agg(
        F.aggregate(queue, initial, merge)["turns"].alias("turns")
    )
    return granted.select(*keys, F.explode("turns").alias("turn"))


def _resolve_frontier(
    claims: DataFrame, keys: list[str], batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Grant the claims that no earlier claim can block; return the granted and pending claims."""
    id_cols = [*keys, "turn"]

    def find_blocked(blockers: DataFrame) -> DataFrame:
        first_turn_per_slot = (
            blockers.select(*id_cols, F.explode("takes").alias("_slot"))
            .groupBy(*keys, "_slot")
            .agg(F.min("turn").alias("_taken_at"))
        )
        required_slots = claims.select(*id_cols, F.explode("needs").alias("_slot"))
        conflicts = skew_join(required_slots, first_turn_per_slot, [*keys, "_slot"])
        return conflicts.filter(F.col("_taken_at") < F.col("turn")).select(*id_cols)

    batch_granted = _resolve_sequentially(
        top_n_per_key(claims, keys, ["turn"], batch_size, "_rank"), keys
    )
    unblocked = claims.select(*id_cols).join(find_blocked(claims), id_cols, "left_anti")
    granted = materialize(
        claims.join(batch_granted.union(unblocked), id_cols, "left_semi")
    )
    resolved = granted.select(*id_cols).union(find_blocked(granted))
    return granted.select(*id_cols), claims.join(resolved, id_cols, "left_anti")
