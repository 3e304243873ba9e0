"""Blocklist quality checks: scope visibility, redundant entries, OS gaps and mispaired hashes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.hashes import HASH_HEX_LENGTHS, hash_type, is_blockable
from watchfloor.functions.text import null_to_zero
from watchfloor.operators.components import connected_components
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.plans.blocklist.entries import (
    OS_TYPES,
    blocked_systems,
    blocking_entries,
    explode_entry_hashes,
    entry_hashes,
)
from watchfloor.sources.scratch import materialize


def scope_visibility(blocklist: DataFrame, tree: ScopeTree) -> DataFrame:
    """Count each scope's own, inherited and descendant entries, and its effective hashes.

    A hash is counted only at the topmost scopes that list it. Those counts are summed over each
    scope's lineage, which avoids replicating hashes to every scope that inherits them.
    """
    pairs = explode_entry_hashes(blocklist).select("hash_value", "scope_id").distinct()
    inherited_pairs = _get_ancestor_rows(pairs, ["hash_value"], tree).select(
        *pairs.columns
    )
    topmost = pairs.join(inherited_pairs, pairs.columns, "left_anti")
    scope_counts = materialize(
        blocking_entries(blocklist)
        .groupBy("scope_id")
        .agg(F.count("*").alias("entries"))
        .join(
            topmost.groupBy("scope_id").agg(F.count("*").alias("new_hashes")),
            "scope_id",
            "left",
        )
    )
    is_ancestor = F.col("levels_up") > 0
    entry_count = F.col("entries")
    lineage_totals = (
        tree.lineage(tree.scopes.select("scope_id"))
        .join(
            scope_counts.withColumnRenamed("scope_id", "lineage_id"),
            "lineage_id",
            "left",
        )
        .groupBy("scope_id")
        .agg(
            F.max("levels_up").alias("depth"),
            F.sum(F.when(~is_ancestor, entry_count)).alias("own_entries"),
            F.sum(F.when(is_ancestor, entry_count)).alias("inherited_entries"),
            F.sum("new_hashes").alias("effective_hashes"),
        )
    )
    child_totals = (
        tree.lineage(scope_counts)
        .filter(is_ancestor)
        .groupBy(F.col("lineage_id").alias("scope_id"))
        .agg(F.sum(entry_count).alias("child_entries"))
    )
    count_cols = (
        "own_entries",
        "inherited_entries",
        "child_entries",
        "effective_hashes",
    )
    return tree.look_up(
        lineage_totals.join(child_totals, "scope_id", "left"), "scope_type"
    ).select(
        "scope_id",
        "scope_type",
        "depth",
        *(null_to_zero(name).alias(name) for name in count_cols)
    )


def find_redundant_entries(blocklist: DataFrame, tree: ScopeTree) -> DataFrame:
    """Find entry hashes already blocked by an inherited entry or an older duplicate.

    An entry is `removable` if all of its hashes are redundant. Each entry is compared only with
    the earliest entry of each scope in its lineage, which avoids a full self-join on the hash.
    """
    key = ["hash_value", "os_type", "scope_id"]
    exploded_entries = (
        blocking_entries(blocklist)
        .select("entry_id", "os_type", "scope_id", entry_hashes().alias("hashes"))
        .select(
            "*",
            F.size("hashes").alias("carried"),
            F.explode("hashes").alias("hash_value"),
        )
        .drop("hashes")
    )
    first_entries = exploded_entries.groupBy(*key).agg(
        F.min("entry_id").alias("first_id")
    )
    ancestor_entries = _get_ancestor_rows(
        first_entries, ["hash_value", "os_type"], tree
    )
    inherited = ancestor_entries.groupBy(*key).agg(
        F.min("first_id").alias("inherited_id")
    )
    duplicate_of = F.when(F.col("first_id") < F.col("entry_id"), F.col("first_id"))
    reason = F.when(F.col("inherited_id").isNull(), "duplicate").otherwise("inherited")
    is_removable = F.count("*").over(Window.partitionBy("entry_id")) == F.col("carried")
    return (
        skew_join(exploded_entries, first_entries.join(inherited, key, "left"), key)
        .withColumn("covered_by", F.coalesce("inherited_id", duplicate_of))
        .filter(F.col("covered_by").isNotNull())
        .withColumns({"reason": reason, "removable": is_removable})
        .select("entry_id", "hash_value", "reason", "covered_by", "removable")
    )


def find_os_gaps(blocklist: DataFrame, tree: ScopeTree) -> DataFrame:
    """Find hashes that a scope blocks on only some OS types, even counting inherited entries."""
    direct = blocked_systems(explode_entry_hashes(blocklist)).filter(
        is_blockable(hash_type("hash_value"))
    )
    effective = (
        direct.unionByName(_get_ancestor_rows(direct, ["hash_value"], tree))
        .groupBy("scope_id", "hash_value")
        .agg(F.bit_or("os_bits").alias("os_bits"))
    )
    missing_os_types = [
        F.when(F.col("os_bits").bitwiseAND(1 << index) == 0, os_type)
        for index, os_type in enumerate(OS_TYPES)
    ]
    return effective.select(
        "scope_id",
        "hash_value",
        F.concat_ws(",", *missing_os_types).alias("missing_os_types"),
        (len(OS_TYPES) - F.bit_count("os_bits")).alias("missing_count"),
    ).filter(F.col("missing_count") > 0)


def find_alias_groups(blocklist: DataFrame) -> DataFrame:
    """Group hashes into connected components, linking the hashes that share an entry.

    A file has one SHA1 and one SHA256, so a group with more of either indicates a mispaired import.
    """
    blockable_hashes = F.filter(
        entry_hashes(), lambda value: is_blockable(hash_type(value))
    )
    edges = materialize(
        blocking_entries(blocklist)
        .select(blockable_hashes.alias("hashes"))
        .select(F.array_min("hashes").alias("a"), F.array_max("hashes").alias("b"))
        .distinct()
    )
    nodes = edges.dropna().select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").select(
            F.col("node").alias("hash_value"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    group_stats = members.groupBy("component").agg(
        F.min("hash_value").alias("group_hash"),
        F.count_if(F.length("hash_value") == HASH_HEX_LENGTHS["sha1"]).alias(
            "sha1_count"
        ),
        F.count_if(F.length("hash_value") == HASH_HEX_LENGTHS["sha256"]).alias(
            "sha256_count"
        ),
    )
    enriched = skew_join(members, group_stats, ["component"]).drop("component")
    return enriched.withColumn(
        "mispaired", F.greatest("sha1_count", "sha256_count") > 1
    )


def _get_ancestor_rows(df: DataFrame, key: list[str], tree: ScopeTree) -> DataFrame:
    """For each row, return the rows with the same `key` in its ancestor scopes.

    `df` must be unique on `key` and `scope_id`. The result has the same columns, with `scope_id`
    set to the descendant scope.
    """
    ancestors = tree.lineage(df.select(*key, "scope_id")).filter(F.col("levels_up") > 0)
    ancestor_lookup = df.withColumnRenamed("scope_id", "lineage_id")
    return ancestors.join(ancestor_lookup, [*key, "lineage_id"]).select(*df.columns)
