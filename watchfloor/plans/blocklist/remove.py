"""Remove blocklist entries by hash, leaving inherited entries in place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import is_non_empty
from watchfloor.functions.text import fill_null_strings, concat_distinct
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.plans.blocklist.entries import (
    explode_entry_hashes,
    current_entries,
    entry_scope,
)
from watchfloor.plans.blocklist.inputs import HashBatch
from watchfloor.plans.blocklist.outputs import write_change_report, write_rejects
from watchfloor.plans.blocklist.reach import (
    INTEL,
    LOCATION_KEY,
    explode_locations,
    find_hash_locations,
    with_visible_locations,
)
from watchfloor.session import run_concurrently
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult
from watchfloor.sources.scratch import materialize, run_folder


def plan_removals(batch: HashBatch, tree: ScopeTree, blocklist: DataFrame) -> DataFrame:
    """Return one row per request, hash and entry to delete, with a null `entry_id` if none match.

    A scope can delete only its own entries and, with `include_children`, those of its descendants.
    """
    key = ["request_id", "hash_value", "hash_type"]
    requests = batch.requests.select("request_id", "scope_ids", "include_children")
    scoped = with_visible_locations(requests, tree, children=F.col("include_children"))
    probes = skew_join(batch.hashes, scoped, ["request_id"]).select(
        *key, F.inline("reach")
    )
    entries = batch.narrow(explode_entry_hashes(blocklist)).select(
        "hash_value",
        "scope_id",
        "entry_id",
        "os_type",
        entry_scope().alias("entry_scope"),
    )
    # One hash may have many entries. An inner join can split skewed partitions on either side.
    matched = materialize(
        skew_join(
            probes, explode_locations(entries, tree), ["hash_value", *LOCATION_KEY]
        )
    )
    requests_with_scopes = requests.filter(is_non_empty("scope_ids"))
    requested_hashes = skew_join(
        batch.hashes, requests_with_scopes, ["request_id"], "left_semi"
    )
    unmatched = requested_hashes.join(matched.select(*key).distinct(), key, "left_anti")
    return matched.drop(*LOCATION_KEY).unionByName(unmatched, allowMissingColumns=True)


def find_still_blocked(
    batch: HashBatch, tree: ScopeTree, blocklist: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Find hashes that remain blocked after a remove request, and the sources that block them.

    The remove command neither deletes nor reports inherited entries and indicators.
    """
    key = ["request_id", "hash_value"]
    requests = batch.requests.select("request_id", "scope_ids", "include_children")
    children = F.col("include_children")
    scoped = with_visible_locations(
        requests, tree, parents=True, children=children, intel=True
    )
    probes = skew_join(batch.hashes, scoped, ["request_id"]).select(
        "*", F.inline("reach")
    )
    is_intel = F.col("via") == INTEL
    non_removable = probes.filter(
        is_intel | ~F.array_contains("scope_ids", F.col("scope_id"))
    )
    ancestor_id = F.when(~is_intel, F.col("scope_id"))
    hash_locations = find_hash_locations(batch, blocklist, indicators)
    return (
        skew_join(
            non_removable.select(*key, *LOCATION_KEY),
            hash_locations,
            ["hash_value", *LOCATION_KEY],
            "left_semi",
        )
        .groupBy(*key)
        .agg(
            concat_distinct(F.collect_set(ancestor_id)).alias("inherited_from"),
            F.bool_or(is_intel).alias("in_threat_intel"),
        )
    )


def run_remove(
    batch: HashBatch,
    tree: ScopeTree,
    blocklist: DataFrame | KeyedTable,
    *,
    apply: bool = False,
    dry_run: bool = False,
    out_dir: str | None = None,
) -> JobResult:
    """Report the entries matching each hash and, if `apply` is set, delete them in one operation.

    Defaults to a dry run, and `dry_run` overrides `apply`. Applying requires a `KeyedTable`.
    """
    spark = batch.requests.sparkSession
    should_apply = apply and not dry_run
    entries = current_entries(blocklist, should_apply)
    folder = run_folder(spark, "blocklist_remove", out_dir)
    plan, reject_counts = run_concurrently(
        spark,
        lambda: plan_removals(batch, tree, entries),
        lambda: write_rejects(batch, folder),
    )
    is_match = F.col("entry_id").isNotNull()
    if should_apply:
        blocklist.delete(plan.filter(is_match).select("entry_id").distinct())
    outcome = F.when(is_match, "removed" if should_apply else "would-remove").otherwise(
        "not-found"
    )
    report = plan.withColumn("matched_id", F.col("entry_id")).select(
        "request_id",
        "hash_value",
        "hash_type",
        *fill_null_strings("os_type"),
        outcome.alias("outcome"),
        *fill_null_strings("matched_id", "entry_scope"),
    )
    write_change_report(report, folder, "remove", not should_apply, reject_counts)
    return JobResult(report, folder)
