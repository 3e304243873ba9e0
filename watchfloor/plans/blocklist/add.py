"""Add hashes to the blocklist without duplicating existing or inherited entries."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.hashes import is_blockable
from watchfloor.functions.text import null_to_empty, empty_to_null, null_to_zero
from watchfloor.operators.columns import stack_records
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.plans.blocklist.entries import (
    BLOCKING_TYPE,
    OS_TYPES,
    blocked_systems,
    explode_entry_hashes,
    current_entries,
    os_bit,
)
from watchfloor.plans.blocklist.inputs import HashBatch, requested_os_types
from watchfloor.plans.blocklist.outputs import write_change_report, write_rejects
from watchfloor.plans.blocklist.reach import with_visible_locations
from watchfloor.session import run_concurrently
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult
from watchfloor.sources.scratch import materialize, run_folder


class EntryFactory:
    """Builds the new blocklist entries for one run.

    Each id is a digest of the run id and the entry's hash, OS type and scope. It is unique without
    a counter and stays the same across task retries.
    """

    def __init__(self, requests: DataFrame, tree: ScopeTree) -> None:
        self._requests = requests
        self._tree = tree
        self._run = uuid.uuid4().hex

    def entry_id(self, scope_id: Column) -> Column:
        """Return the new entry id for the row's `hash_value` and `os_type` at the given scope."""
        entry_key = F.concat_ws(
            "|", F.lit(self._run), "hash_value", "os_type", scope_id
        )
        return F.substring(F.sha2(entry_key, 256), 1, 32)

    def entries(self, additions: DataFrame) -> DataFrame:
        """Build blocklist entries from (request_id, hash_value, hash_type, os_type, scope_ids).

        Additions are deduplicated by hash, OS type and scope, keeping the lowest request id.
        """

        def min_request_id(os_type: str) -> Column:
            return F.min(F.when(F.col("os_type") == os_type, F.col("request_id")))

        # Pivot the OS types so that each hash and scope is shuffled as one row.
        deduplicated = (
            additions.withColumn("scope_id", F.explode("scope_ids"))
            .groupBy("hash_value", "hash_type", "scope_id")
            .agg(
                stack_records(
                    [
                        {"os_type": os, "request_id": min_request_id(os)}
                        for os in OS_TYPES
                    ]
                )
            )
            .dropna()
        )
        details = self._requests.select(
            "request_id", "requested_at", "description", "entry_source"
        )
        rows = self._tree.look_up(
            skew_join(deduplicated, details, ["request_id"]), "scope_name"
        )
        return rows.select(
            self.entry_id(F.col("scope_id")).alias("entry_id"),
            F.lit(BLOCKING_TYPE).alias("entry_type"),
            F.when(F.col("hash_type") == "sha1", F.col("hash_value")).alias(
                "sha1_value"
            ),
            F.when(F.col("hash_type") == "sha256", F.col("hash_value")).alias(
                "sha256_value"
            ),
            "os_type",
            "scope_id",
            F.lit(None).cast("string").alias("scope_path"),
            "scope_name",
            empty_to_null("entry_source").alias("entry_source"),
            empty_to_null("description").alias("description"),
            F.col("requested_at").alias("created_at"),
            F.lit(None).cast("string").alias("user_name"),
            "request_id",
        )


def plan_additions(
    batch: HashBatch, tree: ScopeTree, blocklist: DataFrame
) -> DataFrame:
    """Return one row per valid request, SHA1 or SHA256 hash and OS type, with `already_blocked`.

    Requests are planned independently. Inherited entries count; entries in descendant scopes don't.
    """
    group_columns = ["request_id", "hash_value", "hash_type", "scope_ids", "systems"]
    os_types = requested_os_types().alias("systems")
    requests = batch.requests.select("request_id", "scope_ids", os_types).dropna()
    scoped_requests = with_visible_locations(requests, tree, parents=True)
    requested_hashes = skew_join(
        batch.hashes.filter(is_blockable("hash_type")), scoped_requests, ["request_id"]
    )
    probes = requested_hashes.select(*group_columns, F.inline("reach"))
    existing = blocked_systems(batch.narrow(explode_entry_hashes(blocklist)))
    return (
        skew_join(probes, existing, ["hash_value", "scope_id"], "left")
        .groupBy(*group_columns)
        .agg(null_to_zero(F.bit_or("os_bits")).alias("os_bits"))
        .withColumn("os_type", F.explode("systems"))
        .withColumn(
            "already_blocked", F.col("os_bits").bitwiseAND(os_bit("os_type")) != 0
        )
        .drop("systems", "os_bits")
    )


def run_add(
    batch: HashBatch,
    tree: ScopeTree,
    blocklist: DataFrame | KeyedTable,
    *,
    apply: bool = False,
    dry_run: bool = False,
    out_dir: str | None = None,
) -> JobResult:
    """Run the add command: report each hash and OS type, and insert new entries if `apply` is set.

    Defaults to a dry run, and `dry_run` overrides `apply`. Applying requires a stored table and is
    idempotent. `matched_id` is the id of the new entry at the request's first scope.
    """
    spark = batch.requests.sparkSession
    applying = apply and not dry_run
    existing_entries = current_entries(blocklist, applying)
    folder = run_folder(spark, "blocklist_add", out_dir)
    plan, rejects = run_concurrently(
        spark,
        lambda: materialize(plan_additions(batch, tree, existing_entries)),
        lambda: write_rejects(batch, folder, skip_md5=True),
    )
    is_new = ~F.col("already_blocked")
    factory = EntryFactory(batch.requests, tree)
    if applying:
        blocklist.upsert(factory.entries(plan.filter(is_new)))
    outcome = F.when(is_new, "added" if applying else "would-add").otherwise(
        "already-blocked"
    )
    new_id = F.when(is_new & F.lit(applying), factory.entry_id(F.col("scope_ids")[0]))
    rows = plan.select(
        "request_id",
        "hash_value",
        "hash_type",
        "os_type",
        outcome.alias("outcome"),
        null_to_empty(new_id).alias("matched_id"),
        F.when(is_new, "").otherwise("present in scope").alias("detail"),
    )
    write_change_report(rows, folder, "add", not applying, rejects)
    return JobResult(rows, folder)
