"""Entry points for blocklist queries over the tables in `data_dir`.

Queries that write output create a new folder under `out_dir`, which defaults to the session's
output folder. Changes are applied to a copy of the blocklist there, never to the input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.plans.blocklist import feeds, hygiene, inputs
from watchfloor.plans.blocklist.add import run_add
from watchfloor.plans.blocklist.advisory import check_then_add
from watchfloor.plans.blocklist.check import write_check_audit, run_check
from watchfloor.plans.blocklist.entries import build_hash_index, open_blocklist_table
from watchfloor.plans.blocklist.images import check_images
from watchfloor.plans.blocklist.inputs import HashBatch
from watchfloor.plans.blocklist.layers import Layers
from watchfloor.plans.blocklist.remove import run_remove, find_still_blocked
from watchfloor.plans.blocklist.replay import replay_changes
from watchfloor.session import run_concurrently
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import run_folder
from watchfloor.sources.tables import load_table, load_tables

_CHECKS = "command = 'check'"
_ADDS = "command = 'add'"
_REMOVES = "command = 'remove'"
_ENTRY_COLUMNS = ["sha1_value", "sha256_value", "os_type", "scope_id"]


def hash_list_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every submitted hash list and return its numbered distinct hashes and skipped inputs."""
    requests, lines = load_tables(spark, data_dir, "hash_requests", "hash_lines")
    return inputs.load_hash_lists(requests, lines, out_dir).rows


def hash_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request, and count its valid, duplicate and skipped inputs."""
    requests, lines = load_tables(spark, data_dir, "hash_requests", "hash_lines")
    return inputs.audit_requests(requests, inputs.count_inputs(requests, lines))


def blocklist_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each hash in each check request is already blocked."""
    batch, tree = _load_inputs(spark, data_dir, _CHECKS)
    return run_check(batch, tree, _layers(spark, data_dir), out_dir).rows


def blocklist_check_outage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate an outage by running the check with the indicator and reputation tables missing."""
    batch, tree = _load_inputs(spark, data_dir, _CHECKS)
    missing_dir = run_folder(spark, "unavailable", out_dir)
    layers = Layers.in_folder(load_table(spark, data_dir, "blocklist"), missing_dir)
    return run_check(batch, tree, layers, out_dir).rows.select(
        *("request_id", "hash_value", "hash_type", "coverage"),
        *("on_blocklist", "in_threat_intel", "reputation_verdict"),
    )


def blocklist_check_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each check's audit record: hashes, entries in scope, layers and coverage counts."""
    batch, tree = _load_inputs(spark, data_dir, _CHECKS)
    records = write_check_audit(batch, tree, _layers(spark, data_dir), out_dir).rows
    return records.select("request_id", "totals.*")


def blocklist_add_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run every add request and report which hashes and OS types would get an entry."""
    batch, tree = _load_inputs(spark, data_dir, _ADDS)
    blocklist = load_table(spark, data_dir, "blocklist")
    return run_add(batch, tree, blocklist, out_dir=out_dir).rows.drop("matched_id")


def blocklist_add_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the add requests with `do_apply` set, and return the updated blocklist."""
    batch, tree, table = _load_change_inputs(
        spark, data_dir, out_dir, f"{_ADDS} AND do_apply"
    )
    run_add(batch, tree, table, apply=True, out_dir=out_dir)
    return _key_by_origin(
        table.read(), "entry_type", *_ENTRY_COLUMNS, "description", "entry_source"
    )


def blocklist_remove_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run every remove request and report the entries that each hash matches."""
    batch, tree = _load_inputs(spark, data_dir, _REMOVES)
    return run_remove(
        batch, tree, load_table(spark, data_dir, "blocklist"), out_dir=out_dir
    ).rows


def blocklist_remove_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the remove requests with `do_apply` set, and return the remaining entries."""
    batch, tree, table = _load_change_inputs(
        spark, data_dir, out_dir, f"{_REMOVES} AND do_apply"
    )
    run_remove(batch, tree, table, apply=True, out_dir=out_dir)
    return table.read().select("entry_id", "entry_type", *_ENTRY_COLUMNS)


def blocklist_remove_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes that an inherited entry or a feed still blocks after their remove request."""
    batch, tree = _load_inputs(spark, data_dir, _REMOVES)
    return find_still_blocked(
        batch, tree, *load_tables(spark, data_dir, "blocklist", "indicators")
    )


def blocklist_change_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the `do_apply` adds and removes in order, then store and return the blocklist."""
    batch, tree = _load_inputs(spark, data_dir, f"({_ADDS} OR {_REMOVES}) AND do_apply")
    table = KeyedTable(spark, run_folder(spark, "blocklist", out_dir), ["entry_id"])
    stored = table.replace(
        replay_changes(batch, tree, load_table(spark, data_dir, "blocklist"))
    )
    return _key_by_origin(stored, *_ENTRY_COLUMNS)


def advisory_check_then_add(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Treat every check request as an advisory: add its unblocked hashes and verify the result."""
    batch, tree, table = _load_change_inputs(spark, data_dir, out_dir, _CHECKS)
    return check_then_add(batch, tree, table, load_table(spark, data_dir, "indicators"))


def blocklist_hash_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lookup index for the whole blocklist, and return a summary per hash."""
    return build_hash_index(load_table(spark, data_dir, "blocklist"), out_dir).rows


def scope_entry_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scope's own, inherited and descendant entries."""
    blocklist = load_table(spark, data_dir, "blocklist")
    return hygiene.scope_visibility(blocklist, _tree(spark, data_dir))


def blocklist_redundant_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that an add would have rejected as already blocked."""
    blocklist = load_table(spark, data_dir, "blocklist")
    return hygiene.find_redundant_entries(blocklist, _tree(spark, data_dir))


def blocklist_os_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes that a scope blocks on only some OS types."""
    return hygiene.find_os_gaps(
        load_table(spark, data_dir, "blocklist"), _tree(spark, data_dir)
    )


def hash_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashes that are transitively linked by shared blocklist entries."""
    return hygiene.find_alias_groups(load_table(spark, data_dir, "blocklist"))


def hash_layer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the blocklist, indicator and reputation layers across all known SHA1 hashes."""
    tables = load_tables(spark, data_dir, "blocklist", "indicators", "reputation")
    return feeds.layer_agreement(*tables)


def indicator_feed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each feed would be unblocked without the indicator layer."""
    indicators, blocklist = load_tables(spark, data_dir, "indicators", "blocklist")
    return feeds.find_feed_gaps(indicators, blocklist, _tree(spark, data_dir))


def indicator_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hash overlap between threat feeds."""
    return feeds.feed_overlap(load_table(spark, data_dir, "indicators"))


def container_image_hash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the image digests running in each group, and whether they are blocked there."""
    telemetry, *layers = load_tables(
        spark, data_dir, "telemetry", "blocklist", "indicators"
    )
    return check_images(telemetry, _tree(spark, data_dir), *layers)


def _tree(spark: SparkSession, data_dir: str) -> ScopeTree:
    return ScopeTree(load_table(spark, data_dir, "scopes"))


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers.in_folder(load_table(spark, data_dir, "blocklist"), data_dir)


def _load_inputs(
    spark: SparkSession, data_dir: str, predicate: str
) -> tuple[HashBatch, ScopeTree]:
    requests, lines = load_tables(spark, data_dir, "hash_requests", "hash_lines")
    batch, tree = run_concurrently(
        spark,
        lambda: HashBatch(requests.filter(predicate), lines),
        lambda: _tree(spark, data_dir),
    )
    return batch, tree


def _load_change_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None, predicate: str
) -> tuple[HashBatch, ScopeTree, KeyedTable]:
    path = run_folder(spark, "blocklist", out_dir)
    (batch, tree), table = run_concurrently(
        spark,
        lambda: _load_inputs(spark, data_dir, predicate),
        lambda: open_blocklist_table(load_table(spark, data_dir, "blocklist"), path),
    )
    return batch, tree, table


def _key_by_origin(entries: DataFrame, *columns: str) -> DataFrame:
    """Key existing entries by entry id and new ones by request id, as generated ids vary by run."""
    prior_id = F.when(F.col("request_id").isNull(), F.col("entry_id")).alias(
        "prior_entry_id"
    )
    return entries.select(prior_id, "request_id", *columns)
