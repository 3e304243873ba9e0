"""Plan the changes for all saved requests and split them into batches."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.operators.ranking import with_global_row_number
from watchfloor.plans.alerts.saved_requests import validate_requests, match_requests
from watchfloor.plans.blocklist.add import plan_additions
from watchfloor.plans.blocklist.inputs import HashBatch
from watchfloor.plans.blocklist.remove import plan_removals
from watchfloor.session import run_concurrently
from watchfloor.sources.scratch import materialize
from watchfloor.sources.tables import load_table, load_tables

# Add and remove requests don't specify their own batch size.
DEFAULT_ENTRY_BATCH_SIZE = 1000

REQUEST_KEY = ["change_kind", "request_id"]
BATCH_KEY = [*REQUEST_KEY, "batch_no"]


class Changes(NamedTuple):
    """Changes of one kind: `items` has a row per (request, item), `settings` a row per request."""

    items: DataFrame
    settings: DataFrame


def plan_outbox(
    spark: SparkSession, data_dir: str, entry_batch_size: int = DEFAULT_ENTRY_BATCH_SIZE
) -> DataFrame:
    """Build batches for valid bulk-resolve requests and add/remove requests with `do_apply` set.

    Each request is planned independently against the current tables. Bulk-resolve requests use
    their own `batch_size`; add and remove requests use `entry_batch_size`.
    """
    if entry_batch_size < 1:
        raise InvalidRequest("a batch must hold at least one entry")
    requests, lines = load_tables(spark, data_dir, "hash_requests", "hash_lines")
    blocklist = load_table(spark, data_dir, "blocklist")
    tree = ScopeTree(load_table(spark, data_dir, "scopes"))

    def get_requests_to_apply(command: str) -> HashBatch:
        return HashBatch(
            requests.filter(F.col("do_apply") & (F.col("command") == command)), lines
        )

    changes = run_concurrently(
        spark,
        lambda: alert_changes(
            *load_tables(spark, data_dir, "resolve_requests", "alerts")
        ),
        lambda: entry_additions(
            get_requests_to_apply("add"), tree, blocklist, entry_batch_size
        ),
        lambda: entry_removals(
            get_requests_to_apply("remove"), tree, blocklist, entry_batch_size
        ),
    )
    return build_outbox(*changes)


def alert_changes(requests: DataFrame, alerts: DataFrame) -> Changes:
    """Return the alert IDs matched by each saved bulk-resolve request."""
    option_cols = [
        "scope_type",
        "scope_ids",
        "do_resolve",
        "set_status",
        "verdict",
        "note",
    ]
    items = match_requests(validate_requests(requests), alerts).withColumnRenamed(
        "alert_id", "item"
    )
    return _build_changes("resolve", items, requests, option_cols, F.col("batch_size"))


def entry_additions(
    batch: HashBatch, tree: ScopeTree, blocklist: DataFrame, batch_size: int
) -> Changes:
    """Return the entries to create for each add request, formatted like 'linux:<hash>'."""
    new_entries = plan_additions(batch, tree, blocklist).filter(
        ~F.col("already_blocked")
    )
    items = new_entries.withColumn("item", F.concat_ws(":", "os_type", "hash_value"))
    option_cols = ["scope_ids", "description", "entry_source"]
    return _build_changes("add", items, batch.requests, option_cols, F.lit(batch_size))


def entry_removals(
    batch: HashBatch, tree: ScopeTree, blocklist: DataFrame, batch_size: int
) -> Changes:
    """Return the entry IDs matched by each remove request, deduplicated if both hashes match."""
    matches = plan_removals(batch, tree, blocklist).select("request_id", "entry_id")
    items = matches.dropna().distinct().withColumnRenamed("entry_id", "item")
    return _build_changes(
        "remove", items, batch.requests, ["scope_ids"], F.lit(batch_size)
    )


def build_outbox(*changes: Changes) -> DataFrame:
    """Return one row per batch with its key, sorted `items` and the request's `options` as JSON.

    An item's offset is its global row number minus its request's first row number. This spreads
    a skewed request, such as one matching a third of all alerts, across many tasks.
    """
    items, settings = (reduce(DataFrame.union, dfs) for dfs in zip(*changes))
    numbered = with_global_row_number(
        materialize(items), [*REQUEST_KEY, "item"], "place"
    )
    request_offsets = numbered.groupBy(*REQUEST_KEY).agg(
        F.min("place").alias("first_place")
    )
    batch_params = request_offsets.join(settings.drop("options"), REQUEST_KEY)
    batch_no = (
        F.floor((F.col("place") - F.col("first_place")) / F.col("batch_size")) + 1
    )
    batches = (
        skew_join(numbered, batch_params, REQUEST_KEY)
        .groupBy(*REQUEST_KEY, batch_no.alias("batch_no"))
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return skew_join(batches, settings.drop("batch_size"), REQUEST_KEY)


def _build_changes(
    kind: str,
    items: DataFrame,
    requests: DataFrame,
    option_cols: list[str],
    batch_size: Column,
) -> Changes:
    kind_col = F.lit(kind).alias("change_kind")
    settings = requests.select(
        kind_col,
        "request_id",
        batch_size.alias("batch_size"),
        F.to_json(F.struct(*option_cols)).alias("options"),
    )
    return Changes(items.select(kind_col, "request_id", "item"), settings)
