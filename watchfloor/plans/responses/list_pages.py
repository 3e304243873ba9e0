"""Upsert blocklist entries and verify indicator lookups from cursor-paginated responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import item_count
from watchfloor.functions.hashes import normalize_hash
from watchfloor.functions.text import (
    null_safe_equals,
    first_matching_label,
    concat_distinct,
    null_to_zero,
    present,
)
from watchfloor.functions.times import parse_instant
from watchfloor.operators.joins import probe_join
from watchfloor.operators.ranking import latest_per_key
from watchfloor.plans.blocklist.entries import BLOCKING_TYPE
from watchfloor.plans.responses import gate
from watchfloor.plans.responses.apis import ENTRY_FIELDS
from watchfloor.session import run_concurrently
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult
from watchfloor.sources.scratch import run_folder


def upsert_blocklist_pages(
    table: KeyedTable, responses: DataFrame, out_dir: str | None = None
) -> JobResult:
    """Upsert the latest blocklist item for each entry id and return the upserted rows.

    Each row has a `change_kind` of 'inserted' or 'replaced'. Nothing is deleted, since a fetch
    covers only the requested scopes.
    """
    spark = responses.sparkSession
    folder = run_folder(spark, "blocklist_upsert", out_dir)
    staged = gate.stage_responses(responses, "blocklist")
    order_cols = ["received_at", "response_id", "place"]
    items = (
        staged.filter(gate.is_valid_response())
        .select("*", F.posexplode("doc.data").alias("place", "item"))
        .select(
            *order_cols,
            *(F.col("item")[field].alias(name) for name, field in ENTRY_FIELDS.items())
        )
    )
    has_required_fields = (
        present("entry_id")
        & present("entry_type")
        & present("os_type")
        & present("scope_id")
    )
    blocking_items = items.filter(
        has_required_fields & null_safe_equals("entry_type", BLOCKING_TYPE)
    )
    existing = table.read().select("entry_id", F.lit("replaced").alias("change_kind"))
    entries = (
        latest_per_key(blocking_items, ["entry_id"], order_cols)
        .select(*ENTRY_FIELDS)
        .withColumn("created_at", parse_instant("created_at"))
    )
    changes = probe_join(entries, existing, ["entry_id"]).fillna(
        "inserted", ["change_kind"]
    )
    changed_rows, *_ = run_concurrently(
        spark,
        lambda: table.upsert(changes),
        lambda: gate.quarantine(gate.rejected(staged), folder, "responses"),
        lambda: gate.quarantine(
            items.filter(~has_required_fields), folder, "incomplete_items"
        ),
    )
    return JobResult(changed_rows, folder)


def verify_indicator_lookups(responses: DataFrame) -> DataFrame:
    """Return one row per lookup, counting only exact hash and type matches as verified.

    The indicator store also returns inexact matches, which must not make a hash appear blocked.
    A lookup with no valid response is reported as 'error', never 'no'.
    """

    def is_exact_match(item: Column) -> Column:
        type_matches = F.upper(item["type"]) == F.col("asked_type")
        return type_matches & (normalize_hash(item["value"]) == F.col("asked_hash"))

    items = F.when(gate.is_valid_response(), F.col("doc.data"))
    attempts = gate.parse_responses(responses, "indicators").select(
        "fetch_id",
        "page_no",
        "response_id",
        gate.is_valid_response().alias("good"),
        item_count(items).alias("returned"),
        F.filter(items, is_exact_match).alias("verified"),
    )
    pages = latest_per_key(attempts, ["fetch_id", "page_no"], ["good", "response_id"])
    is_first_in_page = null_to_zero("place") == 0
    lookup_result = first_matching_label(
        {"error": ~F.bool_or("good"), "yes": F.count("item") > 0}, "no"
    )
    return (
        pages.select("*", F.posexplode_outer("verified").alias("place", "item"))
        .groupBy("fetch_id")
        .agg(
            F.sum(F.when(is_first_in_page, F.col("returned"))).alias("returned_items"),
            F.count("item").alias("verified_items"),
            lookup_result.alias("in_threat_intel"),
            concat_distinct(F.collect_set("item.source")).alias("threat_intel_sources"),
            concat_distinct(F.collect_set("item.name")).alias("threat_intel_names"),
        )
    )
