"""Build a flat report, a field catalog and table upserts from paginated alert responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import item_count
from watchfloor.functions.json_text import json_type
from watchfloor.functions.text import null_to_empty, present
from watchfloor.functions.times import parse_instant
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.joins import prepare_lookup, probe_join
from watchfloor.operators.ranking import latest_per_key, with_exclusive_prefix_sum
from watchfloor.plans.alerts.fields import FIELD_COLUMNS
from watchfloor.plans.responses import gate
from watchfloor.session import run_concurrently
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult, write_csv
from watchfloor.sources.scratch import run_folder

_REPORT_COLUMNS = {**FIELD_COLUMNS, "detectedAt": "detected_at_text"}
_UPDATED_COLUMNS = {
    field: name for field, name in FIELD_COLUMNS.items() if field != "id"
}


def report_alert_pages(responses: DataFrame, out_dir: str | None = None) -> JobResult:
    """Write one CSV row per alert, numbered within its fetch, with its raw field values."""
    spark = responses.sparkSession
    folder = run_folder(spark, "alert_pages", out_dir)
    staged = gate.stage_responses(responses, "alerts")
    non_empty_nodes = F.filter(_nodes(), lambda node: F.size(node) > 0)
    pages = staged.filter(gate.is_valid_response()).withColumn("nodes", non_empty_nodes)
    # Shuffle only ids and counts to deduplicate attempts and number the alerts.
    page_sizes = pages.select(
        "fetch_id", "page_no", "response_id", item_count("nodes").alias("size")
    )
    latest_sizes = latest_per_key(page_sizes, ["fetch_id", "page_no"], ["response_id"])
    offsets = with_exclusive_prefix_sum(
        latest_sizes, ["fetch_id"], "page_no", F.col("size"), "before"
    )
    report_cols = (
        null_to_empty(F.col("node")[field]).alias(name)
        for field, name in _REPORT_COLUMNS.items()
    )
    rows = (
        pages.join(
            prepare_lookup(offsets.select("response_id", "before")), "response_id"
        )
        .select("fetch_id", "before", F.posexplode("nodes").alias("place", "node"))
        .select(
            "fetch_id",
            (F.col("before") + F.col("place") + 1).alias("alert_no"),
            *report_cols,
        )
    )
    header = {name: field for field, name in _REPORT_COLUMNS.items()}
    run_concurrently(
        spark,
        lambda: write_csv(rows, f"{folder}/report", header),
        lambda: gate.quarantine(gate.rejected(staged), folder, "responses"),
    )
    return JobResult(rows, folder)


def catalog_fields(responses: DataFrame) -> DataFrame:
    """Profile the fields and JSON types observed in alert nodes, which vary between tenants."""
    pages = gate.parse_responses(
        responses, "alerts", item_type="struct<node map<string, variant>>"
    )
    return (
        pages.filter(gate.is_valid_response())
        .select("fetch_id", F.explode(_nodes()).alias("node"))
        .select("fetch_id", F.explode("node").alias("field_name", "value"))
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("node_count"),
            F.count_distinct("fetch_id").alias("fetch_count"),
        )
    )


def upsert_alert_pages(
    table: KeyedTable, responses: DataFrame, out_dir: str | None = None
) -> JobResult:
    """Upsert the latest node for each alert id and return the changed rows.

    An explicit null clears the stored value; a missing field preserves it. Changed rows have a
    `change_kind` of 'inserted' or 'updated'. Reloading the same pages is idempotent.
    """
    spark = responses.sparkSession
    folder = run_folder(spark, "alert_upsert", out_dir)
    staged = gate.stage_responses(responses, "alerts")
    nodes = extract_valid_nodes(staged)
    nodes_with_id = nodes.filter(present("alert_id"))
    latest = latest_per_key(
        nodes_with_id, ["alert_id"], ["received_at", "response_id", "place"]
    )
    changed_rows, *_ = run_concurrently(
        spark,
        lambda: table.upsert(
            _compute_changes(table.read(), latest.select("alert_id", "node"))
        ),
        lambda: gate.quarantine(gate.rejected(staged), folder, "responses"),
        lambda: gate.quarantine(
            nodes.filter(~present("alert_id")), folder, "nodes_without_id"
        ),
    )
    return JobResult(changed_rows, folder)


def extract_valid_nodes(parsed: DataFrame) -> DataFrame:
    """Explode valid pages into nodes, with alert id, position, response id and received time."""
    return (
        parsed.filter(gate.is_valid_response())
        .select(
            "received_at", "response_id", F.posexplode(_nodes()).alias("place", "node")
        )
        .filter(F.col("node").isNotNull())
        .withColumn("alert_id", F.col("node")["id"])
    )


def _nodes() -> Column:
    return F.col("doc.data.alerts.edges.node")


def _compute_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    def merge_field(field: str, name: str) -> Column:
        raw_value = F.col("node")[field]
        value = parse_instant(raw_value) if name == "detected_at" else raw_value
        return (
            F.when(F.map_contains_key("node", field), value)
            .otherwise(F.col(name))
            .alias(name)
        )

    update_cols = list(_UPDATED_COLUMNS.values())
    joined = probe_join(
        updates, existing.withColumn("known", F.lit(True)), ["alert_id"]
    )
    merged_values = F.struct(
        *(merge_field(field, name) for field, name in _UPDATED_COLUMNS.items())
    )
    is_new = F.col("known").isNull()
    change_kind = F.when(is_new, "inserted").otherwise("updated").alias("change_kind")
    return (
        with_expensive_column(joined, "after", merged_values)
        .filter(is_new | ~F.col("after").eqNullSafe(F.struct(*update_cols)))
        .withColumns({name: F.col("after")[name] for name in update_cols})
        .select(*existing.columns, change_kind)
    )
