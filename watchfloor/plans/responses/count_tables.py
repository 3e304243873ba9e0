"""Summarize landed count tables and build a process count lookup for each run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import item_count, null_to_empty_array
from watchfloor.functions.json_text import json_type
from watchfloor.functions.text import null_to_empty
from watchfloor.plans.responses.apis import COUNT_COLUMN, JOIN_KEY, TableApi
from watchfloor.plans.responses.gate import (
    is_valid_response,
    get_latest_attempts,
    parse_responses,
)


def summarize_count_tables(responses: DataFrame) -> DataFrame:
    """Return the group count, last-column total and truncation flag per successful count table.

    Only JSON numbers are summed. Strings, including numeric strings, count as `ignored_cells`.
    """

    def parse_last_cell(cells: Column) -> Column:
        cell = F.try_element_at(cells, F.lit(-1))
        return F.when(json_type(cell) == "number", cell.try_cast("double"))

    doc = F.col("doc")
    tables = parse_responses(responses, "counts", item_type="array<variant>").filter(
        is_successful()
    )
    numeric_values = F.array_compact(
        F.transform(null_to_empty_array(doc["values"]), parse_last_cell)
    )
    group_count = item_count(doc["values"]).cast("bigint")
    return tables.withColumn("numbers", numeric_values).select(
        "response_id",
        null_to_empty(F.array_join(doc["columns"]["name"], ", ")).alias("column_names"),
        group_count.alias("group_count"),
        F.aggregate("numbers", F.lit(0.0), lambda acc, x: acc + x).alias(
            "total_events"
        ),
        (group_count - F.size("numbers")).alias("ignored_cells"),
        (TableApi.omitted_rows(doc) > 0).alias("truncated"),
    )


def is_successful() -> Column:
    """Return whether the service responded with a table, even one missing a required column."""
    return F.col("gate_result").isin("ok", "missing-column")


def get_latest_valid_tables(staged: DataFrame, key: str) -> DataFrame:
    """Return the latest successful table for each `key`.

    If that table is missing a required column, it is dropped with no fallback to older tables.
    """
    return get_latest_attempts(staged.filter(is_successful()), [key]).filter(
        is_valid_response()
    )


def explode_table_rows(
    tables: DataFrame, column_mapping: dict[str, str], passthrough_cols: list[str]
) -> DataFrame:
    """Explode each table into one row per item, with a 1-based `item_no` and `passthrough_cols`.

    `column_mapping` maps output columns to header names, since column order varies between tables.
    Null or missing cells become ''.
    """
    header = F.col("doc")["columns"]["name"]
    positions = [
        (F.array_position(header, source) - 1).alias(name)
        for name, source in column_mapping.items()
    ]
    indexed_tables = tables.select(
        *passthrough_cols, *positions, F.col("doc")["values"].alias("items")
    )
    return indexed_tables.select(
        "*", F.posexplode("items").alias("place", "item")
    ).select(
        *passthrough_cols,
        (F.col("place") + 1).alias("item_no"),
        *(
            null_to_empty(F.get("item", F.col(name).cast("int"))).alias(name)
            for name in column_mapping
        ),
    )


def extract_run_counts(count_tables: DataFrame) -> DataFrame:
    """Return `event_count` as a string per (run_id, agent_uuid), keeping the last row per key."""
    column_mapping = {"agent_uuid": JOIN_KEY, "event_count": COUNT_COLUMN}
    by_node = explode_table_rows(count_tables, column_mapping, ["run_id"]).groupBy(
        "run_id", "agent_uuid"
    )
    return by_node.agg(F.max_by("event_count", "item_no").alias("event_count"))
