"""Validate, plan and size all saved report requests together, in one pass over the telemetry."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import (
    SCOPE_COLUMNS,
    in_container_scope,
    is_node_process_start,
    node_key,
)
from watchfloor.functions.text import (
    first_matching_label,
    null_to_empty,
    null_to_zero,
    present,
)
from watchfloor.functions.times import floor_to, parse_instant, format_utc_timestamp
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.ranges import count_in_ranges
from watchfloor.sources.scratch import materialize_with_metrics
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import HOUR_MS, MINUTE_MS, TimeWindow

# Time buckets widen beyond an hour only if the requests together span more hours than this.
_MAX_BUCKETS = 100_000
# Slices are generated in blocks of this size to distribute long requests across the cluster.
_BLOCK_SLICES = 10_000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's first validation error as `problem`, or `start_ms` and `end_ms` if valid.

    If `start_text` is set, the window runs from it to `end_text`, which defaults to `requested_at`.
    Otherwise it covers the `window_hours` before `requested_at`, and `end_text` is ignored.
    """
    requested_ms = F.unix_millis("requested_at")
    has_start = present("start_text")
    start = F.when(has_start, F.unix_millis(parse_instant("start_text"))).otherwise(
        requested_ms - F.col("window_hours").cast("bigint") * HOUR_MS
    )
    end = F.when(
        has_start & present("end_text"), F.unix_millis(parse_instant("end_text"))
    )
    parsed = with_expensive_column(
        requests, "bounds", F.array(start, end.otherwise(requested_ms))
    )

    start = F.col("bounds")[0]
    end = F.col("bounds")[1]
    slice_minutes = F.col("slice_minutes")
    split_minutes = F.col("split_minutes")
    validation_error = first_matching_label(
        {
            "bad-scope": ~F.col("container_scope").isin(*SCOPE_COLUMNS),
            "bad-slice": ~F.col("min_slice_minutes").between(1, slice_minutes),
            "bad-split": (split_minutes < 0)
            | (F.try_mod(split_minutes, slice_minutes) != 0),
            "bad-bound": start.isNull() | end.isNull(),
            "empty-window": start >= end,
        }
    )
    is_valid = F.col("problem").isNull()
    return (
        parsed.withColumn("problem", validation_error)
        .withColumns(
            {"start_ms": F.when(is_valid, start), "end_ms": F.when(is_valid, end)}
        )
        .drop("bounds")
    )


def plan_slices(requests: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return one row per planned slice of each valid request, with its interval and row count."""
    window_start = F.col("start_ms")
    window_end = F.col("end_ms")
    slice_start = F.col("slice_start")
    slice_ms, split_ms = (
        F.col(name).cast("bigint") * MINUTE_MS
        for name in ("slice_minutes", "split_minutes")
    )
    stamp = F.when(
        split_ms > 0,
        format_utc_timestamp(floor_to(slice_start, split_ms, window_start)),
    )
    block_ms = slice_ms * _BLOCK_SLICES
    block_end = F.least(F.col("block_start") + block_ms, window_end)
    slices, span = _materialize_ranges(
        validate_requests(requests)
        .withColumn(
            "block_start", F.explode(F.sequence(window_start, window_end - 1, block_ms))
        )
        .repartition(requests.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "slice_start", F.explode(F.sequence("block_start", block_end - 1, slice_ms))
        )
        .select(
            "request_id",
            "container_scope",
            slice_start.alias("start_ms"),
            F.least(slice_start + slice_ms, window_end).alias("end_ms"),
            null_to_empty(stamp).alias("interval_stamp"),
        )
    )
    counts = _count_events(telemetry, slices, span, _scope_conditions())
    return slices.join(counts, ["start_ms", "end_ms"], "left").select(
        "request_id",
        F.col("start_ms").alias("slice_start_ms"),
        F.col("end_ms").alias("slice_end_ms"),
        "interval_stamp",
        _get_scope_metric("rows").alias("row_count"),
    )


def compute_request_totals(requests: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return each request's validation error, or its total and unmatched row counts if valid."""
    validated_requests, span = _materialize_ranges(validate_requests(requests))
    node_counts = _count_events(
        telemetry.withColumn("agent_uuid", node_key()),
        validated_requests,
        span,
        {**_scope_conditions(), "process_starts": is_node_process_start()},
        by=["agent_uuid"],
    )
    is_unmatched = F.col("process_starts") == 0
    totals = node_counts.groupBy("start_ms", "end_ms").agg(
        *(F.sum(f"rows_{scope}").alias(f"rows_{scope}") for scope in SCOPE_COLUMNS),
        *(
            F.sum(F.when(is_unmatched, F.col(f"rows_{scope}"))).alias(
                f"unmatched_{scope}"
            )
            for scope in SCOPE_COLUMNS
        ),
    )
    is_valid = F.col("problem").isNull()
    return validated_requests.join(totals, ["start_ms", "end_ms"], "left").select(
        "request_id",
        "problem",
        "start_ms",
        "end_ms",
        F.when(is_valid, _get_scope_metric("rows")).alias("total_rows"),
        F.when(is_valid, _get_scope_metric("unmatched")).alias("unmatched_rows"),
    )


def _scope_conditions() -> dict[str, Column]:
    return {f"rows_{scope}": in_container_scope(scope) for scope in SCOPE_COLUMNS}


def _get_scope_metric(metric: str) -> Column:
    """Return the `<metric>_<scope>` value for the row's container scope, or 0 if null."""
    scope_values = (
        F.when(F.col("container_scope") == scope, F.col(f"{metric}_{scope}"))
        for scope in SCOPE_COLUMNS
    )
    return null_to_zero(F.coalesce(*scope_values))


def _materialize_ranges(ranges: DataFrame) -> tuple[DataFrame, TimeWindow]:
    """Return the materialized ranges and the window from their min `start_ms` to max `end_ms`."""
    materialized, bounds = materialize_with_metrics(
        ranges, start_ms=F.min("start_ms"), end_ms=F.max("end_ms")
    )
    return materialized, (
        TimeWindow(0, 1) if bounds["start_ms"] is None else TimeWindow(**bounds)
    )


def _count_events(
    telemetry: DataFrame,
    ranges: DataFrame,
    span: TimeWindow,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `count_in_ranges`, scanning only the telemetry within `span`."""
    bucket_ms = max(HOUR_MS, (span.end_ms - span.start_ms) // _MAX_BUCKETS)
    events = filter_to_window(telemetry, span)
    return count_in_ranges(
        events, F.unix_millis("event_ts"), ranges, conditions, by, bucket_ms
    )
