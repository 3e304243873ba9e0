"""Count events in many, possibly overlapping, time ranges with one pass over the events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.times import floor_to
from watchfloor.operators.joins import lookup_join, skew_join
from watchfloor.sources.scratch import materialize_with_metrics
from watchfloor.windows import HOUR_MS


def count_in_ranges(
    events: DataFrame,
    time_ms: Column,
    ranges: DataFrame,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Count the events that meet each condition, grouped by time range and the `by` columns.

    `ranges` has the half-open bounds `start_ms` and `end_ms`. The result has these bounds, the `by`
    columns and one count column per entry in `conditions`. Ranges without events are omitted.

    The range boundaries split the timeline into disjoint segments. Each event is assigned to its
    segment by an equi-join on a time bucket and a binary search of that bucket's boundaries, and
    is pre-aggregated there before any shuffle. Only the segment counts, not the events, are then
    replicated for every range that covers them.
    """
    bucket = F.col("_bucket")
    buckets = F.sequence(
        floor_to("start_ms", bucket_ms), F.col("end_ms") - 1, F.lit(bucket_ms)
    )
    range_buckets = (
        ranges.select("start_ms", "end_ms")
        .filter(F.col("start_ms") < F.col("end_ms"))
        .distinct()
        .withColumn("_bucket", F.explode(buckets))
    )
    clipped_bounds = F.array(
        F.greatest("start_ms", bucket), F.least("end_ms", bucket + bucket_ms)
    )
    boundaries, metrics = materialize_with_metrics(
        range_buckets.select(bucket, F.explode(clipped_bounds).alias("_cut"))
        .groupBy(bucket)
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts")),
        most=F.max(F.size("_cuts")),
    )

    bucketed = events.withColumns(
        {"_time": time_ms, "_bucket": floor_to(time_ms, bucket_ms)}
    )
    segment_counts = (
        _with_preceding_boundary(
            lookup_join(bucketed, boundaries, ["_bucket"]), metrics["most"] or 0
        )
        .groupBy(bucket, "_from", *by)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    if by:
        # Each key now has at most one row per segment. Co-locate them so the sum needs no shuffle.
        segment_counts = segment_counts.repartition(*by)
    return (
        skew_join(segment_counts, range_buckets, ["_bucket"])
        .filter(
            (F.col("_from") >= F.col("start_ms")) & (F.col("_from") < F.col("end_ms"))
        )
        .groupBy("start_ms", "end_ms", *by)
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def _with_preceding_boundary(events: DataFrame, max_boundaries: int) -> DataFrame:
    """Binary-search `_cuts` to add `_from`: the last boundary at or before `_time`, or null."""
    events = events.withColumn("_passed", F.lit(0))
    index = F.col("_passed")
    for bit in reversed(range(max_boundaries.bit_length())):
        next_index = index + (1 << bit)
        can_advance = F.try_element_at("_cuts", next_index) <= F.col("_time")
        events = events.withColumn(
            "_passed", F.when(can_advance, next_index).otherwise(index)
        )
    return events.withColumn("_from", F.get("_cuts", index - 1))
