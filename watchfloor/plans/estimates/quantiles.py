"""Approximate quantiles for per-node process count baselines and balanced time slices."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.functions.events import in_container_scope, is_node_process_start
from watchfloor.functions.text import present
from watchfloor.functions.times import hour_start_ms
from watchfloor.operators.columns import create_literal_df
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import TimeWindow

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000


def node_count_quantiles(telemetry: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of hourly process starts per node, by cluster."""
    hourly_counts = (
        telemetry.filter(
            is_node_process_start() & present("cluster_name") & present("agent_uuid")
        )
        .groupBy("cluster_name", "agent_uuid", hour_start_ms("event_ts"))
        .count()
    )
    estimates = F.percentile_approx("count", list(QUANTILES.values()), _ACCURACY)
    return hourly_counts.groupBy("cluster_name").agg(
        F.count("*").alias("node_hours"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("count").alias("max_count"),
    )


def compute_balanced_slices(
    telemetry: DataFrame,
    window: TimeWindow,
    slice_count: int = 32,
    container_scope: str = "k8s",
) -> DataFrame:
    """Split a report window at approximate event-time quantiles, with exact row counts per slice.

    Some slices may have zero width when many events share the same millisecond.
    """
    if slice_count < 2:
        raise InvalidRequest("balancing needs at least two slices")
    events = filter_to_window(telemetry, window).filter(
        in_container_scope(container_scope)
    )
    time_ms = F.unix_millis("event_ts")
    probs = [index / slice_count for index in range(1, slice_count)]
    # Unlike percentile_approx, approxQuantile merges summaries by tree aggregation, not in one task.
    splits = events.select(time_ms.alias("ms")).approxQuantile(
        "ms", probs, 1 / _ACCURACY
    )
    bounds = [
        window.start_ms,
        *map(int, splits or [window.start_ms] * len(probs)),
        window.end_ms,
    ]

    slices = create_literal_df(
        telemetry.sparkSession,
        [
            {"slice_no": slice_no, "slice_start_ms": start, "slice_end_ms": end}
            for slice_no, (start, end) in enumerate(pairwise(bounds), start=1)
        ],
        "slice_no int, slice_start_ms bigint, slice_end_ms bigint",
    )
    by_slice = events.groupBy(
        _find_slice_no(time_ms, bounds, 1, slice_count).alias("slice_no")
    )
    return slices.join(
        by_slice.agg(F.count("*").alias("row_count")), "slice_no", "left"
    ).fillna(0)


def _find_slice_no(
    time_ms: Column, bounds: Sequence[int], low: int, high: int
) -> Column:
    """Build a binary search expression for a timestamp's slice; slice n ends at `bounds[n]`."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    lower_half = F.when(
        time_ms < bounds[mid], _find_slice_no(time_ms, bounds, low, mid)
    )
    return lower_half.otherwise(_find_slice_no(time_ms, bounds, mid + 1, high))
