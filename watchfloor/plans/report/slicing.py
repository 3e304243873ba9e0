"""Plan a report's time slices to keep each within a row limit."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.functions.events import in_container_scope
from watchfloor.functions.text import null_to_zero
from watchfloor.operators.ranges import count_in_ranges
from watchfloor.plans.report.rows import ReportSettings
from watchfloor.sources.scratch import materialize, materialize_with_metrics
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import MINUTE_MS

log = logging.getLogger(__name__)

DEFAULT_PARTS = 200


def bisect_slices(
    telemetry: DataFrame,
    settings: ReportSettings,
    max_rows: int | None = None,
    min_slice_minutes: int = 1,
) -> DataFrame:
    """Recursively bisect slices that exceed `max_rows` and are longer than `min_slice_minutes`.

    `max_rows` defaults to 1/200 of the report's rows. The resulting slices, including empty ones,
    cover the window without gaps or overlaps. Slices still over the limit at the minimum duration
    are flagged `unresolved` and are not truncated.

    Split points don't depend on the data, so all candidate slices are counted in a single pass
    over the events, regardless of bisection depth.
    """
    if not 1 <= min_slice_minutes <= settings.slice_minutes:
        raise InvalidRequest(
            "the floor must lie between one minute and the slice width"
        )
    min_slice_ms = min_slice_minutes * MINUTE_MS
    candidates = materialize(
        _build_bisection_tree(telemetry.sparkSession, settings, min_slice_ms)
    )
    events = filter_to_window(telemetry, settings.window).filter(
        in_container_scope(settings.container_scope)
    )
    time_ms = F.unix_millis("event_ts")
    conditions = {"row_count": F.lit(True)}
    counts = count_in_ranges(
        events, time_ms, candidates, conditions, bucket_ms=min_slice_ms
    )
    row_count = F.col("row_count")
    candidate_counts, metrics = materialize_with_metrics(
        candidates.join(counts, ["start_ms", "end_ms"], "left").fillna(
            0, ["row_count"]
        ),
        total=F.sum(F.when(F.col("depth") == 0, row_count)),
    )
    if max_rows is None:
        max_rows = -(-metrics["total"] // DEFAULT_PARTS)

    parent_rows = F.sum(row_count).over(Window.partitionBy("depth", "parent_start_ms"))
    is_reachable = (F.col("depth") == 0) | (F.col("parent_rows") > max_rows)
    should_split = (row_count > max_rows) & (
        F.col("end_ms") - F.col("start_ms") > min_slice_ms
    )
    slices = (
        candidate_counts.withColumn("parent_rows", parent_rows)
        .filter(is_reachable & ~should_split)
        .select(
            F.col("start_ms").alias("slice_start_ms"),
            F.col("end_ms").alias("slice_end_ms"),
            "depth",
            row_count,
            (row_count > max_rows).alias("unresolved"),
            F.greatest(row_count - max_rows, F.lit(0)).alias("rows_over"),
        )
    )
    unresolved_count, excess_rows = slices.agg(
        F.count_if("unresolved"), null_to_zero(F.sum("rows_over"))
    ).first()
    if unresolved_count:
        log.warning(
            "%d slices exceed %d rows even at the %d-minute floor, by %d rows in all",
            unresolved_count,
            max_rows,
            min_slice_minutes,
            excess_rows,
        )
    return slices


def _build_bisection_tree(
    spark: SparkSession, settings: ReportSettings, min_slice_ms: int
) -> DataFrame:
    """Return the window's slices and all their recursive bisections down to `min_slice_ms`."""
    window = settings.window
    slice_ms = settings.slice_minutes * MINUTE_MS
    slices = spark.range(window.start_ms, window.end_ms, slice_ms).select(
        F.col("id").alias("start_ms"),
        F.least(F.col("id") + slice_ms, F.lit(window.end_ms)).alias("end_ms"),
        F.lit(0).alias("depth"),
        F.col("id").alias("parent_start_ms"),
    )
    start, end = F.col("start_ms"), F.col("end_ms")
    midpoint = start + F.shiftright(end - start, 1)
    parent = F.struct(*slices.columns)
    child = parent.withField("depth", F.col("depth") + 1).withField(
        "parent_start_ms", start
    )
    left_child = child.withField("end_ms", midpoint)
    right_child = child.withField("start_ms", midpoint)
    with_children = F.array(parent, left_child, right_child)
    depth = 0
    while slice_ms > min_slice_ms:
        can_split = (F.col("depth") == depth) & (end - start > min_slice_ms)
        slices = slices.select(
            F.inline(F.when(can_split, with_children).otherwise(F.array(parent)))
        )
        depth = depth + 1
        slice_ms = slice_ms - slice_ms // 2
    return slices
