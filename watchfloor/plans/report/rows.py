"""Settings and row selection for the container report."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.functions.events import (
    CONTAINER_COLUMNS,
    DETAIL_COLUMNS,
    in_container_scope,
    get_scope_column,
)
from watchfloor.functions.text import fill_null_strings, present
from watchfloor.functions.times import floor_to, format_utc_timestamp
from watchfloor.plans.report.counts import with_node_counts
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import MINUTE_MS, TimeWindow, format_utc_stamp

REPORT_TYPES = {"event_count": "bigint", **dict.fromkeys(DETAIL_COLUMNS, "string")}


@dataclass(frozen=True)
class ReportSettings:
    """A report's time window, container scope and partitioning.

    A *slice* is the unit of checkpointing. An *interval* of `split_minutes` is an output partition;
    0 disables partitioning. Both are aligned to the start of the window. `oldest_first` orders
    files and rows by event time, which requires a global sort.
    """

    window: TimeWindow
    container_scope: str = "k8s"
    slice_minutes: int = 60
    split_minutes: int = 0
    oldest_first: bool = False

    def __post_init__(self) -> None:
        get_scope_column(self.container_scope)
        if self.slice_minutes < 1:
            raise InvalidRequest("a slice must last at least one minute")
        if self.split_minutes < 0 or self.split_minutes % self.slice_minutes:
            raise InvalidRequest(
                f"the split ({self.split_minutes} min) must be a multiple of the slice "
                f"({self.slice_minutes} min), or a slice would belong to two intervals"
            )

    def slices(self) -> list[TimeWindow]:
        """Return the window's slices, oldest first."""
        return self.window.slices(self.slice_minutes)

    def interval_stamp(self, time_ms: int) -> str:
        """Return the stamp of the interval containing `time_ms`, or '' if unpartitioned."""
        if not self.split_minutes:
            return ""
        offset_ms = (time_ms - self.window.start_ms) % (self.split_minutes * MINUTE_MS)
        return format_utc_stamp(time_ms - offset_ms)


def select_report_events(telemetry: DataFrame, settings: ReportSettings) -> DataFrame:
    """Select in-scope container events from a batch or streaming DataFrame, keeping duplicates.

    Returns `event_id`, `event_ts`, `slice_start_ms`, `interval_stamp` and the detail columns.
    """

    def bucket_start(minutes: int) -> Column:
        return floor_to(
            F.unix_millis("event_ts"), minutes * MINUTE_MS, settings.window.start_ms
        )

    stamp = (
        format_utc_timestamp(bucket_start(settings.split_minutes))
        if settings.split_minutes
        else F.lit("")
    )
    events = filter_to_window(telemetry, settings.window).filter(
        in_container_scope(settings.container_scope)
    )
    return events.select(
        "event_id",
        "event_ts",
        bucket_start(settings.slice_minutes).alias("slice_start_ms"),
        stamp.alias("interval_stamp"),
        *fill_null_strings(*DETAIL_COLUMNS),
    )


def report_rows(
    telemetry: DataFrame, settings: ReportSettings, counts_path: str
) -> DataFrame:
    """Join `select_report_events` to each node's saved `event_count`, null if unmatched."""
    return with_node_counts(select_report_events(telemetry, settings), counts_path)


def has_container_detail() -> Column:
    """Return whether any container column of a report row is populated."""
    return reduce(operator.or_, map(present, CONTAINER_COLUMNS))
