"""Rebuild the container reports of earlier runs from their raw responses."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import DETAIL_COLUMNS, SOURCE_FIELD_NAMES
from watchfloor.functions.text import fill_null_strings, null_to_empty
from watchfloor.operators.joins import prepare_lookup, skew_join
from watchfloor.plans.report.rows import has_container_detail
from watchfloor.plans.responses.apis import DETAIL_FIELDS, TableApi
from watchfloor.plans.responses.count_tables import (
    extract_run_counts,
    explode_table_rows,
    get_latest_valid_tables,
)
from watchfloor.plans.responses.gate import (
    current_pages,
    quarantine,
    rejected,
    stage_responses,
)
from watchfloor.session import run_concurrently
from watchfloor.sources.reports import (
    JobResult,
    write_csv,
    write_json_lines,
    write_csv_with_counts,
)
from watchfloor.sources.scratch import run_folder
from watchfloor.windows import MINUTE_MS

log = logging.getLogger(__name__)


def report_from_pages(responses: DataFrame, out_dir: str | None = None) -> JobResult:
    """Build the report from paginated event responses, which are not truncated at any volume."""
    spark = responses.sparkSession
    folder = run_folder(spark, "report_from_pages", out_dir)
    runs = _StagedRuns(responses, "events", current_pages)
    events = _extract_event_rows(runs.current)
    rows = runs.with_counts(events)
    run_concurrently(
        spark,
        lambda: write_csv(rows, f"{folder}/report", SOURCE_FIELD_NAMES),
        lambda: _warn_on_blank_runs(events, f"{folder}/blank_runs"),
        lambda: runs.quarantine_unusable(folder),
    )
    return JobResult(rows, folder)


def report_from_tables(
    responses: DataFrame, out_dir: str | None = None, min_slice_minutes: int = 1
) -> JobResult:
    """Build the report from tabular responses, which are truncated when a slice has too many rows.

    A truncated slice longer than `min_slice_minutes` is superseded by its refetched halves. Other
    truncated slices cannot be split further, so their rows are kept and flagged as `truncated`.
    The manifest records the number of omitted rows per run.
    """
    spark = responses.sparkSession
    folder = run_folder(spark, "report_from_tables", out_dir)
    runs = _StagedRuns(
        responses, "detail", lambda staged: get_latest_valid_tables(staged, "fetch_id")
    )
    omitted_count = TableApi.omitted_rows(F.col("doc"))
    is_splittable = (
        F.col("slice_end_ms") - F.col("slice_start_ms") > min_slice_minutes * MINUTE_MS
    )
    flagged_slices = runs.current.withColumn("truncated", omitted_count > 0)
    slices = flagged_slices.filter(
        ~(F.col("truncated") & is_splittable.eqNullSafe(True))
    )
    items = explode_table_rows(
        slices, DETAIL_FIELDS, ["run_id", "response_id", "truncated"]
    )
    items = items.select(
        "run_id", "response_id", "item_no", "truncated", *DETAIL_COLUMNS
    )
    totals = slices.groupBy("run_id").agg(
        F.count("*").alias("slices"),
        F.count_if("truncated").alias("truncated_slices"),
        F.sum(omitted_count).try_cast("bigint").alias("omitted_rows"),
    )
    rows = runs.with_counts(items)
    run_concurrently(
        spark,
        lambda: write_csv(rows, f"{folder}/report", SOURCE_FIELD_NAMES),
        lambda: runs.quarantine_unusable(folder),
        lambda: write_json_lines(totals, f"{folder}/run_manifests"),
    )
    return JobResult(rows, folder)


class _StagedRuns:
    """Detail responses and count tables for report runs, each parsed and materialized once.

    `current` holds the detail responses returned by `deduplicate`, limited to runs with valid
    counts. Runs without valid counts produce no report.
    """

    def __init__(
        self,
        responses: DataFrame,
        detail_kind: str,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        spark = responses.sparkSession

        def stage_details() -> DataFrame:
            self._details = stage_responses(responses, detail_kind, cells_as_text=True)
            return deduplicate(self._details)

        def stage_counts() -> None:
            self._count_responses = stage_responses(
                responses, "counts", cells_as_text=True
            )
            valid_tables = get_latest_valid_tables(self._count_responses, "run_id")
            self._counted_runs, self._counts = run_concurrently(
                spark,
                lambda: prepare_lookup(valid_tables.select("run_id")),
                lambda: prepare_lookup(extract_run_counts(valid_tables)),
            )

        latest_details, _ = run_concurrently(spark, stage_details, stage_counts)
        self.current = skew_join(
            latest_details, self._counted_runs, ["run_id"], "left_semi"
        )

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Left-join `event_count` ('' if unmatched) and place it before the detail columns."""
        join_keys = ["run_id", "agent_uuid"]
        joined = skew_join(df, self._counts, join_keys, "left")
        metadata_cols = [name for name in df.columns if name not in DETAIL_COLUMNS]
        return joined.select(
            *metadata_cols, *fill_null_strings("event_count"), *DETAIL_COLUMNS
        )

    def quarantine_unusable(self, folder: str) -> None:
        """Quarantine rejected responses and record the runs that have no valid counts."""
        rejected_responses = rejected(self._details).union(
            rejected(self._count_responses)
        )
        quarantine(rejected_responses, folder, "responses")
        runs = self._details.groupBy("run_id").agg(F.count("*").alias("responses"))
        runs_without_counts = runs.join(self._counted_runs, "run_id", "left_anti")
        quarantine(runs_without_counts, folder, "runs_without_counts")


def _extract_event_rows(pages: DataFrame) -> DataFrame:
    """Return one row per event. Top-level fields override attributes, even when explicitly null."""

    def extract_field(field: str) -> Column:
        top_level = F.col("event")[field]
        attribute = F.col("event")["attributes"][field]
        return null_to_empty(
            F.when(top_level.isNull(), attribute).otherwise(top_level.cast("string"))
        )

    events = pages.select("*", F.posexplode("doc.matches").alias("place", "event"))
    detail_cols = (
        extract_field(field).alias(name) for name, field in DETAIL_FIELDS.items()
    )
    return events.select(
        "run_id", "response_id", (F.col("place") + 1).alias("item_no"), *detail_cols
    )


def _warn_on_blank_runs(events: DataFrame, path: str) -> None:
    """Write the ids of runs whose container columns are all blank, and warn if there are any.

    All-blank container columns mean that the service ignored the column selection.
    """
    runs = events.groupBy("run_id").agg(
        F.bool_or(has_container_detail()).alias("filled")
    )
    count, _ = write_csv_with_counts(
        runs.filter(~F.col("filled")).select("run_id"), path
    )
    if count:
        log.warning("every container column is blank in %d runs; see %s", count, path)
