"""Write the container report as CSV, with checkpointing so that runs can resume.

Output directory layout:

    container_report/v000001/interval_stamp=<stamp>/        report rows; one version per write
    container_report_checkpoint.json                        completed slices
    container_report_manifest.json                          window, filters, totals and files
    node_counts/v000001/                                    saved process counts per node
    _tallies/                                               row counts per slice and node

Each interval has one directory. A write that was committed but not checkpointed is recovered by
the next run, so an interruption neither loses nor duplicates rows. Output superseded by a fresh
run or a refresh is deleted only if the current process wrote it. Directories written by another
process are never deleted; the manifest lists them as `spent`.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import batched, pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.functions.events import SOURCE_FIELD_NAMES
from watchfloor.functions.text import null_to_zero
from watchfloor.plans.report.checkpoint import Checkpoint, WrittenSlice, read_manifest
from watchfloor.plans.report.counts import (
    count_node_processes,
    find_saved_counts,
    save_counts,
    with_node_counts,
)
from watchfloor.plans.report.rows import (
    REPORT_TYPES,
    ReportSettings,
    has_container_detail,
    select_report_events,
    report_rows,
)
from watchfloor.session import run_concurrently
from watchfloor.sources import files
from watchfloor.sources.reports import JobResult, read_csv, write_csv
from watchfloor.sources.scratch import run_folder, write_and_reload
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import TimeWindow

log = logging.getLogger(__name__)

ROWS_FOLDER = "container_report"


def write_report(
    telemetry: DataFrame,
    settings: ReportSettings,
    out_dir: str,
    *,
    fresh: bool = False,
    rolling: bool = False,
    reuse_counts: bool = False,
    slices_per_write: int = 48,
) -> JobResult:
    """Write the report to `out_dir`, resuming from its checkpoint if one exists.

    `fresh` starts over instead, dropping all previous rows from the report. `rolling` allows the
    window to have advanced since the last run: the report is then extended from its last
    completed slice using the new window's counts, and the returned rows cover only the extension.
    `reuse_counts` skips the count step and uses the most recently saved counts.

    Each Spark job writes a batch of about `slices_per_write` slices, aligned to whole intervals.
    An interruption loses at most one batch of work.
    """
    if slices_per_write < 1:
        raise InvalidRequest("a write needs at least one slice")
    checkpoint = load_or_create_checkpoint(
        telemetry,
        settings,
        out_dir,
        fresh=fresh,
        rolling=rolling,
        reuse_counts=reuse_counts,
    )
    pending = checkpoint.pending()
    if not pending:
        log.info("the report in %s is already complete", out_dir)
        checkpoint.record()
    slices_per_interval = max(settings.split_minutes // settings.slice_minutes, 1)
    for batch in batched(
        pending, max(slices_per_write // slices_per_interval, 1) * slices_per_interval
    ):
        checkpoint.record(write_slices(telemetry, batch, checkpoint))
    return JobResult(
        report_rows(telemetry, checkpoint.covered(), checkpoint.counts_path), out_dir
    )


def load_or_create_checkpoint(
    telemetry: DataFrame,
    settings: ReportSettings,
    out_dir: str,
    *,
    fresh: bool = False,
    rolling: bool = False,
    reuse_counts: bool = False,
) -> Checkpoint:
    """Load or create the report's checkpoint. A resumed window keeps its original counts."""
    spark = telemetry.sparkSession
    window = settings.window

    def prepare_counts() -> str:
        if reuse_counts:
            return find_saved_counts(spark, out_dir)
        return save_counts(count_node_processes(telemetry, window), out_dir)

    if fresh:
        checkpoint = Checkpoint(spark, out_dir, settings, prepare_counts())
        checkpoint.discard_earlier()
        return checkpoint
    existing = Checkpoint.load(spark, out_dir)
    if existing is None:
        return Checkpoint(spark, out_dir, settings, prepare_counts())
    if (
        replace(existing.settings, window=window) if rolling else existing.settings
    ) != settings:
        raise InvalidRequest(
            f"{out_dir} holds a report with other settings ({existing.settings}); "
            "start fresh or use another folder"
        )

    if existing.started:
        existing.record(_get_committed_slices(existing))
    resume_ms = max([window.start_ms, *(slice_.end_ms for slice_ in existing.slices())])
    if existing.settings == settings or resume_ms >= window.end_ms:
        return existing
    return replace(
        existing, settings=settings, counts_path=prepare_counts(), resume_ms=resume_ms
    )


def write_slices(
    telemetry: DataFrame, slices: Sequence[TimeWindow], checkpoint: Checkpoint
) -> list[WrittenSlice]:
    """Write the rows of `slices`, which must be sorted oldest first.

    The slices become part of the report only once they are recorded in the checkpoint.
    """
    spark = telemetry.sparkSession
    settings = checkpoint.covered()
    out_dir = checkpoint.out_dir
    span = TimeWindow(slices[0].start_ms, slices[-1].end_ms)
    events = select_report_events(filter_to_window(telemetry, span), settings)
    if any(prev.end_ms < curr.start_ms for prev, curr in pairwise(slices)):
        events = events.filter(
            F.col("slice_start_ms").isin([slice_.start_ms for slice_ in slices])
        )
    report_df = with_node_counts(events, checkpoint.counts_path)
    path = files.next_version_path(spark, f"{out_dir}/{ROWS_FOLDER}")
    row_counts_path = checkpoint.inside(
        run_folder(spark, "rows", f"{out_dir}/_tallies")
    )

    def build_slice_entry(slice_: TimeWindow) -> WrittenSlice:
        stamp = settings.interval_stamp(slice_.start_ms)
        folder = checkpoint.inside(f"{path}/interval_stamp={stamp}" if stamp else path)
        return WrittenSlice(
            slice_.start_ms,
            slice_.end_ms,
            stamp,
            folder,
            row_counts_path,
            checkpoint.run_no,
        )

    def write_row_counts() -> None:
        per_node = report_df.groupBy(
            "slice_start_ms", "interval_stamp", "agent_uuid", "event_count"
        )
        row_counts = per_node.agg(
            F.count("*").alias("rows"), F.lit(row_counts_path).alias("tally")
        )
        write_and_reload(row_counts, f"{out_dir}/{row_counts_path}")

    checkpoint.begin([build_slice_entry(slice_) for slice_ in slices])
    run_concurrently(
        spark, lambda: _write_rows(report_df, settings, path), write_row_counts
    )
    committed_slices = _get_committed_slices(checkpoint)
    files.register_owned_paths(
        f"{out_dir}/{slice_.folder}" for slice_ in committed_slices
    )
    return committed_slices


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read report rows, with `interval_stamp`, from the directories listed in the manifest."""
    paths = [
        f"{out_dir}/{entry['name']}" for entry in read_manifest(spark, out_dir)["files"]
    ]
    return read_intervals(spark, paths, REPORT_TYPES)


def read_report_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read every report file under `out_dir`, whether or not the manifest lists it."""
    return read_intervals(
        spark, [f"{out_dir}/{ROWS_FOLDER}"], REPORT_TYPES, recursive=True
    )


def read_intervals(
    spark: SparkSession,
    paths: Sequence[str],
    column_types: Mapping[str, str],
    recursive: bool = False,
) -> DataFrame:
    """Read report CSVs, filling null strings with '' and parsing `interval_stamp` from the path."""
    stamp = F.regexp_extract(F.input_file_name(), r"/interval_stamp=(\w+)/[^/]+$", 1)
    df = read_csv(spark, paths, column_types, SOURCE_FIELD_NAMES, recursive).fillna("")
    return df.select(stamp.alias("interval_stamp"), "*")


def _write_rows(df: DataFrame, settings: ReportSettings, path: str) -> None:
    partition_cols = ["interval_stamp"] if settings.split_minutes else []
    if settings.oldest_first:
        df = df.orderBy(*partition_cols, "event_ts", "event_id")
    observation = Observation()
    has_detail = F.bool_or(has_container_detail()).alias("has_detail")
    observed_df = df.select(*partition_cols, *REPORT_TYPES).observe(
        observation, has_detail
    )
    write_csv(observed_df, path, SOURCE_FIELD_NAMES, *partition_cols)
    if observation.get["has_detail"] is False:
        log.warning("every container column is blank in all rows of %s", path)


def _get_committed_slices(checkpoint: Checkpoint) -> list[WrittenSlice]:
    """Return the started slices with their row totals.

    The result is empty unless Spark committed both the report rows and the row counts.
    """
    first_slice = checkpoint.started[0]
    for relative_path in (
        first_slice.folder.partition("/interval_stamp=")[0],
        first_slice.tally,
    ):
        if not files.exists(
            checkpoint.spark, f"{checkpoint.out_dir}/{relative_path}/_SUCCESS"
        ):
            return []
    unmatched_rows = F.when(F.col("event_count").isNull(), F.col("rows"))
    per_slice = checkpoint.tallies(checkpoint.started).groupBy("slice_start_ms")
    sums = per_slice.agg(F.sum("rows"), null_to_zero(F.sum(unmatched_rows))).collect()
    totals = {
        start_ms: {"rows": total, "unmatched_rows": unmatched}
        for start_ms, total, unmatched in sums
    }
    return [
        replace(slice_, run_no=checkpoint.run_no, **totals.get(slice_.start_ms, {}))
        for slice_ in checkpoint.started
    ]
