"""Checkpoint a report's completed slices and publish a manifest for downstream readers."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import UnusableInput
from watchfloor.functions.events import (
    KUBERNETES_NODE,
    PROCESS_START,
    SOURCE_FIELD_NAMES,
    get_scope_column,
)
from watchfloor.plans.report.rows import ReportSettings
from watchfloor.sources import files
from watchfloor.windows import TimeWindow

log = logging.getLogger(__name__)

CHECKPOINT_FILE = "container_report_checkpoint.json"
MANIFEST_FILE = "container_report_manifest.json"

_FORMAT = 2
_SLICE_COUNTS_SCHEMA = """
    tally string, slice_start_ms bigint, interval_stamp string, agent_uuid string,
    event_count bigint, rows bigint"""


@dataclass(frozen=True)
class WrittenSlice:
    """Metadata for a slice whose rows are stored in `folder` and per-node row counts in `tally`.

    Both paths are relative to the report folder.
    """

    start_ms: int
    end_ms: int
    interval_stamp: str
    folder: str
    tally: str
    run_no: int
    rows: int = 0
    unmatched_rows: int = 0


@dataclass
class Checkpoint:
    """Progress of the report in `out_dir`: completed slices, their paths and the node counts used.

    Settings are stored so that a run with different settings can't resume from this checkpoint.
    `started` lists the slices of the in-progress write, and `spent` holds the obsolete folders.
    `resume_ms` is the point where a rolling report resumed from a previous window.
    """

    spark: SparkSession
    out_dir: str
    settings: ReportSettings
    counts_path: str
    finished: dict[int, WrittenSlice] = field(default_factory=dict)
    started: list[WrittenSlice] = field(default_factory=list)
    spent: set[str] = field(default_factory=set)
    resume_ms: int | None = None
    run_no: int = 1

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> Checkpoint | None:
        """Load the saved checkpoint for the next run, or return None if it doesn't exist."""
        state = files.read_json(spark, f"{out_dir}/{CHECKPOINT_FILE}")
        if state is None:
            return None
        if state.get("format") != _FORMAT:
            raise UnusableInput(
                f"the checkpoint in {out_dir} has another format; start fresh"
            )
        window = TimeWindow(**state["settings"].pop("window"))
        finished = {item["start_ms"]: WrittenSlice(**item) for item in state["slices"]}
        return cls(
            spark,
            out_dir,
            ReportSettings(window, **state["settings"]),
            f"{out_dir}/{state['counts']}",
            finished,
            [WrittenSlice(**item) for item in state["started"]],
            set(state["spent"]),
            state["resume_ms"],
            run_no=1 + max((item.run_no for item in finished.values()), default=0),
        )

    def covered(self) -> ReportSettings:
        """Return the settings with the window narrowed to exclude what previous windows covered."""
        if self.resume_ms is None:
            return self.settings
        return replace(
            self.settings, window=replace(self.settings.window, start_ms=self.resume_ms)
        )

    def pending(self) -> list[TimeWindow]:
        """Return the slices not yet written, oldest first."""
        return [
            item
            for item in self.covered().slices()
            if item.start_ms not in self.finished
        ]

    def slices(self) -> list[WrittenSlice]:
        """Return the completed slices, oldest first."""
        return [self.finished[start] for start in sorted(self.finished)]

    def folders(self) -> set[str]:
        """Return the data folders of the completed slices."""
        return {item.folder for item in self.finished.values()}

    def tallies(self, slices: Iterable[WrittenSlice]) -> DataFrame:
        """Read the row count and process count per slice and node, as recorded at write time."""
        slice_keys = {(item.tally, item.start_ms) for item in slices}
        paths = {f"{self.out_dir}/{path}" for path, _ in slice_keys}
        key_col = F.concat_ws("@", "tally", "slice_start_ms")
        counts = self.spark.read.schema(_SLICE_COUNTS_SCHEMA).parquet(*paths)
        return counts.filter(
            key_col.isin([f"{path}@{start_ms}" for path, start_ms in slice_keys])
        )

    def begin(self, planned_slices: list[WrittenSlice]) -> None:
        """Record the slices' output paths before writing, so a later run can find them."""
        self.started = planned_slices
        self._save()

    def record(self, written_slices: Iterable[WrittenSlice] = ()) -> None:
        """Atomically mark written slices as completed, then clean up the folders they replace."""
        tracked_folders = (
            self.spent | self.folders() | {item.folder for item in self.started}
        )
        self.finished.update((item.start_ms, item) for item in written_slices)
        self.started, self.spent = [], self._existing(tracked_folders - self.folders())
        self._publish()
        if self.spent:
            files.remove_owned_paths(
                self.spark, {f"{self.out_dir}/{name}" for name in self.spent}
            )
            self.spent = self._existing(self.spent)
            self._publish()
        if self.spent:
            log.warning(
                "%d folders of an earlier run are no longer part of the report in %s; "
                "the manifest names them as spent, for you to delete",
                len(self.spent),
                self.out_dir,
            )

    def discard_earlier(self) -> None:
        """Overwrite any existing checkpoint and clean up the data folders it references."""
        state = files.read_json(self.spark, f"{self.out_dir}/{CHECKPOINT_FILE}") or {}
        previous_slices = [*state.get("slices", []), *state.get("started", [])]
        self.spent = {item["folder"] for item in previous_slices}.union(
            state.get("spent", [])
        )
        self.record()

    def inside(self, path: str) -> str:
        """Return `path` relative to the report folder, so the folder stays portable."""
        return path.removeprefix(f"{self.out_dir}/")

    def _existing(self, names: set[str]) -> set[str]:
        return {
            name for name in names if files.exists(self.spark, f"{self.out_dir}/{name}")
        }

    def _save(self) -> None:
        state = {
            "format": _FORMAT,
            "settings": asdict(self.settings),
            "counts": self.inside(self.counts_path),
            "slices": [asdict(item) for item in self.slices()],
            "started": [asdict(item) for item in self.started],
            "spent": sorted(self.spent),
            "resume_ms": self.resume_ms,
        }
        files.write_json(self.spark, f"{self.out_dir}/{CHECKPOINT_FILE}", state)

    def _publish(self) -> None:
        self._save()
        files.write_json(
            self.spark, f"{self.out_dir}/{MANIFEST_FILE}", self._manifest()
        )

    def _manifest(self) -> dict:
        settings, slices = self.settings, self.slices()
        rows_per_folder: Counter[tuple[str, str]] = Counter()
        for item in slices:
            rows_per_folder[item.interval_stamp, item.folder] += item.rows
        return {
            "complete": not self.pending(),
            "window": settings.window.describe(),
            "firstSliceStartMs": min(self.finished, default=None),
            "containerScope": settings.container_scope,
            "filters": {
                "counts": {
                    "event.type": PROCESS_START,
                    "endpoint.type": KUBERNETES_NODE,
                },
                "detail": {
                    SOURCE_FIELD_NAMES[get_scope_column(settings.container_scope)]: "*"
                },
            },
            "joinKey": SOURCE_FIELD_NAMES["agent_uuid"],
            "joinedColumn": SOURCE_FIELD_NAMES["event_count"],
            "counts": self.inside(self.counts_path),
            "sliceMinutes": settings.slice_minutes,
            "splitMinutes": settings.split_minutes,
            "totals": {
                "rows": sum(item.rows for item in slices),
                "slices": len(slices),
                "unmatchedRows": sum(item.unmatched_rows for item in slices),
            },
            "files": [
                {"name": folder, "interval": interval, "rows": row_count}
                for (interval, folder), row_count in rows_per_folder.items()
                if row_count
            ],
            "spent": sorted(self.spent),
        }


def read_manifest(spark: SparkSession, out_dir: str) -> dict:
    """Read the manifest of the report in `out_dir`."""
    manifest = files.read_json(spark, f"{out_dir}/{MANIFEST_FILE}")
    if manifest is None:
        raise UnusableInput(f"no container report has been delivered to {out_dir}")
    return manifest
