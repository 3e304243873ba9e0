"""Process a large bulk resolve in batches, with checkpointing to resume after an interruption."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.operators.ranking import with_global_row_number
from watchfloor.plans.alerts.answers import with_outcomes
from watchfloor.plans.alerts.fields import flatten_fields
from watchfloor.plans.alerts.request import ResolveRequest
from watchfloor.plans.alerts.resolve import write_resolve_report
from watchfloor.sources import files
from watchfloor.sources.reports import JobResult
from watchfloor.sources.scratch import run_folder

log = logging.getLogger(__name__)

CHECKPOINT_FILE = "bulk_resolve_checkpoint.json"

_DEFAULT_STEPS = 10
_PLAN_SCHEMA = "alert_id string, batch_no bigint"
_OUTCOME_SCHEMA = f"{_PLAN_SCHEMA}, finished_in_run int, outcome string"


def assign_batches(alerts: DataFrame, batch_size: int) -> DataFrame:
    """Assign each alert a 1-based `batch_no` in id order. Only the last batch may be partial."""
    numbered = with_global_row_number(alerts.select("alert_id"), ["alert_id"], "place")
    return numbered.select(
        "alert_id", F.ceil(F.col("place") / batch_size).alias("batch_no")
    )


class BatchRun:
    """A single run of a bulk resolve that checkpoints its progress in `folder`.

    Resumes from an existing checkpoint if its alert ids, batch size and actions match, and
    otherwise starts from the first batch. The checkpoint stays small regardless of the alert count
    because it stores a fingerprint of the ids and the paths of the batch and outcome tables.
    """

    def __init__(
        self, matched: DataFrame, request: ResolveRequest, folder: str
    ) -> None:
        self._spark = matched.sparkSession
        self._matched = matched
        self._request = request
        self._folder = folder
        self._checkpoint = f"{folder}/{CHECKPOINT_FILE}"

        work = self._describe_work()
        saved_state = files.read_json(self._spark, self._checkpoint)
        if saved_state and saved_state["work"] != work:
            log.warning(
                "ignoring the checkpoint in %s, which was made for other work", folder
            )
            saved_state = None
        self._state = saved_state or self._plan(work)
        self._state["runs"] += 1

    @property
    def batch_count(self) -> int:
        """The total number of batches."""
        return -(-self._state["work"]["alertCount"] // self._request.batch_size)

    @property
    def finished_batches(self) -> int:
        """The number of completed batches, including those from earlier runs."""
        return self._state["finishedBatches"]

    def advance(
        self,
        responses: DataFrame,
        up_to: int | None = None,
        batches_per_step: int | None = None,
    ) -> None:
        """Process pending batches through batch number `up_to` (default: all batches).

        Each step processes its batches in parallel and updates the checkpoint after their outcomes
        are written. The step size defaults to a tenth of the total batch count.
        """
        if batches_per_step is None:
            batches_per_step = max(-(-self.batch_count // _DEFAULT_STEPS), 1)
        if batches_per_step < 1:
            raise InvalidRequest("a step must hold at least one batch")
        last_batch = self.batch_count if up_to is None else min(up_to, self.batch_count)
        plan = self._read(_PLAN_SCHEMA, [self._state["batches"]])
        self._save()
        while self.finished_batches < last_batch:
            step_end = min(self.finished_batches + batches_per_step, last_batch)
            step = plan.filter(
                F.col("batch_no").between(self.finished_batches + 1, step_end)
            )
            step = step.withColumn("finished_in_run", F.lit(self._state["runs"]))
            self._state["outcomes"].append(
                self._store(with_outcomes(step, responses), "outcomes")
            )
            self._state["finishedBatches"] = step_end
            self._save()

    def finish(self) -> JobResult:
        """Write the report for a completed resolve, delete its checkpoint, and return the outcomes.

        A checkpoint file created by another process is emptied rather than deleted.
        """
        if self.finished_batches < self.batch_count:
            raise InvalidRequest(
                f"only {self.finished_batches} of {self.batch_count} batches done"
            )
        outcomes = self._read(_OUTCOME_SCHEMA, self._state["outcomes"])
        report_columns = flatten_fields(self._matched, self._request.fields)
        rows = self._matched.join(outcomes, "alert_id").select(
            *report_columns, "outcome"
        )
        report_folder = run_folder(self._spark, "bulk_resolve", self._folder)
        write_resolve_report(rows, self._request, report_folder, dry_run=False)
        files.write_json(self._spark, self._checkpoint, {})
        files.remove_owned_paths(self._spark, {self._checkpoint})
        return JobResult(outcomes, report_folder)

    def _describe_work(self) -> dict:
        digests = (F.bit_xor(F.xxhash64(F.lit(seed), "alert_id")) for seed in (1, 2))
        count, *fingerprint = self._matched.agg(F.count("*"), *digests).first()
        return {
            "alertCount": count,
            "idFingerprint": fingerprint,
            "batchSize": self._request.batch_size,
            "actions": self._request.describe()["actions"],
        }

    def _plan(self, work: dict) -> dict:
        batches = self._store(
            assign_batches(self._matched, self._request.batch_size), "batches"
        )
        return {
            "work": work,
            "batches": batches,
            "outcomes": [],
            "finishedBatches": 0,
            "runs": 0,
        }

    def _store(self, rows: DataFrame, name: str) -> str:
        path = files.next_version_path(self._spark, f"{self._folder}/{name}")
        rows.write.parquet(path)
        return path.removeprefix(f"{self._folder}/")

    def _read(self, schema: str, names: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{n}" for n in names)
        )

    def _save(self) -> None:
        is_new = not files.exists(self._spark, self._checkpoint)
        files.write_json(self._spark, self._checkpoint, self._state)
        if is_new:
            files.register_owned_paths([self._checkpoint])
