"""Track each report run's resume point from incoming event pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.text import null_to_zero
from watchfloor.operators.joins import skew_join
from watchfloor.plans.responses.gate import (
    is_valid_response,
    validate_responses,
    rejected,
)
from watchfloor.session import run_concurrently
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import materialize
from watchfloor.streaming.job import UpsertJob

_SLICE_KEY = ["run_id", "slice_start_ms", "slice_end_ms"]


class SliceProgressTracker(UpsertJob):
    """Stores the latest valid response per slice and page, and quarantines invalid responses.

    A slice is finished once its page numbers are contiguous from 1 and its last page is empty. A
    run can resume from the end of the finished slices that precede its first unfinished one.
    """

    source_table = "api_responses"
    key = (*_SLICE_KEY, "page_no")
    cluster_by = "run_id"
    source_columns = (
        *key,
        "response_id",
        "fetch_id",
        "api_kind",
        "http_status",
        "body",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["response_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        pages = stream.filter(F.col("api_kind") == "events").dropna(subset=_SLICE_KEY)
        validated = validate_responses(pages, ["events"])
        return validated.withColumn("body", F.when(~is_valid_response(), F.col("body")))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        validated = materialize(batch)
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(self._newer_pages(validated)),
            lambda: self.quarantine.upsert(
                rejected(validated).dropDuplicates(["response_id"])
            ),
        )

    def result(self) -> DataFrame:
        page = F.col("page")
        item_count = F.col("page.item_count")
        page_no = F.when(page.isNotNull(), F.col("page_no"))
        no_gaps = (F.min(page_no) == 1) & (F.max(page_no) == F.count(page))
        slices = (
            self.table.read()
            .groupBy(*_SLICE_KEY)
            .agg(
                (no_gaps & (F.max_by(item_count, page_no) == 0))
                .eqNullSafe(True)
                .alias("finished"),
                F.sum(item_count).alias("rows"),
            )
        )
        unfinished = slices.filter(~F.col("finished")).groupBy("run_id")
        first_gaps = unfinished.agg(F.min("slice_start_ms").alias("gap_ms"))
        is_before_gap = F.col("gap_ms").isNull() | (
            F.col("slice_start_ms") < F.col("gap_ms")
        )
        completed_end_ms = F.when(
            F.col("finished") & is_before_gap, F.col("slice_end_ms")
        )
        return (
            skew_join(slices, first_gaps, ["run_id"], "left")
            .groupBy("run_id")
            .agg(
                F.count("*").alias("slices_seen"),
                F.count_if("finished").alias("slices_finished"),
                null_to_zero(F.sum("rows")).alias("row_count"),
                F.max(completed_end_ms).alias("completed_until_ms"),
            )
        )

    def _newer_pages(self, batch: DataFrame) -> DataFrame:
        """Merge the batch with stored pages; `page` is the latest valid response, or null."""
        key = list(self.key)
        valid_response = F.when(
            is_valid_response(), F.struct("response_id", "item_count")
        )
        pages = batch.groupBy(*key).agg(F.max(valid_response).alias("page"))
        latest_page = F.greatest("page", "stored.page").alias("page")
        return self.table.look_up(pages).select(*key, latest_page)
