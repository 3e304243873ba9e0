"""Health metrics for API fetches: retry statistics and missing time slices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.columns import stack_records
from watchfloor.plans.responses.apis import TableApi
from watchfloor.plans.responses.count_tables import is_successful
from watchfloor.plans.responses.gate import (
    is_valid_response,
    validate_responses,
    parse_responses,
)
from watchfloor.windows import MINUTE_MS


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Count pages, eventual successes and attempts by API and first-attempt result.

    A failure type from which no page recovers isn't worth retrying.
    """
    pages = (
        validate_responses(responses)
        .groupBy("api_kind", "fetch_id", "page_no")
        .agg(
            F.min_by("gate_result", "response_id").alias("first_result"),
            F.bool_or(is_valid_response()).alias("landed"),
            F.count("*").alias("attempts"),
        )
    )
    return pages.groupBy("api_kind", "first_result").agg(
        F.count("*").alias("page_count"),
        F.count_if("landed").alias("landed_pages"),
        F.sum("attempts").alias("attempts"),
        F.max("attempts").alias("max_attempts"),
    )


def find_missing_slices(responses: DataFrame, min_slice_minutes: int = 1) -> DataFrame:
    """Return the time ranges required by a tabular report run that have no valid response.

    A truncated slice is superseded by its halves, so a missing half causes silent data loss in
    the report. `reason` is 'failed' if the range was requested, otherwise 'never-fetched'.
    """
    start = F.col("slice_start_ms")
    end = F.col("slice_end_ms")
    response_status = F.struct(
        "response_id",
        is_valid_response().alias("usable"),
        (TableApi.omitted_rows(F.col("doc")) > 0).alias("truncated"),
    )
    fetched_slices = (
        parse_responses(responses.filter(start.isNotNull() & end.isNotNull()), "detail")
        .groupBy("run_id", start, end)
        .agg(F.max(F.when(is_successful(), response_status)).alias("answer"))
    )
    is_usable = F.col("answer.usable").eqNullSafe(True)
    needs_split = (
        is_usable
        & F.col("answer.truncated")
        & (end - start > min_slice_minutes * MINUTE_MS)
    )
    midpoint = start + F.shiftright(end - start, 1)
    slice_records = [
        {
            "slice_start_ms": start,
            "slice_end_ms": end,
            "needed": True,
            "usable": is_usable,
        },
        {
            "slice_start_ms": start,
            "slice_end_ms": midpoint,
            "needed": needs_split,
            "usable": None,
        },
        {
            "slice_start_ms": midpoint,
            "slice_end_ms": end,
            "needed": needs_split,
            "usable": None,
        },
    ]
    reason = F.when(F.count("usable") == 0, "never-fetched").when(
        ~F.bool_or("usable"), "failed"
    )
    required_slices = fetched_slices.select(
        "run_id", stack_records(slice_records)
    ).filter("needed")
    return (
        required_slices.groupBy("run_id", start, end)
        .agg(reason.alias("reason"))
        .dropna()
    )
