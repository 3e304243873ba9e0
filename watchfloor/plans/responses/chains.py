"""Check paginated fetches for a complete cursor chain and find where to resume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import (
    first_matching_label,
    null_to_empty,
    null_to_zero,
    present,
)
from watchfloor.operators.columns import stack_records
from watchfloor.operators.joins import skew_join
from watchfloor.plans.responses.apis import PAGED_KINDS
from watchfloor.plans.responses.gate import is_valid_response, validate_responses
from watchfloor.sources.scratch import materialize

_FETCH_KEY = ["fetch_id", "api_kind"]


def get_pagination_states(responses: DataFrame) -> DataFrame:
    """Per fetch: 'missing-page', 'cursor-mismatch', 'unfinished' or 'complete'."""
    per_fetch = _link_pages(responses).groupBy(*_FETCH_KEY)
    return per_fetch.agg(
        F.count("page").alias("good_pages"), _pagination_state().alias("chain_state")
    )


def find_resume_points(responses: DataFrame) -> DataFrame:
    """Return the page and cursor to resume each incomplete fetch from, with the `reason`.

    A chain breaks at the first page that was not fetched successfully with the expected cursor,
    giving 'missing-page', 'cursor-mismatch' or 'unfinished' (the fetch stopped early). If the
    previous page returned no cursor ('no-cursor'), or ended pagination although later pages exist
    ('stray-pages'), the fetch resumes at the nearest earlier page that can be requested.
    `attempts` is the number of requests already made for the resume page.
    """
    pages = materialize(_link_pages(responses))
    page, page_no = F.col("page"), F.col("page_no")
    has_cursor = (page_no == 1) | present("previous.next_cursor")
    is_expected = (page_no == 1) | F.col("previous.has_more")
    reasons = {
        "stray-pages": ~is_expected,
        "no-cursor": ~has_cursor,
        "cursor-mismatch": page.isNotNull(),
    }
    fault = F.struct(
        page_no, first_matching_label(reasons, "missing-page").alias("reason")
    )
    is_broken = (page_no >= 1) & (page.isNull() | _has_wrong_cursor())
    fetch_states = pages.groupBy(*_FETCH_KEY).agg(
        _pagination_state().alias("state"),
        F.min(F.when(is_broken, fault)).alias("fault"),
    )

    is_unfinished = (F.col("fault.reason") == "missing-page") & (
        F.col("state") == "unfinished"
    )
    reason = F.when(is_unfinished, "unfinished").otherwise(F.col("fault.reason"))
    is_candidate = (page_no < F.col("fault.page_no")) | (
        (page_no == F.col("fault.page_no")) & is_expected
    )
    cursor = F.when(page_no > 1, F.col("previous.next_cursor")).otherwise("")
    request = F.struct(
        page_no, cursor.alias("request_cursor"), "attempts", reason.alias("reason")
    )
    return (
        skew_join(pages, fetch_states.filter(F.col("state") != "complete"), _FETCH_KEY)
        .filter(has_cursor & is_candidate)
        .groupBy(*_FETCH_KEY)
        .agg(F.max(request).alias("request"))
        .select(*_FETCH_KEY, "request.*")
    )


def _pagination_state() -> Column:
    """Build an aggregate expression that derives a fetch's state from its linked pages."""
    valid_page_count = F.count("page")
    valid_page_no = F.when(F.col("page").isNotNull(), F.col("page_no"))
    state_conditions = {
        "missing-page": (valid_page_count == 0)
        | (F.min(valid_page_no) != 1)
        | (F.max(valid_page_no) != valid_page_count),
        "cursor-mismatch": F.bool_or(_has_wrong_cursor()),
        "unfinished": F.max_by("page.has_more", valid_page_no),
    }
    return first_matching_label(state_conditions, "complete")


def _link_pages(responses: DataFrame) -> DataFrame:
    """Return `attempts`, the valid `page` (if any) and the `previous` page per fetch and page number.

    Always includes a row for page 1 and for the successor of every attempted page. Pages are linked
    by aggregation to avoid sorting a very long fetch in a single task.
    """
    page = F.col("page")
    page_no = F.col("page_no").cast("bigint")
    attempt = F.struct("response_id", "request_cursor", "next_cursor", "has_more")
    page_records = [
        {
            "page_no": page_no,
            "attempts": F.col("attempts"),
            "page": page,
            "previous": None,
        },
        {"page_no": page_no + 1, "attempts": None, "page": None, "previous": page},
        {"page_no": 1, "attempts": None, "page": None, "previous": None},
    ]
    return (
        validate_responses(
            responses.filter(F.col("api_kind").isin(PAGED_KINDS)), PAGED_KINDS
        )
        .groupBy(*_FETCH_KEY, "page_no")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.when(is_valid_response(), attempt)).alias("page"),
        )
        .select(*_FETCH_KEY, stack_records(page_records))
        .groupBy(*_FETCH_KEY, "page_no")
        .agg(
            null_to_zero(F.max("attempts")).alias("attempts"),
            F.max("page").alias("page"),
            F.max("previous").alias("previous"),
        )
    )


def _has_wrong_cursor() -> Column:
    is_mismatch = null_to_empty("page.request_cursor") != null_to_empty(
        "previous.next_cursor"
    )
    return F.col("page").isNotNull() & is_mismatch
