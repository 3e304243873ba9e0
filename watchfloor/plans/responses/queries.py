"""Query entry points over the ingested API responses in `data_dir`.

Queries that write output create a new folder under `out_dir`, which defaults to the session's
output folder. Upserts are applied to a working copy there, never to the input table.
"""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.plans.alerts.fields import FIELD_COLUMNS
from watchfloor.plans.blocklist.entries import open_blocklist_table
from watchfloor.plans.responses import alert_pages, container_report, health, list_pages
from watchfloor.plans.responses.chains import get_pagination_states, find_resume_points
from watchfloor.plans.responses.count_tables import summarize_count_tables
from watchfloor.plans.responses.gate import write_validated_responses
from watchfloor.plans.responses.verify import verify_alert_resolutions
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import run_folder
from watchfloor.sources.tables import load_table


def response_status_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each response as valid or rejected using its API's validation rules."""
    validated = write_validated_responses(
        _load_responses(spark, data_dir), out_dir
    ).rows
    return validated.select("response_id", "api_kind", "gate_result", "item_count")


def page_chain_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pages of each paginated fetch have been ingested."""
    return get_pagination_states(_load_responses(spark, data_dir))


def response_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page and cursor from which to resume each broken or unfinished fetch."""
    return find_resume_points(_load_responses(spark, data_dir))


def response_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-attempt failures and retry outcomes by API and failure type."""
    return health.summarize_retries(_load_responses(spark, data_dir))


def report_missing_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that must be refetched to complete each tabular report run."""
    return health.find_missing_slices(_load_responses(spark, data_dir))


def alerts_resolve_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether alerts with a confirmed status update are resolved in pages fetched later."""
    action_responses = load_table(spark, data_dir, "action_responses")
    return verify_alert_resolutions(action_responses, _load_responses(spark, data_dir))


def tabular_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingested count table."""
    return summarize_count_tables(_load_responses(spark, data_dir))


def process_report_from_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the container report for each run that fetched paginated events."""
    return container_report.report_from_pages(
        _load_responses(spark, data_dir), out_dir
    ).rows


def process_report_from_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the container report for each run that fetched its events as tables."""
    return container_report.report_from_tables(
        _load_responses(spark, data_dir), out_dir
    ).rows


def alert_pages_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each fetch's alerts as flattened rows, in the order they were fetched."""
    return alert_pages.report_alert_pages(
        _load_responses(spark, data_dir), out_dir
    ).rows


def alert_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alert fields found in the ingested pages, with their types."""
    return alert_pages.catalog_fields(_load_responses(spark, data_dir))


def alert_pages_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched alerts into a working copy of the alerts table and return the full table."""
    alerts = load_table(spark, data_dir, "alerts")
    table = KeyedTable.working_copy(
        alerts, run_folder(spark, "alerts", out_dir), ["alert_id"]
    )
    changes = alert_pages.upsert_alert_pages(
        table, _load_responses(spark, data_dir), out_dir
    ).rows
    result = _with_change_kind(table, changes, "unchanged")
    return result.select(*FIELD_COLUMNS.values(), "change_kind")


def blocklist_pages_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched entries into a working copy of the blocklist and return the full table."""
    blocklist = load_table(spark, data_dir, "blocklist")
    table = open_blocklist_table(blocklist, run_folder(spark, "blocklist", out_dir))
    changes = list_pages.upsert_blocklist_pages(
        table, _load_responses(spark, data_dir), out_dir
    ).rows
    columns = [
        "entry_id",
        "entry_type",
        "sha1_value",
        "sha256_value",
        "os_type",
        "scope_id",
    ]
    return _with_change_kind(table, changes, "kept").select(
        *columns, "description", "change_kind"
    )


def indicator_pages_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the indicator store's approximate lookup results using exact matching."""
    return list_pages.verify_indicator_lookups(_load_responses(spark, data_dir))


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "api_responses")


def _with_change_kind(
    table: KeyedTable, changes: DataFrame, default_kind: str
) -> DataFrame:
    change_kinds = changes.select(*table.key, "change_kind")
    return (
        table.read()
        .join(change_kinds, table.key, "left")
        .fillna(default_kind, ["change_kind"])
    )
