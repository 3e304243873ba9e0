"""Validate and dry-run all saved bulk-resolve requests together, in one pass over the alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import is_non_empty
from watchfloor.functions.json_text import parse_json_strict
from watchfloor.functions.text import (
    substring_after,
    substring_before,
    first_matching_label,
    concat_distinct,
    empty_to_null,
    null_to_zero,
    present,
    trim_whitespace,
)
from watchfloor.operators.columns import stack_records, with_expensive_column
from watchfloor.operators.joins import prepare_lookup, skew_join
from watchfloor.plans.alerts.fields import (
    DEFAULT_FIELDS,
    FIELD_NAMES,
    TEXT_FIELD_COLUMNS,
    flatten_fields,
)
from watchfloor.plans.alerts.request import (
    ENUM_PATTERN,
    RESOLVED,
    SCOPE_ID_COLUMNS,
    dry_run_outcome,
)
from watchfloor.sources.reports import JobResult, write_csv
from watchfloor.sources.scratch import materialize, run_folder

_EQUALITY_CLAUSE_SCHEMA = "OBJECT<fieldId: STRING, stringEqual: OBJECT<value: STRING>>"
_PLANNED_UPDATE_COLUMNS = ["request_id", "outcome", "new_status", "new_verdict"]


def validate_requests(requests: DataFrame, any_operator: bool = False) -> DataFrame:
    """Add each request's equality `clauses` (field, value) and first validation error, `problem`.

    `problem` is null for a valid request. With `any_operator`, clause files are not validated
    here, so the caller must validate them.
    """
    from_file = present("filter_json")
    parsed = with_expensive_column(
        requests,
        "clauses",
        F.when(from_file, _file_clauses()).otherwise(_shorthand_clauses()),
    )

    def is_valid_clause(clause: Column) -> Column:
        return clause["field"].isin(*TEXT_FIELD_COLUMNS) & clause["value"].isNotNull()

    def is_invalid_enum(name: str) -> Column:
        return present(name) & ~F.col(name).rlike(rf"\A{ENUM_PATTERN}\z")

    has_shorthand = (
        present("product_filter") | present("status_filter") | is_non_empty("filters")
    )
    has_status_conflict = F.col("do_resolve") & (
        empty_to_null("set_status") != RESOLVED
    )
    has_valid_filter = F.forall("clauses", is_valid_clause) | (
        from_file & F.lit(any_operator)
    )
    problem = first_matching_label(
        {
            "bad-scope": ~has_valid_scope(),
            "bad-batch": F.col("batch_size") < 1,
            "conflict": (from_file & has_shorthand) | has_status_conflict,
            "bad-filter": ~has_valid_filter.eqNullSafe(True),
            "bad-enum": is_invalid_enum("set_status") | is_invalid_enum("verdict"),
            "no-filter": ~is_non_empty("clauses") & ~F.col("match_all"),
            "no-action": new_status().isNull() & ~present("verdict") & ~present("note"),
        }
    )
    return parsed.withColumn("problem", problem)


def match_requests(validated_requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the alerts matching each valid request, with the request id and planned update.

    Clauses are evaluated as data: each request is reduced to one expected value per field, joined
    to the alerts by scope, and compared with the alert's columns.
    """
    joined = join_by_scope(alerts, plan_updates(validated_requests))
    return joined.filter(matches_expected_values(F.col("wanted"))).select(
        *_PLANNED_UPDATE_COLUMNS, *alerts.columns
    )


def plan_updates(validated_requests: DataFrame) -> DataFrame:
    """Return valid, satisfiable requests with their scope, actions and `wanted` field values."""
    valid_requests = validated_requests.filter(F.col("problem").isNull())
    expected_columns = []
    for field, name in TEXT_FIELD_COLUMNS.items():
        values = _expected_values(field)
        valid_requests = valid_requests.filter(F.size(values) <= 1)
        expected_columns.append(F.get(values, 0).alias(name))
    return valid_requests.select(
        "request_id",
        "scope_type",
        "scope_ids",
        dry_run_outcome(new_status()),
        new_status().alias("new_status"),
        empty_to_null("verdict").alias("new_verdict"),
        empty_to_null("note").alias("new_note"),
        F.struct(*expected_columns).alias("wanted"),
    )


def matches_expected_values(expected: Column, **overrides: Column) -> Column:
    """Return whether an alert, with column `overrides`, matches every non-null expected value."""
    is_match = F.lit(True)
    for name in TEXT_FIELD_COLUMNS.values():
        is_match &= expected[name].isNull() | (
            expected[name] == overrides.get(name, F.col(name))
        )
    return is_match


def has_valid_scope() -> Column:
    """Return whether a saved request has a known scope type and at least one scope id."""
    return (
        F.col("scope_type").isin(*SCOPE_ID_COLUMNS) & is_non_empty("scope_ids")
    ).eqNullSafe(True)


def new_status() -> Column:
    """Return the status that a saved request sets, or null if it sets none."""
    return F.when(F.col("do_resolve"), RESOLVED).otherwise(empty_to_null("set_status"))


def explode_scopes(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct `scope_id`."""
    scope_id = F.explode(F.array_distinct("scope_ids"))
    return requests.withColumn("scope_id", scope_id).drop("scope_ids")


def join_by_scope(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Join alerts to the requests targeting their account, site or group, one row per pair."""
    levels = [
        {"scope_type": scope_type, "scope_id": F.col(name)}
        for scope_type, name in SCOPE_ID_COLUMNS.items()
    ]
    scoped_alerts = alerts.select("*", stack_records(levels))
    return skew_join(
        scoped_alerts,
        prepare_lookup(explode_scopes(requests)),
        ["scope_type", "scope_id"],
    )


def audit_requests(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per request with its validation error, or its alert and batch counts."""
    validated_requests = materialize(validate_requests(requests))
    counts = match_requests(validated_requests, alerts).groupBy("request_id").count()
    matched_count = F.when(F.col("problem").isNull(), null_to_zero("count"))
    return validated_requests.join(counts, "request_id", "left").select(
        "request_id",
        "problem",
        matched_count.alias("matched_alerts"),
        F.ceil(F.try_divide(matched_count, "batch_size")).alias("batch_count"),
    )


def find_conflicts(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find alerts for which multiple requests would set conflicting statuses or verdicts.

    The final state of these alerts depends on execution order, and updates cannot be undone.
    """
    statuses = F.collect_set("new_status")
    verdicts = F.collect_set("new_verdict")
    return (
        match_requests(validate_requests(requests), alerts)
        .groupBy("alert_id")
        .agg(
            F.count("*").alias("request_count"),
            concat_distinct(statuses).alias("new_statuses"),
            concat_distinct(verdicts).alias("new_verdicts"),
            F.greatest(F.size(statuses), F.size(verdicts)).alias("most_values"),
        )
        .filter(F.col("most_values") > 1)
        .drop("most_values")
    )


def write_request_reports(
    requests: DataFrame, alerts: DataFrame, out_dir: str | None = None
) -> JobResult:
    """Dry-run every valid request, and write a CSV report for each one with matching alerts."""
    folder = run_folder(alerts.sparkSession, "saved_resolves", out_dir)
    rows = match_requests(validate_requests(requests), alerts).select(
        "request_id", *flatten_fields(alerts, DEFAULT_FIELDS), "outcome"
    )
    # Rebalancing coalesces a small report into one file and splits a large one across tasks.
    write_csv(
        rows.hint("rebalance", "request_id"),
        f"{folder}/report",
        FIELD_NAMES,
        "request_id",
    )
    return JobResult(rows, folder)


def _clause_struct(field: Column, value: Column) -> Column:
    return F.struct(field.alias("field"), value.alias("value"))


def _shorthand_clauses() -> Column:
    option_clauses = [
        F.when(present(option), _clause_struct(F.lit(field), F.col(option)))
        for option, field in (
            ("product_filter", "detectionProduct"),
            ("status_filter", "status"),
        )
    ]
    filter_clauses = F.transform(
        "filters",
        lambda item: _clause_struct(
            trim_whitespace(substring_before(item, "=")), substring_after(item, "=")
        ),
    )
    return F.concat(F.array_compact(F.array(*option_clauses)), filter_clauses)


def _file_clauses() -> Column:
    """Parse the clause file, using a null value for any clause that isn't a plain equality."""

    def parse_clause(item: Column) -> Column:
        is_equality = F.schema_of_variant(item) == _EQUALITY_CLAUSE_SCHEMA
        value = F.when(
            is_equality, F.try_variant_get(item, "$.stringEqual.value", "string")
        )
        return _clause_struct(F.try_variant_get(item, "$.fieldId", "string"), value)

    return F.transform(parse_json_strict("filter_json", "array<variant>"), parse_clause)


def _expected_values(field: str) -> Column:
    return F.array_distinct(
        F.filter("clauses", lambda clause: clause["field"] == field)["value"]
    )
