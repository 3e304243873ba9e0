"""Match alerts against saved requests whose clause files may use any operators and groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import first_matching_label, null_to_empty
from watchfloor.operators.joins import skew_join
from watchfloor.plans.alerts.clause_steps import flatten_files, evaluate_steps
from watchfloor.plans.alerts.saved_requests import has_valid_scope, join_by_scope
from watchfloor.sources.scratch import materialize


def match_clause_files(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per request and matching alert, plus one `problem` row per invalid request.

    `requests` must have `request_id`, `scope_type`, `scope_ids`, `filter_json`, `match_all` and
    `problem` (any upstream validation error). Other request columns and the alert columns are
    passed through. `detail` holds the error message for a `bad-filter`.

    Clauses are treated as data: executors compile each distinct file into steps, which are joined
    to the alerts by scope. The alerts are scanned once regardless of the number of files.
    """
    text = F.make_valid_utf8(null_to_empty("filter_json"))
    keyed_requests = requests.withColumn("file_key", F.sha2(text, 256))
    compiled_files = flatten_files(
        keyed_requests.select("file_key", text.alias("text")).distinct()
    )
    problem = first_matching_label(
        {
            "bad-scope": ~has_valid_scope(),
            "bad-filter": F.col("detail").isNotNull(),
            "no-filter": (F.size("steps") == 0) & ~F.col("match_all"),
        }
    )
    validated = materialize(
        skew_join(keyed_requests, compiled_files, ["file_key"])
        .withColumn("problem", F.coalesce("problem", problem))
        .drop("filter_json", "match_all", "file_key")
    )
    in_scope = join_by_scope(alerts, validated.filter(F.col("problem").isNull()))
    matched = in_scope.filter(evaluate_steps(F.col("steps")))
    result = matched.unionByName(
        validated.dropna(subset="problem"), allowMissingColumns=True
    )
    return result.drop("steps", "scope_type", "scope_ids", "scope_id")
