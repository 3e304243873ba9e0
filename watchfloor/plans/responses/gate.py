"""Validate API responses so that a failed request is never mistaken for an empty table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import item_count
from watchfloor.functions.json_text import stringify_cells, parse_json_strict
from watchfloor.functions.text import first_matching_label, null_to_empty
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.joins import prepare_lookup, skew_join
from watchfloor.plans.responses.apis import APIS, Api
from watchfloor.sources.reports import JobResult
from watchfloor.sources.scratch import materialize, run_folder
from watchfloor.sources.tables import needs_repartition


def is_valid_response() -> Column:
    """Return whether a response passed validation."""
    return F.col("gate_result") == "ok"


def parse_responses(
    responses: DataFrame,
    kind: str,
    item_type: str | None = None,
    cells_as_text: bool = False,
) -> DataFrame:
    """Return the responses of one API kind, with the parsed body as `doc` and a `gate_result`.

    The raw `body` is retained only for rejected responses.
    """
    api = APIS[kind]
    body_json = stringify_cells("body") if cells_as_text else F.col("body")
    api_responses = _rebalance_if_needed(responses.filter(F.col("api_kind") == kind))
    parsed = with_expensive_column(
        api_responses, "doc", _parse(api, body_json, item_type or api.item_type)
    )
    validated = parsed.withColumn("gate_result", _validation_result(api, F.col("doc")))
    return validated.withColumn("body", F.when(~is_valid_response(), F.col("body")))


def stage_responses(
    responses: DataFrame, kind: str, cells_as_text: bool = False
) -> DataFrame:
    """Materialize `parse_responses` so jobs with multiple outputs parse each body only once."""
    return materialize(parse_responses(responses, kind, cells_as_text=cells_as_text))


def validate_responses(
    responses: DataFrame, kinds: Sequence[str] = tuple(APIS)
) -> DataFrame:
    """Validate responses of all expected `kinds` in one scan, without fully deserializing items.

    Adds `gate_result`, `item_count` (null unless valid), `next_cursor` ('' if none) and `has_more`.
    """

    def parse_metadata(api: Api) -> Column:
        def extract_metadata(doc: Column) -> Column:
            return F.struct(
                _validation_result(api, doc).alias("gate_result"),
                item_count(api.items(doc)).cast("bigint").alias("item_count"),
                null_to_empty(api.next_cursor(doc)).alias("next_cursor"),
                api.has_more(doc).alias("has_more"),
            )

        return F.transform(
            F.array(_parse(api, F.col("body"), api.skipped_item_type)), extract_metadata
        )[0]

    metadata_by_kind = (
        F.when(F.col("api_kind") == kind, parse_metadata(APIS[kind])) for kind in kinds
    )
    return (
        with_expensive_column(
            _rebalance_if_needed(responses), "outline", F.coalesce(*metadata_by_kind)
        )
        .select(*responses.columns, "outline.*")
        .fillna("bad-kind", ["gate_result"])
        .withColumn("item_count", F.when(is_valid_response(), F.col("item_count")))
    )


def get_latest_attempts(staged: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest staged response for each key.

    Few responses are superseded, so they are identified from ids alone and removed with an
    anti-join, which avoids shuffling the response bodies.
    """
    ids = staged.select(F.struct(*key_cols).alias("subject"), "response_id")
    attempts = ids.groupBy("subject").agg(
        F.max("response_id").alias("last"), F.count("*").alias("attempts")
    )
    retried = skew_join(ids, attempts.filter(F.col("attempts") > 1), ["subject"])
    superseded = retried.filter(F.col("response_id") < F.col("last")).select(
        "response_id"
    )
    return staged.join(prepare_lookup(superseded), "response_id", "left_anti")


def current_pages(staged: DataFrame) -> DataFrame:
    """Return the latest valid attempt for each page of each fetch."""
    return get_latest_attempts(
        staged.filter(is_valid_response()), ["fetch_id", "page_no"]
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with the `reason` and the raw body."""
    metadata_cols = [
        "response_id",
        "run_id",
        "fetch_id",
        "api_kind",
        "page_no",
        "http_status",
    ]
    return validated.filter(~is_valid_response()).select(
        *metadata_cols, F.col("gate_result").alias("reason"), "body"
    )


def quarantine(df: DataFrame, folder: str, name: str) -> None:
    """Write invalid records to the run's quarantine folder for manual review."""
    df.write.parquet(f"{folder}/quarantine/{name}")


def write_validated_responses(
    responses: DataFrame, out_dir: str | None = None
) -> JobResult:
    """Write all responses, with `gate_result` and raw body, to gate=good/ or gate=rejected/."""
    spark = responses.sparkSession
    folder = run_folder(spark, "gated_responses", out_dir)
    validated = validate_responses(responses).drop("next_cursor", "has_more")
    validated = validated.withColumn(
        "gate", F.when(is_valid_response(), "good").otherwise("rejected")
    )
    validated.write.partitionBy("gate").parquet(folder)
    return JobResult(spark.read.schema(validated.schema).parquet(folder), folder)


def _rebalance_if_needed(responses: DataFrame) -> DataFrame:
    should_rebalance = not responses.isStreaming and needs_repartition(responses)
    return responses.hint("rebalance", "response_id") if should_rebalance else responses


def _is_http_ok() -> Column:
    return F.col("http_status").eqNullSafe(200)


def _parse(api: Api, body_json: Column, item_type: str) -> Column:
    return F.when(
        _is_http_ok(),
        parse_json_strict(body_json, api.body_type.format(item=item_type)),
    )


def _validation_result(api: Api, doc: Column) -> Column:
    read_error = first_matching_label(
        {"http-error": ~_is_http_ok(), "bad-json": doc.isNull()}
    )
    return F.coalesce(read_error, api.problem(doc), F.lit("ok"))
