"""Normalize, classify and validate the hashes submitted in requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.arrays import is_non_empty
from watchfloor.functions.hashes import hash_type, normalize_hash
from watchfloor.functions.text import (
    substring_before,
    first_matching_label,
    trim_whitespace,
)
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.joins import prefilter, skew_join
from watchfloor.operators.ranking import (
    with_global_row_number,
    with_exclusive_prefix_sum,
)
from watchfloor.plans.blocklist.entries import OS_TYPES
from watchfloor.session import run_concurrently
from watchfloor.sources.reports import JobResult, write_csv
from watchfloor.sources.scratch import materialize, materialize_with_metrics, run_folder

COMMANDS = ("check", "add", "remove")


class HashBatch:
    """A batch of requests and their normalized inputs, which are materialized once.

    `hashes` has one row (request_id, hash_value, hash_type) per distinct hash of a request, and
    `skipped` has one row (request_id, skipped_text, times) per distinct invalid input.
    """

    def __init__(self, requests: DataFrame, lines: DataFrame) -> None:
        self.requests = requests
        self._inputs, metrics = materialize_with_metrics(
            count_inputs(requests, lines), hashes=F.count("hash_value")
        )
        self._hash_count = metrics["hashes"]
        is_valid = F.col("hash_value").isNotNull()
        self.hashes = self._inputs.filter(is_valid).select(
            "request_id", "hash_value", "hash_type"
        )
        self.skipped = self._inputs.filter(~is_valid).select(
            "request_id", "skipped_text", "times"
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter a large table by `hash_value`, as requests cover a tiny share of all hashes."""
        return prefilter(df, self.hashes, ["hash_value"], self._hash_count)

    def first_hashes(self) -> DataFrame:
        """Return each request's first valid hash in input order, as `first_hash`."""
        valid = self._inputs.filter(F.col("hash_value").isNotNull())
        return valid.groupBy("request_id").agg(
            F.min_by("hash_value", "place").alias("first_hash")
        )

    def invalid_requests(self) -> DataFrame:
        """Return the requests that fail validation, with the reason in `problem`."""
        return (
            audit_requests(self.requests, self._inputs)
            .select("request_id", "problem")
            .dropna()
        )


def read_hash_file(spark: SparkSession, path: str, request_id: int) -> DataFrame:
    """Read a text file, or a folder of text files, as the `hash_lines` of one request."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    numbered = with_global_row_number(
        materialize(lines), ["file", "block", "place"], "line_no"
    )
    request_id_col = F.lit(request_id).cast("bigint").alias("request_id")
    return numbered.select(request_id_col, F.col("line_no").cast("int"), "line_text")


def requested_os_types() -> Column:
    """Expand 'all' and deduplicate `os_types` in order; null if empty or any type is unknown."""
    all_os = F.lit(OS_TYPES)
    expanded = F.transform(
        "os_types", lambda os: F.when(os == "all", all_os).otherwise(F.array(os))
    )
    os_types = F.array_distinct(F.flatten(expanded))
    return F.when(
        is_non_empty("os_types") & ~is_non_empty(F.array_except(os_types, all_os)),
        os_types,
    )


def count_inputs(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the occurrences (`times`) of each distinct hash and skipped input per request.

    `place` orders them by first occurrence, with inline hashes before file lines.
    """
    inline = requests.select(
        "request_id", F.posexplode("inline_hashes").alias("place", "text")
    )
    batch_lines = skew_join(
        lines, requests.select("request_id"), ["request_id"], "left_semi"
    )
    from_file = _strip_comments(batch_lines).select(
        "request_id", F.col("line_no") + 2**32, "text"
    )
    inputs = _classify_inputs(inline.union(from_file))
    grouped = inputs.groupBy("request_id", "hash_value", "hash_type", "skipped_text")
    return grouped.agg(F.count("*").alias("times"), F.min("place").alias("place"))


def audit_requests(requests: DataFrame, input_counts: DataFrame) -> DataFrame:
    """Return each request's valid, duplicate and skipped counts, and its first validation error."""
    is_valid = F.col("hash_value").isNotNull()
    occurrences = F.col("times")
    counts = input_counts.groupBy("request_id").agg(
        F.count("hash_value").alias("hash_count"),
        F.count_if(F.col("hash_type") == "md5").alias("md5_count"),
        F.sum(F.when(is_valid, occurrences - 1)).alias("repeat_count"),
        F.sum(F.when(~is_valid, occurrences)).alias("skip_count"),
    )
    is_add = F.col("command") == "add"
    os_list = F.when(is_add, F.array_join(requested_os_types(), ","))
    problem = first_matching_label(
        {
            "bad-command": ~F.col("command").isin(*COMMANDS),
            "no-scope": ~is_non_empty("scope_ids"),
            "no-hashes": F.col("hash_count")
            == F.when(is_add, F.col("md5_count")).otherwise(0),
            "bad-os": is_add & os_list.isNull(),
        }
    )
    joined = requests.join(counts, "request_id", "left").fillna(0, counts.columns[1:])
    return joined.select(
        *counts.columns, os_list.alias("os_list"), problem.alias("problem")
    )


def number_inputs(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each request's distinct hashes at their first `input_no`, plus all skipped inputs.

    Inputs are numbered from 1: inline hashes first, then file lines, ignoring blank and
    comment-only lines.
    """
    inline = requests.select(
        "request_id", F.posexplode("inline_hashes").alias("before", "text")
    )
    indexed_lines = with_exclusive_prefix_sum(
        _strip_comments(lines), ["request_id"], "line_no", F.lit(1), "before"
    )
    inline_counts = requests.select(
        "request_id", F.size("inline_hashes").alias("inline_count")
    )
    from_file = skew_join(indexed_lines, inline_counts, ["request_id"]).select(
        "request_id", F.col("before") + F.col("inline_count"), "text"
    )
    # Deduplicate hashes only; grouping skipped inputs by position preserves every occurrence.
    skipped_position = F.when(F.col("hash_value").isNull(), F.col("before"))
    return (
        _classify_inputs(inline.union(from_file))
        .groupBy(
            "request_id", "hash_value", "hash_type", "skipped_text", skipped_position
        )
        .agg((F.min("before") + 1).alias("input_no"))
        .select("request_id", "input_no", "hash_value", "hash_type", "skipped_text")
    )


def load_hash_lists(
    requests: DataFrame, lines: DataFrame, out_dir: str | None = None
) -> JobResult:
    """Write the numbered hashes and the skipped inputs as two CSV outputs."""
    spark = requests.sparkSession
    folder = run_folder(spark, "hash_lists", out_dir)
    inputs = materialize(number_inputs(requests, lines))
    is_valid = F.col("hash_value").isNotNull()
    hashes = inputs.filter(is_valid).drop("skipped_text")
    skipped = inputs.filter(~is_valid).drop("hash_value", "hash_type")
    run_concurrently(
        spark,
        lambda: write_csv(hashes, f"{folder}/hashes"),
        lambda: write_csv(skipped, f"{folder}/skipped"),
    )
    return JobResult(inputs, folder)


def _strip_comments(lines: DataFrame) -> DataFrame:
    stripped = with_expensive_column(
        lines, "text", trim_whitespace(substring_before("line_text", "#"))
    )
    return stripped.filter(F.col("text") != "").drop("line_text")


def _classify_inputs(inputs: DataFrame) -> DataFrame:
    """Replace `text` with `hash_value` and `hash_type`, or with `skipped_text` if it is invalid."""
    classified = inputs.withColumn("hash_value", normalize_hash("text"))
    classified = classified.withColumn("hash_type", hash_type("hash_value"))
    is_valid = F.col("hash_type").isNotNull()
    return classified.withColumns(
        {
            "hash_value": F.when(is_valid, F.col("hash_value")),
            "skipped_text": F.when(~is_valid, F.col("text")),
        }
    ).drop("text")
