"""Check whether hashes are already blocked by any of the three layers, for a batch of requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import (
    first_matching_label,
    concat_distinct,
    empty_to_null,
    null_to_zero,
    format_counts,
)
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.plans.blocklist.entries import (
    blocking_entries,
    explode_entry_hashes,
    entry_scope,
    hash_indicators,
)
from watchfloor.plans.blocklist.inputs import HashBatch
from watchfloor.plans.blocklist.layers import READ_ERRORS, Layers
from watchfloor.plans.blocklist.outputs import REPORT_HEADER, write_rejects
from watchfloor.plans.blocklist.reach import (
    AT,
    BELOW,
    INTEL,
    LOCATION_KEY,
    explode_locations,
    with_visible_locations,
)
from watchfloor.session import run_concurrently
from watchfloor.sources.reports import (
    JobResult,
    write_json_lines,
    write_manifest,
    write_csv_with_counts,
)
from watchfloor.sources.scratch import materialize, materialize_with_metrics, run_folder

COVERAGE_LABELS = ("blocked", "reputation-flagged", "unknown-md5", "not-blocked")

# The reputation service is unscoped, so it is modelled as one location visible to every request.
_REPUTATION = "reputation"
_KEY = ["request_id", "hash_value"]
_DETAIL_COLUMNS = ("os_type", "scope", "source", "feed", "name")
_CHECK_OPTIONS = [
    "scope_ids",
    "include_parents",
    "include_children",
    "with_intel",
    "with_verdict",
]


def run_check(
    batch: HashBatch, tree: ScopeTree, layers: Layers, out_dir: str | None = None
) -> JobResult:
    """Run the check command: write the CSV report, the audit records and the rejects.

    No table is modified. An unreadable optional layer is never treated as empty: indicators are
    reported as `error` for a request's first hash and `skipped` for the rest, and reputation is
    reported as `verdict-error`.
    """
    spark = batch.requests.sparkSession
    folder = run_folder(spark, "blocklist_check", out_dir)
    check, rejects = run_concurrently(
        spark,
        lambda: _CheckRun(batch, tree, layers),
        lambda: write_rejects(batch, folder),
    )
    results = check.results
    report_path = f"{folder}/report"
    (hash_count, coverage_counts), _ = run_concurrently(
        spark,
        lambda: write_csv_with_counts(
            results, report_path, REPORT_HEADER, "coverage", COVERAGE_LABELS
        ),
        lambda: write_json_lines(check.records(), f"{folder}/request_manifests"),
    )
    totals = {"hashesChecked": hash_count, "coverage": coverage_counts, **rejects}
    manifest = {
        "command": "check",
        "unavailableLayers": layers.failures(),
        "totals": totals,
    }
    write_manifest(spark, folder, manifest)
    return JobResult(results, folder)


def write_check_audit(
    batch: HashBatch, tree: ScopeTree, layers: Layers, out_dir: str | None = None
) -> JobResult:
    """Write only the audit records of a check, one JSON line per request, and return them."""
    folder = run_folder(batch.requests.sparkSession, "blocklist_check", out_dir)
    records = materialize(_CheckRun(batch, tree, layers).records())
    write_json_lines(records, f"{folder}/request_manifests")
    return JobResult(records, folder)


class _CheckRun:
    """Holds materialized `results` for requests that have scopes: one row per request and hash."""

    def __init__(self, batch: HashBatch, tree: ScopeTree, layers: Layers) -> None:
        self._batch = batch
        self._tree = tree
        self._layers = layers
        scoped_requests = with_visible_locations(
            batch.requests.select("request_id", *_CHECK_OPTIONS),
            tree,
            parents=F.col("include_parents"),
            children=F.col("include_children"),
            intel=F.col("with_intel"),
        )
        self._requests, requested_options = materialize_with_metrics(
            scoped_requests,
            children=F.bool_or("include_children"),
            intel=F.bool_or(_is_intel_requested()),
            verdict=F.bool_or("with_verdict"),
        )
        self._any_children = requested_options["children"]
        if requested_options["intel"]:
            layers.indicators.open()
        if requested_options["verdict"]:
            layers.reputation.open()
        try:
            self.results = materialize(self._results())
        except READ_ERRORS:
            if not any(
                [layers.indicators.fails_to_read(), layers.reputation.fails_to_read()]
            ):
                raise
            self.results = materialize(self._results())

    def records(self) -> DataFrame:
        """Return one audit record per request with results: scope, layers and coverage counts."""

        def layer_status(is_requested: Column, failure: str | None) -> Column:
            return F.when(is_requested, "error" if failure else "checked").otherwise(
                "disabled"
            )

        entries = blocking_entries(self._layers.blocklist).select("scope_id")
        entry_counts = self._in_places(entries).groupBy(*LOCATION_KEY).count()
        metadata = F.struct(
            F.struct("scope_ids", "include_parents", "include_children").alias("scope"),
            layer_status(_is_intel_requested(), self._layers.indicators.failure).alias(
                "intel_layer"
            ),
            layer_status(F.col("with_verdict"), self._layers.reputation.failure).alias(
                "verdict_layer"
            ),
        )
        locations = self._requests.select(
            "request_id", metadata.alias("about"), F.inline("reach")
        )
        audit_inputs = skew_join(
            locations, entry_counts, LOCATION_KEY, "left"
        ).unionByName(
            self.results.select("request_id", "coverage"), allowMissingColumns=True
        )
        coverage_counts = {
            label: F.count_if(F.col("coverage") == label) for label in COVERAGE_LABELS
        }
        metadata = F.any_value("about", True)
        totals = F.struct(
            F.count("coverage").alias("hashes_checked"),
            null_to_zero(F.sum("count")).alias("entries_in_scope"),
            metadata["intel_layer"].alias("intel_layer"),
            format_counts(coverage_counts).alias("coverage_tally"),
        )
        records = audit_inputs.groupBy("request_id").agg(
            F.lit("check").alias("command"),
            *(metadata[name].alias(name) for name in ("scope", "verdict_layer")),
            totals.alias("totals"),
        )
        return records.filter(F.col("totals.hashes_checked") > 0)

    def _results(self) -> DataFrame:
        """Return each layer's result and the overall `coverage` per request and hash.

        An MD5 that no feed lists is `unknown-md5` rather than `not-blocked`, since neither the
        blocklist nor the reputation service supports MD5 lookups.
        """
        has_entry = F.col("has_entry")
        has_indicator = F.col("has_indicator")
        is_md5 = F.col("hash_type") == "md5"
        intel_unavailable = F.lit(bool(self._layers.indicators.failure))
        intel_rules = {
            "error": F.col("asks_intel") & F.col("meets_outage"),
            "skipped": ~F.col("asks_intel") | intel_unavailable,
            "yes": has_indicator,
        }
        no_verdict_rules = {
            "": ~F.col("with_verdict"),
            "n/a(not-sha1)": F.col("hash_type") != "sha1",
            "verdict-error": F.lit(bool(self._layers.reputation.failure)),
        }
        verdict = F.coalesce(
            first_matching_label(no_verdict_rules),
            empty_to_null("verdict"),
            F.lit("unknown"),
        )
        coverage_rules = {
            "blocked": has_entry | has_indicator,
            "reputation-flagged": verdict == "malicious",
            "unknown-md5": is_md5,
        }
        return self._findings().select(
            *_KEY,
            "hash_type",
            first_matching_label(coverage_rules, "not-blocked").alias("coverage"),
            first_matching_label({"n/a": is_md5, "yes": has_entry}, "no").alias(
                "on_blocklist"
            ),
            concat_distinct("os_type").alias("blocklist_os_types"),
            concat_distinct("scope").alias("blocklist_scopes"),
            concat_distinct("source").alias("blocklist_sources"),
            first_matching_label(intel_rules, "no").alias("in_threat_intel"),
            concat_distinct("feed").alias("threat_intel_sources"),
            concat_distinct("name").alias("threat_intel_names"),
            verdict.alias("reputation_verdict"),
        )

    def _findings(self) -> DataFrame:
        """Aggregate matches per request and hash across the locations visible to the request.

        Each detail column is collected into its own set, which is no larger than its report cell.
        """
        requested_hashes = skew_join(self._batch.hashes, self._requests, ["request_id"])
        should_report_failure = F.lit(False)
        if self._layers.indicators.failure:
            requested_hashes = skew_join(
                requested_hashes, self._batch.first_hashes(), ["request_id"]
            )
            should_report_failure = F.col("hash_value") == F.col("first_hash")

        reputation_location = F.struct(
            F.lit("").alias("scope_id"), F.lit(_REPUTATION).alias("via")
        )
        needs_verdict = F.col("with_verdict") & (F.col("hash_type") == "sha1")
        locations = F.when(
            needs_verdict, F.array_append("reach", reputation_location)
        ).otherwise(F.col("reach"))
        group_columns = [
            *_KEY,
            "hash_type",
            "with_verdict",
            "asks_intel",
            "meets_outage",
        ]
        with_flags = requested_hashes.withColumns(
            {"asks_intel": _is_intel_requested(), "meets_outage": should_report_failure}
        )
        probes = with_flags.select(*group_columns, F.inline(locations))
        return (
            skew_join(probes, self._listings(), ["hash_value", *LOCATION_KEY], "left")
            .groupBy(*group_columns)
            .agg(
                F.bool_or(F.col("listed") & F.col("via").isin(AT, BELOW)).alias(
                    "has_entry"
                ),
                F.bool_or(F.col("listed") & (F.col("via") == INTEL)).alias(
                    "has_indicator"
                ),
                F.max("verdict").alias("verdict"),
                *(F.collect_set(name).alias(name) for name in _DETAIL_COLUMNS),
            )
        )

    def _listings(self) -> DataFrame:
        """Union the open layers, keyed by hash and location, so that one join covers them all.

        Rows with identical report values are deduplicated before the join, so the fan-out for a
        heavily listed hash is bounded by the distinct values reported for each request.
        """
        filter_to_batch = self._batch.narrow
        layers = self._layers
        listings = self._in_places(
            filter_to_batch(explode_entry_hashes(layers.blocklist)).select(
                "hash_value",
                "scope_id",
                "os_type",
                entry_scope().alias("scope"),
                F.col("entry_source").alias("source"),
                *(
                    F.lit(None).cast("string").alias(name)
                    for name in ("feed", "name", "verdict")
                ),
            )
        )
        if layers.indicators.rows is not None:
            indicators = filter_to_batch(
                hash_indicators(layers.indicators.rows)
            ).select(
                "hash_value",
                "scope_id",
                F.lit(INTEL).alias("via"),
                F.col("feed_source").alias("feed"),
                F.col("ioc_name").alias("name"),
            )
            listings = listings.unionByName(indicators, allowMissingColumns=True)
        if layers.reputation.rows is not None:
            verdicts = filter_to_batch(
                layers.reputation.rows.withColumnRenamed("sha1_value", "hash_value")
            )
            verdicts = verdicts.withColumns(
                {"scope_id": F.lit(""), "via": F.lit(_REPUTATION)}
            )
            listings = listings.unionByName(verdicts, allowMissingColumns=True)
        return listings.distinct().withColumn("listed", F.lit(True))

    def _in_places(self, entries: DataFrame) -> DataFrame:
        if self._any_children:
            return explode_locations(entries, self._tree)
        return entries.withColumn("via", F.lit(AT))


def _is_intel_requested() -> Column:
    return F.array_contains("reach.via", INTEL)
