"""Report when a threat feed lists a hash that a requester previously checked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.operators.joins import prefilter, skew_join
from watchfloor.plans.blocklist.entries import hash_indicators
from watchfloor.plans.blocklist.inputs import count_inputs
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import materialize_with_metrics
from watchfloor.streaming.job import UpsertJob, deduplicate_stream

_LISTING_KEY = ["hash_value", "scope_id"]


class IndicatorMonitor(UpsertJob):
    """Matches incoming indicators against the hashes and scopes specified in check requests.

    The watchlist is persisted on the first start and never updated. If small enough, it is used as
    a prefilter to keep unmatched indicators out of the state. Indicators are aggregated by hash and
    scope before the join to requests, to avoid fan-out on frequently listed and checked hashes.
    """

    source_table = "indicators"
    source_columns = ("indicator_id", "ioc_value", "ioc_type", "scope_id", "created_at")
    key = ("request_id", *_LISTING_KEY)

    def __init__(
        self, spark: SparkSession, folder: str, requests: DataFrame, lines: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        check_requests = requests.filter(F.col("command") == "check")
        hashes = (
            count_inputs(check_requests, lines)
            .select("request_id", "hash_value")
            .dropna()
        )
        scope_id = F.explode(F.array_distinct("scope_ids")).alias("scope_id")
        scopes = check_requests.select("request_id", "requested_at", scope_id)
        watchlist = skew_join(hashes, scopes, ["request_id"])
        self._watched = KeyedTable.working_copy(
            watchlist, f"{folder}/watch_list", self.key
        ).read()
        self._watched_count = self._watched.count()

    def transform(self, stream: DataFrame) -> DataFrame:
        indicators = hash_indicators(stream).select(
            *_LISTING_KEY, "indicator_id", "created_at"
        )
        candidates = prefilter(
            indicators, self._watched, _LISTING_KEY, self._watched_count
        )
        return (
            deduplicate_stream(candidates, "indicator_id")
            .groupBy(*_LISTING_KEY)
            .agg(
                F.count("*").alias("indicator_count"),
                F.min(F.struct("created_at", "indicator_id")).alias("first"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        indicator_counts, metrics = materialize_with_metrics(batch, rows=F.count("*"))
        affected = prefilter(
            self._watched, indicator_counts, _LISTING_KEY, metrics["rows"]
        )
        self.table.upsert(skew_join(affected, indicator_counts, _LISTING_KEY))

    def result(self) -> DataFrame:
        first_indicator = F.min("first")
        grouped = self.table.read().groupBy("request_id", "hash_value")
        return grouped.agg(
            F.sum("indicator_count").alias("indicator_count"),
            first_indicator["indicator_id"].alias("first_indicator_id"),
            (first_indicator["created_at"] > F.min("requested_at")).alias(
                "newly_covered"
            ),
        )
