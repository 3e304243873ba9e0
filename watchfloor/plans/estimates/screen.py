"""Screen hashes against a Bloom filter of the indicator store (two bytes per indicator)."""

from pyspark.sql import DataFrame

from watchfloor.operators.bloom import probe_bloom_filter, save_bloom_filter
from watchfloor.plans.blocklist.entries import hash_indicators
from watchfloor.plans.blocklist.inputs import count_inputs


def save_indicator_bloom_filter(indicators: DataFrame, path: str) -> None:
    """Save a Bloom filter of the hash indicators across all scopes."""
    save_bloom_filter(hash_indicators(indicators), "hash_value", path)


def screen_hashes(requests: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Return each submitted hash with a `maybe_listed` flag; only positives need an exact lookup."""
    hashes = count_inputs(requests, lines).select("hash_value").distinct().dropna()
    return probe_bloom_filter(hashes, "hash_value", path, "maybe_listed")
