"""Compare threat feeds with the blocklist, the reputation service and each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.hashes import hash_type
from watchfloor.functions.text import fill_null_strings, empty_to_null, present
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import skew_join
from watchfloor.plans.blocklist.entries import explode_entry_hashes, hash_indicators
from watchfloor.sources.scratch import materialize


def layer_agreement(
    blocklist: DataFrame, indicators: DataFrame, reputation: DataFrame
) -> DataFrame:
    """Count all known SHA1 hashes, grouped by their status in each of the three layers."""
    entries = explode_entry_hashes(blocklist).select(
        "hash_value", F.lit(True).alias("entry")
    )
    sha1_indicators = hash_indicators(indicators).filter(F.col("hash_type") == "sha1")
    feed_hashes = sha1_indicators.select("hash_value", F.lit(True).alias("feed"))
    verdicts = reputation.select(F.col("sha1_value").alias("hash_value"), "verdict")
    all_layers = (
        entries.unionByName(verdicts, allowMissingColumns=True)
        .filter(hash_type("hash_value") == "sha1")
        .unionByName(feed_hashes, allowMissingColumns=True)
    )
    per_hash = all_layers.groupBy("hash_value").agg(
        (F.count("entry") > 0).alias("on_blocklist"),
        (F.count("feed") > 0).alias("in_threat_intel"),
        F.coalesce(F.max(empty_to_null("verdict")), F.lit("unknown")).alias(
            "reputation_verdict"
        ),
    )
    return per_hash.groupBy(*per_hash.columns[1:]).agg(F.count("*").alias("hash_count"))


def find_feed_gaps(
    indicators: DataFrame, blocklist: DataFrame, tree: ScopeTree
) -> DataFrame:
    """Count, per feed and hash type, the hashes not covered by the blocklist in their scope."""
    key_columns = ["hash_value", "scope_id"]
    feed_hashes = hash_indicators(indicators).select(
        *fill_null_strings("feed_source"), "hash_type", *key_columns
    )
    entries = (
        explode_entry_hashes(blocklist).select(*key_columns, F.lit(True)).distinct()
    )
    entry_scopes = entries.toDF("hash_value", "lineage_id", "has_entry")
    blocked_count = F.count_distinct(
        F.when(F.col("has_entry"), F.col("hash_value")), "scope_id"
    )
    return (
        skew_join(
            tree.lineage(feed_hashes.distinct()),
            entry_scopes,
            ["hash_value", "lineage_id"],
            "left",
        )
        .groupBy("feed_source", "hash_type")
        .agg(
            F.count_if(F.col("levels_up") == 0).alias("scoped_hashes"),
            blocked_count.alias("on_blocklist"),
        )
        .withColumn("feed_only", F.col("scoped_hashes") - F.col("on_blocklist"))
    )


def feed_overlap(indicators: DataFrame) -> DataFrame:
    """Return the shared hash count and Jaccard similarity for each pair of overlapping feeds.

    To avoid a self-join on the indicators, hashes are counted by the set of feeds that list them,
    and only the distinct feed sets are exploded into pairs.
    """
    feed_sets = materialize(
        hash_indicators(indicators.filter(present("feed_source")))
        .groupBy("hash_value")
        .agg(F.sort_array(F.collect_set("feed_source")).alias("feeds"))
        .groupBy("feeds")
        .agg(F.count("*").alias("hashes"))
    )
    exploded_feeds = feed_sets.select(
        "*", F.posexplode("feeds").alias("place", "feed_a")
    )
    feed_sizes = exploded_feeds.groupBy("feed_a").agg(F.sum("hashes").alias("hashes_a"))
    remaining_feeds = F.slice("feeds", F.col("place") + 2, F.size("feeds"))
    shared_counts = (
        exploded_feeds.withColumn("feed_b", F.explode(remaining_feeds))
        .groupBy("feed_a", "feed_b")
        .agg(F.sum("hashes").alias("shared_hashes"))
    )
    union_size = F.col("hashes_a") + F.col("hashes_b") - F.col("shared_hashes")
    return (
        shared_counts.join(feed_sizes, "feed_a")
        .join(feed_sizes.toDF("feed_b", "hashes_b"), "feed_b")
        .select("feed_a", "feed_b", "hashes_a", "hashes_b", "shared_hashes")
        .withColumn("jaccard", F.col("shared_hashes") / union_size)
    )
