"""Check running container image digests against the blocklist and threat intel indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.hashes import hash_type, normalize_hash
from watchfloor.functions.text import null_to_empty, empty_to_null, present
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import probe_join
from watchfloor.plans.blocklist.entries import explode_entry_hashes, hash_indicators


def check_images(
    telemetry: DataFrame, tree: ScopeTree, blocklist: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return one row per group and observed digest, with whether the group's lineage blocks it.

    Events are pre-aggregated by raw digest, so normalization runs per endpoint, not per event.
    """
    raw_counts = (
        telemetry.filter(present("container_image_sha256"))
        .groupBy("group_id", "container_image_sha256", "agent_uuid")
        .count()
    )
    images = (
        with_expensive_column(
            raw_counts, "hash_value", normalize_hash("container_image_sha256")
        )
        .filter(hash_type("hash_value") == "sha256")
        .groupBy(null_to_empty("group_id").alias("scope_id"), "hash_value")
        .agg(
            F.sum("count").alias("event_count"),
            F.count_distinct(empty_to_null("agent_uuid")).alias("agent_count"),
        )
    )

    def tag_layer(df: DataFrame, layer: str) -> DataFrame:
        lineage_id = F.col("scope_id").alias("lineage_id")
        return df.select("hash_value", lineage_id, F.lit(layer).alias("layer"))

    digests = hash_indicators(indicators).filter(F.col("hash_type") == "sha256")
    blocked = tag_layer(explode_entry_hashes(blocklist), "entry").union(
        tag_layer(digests, "feed")
    )
    return (
        probe_join(
            tree.lineage(images), blocked.distinct(), ["hash_value", "lineage_id"]
        )
        .groupBy(*images.columns)
        .agg(
            (F.count_if(F.col("layer") == "entry") > 0).alias("on_blocklist"),
            (F.count_if(F.col("layer") == "feed") > 0).alias("in_threat_intel"),
            F.when(F.count("layer") > 0, "blocked")
            .otherwise("not-blocked")
            .alias("coverage"),
        )
        .withColumnsRenamed({"scope_id": "group_id", "hash_value": "image_digest"})
    )
