"""Find the most frequent container images (heavy hitters) with a frequent-items sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import present

# Pre-merge the per-task sketches into this many groups so no single task has to merge them all.
_MERGE_GROUPS = 256


def find_frequent_images(telemetry: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all images with at least `min_share` of events, and none below `min_share` / 2.

    The sketch tracks 100 / `min_share` images regardless of cardinality, which bounds the error
    of each count at `min_share` / 20 of the total event count.
    """
    max_items_tracked = math.ceil(100 / min_share)
    cutoff = 0.75 * min_share
    partial_sketches = (
        telemetry.filter(present("container_image"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(container_image, {max_items_tracked})"
            ).alias("sketch"),
            F.count("*").alias("events"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("events").alias("total_events"),
    )
    top_images = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return merged_sketch.select(
        F.inline(top_images).alias("container_image", "event_estimate"), "total_events"
    ).filter(F.col("event_estimate") >= cutoff * F.col("total_events"))
