"""Predefined query that previews the outbox for the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.plans.outbox.batches import BATCH_KEY, plan_outbox
from watchfloor.sources.scratch import run_folder, write_and_reload


def change_outbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the planned batches without sending them, and return each one's item count and range."""
    outbox = write_and_reload(
        plan_outbox(spark, data_dir), run_folder(spark, "outbox", out_dir)
    )
    return outbox.select(
        *BATCH_KEY,
        F.size("items").alias("item_count"),
        F.array_min("items").alias("first_item"),
        F.array_max("items").alias("last_item"),
    )
