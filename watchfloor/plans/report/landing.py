"""Ingest events into a landing table partitioned by hour, so reports can prune partitions."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.times import hour_start_ms
from watchfloor.operators.joins import KEY_BYTES, fits_broadcast
from watchfloor.operators.ranking import latest_per_key
from watchfloor.sources import files
from watchfloor.sources.scratch import materialize_with_metrics
from watchfloor.sources.tables import HOUR_PARTITION, SCHEMAS


def ingest_batch(batch_df: DataFrame, table_path: str, load_name: str) -> None:
    """Append the batch's events that aren't already in the table, tagged with `load_name`.

    Events are deduplicated on `event_id`, so overlapping, repeated and interrupted loads are safe.
    """
    events = batch_df.withColumns(
        {"load_name": F.lit(load_name), HOUR_PARTITION: hour_start_ms("event_ts")}
    )
    # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
    new_events = _deduplicate_new_events(
        events, _read_existing_ids(events, table_path)
    ).hint("rebalance", HOUR_PARTITION)
    # Use a unique staging directory to avoid committing files left behind by a failed load.
    staging_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    new_events.write.options(**staging_options).mode("append").partitionBy(
        HOUR_PARTITION
    ).parquet(table_path)


def read_landing_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the landing table: the telemetry columns, `load_name` and the hour partition."""
    schema = f"{SCHEMAS['telemetry']}, load_name string, {HOUR_PARTITION} bigint"
    return spark.read.schema(schema).parquet(table_path)


def _read_existing_ids(events: DataFrame, table_path: str) -> DataFrame:
    """Read existing IDs from the events' hour partitions; duplicates always share a partition."""
    spark = events.sparkSession
    if not files.exists(spark, table_path):
        return events.select("event_id").limit(0)
    hours = [hour for (hour,) in events.select(HOUR_PARTITION).distinct().collect()]
    partition_filter = F.col(HOUR_PARTITION).isin(hours)
    return (
        read_landing_table(spark, table_path)
        .filter(partition_filter)
        .select("event_id")
    )


def _deduplicate_new_events(events: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Deduplicate events on `event_id` and drop those already in the table.

    An existing record takes precedence over incoming duplicates. Nearly all IDs are unique, so
    duplicates are first detected from the ID column alone. If the duplicate IDs are small enough
    to broadcast, only their rows are shuffled for deduplication.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated = latest_per_key(df, ["event_id"], ["stored"])
        return deduplicated.filter(F.col("stored").isNull()).drop("stored")

    flagged_ids = existing_ids.withColumn("stored", F.lit(True))
    candidates = events.unionByName(flagged_ids, allowMissingColumns=True)
    duplicate_ids, metrics = materialize_with_metrics(
        candidates.groupBy("event_id").count().filter("count > 1").drop("count"),
        ids=F.count("*"),
    )
    if not fits_broadcast(events.sparkSession, metrics["ids"] * KEY_BYTES):
        return deduplicate(candidates)
    unique_events = events.join(F.broadcast(duplicate_ids), "event_id", "left_anti")
    duplicate_events = candidates.join(
        F.broadcast(duplicate_ids), "event_id", "left_semi"
    )
    return unique_events.unionByName(deduplicate(duplicate_events))
