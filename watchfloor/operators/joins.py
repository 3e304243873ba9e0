"""Skew-tolerant equi-joins and size-based broadcast helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.text import null_to_zero
from watchfloor.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.watchfloor.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Broadcast hash table memory: the cost of one 64-bit key, and the overhead of any other row.
KEY_BYTES = 40
_ROW_OVERHEAD_BYTES = 32

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SALT_BUCKETS = 1024


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be heavily skewed on the left side.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from the join's own shuffle and no later step reuses that partitioning.
    Joining to an aggregate on the same keys, the usual case here, silently disables this. An
    extra, derived join key forces a dedicated shuffle, so skewed partitions can always be split.
    A side that turns out to be small is still broadcast instead.
    """

    def with_key_hash(df: DataFrame) -> DataFrame:
        keys = (F.col(name).cast(dict(left.dtypes)[name]) for name in on)
        return df.withColumn("_route", F.xxhash64(*keys))

    return (
        with_key_hash(left)
        .join(with_key_hash(right), ["_route", *on], how)
        .drop("_route")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join raw events, first counting rows per key and salting the hottest keys.

    AQE detects skew from compressed sizes, so it can miss large numbers of near-identical rows.
    Here each input task sends its rows for a hot key to a different partition, and only the
    right-side rows for those keys are replicated.

    A stream can't be counted in advance; pass `counts` with an estimated `count` for each key.
    """
    key_hash = F.xxhash64(*on)
    counts = left.select(*on, F.lit(1).alias("count")) if counts is None else counts
    totals = counts.groupBy(key_hash.alias("_hot_key")).agg(
        F.sum("count").alias("count")
    )
    candidates = totals.filter(F.col("count") > _SALT_BUCKETS)
    hot_keys = (
        candidates.orderBy(F.desc("count"), "_hot_key")
        .limit(_MAX_HOT_KEYS)
        .drop("count")
    )

    def with_salt(df: DataFrame, hot_key_salts: Column) -> DataFrame:
        salts = F.when(F.col("_hot_key").isNull(), F.array(F.lit(0))).otherwise(
            hot_key_salts
        )
        flagged = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
        return flagged.select(*df.columns, F.explode(salts).alias("_salt"))

    salted_left = with_salt(left, F.array(F.spark_partition_id() % _SALT_BUCKETS))
    replicated_right = with_salt(right, F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    return skew_join(salted_left, replicated_right, [*on, "_salt"], how).drop("_salt")


def uncompressed_bytes() -> Column:
    """Return an aggregate estimating total uncompressed size, which Parquet sizes understate."""
    return null_to_zero(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the limit; otherwise return `df` unchanged."""
    return F.broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize and measure the lookup side of a join, adding a broadcast hint if it is small.

    By default, Spark only learns that a computed side is small after the other side's shuffle has
    started. Measuring first avoids that shuffle, which pays off when the other side is very large.
    """
    materialized, metrics = materialize_with_metrics(
        df, size_bytes=uncompressed_bytes()
    )
    return broadcast_if_small(materialized, metrics["size_bytes"])


def lookup_join(events: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join raw events to a lookup, using a broadcast join if it fits, else a salted join."""
    materialized, metrics = materialize_with_metrics(
        lookup, size_bytes=uncompressed_bytes()
    )
    if fits_broadcast(events.sparkSession, metrics["size_bytes"]):
        return events.join(F.broadcast(materialized), list(on))
    return salted_join(events, materialized, on, "inner")


def prefilter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], key_count: int
) -> DataFrame:
    """Drop nearly all rows whose key isn't in `keys_df`, using a semi-join without a shuffle.

    Only 64-bit hashes of the keys are broadcast, so an exact join must follow. If `key_count`
    hashes would exceed the broadcast limit, `df` is returned unfiltered.
    """
    if not fits_broadcast(df.sparkSession, key_count * KEY_BYTES):
        return df
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(*on).alias("_fingerprint")))
    return df.join(key_hashes, F.xxhash64(*on) == F.col("_fingerprint"), "left_semi")


def probe_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join to a table that is usually much larger, minimizing how much of it is shuffled.

    Spark can't broadcast the left side of a left join, so it would shuffle all of `right`. To
    avoid that, `left` is materialized and counted first, then used to `prefilter` the right side.
    """
    materialized, metrics = materialize_with_metrics(left, rows=F.count("*"))
    return skew_join(
        materialized, prefilter(right, materialized, on, metrics["rows"]), on, "left"
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the session's broadcast limit."""
    limit = spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES))
    return size_bytes <= int(limit)
