"""As-of join: match each row to the latest event at or before its timestamp."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.times import floor_to
from watchfloor.operators.joins import broadcast_if_small, uncompressed_bytes, skew_join
from watchfloor.sources.scratch import materialize_with_metrics

MAX_SORTED_PER_KEY = 20_000


def asof_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    ts_col: str,
    value_col: str,
    bucket_width: int,
    max_sorted_per_key: int = MAX_SORTED_PER_KEY,
) -> DataFrame:
    """Add `value_col` from the latest event with the same keys at or before each row's timestamp.

    Both sides must have the join keys `on` and the integer column `ts_col`, with matching types.
    Timestamp ties are broken by the greatest value. Null keys, timestamps and values never match.

    Rows are counted per key first. A key with up to `max_sorted_per_key` rows across both sides is
    sorted in one window, which takes a single shuffle. Hot keys above that threshold are split
    into time buckets of `bucket_width`.
    """
    events = events.select(*on, ts_col, value_col).filter(
        _all_not_null(*on, ts_col, value_col)
    )
    key_hash = F.xxhash64(*on)
    counts = (
        df.select(*on)
        .union(events.select(*on))
        .groupBy(key_hash.alias("_hot_key"))
        .count()
    )
    hot_keys, metrics = materialize_with_metrics(
        counts.filter(F.col("count") > max_sorted_per_key).select("_hot_key"),
        size_bytes=uncompressed_bytes(),
    )
    if not metrics["size_bytes"]:
        return _join_by_sorting(df, events, on, ts_col, value_col)

    def filter_inputs(how: str) -> list[DataFrame]:
        lookup = broadcast_if_small(hot_keys, metrics["size_bytes"])
        return [
            side.join(lookup, key_hash == F.col("_hot_key"), how)
            for side in (df, events)
        ]

    non_skewed = _join_by_sorting(*filter_inputs("left_anti"), on, ts_col, value_col)
    skewed = _join_by_time_buckets(
        *filter_inputs("left_semi"), on, ts_col, value_col, bucket_width
    )
    return non_skewed.unionByName(skewed)


def _join_by_sorting(
    df: DataFrame, events: DataFrame, on: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    timeline = df.withColumn("_asked", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    latest_value = _last_non_null(
        value_col, on, [ts_col, "_asked", value_col], Window.currentRow
    )
    return timeline.withColumn(value_col, latest_value).filter("_asked").drop("_asked")


def _join_by_time_buckets(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    ts_col: str,
    value_col: str,
    bucket_width: int,
) -> DataFrame:
    """Match within each row's time bucket, falling back to the last event of earlier buckets.

    Both sides are first aggregated to distinct timestamps per key. A sort therefore covers at most
    `bucket_width` timestamps, or one row per bucket of a key, regardless of the number of rows,
    events and duplicates.
    """
    bucket_keys = [*on, "_cell"]
    is_requested = F.bool_or("_asked").alias("_asked")
    timeline = (
        df.select(*on, ts_col, F.lit(True).alias("_asked"))
        .unionByName(events, allowMissingColumns=True)
        .withColumn("_cell", floor_to(ts_col, bucket_width))
        .filter(_all_not_null(*bucket_keys, ts_col))
        .groupBy(*bucket_keys, ts_col)
        .agg(F.max(value_col).alias(value_col), is_requested)
        .withColumn(
            value_col,
            _last_non_null(value_col, bucket_keys, [ts_col], Window.currentRow),
        )
    )
    prior_bucket_values = (
        timeline.groupBy(*bucket_keys)
        .agg(F.max_by(value_col, ts_col).alias(value_col), is_requested)
        .withColumn("_earlier", _last_non_null(value_col, on, ["_cell"], -1))
        .filter("_asked")
        .select(*bucket_keys, "_earlier")
    )
    matches = timeline.filter("_asked").join(prior_bucket_values, bucket_keys)
    latest_values = matches.select(
        *on, ts_col, F.coalesce(value_col, "_earlier").alias(value_col)
    )
    return skew_join(df, latest_values, [*on, ts_col], "left")


def _last_non_null(
    col: str, keys: Sequence[str], order_by: Sequence[str], end: int
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.last(col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )


def _all_not_null(*col_names: str) -> Column:
    return reduce(operator.and_, (F.col(name).isNotNull() for name in col_names))
