"""Ranking and row numbering without shuffling an entire group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.text import ColumnOrName, null_to_zero
from watchfloor.sources.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark pushes a rank limit of up to 1000 below the shuffle, so each task shuffles at most `n`
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, as ordered by the `order_by` columns."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    weight: Column,
    output_col: str,
    block_size: int = 10_000,
) -> DataFrame:
    """Add `output_col` with the running sum of `weight` per key, excluding the current row.

    Rows are ordered by `position_col`, an integer that is unique within a key. Each key's rows are
    summed in blocks of `block_size` positions, distributed across the cluster; only the block
    totals are shuffled to a single task.
    """
    blocks = df.withColumn("_block", F.floor(F.col(position_col) / block_size))
    block_keys = [*keys, "_block"]

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return null_to_zero(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = blocks.groupBy(*block_keys).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        *block_keys, sum_preceding(F.col("_total"), keys, "_block").alias("_offset")
    )
    local_sums = blocks.withColumn(
        output_col, sum_preceding(weight, block_keys, position_col)
    )
    joined = local_sums.join(offsets, block_keys)
    return joined.select(
        *df.columns, (F.col(output_col) + F.col("_offset")).alias(output_col)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with a 1-based row number over the entire table, ordered by `order_by`.

    Rows are range-partitioned, sorted and materialized with a per-partition sequence number. Only
    the partition statistics, one row per shuffle partition, are collected to compute the offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_seq"), F.count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    cumulative_count = 0
    for partition_id, first_seq, row_count in sorted(partition_stats):
        offsets[partition_id] = cumulative_count + 1 - first_seq
        cumulative_count += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return partitioned.select(*df.columns, (F.col("_seq") + offset).alias(output_col))
