"""Generator-based helpers to evaluate a column once, stack records and build literal DataFrames."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_expensive_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column whose expression must be evaluated only once per row, such as JSON parsing.

    The optimizer inlines a column's expression into every filter that references the column. It
    can't push those filters past a generator, so the value comes from a single-element `explode`.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def stack_records(
    records: Sequence[dict[str, Column | str | int | bool | None]],
) -> Column:
    """Expand each input row into one row per record, treating non-Column values as literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
                for record in records
            )
        )
    )


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as of run parameters, without using Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
