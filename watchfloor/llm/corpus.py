"""Helpers for loading corpus tables, staging intermediate results and building document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.session import session_settings
from watchfloor.sources.scratch import scratch_folder, scratch_scope
from watchfloor.sources.tables import needs_repartition

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning small tables with too few files to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if needs_repartition(df):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write to Parquet and reload, like `materialize`, limiting disk and memory use at corpus scale.

    The output is zstd-compressed, Python tasks receive small Arrow batches, and Spark cleans up
    the shuffle files after the write.
    """
    spark = df.sparkSession
    path = path or scratch_folder(df.sparkSession, "stage")
    with session_settings(spark, _STAGE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute`, then delete the intermediate tables it created."""
    path = scratch_folder(spark, "stage")
    with scratch_scope(spark):
        return stage(compute(), path)


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing null with ''."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key whose text hash distinguishes rows with a duplicate or null `doc_id`."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def nest_input_columns(documents: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_columns`."""
    return documents.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unnest_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo `nest_input_columns` and append `result_columns`, replacing inputs of the same name."""
    input_columns = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )
