"""Paths for run outputs and for intermediate tables in the shared checkpoint directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from watchfloor.errors import InvalidRequest
from watchfloor.sources import files

OUTPUT_SETTING = "spark.watchfloor.outputDir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session that names none gets the folder that Spark keeps for that session's lifetime.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise InvalidRequest(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return SparkFiles.getRootDirectory()


def run_folder(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique output path for a run.

    `parent` defaults to `spark.watchfloor.outputDir`, or `<warehouse>/watchfloor` if that is unset.
    """
    parent = parent or spark.conf.get(OUTPUT_SETTING, None)
    parent = parent or f"{spark.conf.get('spark.sql.warehouse.dir')}/watchfloor"
    return f"{parent}/{label}_{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the active scope, or else the application's directory."""
    parent = (
        _scope.get() or f"{shared_folder(spark)}/{spark.sparkContext.applicationId}"
    )
    return run_folder(spark, label, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this thread's intermediate tables to a temporary directory that is deleted on exit.

    Data that must outlive the scope has to be written to a path allocated before entering it.
    """
    folder = scratch_folder(spark, "scope")
    files.make_folder(spark, folder)
    files.register_owned_paths([folder])
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        files.remove_owned_paths(spark, {folder})


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    rows.write.options(**files.COMMIT_MARKER).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a reused or iteratively built DataFrame to Parquet so it is computed once.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics and column pruning.
    """
    return write_and_reload(rows, scratch_folder(rows.sparkSession, "stage"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with named metrics observed in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed), observation.get
