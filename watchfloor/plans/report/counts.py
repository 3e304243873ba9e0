"""First report step: count process starts per Kubernetes node and save them as a lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import UnusableInput
from watchfloor.functions.events import (
    SOURCE_FIELD_NAMES,
    is_node_process_start,
    node_key,
)
from watchfloor.operators.joins import fits_broadcast, salted_join
from watchfloor.sources import files
from watchfloor.sources.reports import read_csv, write_csv
from watchfloor.sources.tables import filter_to_window
from watchfloor.windows import TimeWindow

COUNTS_FOLDER = "node_counts"

_TYPES = {"agent_uuid": "string", "event_count": "bigint"}
_HEADER = ",".join(SOURCE_FIELD_NAMES[name] for name in _TYPES)
# A row takes about twice as many bytes in an in-memory hash table as it does in CSV.
_MEMORY_PER_FILE_BYTE = 2


def count_node_processes(telemetry: DataFrame, window: TimeWindow) -> DataFrame:
    """Return one row (agent_uuid, event_count) per node that started a process in the window."""
    process_starts = filter_to_window(telemetry, window).filter(is_node_process_start())
    return process_starts.groupBy(node_key()).agg(F.count("*").alias("event_count"))


def save_counts(counts: DataFrame, out_dir: str) -> str:
    """Save the counts, sorted by key, as the latest lookup table version and return its path."""
    path = files.next_version_path(counts.sparkSession, f"{out_dir}/{COUNTS_FOLDER}")
    write_csv(counts.select(*_TYPES).orderBy("agent_uuid"), path, SOURCE_FIELD_NAMES)
    return path


def find_saved_counts(spark: SparkSession, out_dir: str) -> str:
    """Validate the latest counts saved in `out_dir` and return their path.

    Missing or invalid counts must raise an error: an empty lookup would silently leave every count
    in the report blank, and a duplicate join key would silently duplicate rows.
    """
    path = files.latest_version(spark, f"{out_dir}/{COUNTS_FOLDER}")
    if path is None:
        raise UnusableInput(
            f"no node counts are saved in {out_dir}; run the count step first"
        )
    header = next((line.value for line in spark.read.text(path).take(1)), "")
    if header != _HEADER:
        raise UnusableInput(f"{path} has the header {header!r}; expected {_HEADER!r}")
    duplicate = (
        read_counts(spark, path)
        .groupBy("agent_uuid")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise UnusableInput(
            f"{path} holds the key {duplicate.agent_uuid!r} more than once"
        )
    return path


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the node counts saved at `path`."""
    return read_csv(spark, [path], _TYPES, SOURCE_FIELD_NAMES).select(
        node_key(), "event_count"
    )


def with_node_counts(df: DataFrame, counts_path: str) -> DataFrame:
    """Left join the saved `event_count` on `agent_uuid`; null keys must already be replaced by ''.

    If their file size indicates the counts fit the broadcast threshold, they are broadcast to avoid
    shuffling `df`. Otherwise, a salted shuffle join spreads hot keys across many tasks. For
    streaming input, the nodes with the most process starts are assumed to be the hot keys.
    """
    spark, join_key = df.sparkSession, ["agent_uuid"]
    counts = read_counts(spark, counts_path)
    if fits_broadcast(
        spark, files.total_bytes(spark, counts_path) * _MEMORY_PER_FILE_BYTE
    ):
        return df.join(F.broadcast(counts), join_key, "left")
    key_counts = (
        counts.withColumnRenamed("event_count", "count") if df.isStreaming else None
    )
    return salted_join(df, counts, join_key, "left", key_counts)
