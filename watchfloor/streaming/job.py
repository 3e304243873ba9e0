"""Base classes for streaming jobs: output directory, checkpointing, startup and result access."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchfloor.session import session_settings
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import scratch_scope
from watchfloor.sources.tables import SCHEMAS

# State is unbounded without a watermark, so keep it in RocksDB rather than on the heap, and
# checkpoint only each batch's changes. Tracking the row count would add a read to every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid preallocating megabytes of disk per operator and partition on every start.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# By default, Spark silently skips files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A job that streams one input table's Parquet files and writes all output under `folder`."""

    source_table: str
    source_columns: Sequence[str]
    # Larger backlogs are split across micro-batches to limit reprocessing after a failure.
    max_batch_bytes = 64 * 1024**3

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the files under `input_dir`, resuming from the checkpoint.

        With a trigger `interval` such as '1 minute', the job keeps running; otherwise it stops
        after processing the available data. `state_partitions` defaults to the session's shuffle
        partitions and can't be changed after the first start.
        """
        settings = dict(_STATE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        stream = (
            self.spark.readStream.schema(SCHEMAS[self.source_table])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=self.max_batch_bytes)
            .option("maxFileAge", _UNLIMITED_FILE_AGE)
            .parquet(input_dir)
            .select(*self.source_columns)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's persisted output."""


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch's changed rows into a persisted table.

    Rows hold totals rather than increments, so retrying a failed batch is idempotent and never
    double-counts. Intermediate tables are deleted after each batch.
    """

    key: Sequence[str]
    cluster_by: str | None = None
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.key, self.cluster_by)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `write_batch`."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""
        self.table.upsert(batch)

    def add_to_table(
        self, increments: DataFrame, batch_id: int, **totals: Column
    ) -> None:
        """Upsert `totals`, each computed from a batch column and its value in the `stored` struct.

        Rows already stored with this batch ID were written by a previous attempt and are skipped.
        """
        rows = self.table.look_up(
            increments.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        pending = rows.filter(~F.col("stored.batch_id").eqNullSafe(batch_id))
        self.table.upsert(pending.withColumns(totals).drop("stored"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def write(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.write_batch(batch, batch_id)

        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(write)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by `id_col`, no matter how late the duplicates arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would go to one
    task. A first pass, salted by input partition ID, reduces them to one row per partition.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id()).dropDuplicates(
        [id_col, "_salt"]
    )
    return salted.drop("_salt").dropDuplicates([id_col])
