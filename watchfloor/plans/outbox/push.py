"""Send outbox batches to the console from the executors and record the results in a ledger."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.functions.text import null_to_empty
from watchfloor.operators.ranking import with_global_row_number
from watchfloor.plans.outbox.batches import BATCH_KEY
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.scratch import materialize

# The (success, failure) outcome labels for each change kind.
OUTCOMES = {
    "resolve": ("sent", "failed"),
    "add": ("added", "failed"),
    "remove": ("removed", "delete-failed"),
}


def push_outbox(
    outbox: DataFrame,
    send: Callable[[dict], None],
    ledger_path: str,
    connections: int = 8,
    batches_per_commit: int = 2000,
) -> DataFrame:
    """Send batches not yet marked as accepted in the ledger, and return every batch's outcome.

    `send` is the caller's console client. It receives one batch as a dict, whose `batch_id` is a
    content hash. Any exception it raises fails only that batch, which is retried on the next
    push. `connections` caps concurrent calls; set it to the console's concurrency limit.

    The ledger is committed every `batches_per_commit` batches. A lost task or interrupted push
    can resend only batches sent since the last commit, so forward `batch_id` as an idempotency key.
    """
    if min(connections, batches_per_commit) < 1:
        raise InvalidRequest(
            "a push needs at least one connection and one batch per commit"
        )

    def try_send(batch: dict) -> str | None:
        try:
            send(batch)
        except Exception as error:
            return str(error) or type(error).__name__
        return None

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            errors = pa.array(map(try_send, chunk.to_pylist()), pa.string())
            yield pa.record_batch({"batch_id": chunk["batch_id"], "error": errors})

    ledger = KeyedTable(outbox.sparkSession, ledger_path, ["batch_id"])
    batches = materialize(
        outbox.withColumn("batch_id", F.sha2(F.to_json(F.struct("*")), 256))
    )
    is_accepted = F.col("error").isNull()
    pending = batches
    if ledger.exists():
        pending = batches.join(
            ledger.read().filter(is_accepted), "batch_id", "left_anti"
        )
    queue = materialize(with_global_row_number(pending, BATCH_KEY, "turn"))
    for offset in range(0, max(queue.count(), 1), batches_per_commit):
        commit_group = queue.filter(
            F.col("turn").between(offset + 1, offset + batches_per_commit)
        )
        payloads = commit_group.drop("turn").repartition(connections, "batch_id")
        ledger.upsert(
            payloads.mapInArrow(send_partition, "batch_id string, error string")
        )

    outcomes = (
        F.when(
            F.col("change_kind") == kind,
            F.when(is_accepted, success).otherwise(failure),
        )
        for kind, (success, failure) in OUTCOMES.items()
    )
    return batches.join(ledger.read(), "batch_id").select(
        *BATCH_KEY,
        F.size("items").alias("item_count"),
        F.coalesce(*outcomes).alias("outcome"),
        null_to_empty("error").alias("detail"),
    )
