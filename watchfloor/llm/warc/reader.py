"""Read `.warc.gz` files in byte ranges, so that a large archive is split across many tasks."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.errors import InvalidRequest
from watchfloor.llm.warc.members import ArchiveReader, Member
from watchfloor.llm.warc.records import BLANK_LINE, resolve_filesystem, payload_digest
from watchfloor.operators.joins import skew_join
from watchfloor.sources.scratch import materialize, materialize_with_metrics

RECORD_SCHEMA = """
    path string, offset long, record_type string, record_id string, refers_to_id string,
    url string, headers map<string, string>, payload binary, payload_digest string"""

DAMAGED = "damaged"

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 64 << 20
) -> DataFrame:
    """Read the `.warc.gz` files in a folder or glob into a DataFrame with `RECORD_SCHEMA`.

    Each task scans `range_bytes` of one file and reads the records that start in that range; the
    result doesn't depend on the range size. Header names are lowercased. `payload` is the record
    block without any HTTP header, and `payload_digest` is its digest; both are null for revisits.

    A corrupt section of a file yields one row of type `damaged`, and reading resumes at the next
    gzip member that can be validated. Empty files and folders yield no records.
    """
    if range_bytes < 1:
        raise InvalidRequest("range_bytes must be at least 1")
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    offsets = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes))
    # `content` isn't selected, so Spark lists the files without opening them.
    ranges, metrics = materialize_with_metrics(
        archives.where(F.col("length") > 0).select(
            "path", F.explode(offsets).alias("start")
        ),
        n=F.count("*"),
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_partition = partial(
        _read_ranges, range_bytes=range_bytes, schema=to_arrow_schema(schema)
    )
    partitioned_ranges = ranges.repartitionByRange(
        max(metrics["n"], 1), "path", "start"
    )
    return partitioned_ranges.mapInArrow(read_partition, schema)


def list_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, resolving each revisit to its original payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the
    page id of a revisit's original response) and `url`. Values that depend on a missing response
    or header are null.
    """
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            F.try_element_at("headers", F.lit("warc-page-id"))
            .try_cast("long")
            .alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            *("payload_digest", "record_type", "record_id", "refers_to_id", "url"),
        )
    )
    responses = captures.where(F.col("record_type") == "response")
    originals = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = captures.where(F.col("record_type") == "revisit")
    resolved_revisits = skew_join(
        revisits.drop("payload_bytes", "payload_digest"),
        originals,
        ["refers_to_id"],
        "left",
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        file_system, file_path = resolve_filesystem(path)
        with file_system.open_input_file(file_path) as file:
            for member in ArchiveReader(file).members(start, start + range_bytes):
                rows.append(_member_to_row(path, member))
                buffered_bytes += len(member.block) + _ROW_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _member_to_row(path: str, member: Member) -> dict:
    headers, payload = member.headers, member.block
    record_type = headers.get("warc-type", DAMAGED)
    if record_type in ("revisit", DAMAGED):
        payload = None
    elif headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    return {
        "path": path,
        "offset": member.offset,
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "refers_to_id": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_digest": None if payload is None else payload_digest(payload),
    }
