"""Write pages as WARC records, one gzip member per record, deduplicating identical payloads."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.corpus import text_or_empty
from watchfloor.llm.warc.records import (
    BLANK_LINE,
    GZIP_WBITS,
    resolve_filesystem,
    payload_digest,
)
from watchfloor.operators.joins import prepare_lookup, skew_join
from watchfloor.sources import files
from watchfloor.sources.scratch import write_and_reload

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a `response` and the others as `revisit` records that refer to it. The id is
    stored in the `WARC-Page-ID` header. Returns the manifest (path, records, bytes), which is also
    written to `folder/_manifest`.

    Each task writes one hidden temporary file and renames it on completion, so task retries don't
    duplicate records. The folder must be on a file system that Arrow can access.

    Null html becomes an empty payload, a null url becomes `about:blank`, and a null id sorts
    lowest. Duplicate rows are written as identical records, and a page is never split across
    records. Other columns are ignored, and empty input produces a folder without archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise InvalidRequest(f"{folder} exists already")
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
        .drop("pages")
    )
    joined = skew_join(
        hashed_pages, prepare_lookup(originals), ["content"], "left"
    ).drop("content")

    files.make_folder(spark, folder)
    utc_ts = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_archive,
        folder=files.qualify_path(spark, folder),
        date=f"{utc_ts:%Y-%m-%dT%H:%M:%SZ}",
    )
    manifest = joined.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    return write_and_reload(manifest, f"{folder}/_manifest/archives")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task_context = TaskContext.get()
    name = f"part-{task_context.partitionId():06d}.warc.gz"
    file_system, directory = resolve_filesystem(folder)
    tmp_path = f"{directory}/_attempt-{task_context.taskAttemptId()}-{name}.open"
    num_records = size = 0
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in chain([first_page], pages):
            size += archive.write(
                zlib.compress(_record(date, **page), wbits=GZIP_WBITS)
            )
            num_records += 1
    file_system.move(tmp_path, f"{directory}/{name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{name}"], "records": [num_records], "bytes": [size]}
    )


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = payload_digest(payload)
    is_revisit = original not in (None, page_id)
    block = _HTTP_HEAD % len(payload) + BLANK_LINE + (b"" if is_revisit else payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{target_page_id}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *header_lines]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )
