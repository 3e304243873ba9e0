"""Tests for writing WARC archives and reading them by byte range. Corrupt files are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import to_multiset, create_df, to_sorted_tuples
from watchfloor.errors import InvalidRequest
from watchfloor.llm.warc.members import ArchiveReader
from watchfloor.llm.warc.reader import list_pages, read_archives
from watchfloor.llm.warc.writer import write_archives

SCHEMA = "page_id bigint, url string, html string"


def member(block: bytes, level: int = 0) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nContent-Length: %d"
        % len(block)
    )
    return gzip.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n", level)


def read_in_ranges(data: bytes, size: int) -> list:
    reader = ArchiveReader(pa.BufferReader(data))
    return [
        record
        for offset in range(0, len(data), size)
        for record in reader.members(offset, offset + size)
    ]


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("size", [1, 97, 8190, 70_000, 1 << 30])
def test_reads_each_record_exactly_once_despite_nested_archives(size):
    random_bytes = random.Random(0).randbytes
    nested_archive = member(b"inner one") + member(b"inner two", 9)
    blocks = [
        nested_archive,
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no record"),
        b"",
        random_bytes(70_000),
        nested_archive,
    ]
    members = list(map(member, blocks))
    records = read_in_ranges(b"".join(members), size)
    assert [record.block for record in records] == blocks
    assert [record.end for record in records] == list(accumulate(map(len, members)))
    assert records[0].headers["note"] == "a b"


@pytest.mark.parametrize("size", [1000, 50_000, 1 << 30])
def test_corrupt_records_are_reported_once_and_reading_resumes(size):
    blocks = [random.Random(n).randbytes(9000) for n in range(30)]
    members = list(map(member, blocks))
    members[12] = members[12][:500] + b"?" + members[12][501:]
    records = read_in_ranges(b"".join(members)[:-3], size)
    assert [record.block if record.headers else None for record in records] == [
        *blocks[:12],
        None,
        *blocks[13:29],
        None,
    ]


def test_round_trip_preserves_pages(shuffling_spark, tmp_path):
    long_html = random_text(0, 60_000)
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [(n, f"http://example.org/{n}", "hot") for n in range(100, 200)]
    pages += [
        (1, None, None),
        (2, "http://example.org/é\r\nWARC-Type: x", ""),
        (3, "", long_html),
    ]
    pages += [
        (4, "u", warc_like_html),
        (4, "u", warc_like_html),
        (None, "u", warc_like_html),
        (None, "u", "alone"),
    ]
    folder = str(tmp_path / "crawl 100%")
    manifest_df = write_archives(
        with_conflicting_columns(create_df(shuffling_spark, SCHEMA, pages)), folder
    )
    assert sum(row.records for row in manifest_df.collect()) == len(pages)

    records_df = read_archives(shuffling_spark, folder, range_bytes=30_000)
    payloads = {payload for (payload,) in to_sorted_tuples(records_df, "payload")}
    assert payloads == {
        None,
        b"",
        b"hot",
        b"alone",
        long_html.encode(),
        warc_like_html.encode(),
    }
    canonical_ids = {"hot": 199, "": 2, long_html: 3, warc_like_html: 4, "alone": None}
    expected = Counter(
        (
            (page_id, *payload_length_and_digest(html), "response", None)
            if canonical_ids[html or ""] == page_id
            else (
                page_id,
                *payload_length_and_digest(html),
                "revisit",
                canonical_ids[html or ""],
            )
        )
        for page_id, _, html in pages
    )
    assert to_multiset(list_pages(records_df).drop("url")) == expected

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark, SCHEMA, [(1, "", "abc"), (2, "", "abc"), (3, "", "éé"), (4, "", "éé")]
    )
    write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=4)
    result_df = list_pages(read_archives(spark, str(tmp_path / "crawl")))
    assert to_sorted_tuples(result_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_empty_table_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    folder = str(tmp_path / "crawl")
    assert write_archives(create_df(spark, SCHEMA, []), folder).count() == 0
    assert list_pages(read_archives(spark, folder)).count() == 0
    with pytest.raises(InvalidRequest):
        write_archives(create_df(spark, SCHEMA, []), folder)
