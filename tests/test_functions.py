"""Tests for column expressions and time windows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import MD5_D, SHA1_A, SHA256_C, at, create_df, to_sorted_tuples
from watchfloor.errors import InvalidRequest
from watchfloor.functions.hashes import hash_type, normalize_hash
from watchfloor.functions.json_text import stringify_cells, parse_json_strict
from watchfloor.functions.text import (
    null_safe_equals,
    concat_distinct,
    present,
    format_counts,
    trim_whitespace,
)
from watchfloor.functions.times import (
    parse_instant,
    timestamp_sort_key,
    format_utc_timestamp,
)
from watchfloor.windows import TimeWindow, parse_bound, format_utc_stamp


@pytest.fixture
def check(spark):
    """Assert that an expression of the column `x` maps each input to its expected value."""

    def assert_expression(
        expression, cases: list[tuple], data_type: str = "string"
    ) -> None:
        df = create_df(
            spark, f"n int, x {data_type}", [(n, x) for n, (x, _) in enumerate(cases)]
        )
        results = df.orderBy("n").select(expression).toArrow()[0].to_pylist()
        assert list(zip((x for x, _ in cases), results)) == cases

    return assert_expression


def test_present_and_null_safe_equals_never_return_null(check):
    check(~present("x"), [(None, True), ("", True), (" ", False)])
    check(
        ~null_safe_equals("x", "server"),
        [(None, True), ("Server", True), ("server", False)],
    )


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(check):
    cases = [
        ("\xa0\t a b\r\n\u3000", "a b"),
        (" \x85 ", ""),
        ("\u200ba", "\u200ba"),
        (None, None),
    ]
    check(trim_whitespace("x"), cases)


def test_hashes_are_classified_by_length(check):
    valid = [(MD5_D, "md5"), (f" {SHA1_A.upper()}\n", "sha1"), (SHA256_C, "sha256")]
    invalid = ["a" * 41, "z" * 40, "１" * 32, "", None]
    check(hash_type(normalize_hash("x")), valid + [(text, None) for text in invalid])
    check(hash_type("x"), [("a" * 39 + "\n", None)])


def test_concat_distinct_sorts_by_code_point_and_skips_empty_values(check):
    values = ["b", None, "", "B", "\U0001f600", "～", "b"]
    check(
        concat_distinct("x"),
        [(values, "B,b,～,\U0001f600"), ([], ""), (None, "")],
        "array<string>",
    )


def test_format_counts_includes_only_positive_counts(check):
    formatted_counts = format_counts({"resolved": F.col("x"), "failed": F.col("x") - 1})
    check(
        formatted_counts,
        [(0, ""), (1, "resolved=1"), (3, "failed=2, resolved=3")],
        "int",
    )


def test_iso_bounds_parse_consistently_in_spark_and_python(check):
    valid = [
        ("2026-03-02", at()),
        (" 2026-03-02 01:30 ", at(minutes=90)),
        ("2026-03-02T01:30Z", at(minutes=90)),
        ("2026-03-02T00:00:00.2509999-05:30", at(minutes=330, microseconds=250_999)),
    ]
    invalid = ["2026-02-30", "2026-03-02T10:60", "02/03/2026", "2026-3-2", "now", ""]
    check(parse_instant("x"), valid + [(text, None) for text in invalid])
    for text, instant in valid:
        assert parse_bound(text) == int(instant.timestamp() * 1000)
    for text in invalid:
        with pytest.raises(InvalidRequest):
            parse_bound(text)


def test_timestamps_are_formatted_as_utc_during_dst_gap(check):
    timestamps = [
        "2026-03-08T02:30:59.999",
        "1969-12-31T23:59:59.999",
        "2026-03-02T09:07",
    ]
    check(
        format_utc_timestamp("x"),
        [(ms, format_utc_stamp(ms)) for ms in map(parse_bound, timestamps)],
        "bigint",
    )
    assert format_utc_stamp(parse_bound(timestamps[0])) == "20260308T023059Z"


def test_timestamp_sort_key_orders_by_time_then_id_across_full_range(spark):
    timestamps = [datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1900, 9999)]
    timestamps += [at(), at(microseconds=1)]
    rows = [(ts, n) for ts in timestamps for n in (-(2**63), -1, 0, 2**63 - 1)]
    keyed_df = create_df(spark, "ts timestamp, n bigint", rows).select(
        timestamp_sort_key("ts", "n"), "ts", "n"
    )
    assert [row[1:] for row in to_sorted_tuples(keyed_df)] == sorted(rows)


def test_parse_json_strict_requires_single_complete_value(check):
    invalid = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]}',
        '{"a":1',
        "{'a':1}",
        '[{"a":1}]',
    ]
    invalid += ['{"a":1,"b":NaN}', '{"a":1,"b":[1,]}']
    invalid += ['{"a":1}}}', '{"a":1},"b":{}', "null", "1", "", None]
    valid = [(' {"b":[{}],"a":1}\n', {"a": 1}), ("{}", {"a": None})]
    check(
        parse_json_strict("x", "struct<a int>"),
        valid + [(text, None) for text in invalid],
    )


def test_stringify_cells_preserves_numeric_formatting(check):
    long_text = "x\\\\ 1.50," * 20_000
    cases = [
        ("[1.50, 1e3,-0 ,null]", ["1.50", "1e3", "-0", None]),
        ("[12345678901234567890.10]", ["12345678901234567890.10"]),
        (
            '[{"special":"+infinity"},{ "special" : "-infinity" }]',
            ["Infinity", "-Infinity"],
        ),
        (
            '[{"special":"NaN"},"{\\"special\\":\\"NaN\\"}"]',
            ["NaN", '{"special":"NaN"}'],
        ),
        (f'["{long_text}",2.0]', [long_text.replace("\\\\", "\\"), "2.0"]),
        ("[01]", None),
    ]
    check(parse_json_strict(stringify_cells("x"), "array<string>"), cases)


def test_slices_align_to_window_start_and_last_slice_is_truncated():
    window = TimeWindow.between("2026-03-02T00:07", "2026-03-02T02:30")
    assert [time_slice.minutes for time_slice in window.slices(60)] == [60, 60, 23]
    assert window.slices(60)[0].start_ms == window.start_ms


@pytest.mark.parametrize("end", ["2026-03-02", "2026-03-01"])
def test_empty_window_is_rejected(end):
    with pytest.raises(InvalidRequest, match="empty window"):
        TimeWindow.between("2026-03-02", end)
