"""Time arithmetic in UTC, independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions.text import (
    ColumnOrName,
    to_column,
    empty_to_null,
    trim_whitespace,
)
from watchfloor.windows import HOUR_MS, MINUTE_MS

_DAY_MS = 24 * HOUR_MS

# Capture groups: date, hour and minute, seconds with fraction, offset.
_ISO_INSTANT = r"\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def floor_to(
    value: ColumnOrName, width: Column | int, origin: Column | int = 0
) -> Column:
    """Round `value` down to the start of its bucket, with buckets of `width` aligned to `origin`."""
    value = to_column(value)
    return value - F.pmod(value - origin, width)


def hour_start_ms(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour and return it as epoch milliseconds."""
    return floor_to(F.unix_millis(timestamp), HOUR_MS)


def timestamp_sort_key(timestamp: ColumnOrName, tie_breaker: ColumnOrName) -> Column:
    """Pack a timestamp and a bigint tie-breaker into a single numeric sort key.

    `max` over a struct makes Spark sort all input rows; a numeric key allows hash aggregation.
    """
    shifted = F.unix_micros(timestamp).cast("decimal(18,0)") * F.lit(Decimal(2**64))
    return shifted + to_column(tie_breaker)


def format_utc_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as a path-safe UTC timestamp, e.g. 20260302T090700Z."""
    day = F.date_from_unix_date(F.floor(to_column(epoch_ms) / _DAY_MS).cast("int"))
    hour, minute, second = (
        F.floor(F.pmod(epoch_ms, period) / unit)
        for period, unit in (
            (_DAY_MS, HOUR_MS),
            (HOUR_MS, MINUTE_MS),
            (MINUTE_MS, 1000),
        )
    )
    date_str = (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).cast("string")
    time_str = (hour * 10_000 + minute * 100 + second).cast("string")
    return F.concat(
        F.lpad(date_str, 8, "0"), F.lit("T"), F.lpad(time_str, 6, "0"), F.lit("Z")
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or date-time as a timestamp, defaulting to UTC; null if invalid.

    A plain cast would accept many non-ISO formats, reject '10:30Z', and use the session time
    zone when the offset is missing.
    """
    text = trim_whitespace(text)

    def extract(group: int, default: str) -> Column:
        return F.coalesce(
            empty_to_null(F.regexp_extract(text, _ISO_INSTANT, group)), F.lit(default)
        )

    parts = (
        extract(1, "?"),
        F.lit("T"),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    )
    return F.concat(*parts).try_cast("timestamp")
