"""Column expression helpers for processing whole texts with Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate with `merge`, starting at 0: element i covers the first i values.

    Appending copies the array, so results are accumulated in small blocks and appended per block.
    """

    def append(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(merge(F.element_at(acc, -1), x)))

    def scan(items: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(items, start + 1, _SCAN_BLOCK_SIZE), F.slice(acc, -1, 1), append
            )
            return F.concat(acc, F.slice(block, 2, _SCAN_BLOCK_SIZE))

        block_starts = F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.aggregate(block_starts, F.array(F.lit(0)), append_block)

    return let(values, scan)
