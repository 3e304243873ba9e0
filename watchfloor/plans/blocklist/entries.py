"""Blocklist entries and threat indicators, keyed by the hashes that they block."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.functions.hashes import HASH_HEX_LENGTHS, hash_type, normalize_hash
from watchfloor.functions.text import (
    ColumnOrName,
    to_column,
    concat_distinct,
    empty_to_null,
)
from watchfloor.operators.columns import with_expensive_column
from watchfloor.sources.keyed_table import KeyedTable
from watchfloor.sources.reports import JobResult
from watchfloor.sources.scratch import run_folder, write_and_reload

BLOCKING_TYPE = "black_hash"
# Supported OS types, in the order that 'all' expands to.
OS_TYPES = ["windows", "macos", "linux", "windows_legacy"]


def open_blocklist_table(blocklist: DataFrame, path: str) -> KeyedTable:
    """Open the working copy at `path`, initializing it from `blocklist` if it doesn't exist.

    An extra `request_id` column records the request that added each entry (null for initial ones).
    """
    initial_entries = blocklist.withColumn("request_id", F.lit(None).cast("bigint"))
    return KeyedTable.working_copy(initial_entries, path, ["entry_id"])


def current_entries(blocklist: DataFrame | KeyedTable, applying: bool) -> DataFrame:
    """Return the entries to plan a change against. Applying a change requires a stored table."""
    if isinstance(blocklist, KeyedTable):
        return blocklist.read()
    if applying:
        raise InvalidRequest("applying a change needs a stored blocklist table")
    return blocklist


def blocking_entries(blocklist: DataFrame) -> DataFrame:
    """Filter to blocking entries; the table also holds other entry types, such as exclusions."""
    return blocklist.filter(F.col("entry_type") == BLOCKING_TYPE)


def entry_hashes() -> Column:
    """Return an array of an entry's distinct, non-empty normalized hashes (at most two)."""
    hashes = F.array(normalize_hash("sha1_value"), normalize_hash("sha256_value"))
    return F.array_except(hashes, F.array(F.lit(""), F.lit(None)))


def explode_entry_hashes(blocklist: DataFrame) -> DataFrame:
    """Explode each blocking entry into one row per `hash_value` in its SHA1 and SHA256 columns."""
    return blocking_entries(blocklist).withColumn(
        "hash_value", F.explode(entry_hashes())
    )


def entry_scope() -> Column:
    """Return an entry's scope label for reports: its path, falling back to its name, then ''."""
    return F.coalesce(empty_to_null("scope_path"), "scope_name", F.lit(""))


def os_bit(os_type: ColumnOrName) -> Column:
    """Return the OS type's bit flag (0 if unknown), so sets of OS types aggregate as bitmasks."""
    bits = (
        F.when(to_column(os_type) == name, 1 << index)
        for index, name in enumerate(OS_TYPES)
    )
    return F.coalesce(*bits, F.lit(0))


def blocked_systems(exploded_entries: DataFrame) -> DataFrame:
    """Aggregate `explode_entry_hashes` rows to `os_bits` per hash and scope, without inheritance."""
    by_scope = exploded_entries.groupBy("hash_value", "scope_id")
    return by_scope.agg(F.bit_or(os_bit("os_type")).alias("os_bits"))


def hash_indicators(indicators: DataFrame) -> DataFrame:
    """Return indicators that are hashes of their declared type, with `hash_value`, `hash_type`."""
    typed = indicators.withColumn("hash_type", F.lower("ioc_type"))
    candidates = typed.filter(F.col("hash_type").isin(*HASH_HEX_LENGTHS))
    normalized = with_expensive_column(
        candidates, "hash_value", normalize_hash("ioc_value")
    )
    return normalized.filter(hash_type("hash_value") == F.col("hash_type"))


def build_hash_index(blocklist: DataFrame, out_dir: str | None = None) -> JobResult:
    """Write the hash-to-entry index and return one summary row per hash.

    The index has one row per hash and entry, which avoids oversized rows for frequent hashes.
    Its files are sorted by hash, which lets a lookup skip nearly all of their pages.
    """
    folder = run_folder(blocklist.sparkSession, "hash_index", out_dir)
    columns = [
        "hash_value",
        "entry_id",
        "scope_id",
        "os_type",
        "entry_source",
        "created_at",
    ]
    rows = (
        explode_entry_hashes(blocklist)
        .select(*columns)
        .sortWithinPartitions("hash_value", "entry_id")
    )
    summary = (
        write_and_reload(rows, f"{folder}/index")
        .groupBy("hash_value")
        .agg(
            hash_type("hash_value").alias("hash_type"),
            F.count("*").alias("entry_count"),
            F.count_distinct("scope_id").alias("scope_count"),
            concat_distinct(F.collect_set("os_type")).alias("os_types"),
            concat_distinct(F.collect_set("entry_source")).alias("entry_sources"),
            F.min("created_at").alias("first_created_at"),
        )
    )
    return JobResult(summary, folder)
