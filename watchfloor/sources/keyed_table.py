"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import UnusableInput
from watchfloor.operators.joins import prefilter, skew_join
from watchfloor.operators.ranking import latest_per_key
from watchfloor.sources import files
from watchfloor.sources.scratch import materialize_with_metrics, write_and_reload

MAX_PENDING_CHANGES = 16

_LOOKUP_RANGES = 32


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus changes, in version folders under one path.

    The cost of a change is proportional to the rows it affects. Each change is atomic: it is a
    single Spark write, which readers ignore until it is committed. Once `MAX_PENDING_CHANGES`
    changes accumulate, they are compacted into a new snapshot. Older snapshots are no longer read
    and may be expired by a storage retention policy. Concurrent writers are not supported.

    If `cluster_by`, an integer key column, is set, compaction sorts the rows by it.
    `look_up` then skips files and Parquet pages outside the requested ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        cluster_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.cluster_by = cluster_by
        self._last_seen: str | None = None

    @classmethod
    def working_copy(cls, rows: DataFrame, path: str, key: Sequence[str]) -> KeyedTable:
        """Open the table at `path`, initializing it with `rows` if it doesn't exist."""
        table = cls(rows.sparkSession, path, key)
        if not table.exists():
            table.replace(rows)
        return table

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._snapshot() is not None

    def read(self) -> DataFrame:
        """Return the current rows. The result remains valid and is unaffected by later writes."""
        snapshot_path = self._snapshot()
        if snapshot_path is None:
            raise UnusableInput(f"there is no stored table at {self.path}")
        snapshot = self.spark.read.parquet(snapshot_path)
        change_paths = files.list_committed_versions(
            self.spark, self._changes_folder(snapshot_path)
        )
        if not change_paths:
            return snapshot
        schema = snapshot.withColumn("_deleted", F.lit(True)).schema
        changes = reduce(
            DataFrame.union,
            (
                self.spark.read.schema(schema)
                .parquet(path)
                .withColumn("_change", F.lit(index))
                for index, path in enumerate(change_paths)
            ),
        )
        unchanged = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        if len(change_paths) > 1:
            changes = latest_per_key(changes, self.key, ["_change"])
        upserted = changes.filter(F.col("_deleted").isNull())
        return unchanged.select(*snapshot.columns).union(
            upserted.select(*snapshot.columns)
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add a `stored` struct with the table row matching each key, or null if there is none.

        `rows` must have the table's columns. Only matching table rows are shuffled, unless there
        are too many lookup keys to broadcast.
        """
        if not self.exists():
            return rows.withColumn("stored", F.when(F.lit(False), F.struct("*")))
        cluster_col = F.col(self.cluster_by) if self.cluster_by else F.lit(0)
        lookup_rows, metrics = materialize_with_metrics(
            rows, count=F.count("*"), first=F.min(cluster_col), last=F.max(cluster_col)
        )
        current = self.read() if metrics["count"] else self.read().limit(0)
        if self.cluster_by and metrics["count"]:
            current = current.filter(
                self._in_ranges(lookup_rows, metrics["last"] - metrics["first"])
            )
        candidates = prefilter(current, lookup_rows, self.key, metrics["count"])
        stored = candidates.select(*self.key, F.struct("*").alias("stored"))
        return skew_join(lookup_rows, stored, self.key, "left")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the written rows."""
        if self.cluster_by and self.exists():
            rows = rows.orderBy(self.cluster_by, *self.key)
        return write_and_reload(
            rows, files.next_version_path(self.spark, f"{self.path}/snapshots")
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or replace entire rows by key and return the written rows.

        Keys must be unique and non-null. Columns outside the table's schema are retained in the
        change files for auditing.
        """
        return self._record(rows) if self.exists() else self.replace(rows)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys. Unknown and duplicate keys are allowed."""
        if self.exists():
            self._record(keys.select(*self.key, F.lit(True).alias("_deleted")))

    def _in_ranges(self, lookup_rows: DataFrame, span: int) -> Column:
        """Build a pushdown filter covering `lookup_rows` with a bounded number of tight ranges."""
        cluster_col = F.col(self.cluster_by)
        buckets = lookup_rows.groupBy(
            F.floor(cluster_col / (span // _LOOKUP_RANGES + 1))
        )
        bounds = buckets.agg(F.min(cluster_col), F.max(cluster_col)).collect()
        return reduce(
            operator.or_, (cluster_col.between(low, high) for _, low, high in bounds)
        )

    def _snapshot(self) -> str | None:
        """Return the latest snapshot path, cached to avoid relisting snapshots as they accumulate."""
        if not (
            self._last_seen and files.is_latest_version(self.spark, self._last_seen)
        ):
            self._last_seen = files.latest_version(self.spark, f"{self.path}/snapshots")
        return self._last_seen

    def _changes_folder(self, snapshot_path: str) -> str:
        return f"{self.path}/changes/after_{snapshot_path.rsplit('/', 1)[1]}"

    def _record(self, changes: DataFrame) -> DataFrame:
        folder = self._changes_folder(self._snapshot())
        written_rows = write_and_reload(
            changes, files.next_version_path(self.spark, folder)
        )
        if (
            len(files.list_committed_versions(self.spark, folder))
            >= MAX_PENDING_CHANGES
        ):
            self.replace(self.read())
        return written_rows
