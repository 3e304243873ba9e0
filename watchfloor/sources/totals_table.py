"""A persisted table of running aggregates per key."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest, UnusableInput
from watchfloor.operators.ranking import latest_per_key
from watchfloor.sources import files
from watchfloor.sources.keyed_table import KeyedTable


class TotalsTable(KeyedTable):
    """A `KeyedTable` that aggregates upserts into the existing row instead of replacing it.

    Writers therefore don't need to look up or track the totals. `totals` maps each column to an
    aggregate function, such as `F.sum` or `F.max`, which must not depend on how rows are batched.
    Rows also carry an increasing `batch_id`, which makes replaying the last batch idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        **totals: Callable[[str], Column],
    ) -> None:
        super().__init__(spark, path, key)
        self.totals = {**totals, "batch_id": F.max}

    def read(self) -> DataFrame:
        """Return the current rows. The snapshot isn't shuffled if only a few keys have changed."""
        snapshot = self._snapshot()
        if snapshot is None:
            raise UnusableInput(f"there is no stored table at {self.path}")
        base = self.spark.read.parquet(snapshot)
        change_paths = files.list_committed_versions(
            self.spark, self._changes_folder(snapshot)
        )
        if not change_paths:
            return base
        changes = self.spark.read.schema(base.schema).parquet(*change_paths)
        join_cond = reduce(
            operator.and_, (base[key].eqNullSafe(changes[key]) for key in self.key)
        )
        merged = self._merged(base.join(changes, join_cond, "left_semi"), changes)
        return base.join(changes, join_cond, "left_anti").unionByName(merged)

    def delete(self, keys: DataFrame) -> None:
        """Raise `InvalidRequest`, since running aggregates don't support deletes."""
        raise InvalidRequest(f"the table of totals at {self.path} takes no deletes")

    def _merged(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        rows = stored.withColumn("_stored", F.lit(True)).unionByName(
            changes.withColumn("_stored", F.lit(False))
        )
        # Each change set has at most one row per key, so one shuffle by key can serve both the
        # deduplication and the aggregation.
        deduped = latest_per_key(
            rows.repartition(*self.key), [*self.key, "batch_id"], ["_stored"]
        )
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.totals.items()
        )
        return deduped.groupBy(*self.key).agg(*agg_exprs)
