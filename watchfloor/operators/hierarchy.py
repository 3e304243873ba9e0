"""Scope hierarchy of arbitrary depth, such as tenant > account > site > group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import UnusableInput
from watchfloor.functions.arrays import null_to_empty_array
from watchfloor.operators.joins import broadcast_if_small, uncompressed_bytes, skew_join
from watchfloor.sources.scratch import materialize_with_metrics

_HOPS_PER_PASS = 3


class ScopeTree:
    """A lookup table of scopes and their ancestors, computed once and joined on `scope_id`.

    Inheritance is always resolved bottom-up, from a scope to its ancestors, so row fan-out depends
    on the depth of the tree and never on its breadth.
    """

    def __init__(self, scopes: DataFrame) -> None:
        paths = scopes.select(
            "scope_id",
            "scope_type",
            "scope_name",
            F.array_compact(F.array("parent_id")).alias("ancestors"),
            F.col("parent_id").alias("_top"),
        )
        has_incomplete_paths = True
        while has_incomplete_paths:
            paths, metrics = materialize_with_metrics(
                _extend_ancestor_paths(paths),
                unfinished=F.count("_top"),
                cyclic=F.count_if(F.array_contains("ancestors", F.col("scope_id"))),
                size_bytes=uncompressed_bytes(),
            )
            if metrics["cyclic"]:
                raise UnusableInput("the scopes' parent_id values form a cycle")
            has_incomplete_paths = metrics["unfinished"] > 0
        self._size_bytes = metrics["size_bytes"]
        self.scopes = paths.drop("_top")

    def look_up(self, df: DataFrame, *col_names: str) -> DataFrame:
        """Left-join the given scope columns on `scope_id`; they are null for unknown scopes."""
        lookup = broadcast_if_small(
            self.scopes.select("scope_id", *col_names), self._size_bytes
        )
        return skew_join(df, lookup, ["scope_id"], "left")

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the `scope_type` and `ancestors` (nearest first) of each row's `scope_id`.

        A scope that isn't in the tree has a null type and no ancestors.
        """
        joined = self.look_up(df, "scope_type", "ancestors")
        return joined.withColumn("ancestors", null_to_empty_array("ancestors"))

    def lineage(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `lineage_id`: its own scope and each ancestor.

        `levels_up` is 0 for the row's own scope, 1 for its parent, and so on.
        """
        lineage_ids = F.concat(F.array("scope_id"), "ancestors")
        return self.attach(df).select(
            *df.columns, F.posexplode(lineage_ids).alias("levels_up", "lineage_id")
        )


def _extend_ancestor_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with its topmost ancestor's known path; lengths grow fourfold per call."""
    ancestor_paths = paths.select(
        F.col("scope_id").alias("_top"),
        F.col("ancestors").alias("_above"),
        F.col("_top").alias("_next_top"),
    )
    for _ in range(_HOPS_PER_PASS):
        paths = paths.join(ancestor_paths, "_top", "left").select(
            "scope_id",
            "scope_type",
            "scope_name",
            F.concat("ancestors", null_to_empty_array("_above")).alias("ancestors"),
            F.col("_next_top").alias("_top"),
        )
    return paths
