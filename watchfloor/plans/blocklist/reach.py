"""Build equi-join keys that match requests to the entries and indicators visible to them.

A *location* is a (`scope_id`, `via`) pair. It identifies the entries AT that scope, the entries
anywhere BELOW it, or its indicators (INTEL). Each request and each entry maps to only a few
locations, so neither side is exploded to all descendants of a scope. A request's locations are
disjoint, so it matches each entry at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.arrays import null_to_empty_array
from watchfloor.functions.text import null_safe_equals
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.plans.blocklist.entries import explode_entry_hashes, hash_indicators
from watchfloor.plans.blocklist.inputs import HashBatch

AT, BELOW, INTEL = "at", "below", "intel"
LOCATION_KEY = ["scope_id", "via"]


def with_visible_locations(
    requests: DataFrame,
    tree: ScopeTree,
    parents: Column | bool = False,
    children: Column | bool = False,
    intel: Column | bool = False,
) -> DataFrame:
    """Add `reach`, the array of locations visible to each request. Drop requests without scopes.

    Indicators aren't inherited, and there are none at group level.
    """

    def build_locations(scope_ids: Column, via: str, condition: Column) -> Column:
        def to_location(scope_id: Column) -> Column:
            return F.struct(scope_id.alias("scope_id"), F.lit(via).alias("via"))

        return null_to_empty_array(
            F.when(condition, F.transform(scope_ids, to_location))
        )

    own_scope = F.array("scope_id")
    is_outermost = ~(F.lit(children) & F.arrays_overlap("ancestors", "scope_ids"))
    visible_locations = F.concat(
        build_locations(own_scope, AT, is_outermost),
        build_locations(F.col("ancestors"), AT, is_outermost & F.lit(parents)),
        build_locations(own_scope, BELOW, is_outermost & F.lit(children)),
        build_locations(
            own_scope, INTEL, F.lit(intel) & ~null_safe_equals("scope_type", "GROUP")
        ),
    )
    return (
        tree.attach(requests.withColumn("scope_id", F.explode("scope_ids")))
        .groupBy(*requests.columns)
        .agg(
            F.array_distinct(F.flatten(F.collect_list(visible_locations))).alias(
                "reach"
            )
        )
    )


def explode_locations(entries: DataFrame, tree: ScopeTree) -> DataFrame:
    """Explode each row into its locations: AT its own `scope_id` and BELOW each ancestor."""
    via = F.when(F.col("levels_up") == 0, AT).otherwise(BELOW)
    exploded = tree.lineage(entries).withColumns(
        {"scope_id": F.col("lineage_id"), "via": via}
    )
    return exploded.drop("levels_up", "lineage_id")


def find_hash_locations(
    batch: HashBatch, blocklist: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the distinct AT and INTEL locations that list each hash in the batch."""
    layers = {AT: explode_entry_hashes(blocklist), INTEL: hash_indicators(indicators)}
    entry_locations, indicator_locations = (
        batch.narrow(df).select("hash_value", "scope_id", F.lit(via).alias("via"))
        for via, df in layers.items()
    )
    return entry_locations.union(indicator_locations).distinct()
