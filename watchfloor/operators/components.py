"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.columns import stack_records
from watchfloor.operators.joins import skew_join
from watchfloor.sources.scratch import materialize, materialize_with_metrics

_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row for each node in the undirected `edges` (a, b).

    A component's label is one of its nodes, not necessarily the smallest. Self-loops are ignored.

    Each iteration merges every node into the lowest-priority node among itself and its neighbours,
    then rewrites the edges to connect the merged nodes. The first iterations order by node id,
    which contracts a star centred on its smallest node in one step. Later priorities are
    pseudo-random: the graph then shrinks by a constant factor on average, so even a long chain
    converges in a logarithmic number of iterations. Each iteration takes one aggregation and two
    joins; adjacency lists are never collected.
    (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.)
    """
    edges = edges.filter(F.col("a") != F.col("b"))
    merge_history = []
    has_edges = True
    while has_edges:
        merges = materialize(_pick_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, merges), links=F.count("*")
        )
        has_edges = metrics["links"] > 0

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        final_labels = labels.toDF("component", "_final")
        labels = skew_join(merges, final_labels, ["component"], "left").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def _pick_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return F.lit(0) if seed < _ORDERED_PASSES else F.xxhash64(F.lit(seed), node_col)

    nodes = (
        F.struct(get_priority(c).alias("priority"), F.col(c).alias("node"))
        for c in "ab"
    )
    candidates = edges.select(
        stack_records([{"node": F.col("a")}, {"node": F.col("b")}]),
        F.least(*nodes).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for node_col in ("a", "b"):
        edges = skew_join(edges, merges.toDF(node_col, f"new_{node_col}"), [node_col])
    canonical_edges = edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()
