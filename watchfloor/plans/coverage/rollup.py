"""Roll up container activity by runtime through the scope hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.events import on_kubernetes_node
from watchfloor.functions.text import first_matching_label, empty_to_null, present
from watchfloor.operators.columns import create_literal_df
from watchfloor.operators.hierarchy import ScopeTree

UNASSIGNED = {"scope_id": "(none)", "scope_type": "UNASSIGNED"}


def roll_up_runtimes(telemetry: DataFrame, tree: ScopeTree) -> DataFrame:
    """Count each scope's container events by runtime and the distinct endpoints reporting them.

    This shows what a Kubernetes-only report misses. Events from unknown groups go to one UNASSIGNED
    row. Events are pre-aggregated by group and endpoint before being rolled up to ancestor scopes.
    """
    runtime_conditions = {
        "k8s_events": present("cluster_name"),
        "ecs_events": present("task_arn"),
        "node_only_events": present("container_image") & on_kubernetes_node(),
        "standalone_events": present("container_image"),
    }
    counts_by_endpoint = (
        telemetry.withColumn("runtime", first_matching_label(runtime_conditions))
        .filter(
            present("cluster_name") | present("task_arn") | present("container_image")
        )
        .groupBy(
            F.col("group_id").alias("scope_id"),
            empty_to_null("agent_uuid").alias("agent"),
        )
        .agg(
            *(
                F.count_if(F.col("runtime") == name).alias(name)
                for name in runtime_conditions
            )
        )
    )
    is_known_scope = F.col("scope_type").isNotNull()
    scope_ids = F.when(is_known_scope, F.concat(F.array("scope_id"), "ancestors"))
    sum_exprs = [F.sum(name).alias(name) for name in runtime_conditions]
    counts_by_scope = (
        tree.attach(counts_by_endpoint)
        .withColumn(
            "scope_id",
            F.explode(scope_ids.otherwise(F.array(F.lit(UNASSIGNED["scope_id"])))),
        )
        .groupBy("scope_id")
        .agg(*sum_exprs, F.count_distinct("agent").alias("agent_count"))
    )
    unassigned_scope = create_literal_df(
        telemetry.sparkSession, [UNASSIGNED], "scope_id string, scope_type string"
    )
    scopes = tree.scopes.select(*UNASSIGNED).union(unassigned_scope)
    return scopes.join(counts_by_scope, "scope_id", "left").fillna(0)
