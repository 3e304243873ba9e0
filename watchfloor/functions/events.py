"""Source field mappings for telemetry columns, and filter predicates shared by the reports."""

from pyspark.sql import Column

from watchfloor.errors import InvalidRequest
from watchfloor.functions.text import null_safe_equals, null_to_empty, present

# Maps each column to the sensor's dotted field name, which is used in CSV headers.
SOURCE_FIELD_NAMES = {
    "event_count": "eventCount",
    "event_type": "event.type",
    "agent_uuid": "agent.uuid",
    "endpoint_name": "endpoint.name",
    "endpoint_type": "endpoint.type",
    "container_image": "k8sCluster.containerImage",
    "container_image_sha256": "k8sCluster.containerImage.sha256",
    "container_labels": "k8sCluster.containerLabels",
    "container_name": "k8sCluster.containerName",
    "cluster_name": "k8sCluster.name",
    "pod_namespace": "k8sCluster.namespace",
    "pod_labels": "k8sCluster.podLabels",
    "pod_name": "k8sCluster.podName",
    "task_cluster": "task.cluster",
    "task_arn": "task.taskArn",
    "task_service_name": "task.serviceName",
}

CONTAINER_COLUMNS = [
    name for name, source in SOURCE_FIELD_NAMES.items() if source.startswith("k8s")
]
TASK_COLUMNS = [
    name for name, source in SOURCE_FIELD_NAMES.items() if source.startswith("task.")
]
DETAIL_COLUMNS = ["endpoint_name", "agent_uuid", *CONTAINER_COLUMNS]

PROCESS_START = "Process Creation"
KUBERNETES_NODE = "kubernetes node"

# Maps each container scope to the column that must be populated for an event to match it.
# Containers outside Kubernetes have an image but no cluster.
SCOPE_COLUMNS = {"k8s": "cluster_name", "all": "container_image"}


def is_process_start() -> Column:
    """Return whether the event is a process creation event."""
    return null_safe_equals("event_type", PROCESS_START)


def on_kubernetes_node() -> Column:
    """Return whether the event's endpoint reports itself as a Kubernetes node."""
    return null_safe_equals("endpoint_type", KUBERNETES_NODE)


def is_node_process_start() -> Column:
    """Return whether the event is a process creation on a Kubernetes node, for per-node counts."""
    return is_process_start() & on_kubernetes_node()


def get_scope_column(container_scope: str) -> str:
    """Return the name of the column used to filter events for a container scope."""
    if container_scope not in SCOPE_COLUMNS:
        raise InvalidRequest(
            f"unknown container scope {container_scope!r}; use {' or '.join(SCOPE_COLUMNS)}"
        )
    return SCOPE_COLUMNS[container_scope]


def in_container_scope(container_scope: str) -> Column:
    """Return whether the event is in the container scope: 'k8s' (Kubernetes only) or 'all'."""
    return present(get_scope_column(container_scope))


def is_container_outside_kubernetes() -> Column:
    """Return whether the event is from a container on an endpoint that isn't a Kubernetes node.

    Filtering on "has an image but no cluster" would incorrectly match the sensor's own container
    on every node. Endpoints with no type are treated as non-Kubernetes.
    """
    return present("container_image") & ~on_kubernetes_node()


def node_key() -> Column:
    """Return the join key for process counts: `agent_uuid`, with null coalesced to ''."""
    return null_to_empty("agent_uuid").alias("agent_uuid")
