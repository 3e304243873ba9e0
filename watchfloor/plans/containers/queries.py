"""Entry points for container queries over the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.plans.containers.bursts import find_bursts
from watchfloor.plans.containers.inventory import write_task_report, list_containers
from watchfloor.plans.containers.labels import label_usage
from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.sources.tables import load_table
from watchfloor.windows import TimeWindow


def container_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all containers with their runtime, lifetime, latest digest and node process count."""
    return list_containers(load_table(spark, data_dir, "telemetry"))


def ecs_task_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Write and return the day's ECS task containers with their hosts' process counts."""
    return write_task_report(
        load_table(spark, data_dir, "telemetry"), day, out_dir
    ).rows


def pod_label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pods, events and process starts per pod label."""
    return label_usage(load_table(spark, data_dir, "telemetry"))


def standalone_container_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize standalone container events into bursts separated by gaps of over ten minutes."""
    return find_bursts(load_table(spark, data_dir, "telemetry"))
