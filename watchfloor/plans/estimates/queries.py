"""Predefined approximate queries over the tables in `data_dir`.

Sketches are written to a new folder under `out_dir`, which defaults to the session's output folder.
"""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.plans.estimates.cardinality import (
    estimate_hourly_cardinality,
    estimate_window_cardinality,
    hourly_sketches,
)
from watchfloor.plans.estimates.heavy_images import find_frequent_images
from watchfloor.plans.estimates.quantiles import (
    compute_balanced_slices,
    node_count_quantiles,
)
from watchfloor.plans.estimates.screen import save_indicator_bloom_filter, screen_hashes
from watchfloor.sources.scratch import run_folder, write_and_reload
from watchfloor.sources.tables import load_table, load_tables
from watchfloor.windows import TimeWindow


def approx_coverage_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct endpoints, clusters, images, pods and tasks, per hour and overall."""
    telemetry = load_table(spark, data_dir, "telemetry")
    sketches = write_and_reload(
        hourly_sketches(telemetry), run_folder(spark, "hourly_sketches", out_dir)
    )
    return estimate_hourly_cardinality(sketches).union(
        estimate_window_cardinality(sketches, "all")
    )


def approx_heavy_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which images account for at least 1% of all container events."""
    return find_frequent_images(load_table(spark, data_dir, "telemetry"))


def approx_node_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of hourly per-node process counts for each cluster."""
    return node_count_quantiles(load_table(spark, data_dir, "telemetry"))


def approx_balanced_slices(
    spark: SparkSession, data_dir: str, day: TimeWindow = REPORT_DAY
) -> DataFrame:
    """Split the day's Kubernetes report into 32 slices with roughly equal row counts."""
    return compute_balanced_slices(load_table(spark, data_dir, "telemetry"), day)


def approx_indicator_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each submitted hash with a flag for a possible threat feed match."""
    path = run_folder(spark, "indicator_summary", out_dir)
    save_indicator_bloom_filter(load_table(spark, data_dir, "indicators"), path)
    return screen_hashes(
        *load_tables(spark, data_dir, "hash_requests", "hash_lines"), path
    )
