"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, run_sql, to_sorted_tuples, write_tables
from watchfloor.plans import sql_terms as terms
from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.plans.estimates import queries
from watchfloor.plans.estimates.cardinality import SKETCHED_FIELDS
from watchfloor.plans.estimates.heavy_images import find_frequent_images


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    tables = generate_edge_case_tables(seed=2) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    hour_sql = terms.utc_stamp(terms.hour_start_ms("event_ts"))
    reference_sql = f"""
        SELECT coalesce(stamp, 'all'), field, count(*), count(DISTINCT cell)
        FROM (SELECT *, {hour_sql} AS stamp FROM telemetry)
        UNPIVOT (cell FOR field IN ({", ".join(SKETCHED_FIELDS)}))
        WHERE cell <> '' GROUP BY field, ROLLUP (stamp)"""
    expected = sorted(to_multiset(run_sql(data_dir, reference_sql)))
    actual = to_sorted_tuples(queries.approx_coverage_cardinality(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_heavy_hitter_images(actual: list[tuple], counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {image for image in counts if counts[image] >= 0.01 * total} <= {
        row[0] for row in actual
    }
    for image, estimate, total_events in actual:
        assert counts[image] >= 0.005 * total
        assert abs(estimate - counts[image]) <= max(1, 0.001 * total)
        assert total_events == total


def test_finds_all_frequent_images(spark, data_dir):
    reference_sql = "SELECT container_image, count(*) FROM telemetry WHERE container_image <> '' GROUP BY 1"
    counts = dict(to_multiset(run_sql(data_dir, reference_sql)).keys())
    assert_heavy_hitter_images(
        to_sorted_tuples(queries.approx_heavy_images(spark, data_dir)), counts
    )


def test_finds_frequent_images_when_cardinality_exceeds_sketch_capacity(spark):
    image_id = F.when(F.col("id") % 100 < 30, F.col("id") % 100).otherwise(
        F.col("id") + 100
    )
    events_df = spark.range(0, 200_000, 1, 5).select(
        image_id.cast("string").alias("container_image")
    )
    counts = dict(to_sorted_tuples(events_df.groupBy("container_image").count()))
    assert_heavy_hitter_images(
        to_sorted_tuples(find_frequent_images(events_df)), counts
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    reference_sql = f"""
        SELECT cluster_name, list(n ORDER BY n) AS counts FROM (
            SELECT cluster_name, count(*) AS n FROM telemetry
            WHERE {terms.NODE_PROCESS_START} AND cluster_name <> '' AND agent_uuid <> ''
            GROUP BY cluster_name, agent_uuid, {terms.hour_start_ms("event_ts")})
        GROUP BY 1"""
    counts_by_cluster = {
        row["cluster_name"]: row["counts"]
        for row in run_sql(data_dir, reference_sql).to_pylist()
    }
    actual = to_sorted_tuples(queries.approx_node_count_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(counts_by_cluster)
    for cluster, size, *estimates, max_count in actual:
        counts = counts_by_cluster[cluster]
        assert (size, max_count) == (len(counts), counts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, count in enumerate(counts, start=1) if count == estimate
            ]
            assert any(abs(rank - quantile * size) <= 0.01 * size + 1 for rank in ranks)


def test_balanced_slices_partition_day_with_exact_counts(spark, data_dir):
    reference_sql = f"""SELECT {terms.to_epoch_ms("event_ts")} FROM telemetry
        WHERE {terms.IN_REPORT_DAY} AND cluster_name <> '' ORDER BY 1"""
    timestamps = run_sql(data_dir, reference_sql)[0].to_pylist()
    slice_numbers, starts, ends, counts = zip(
        *to_sorted_tuples(queries.approx_balanced_slices(spark, data_dir))
    )
    assert slice_numbers == tuple(range(1, 33))
    assert (*starts, REPORT_DAY.end_ms) == (REPORT_DAY.start_ms, *ends)
    for slice_no, start, end, count in zip(slice_numbers, starts, ends, counts):
        assert count == bisect_left(timestamps, end) - bisect_left(timestamps, start)
        assert (
            bisect_left(timestamps, end)
            <= (slice_no / 32 + 0.005) * len(timestamps) + 1
        )
        assert (
            bisect_right(timestamps, end)
            >= (slice_no / 32 - 0.005) * len(timestamps) - 1
        )


def test_indicator_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    reference_sql = f"""WITH {terms.HASH_INDICATORS}, {terms.REQUEST_HASHES}
        SELECT DISTINCT hash_value, hash_value IN (SELECT hash_value FROM hash_indicators)
        FROM request_hashes"""
    is_indicator = dict(to_multiset(run_sql(data_dir, reference_sql)).keys())
    actual = to_sorted_tuples(queries.approx_indicator_screen(spark, data_dir))
    assert [value for value, _ in actual] == sorted(is_indicator)
    assert all(might_match for value, might_match in actual if is_indicator[value])
    false_positive_flags = [
        might_match for value, might_match in actual if not is_indicator[value]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
