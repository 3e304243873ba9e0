"""Tests for source mixing by Poisson replication."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows
from tests.support import to_multiset, create_df, to_sorted_tuples
from watchfloor.errors import InvalidRequest
from watchfloor.llm.mixing import mix_sources, poisson_quantile

# Bytes per source: 45,000 for web, 5,000 for books and 5,000 for null.
ROWS = [(n, "x" * 9, "web") for n in range(4500)]
ROWS += [(n, "x" * 4, "books" if n % 2 else None) for n in range(5000, 7000)]


def bytes_by_source(df) -> dict:
    return dict(df.groupBy("source").agg(F.sum(F.length("text") + 1)).collect())


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.999999)
        for mean in (1e-4, 0.7, 12.0, 3000.0)
    ]
    df = create_df(spark, "p double, mean double", cases)
    result_df = df.withColumn("n", poisson_quantile(F.col("p"), F.col("mean")))
    assert to_sorted_tuples(result_df) == sorted(
        (*case, reference_quantile(*case)) for case in cases
    )


def test_matches_source_weights_and_drops_unweighted_sources(shuffling_spark):
    weights = {"books": 3, None: 1, "absent": 5}
    mixed_df = mix_sources(documents(shuffling_spark, ROWS), weights, epochs=2)
    assert bytes_by_source(mixed_df) == pytest.approx(
        {"books": 82_500, None: 27_500}, rel=0.05
    )


def test_defaults_to_square_root_weights_with_poisson_copy_counts(spark):
    mixed_df = mix_sources(documents(spark, ROWS))
    expected = {"web": 33_000, "books": 11_000, None: 11_000}
    assert bytes_by_source(mixed_df) == pytest.approx(expected, rel=0.07)
    copy_histogram = Counter(
        to_multiset(mixed_df.filter("source = 'web'").select("doc_id")).values()
    )
    for k in (1, 2):
        probability = math.exp(-11 / 15) * (11 / 15) ** k / math.factorial(k)
        assert copy_histogram[k] == pytest.approx(4500 * probability, rel=0.12)


def test_order_is_shuffled_and_depends_only_on_seed(spark):
    def collect_order(df, seed: int) -> list:
        return [(row.doc_id, row.copy) for row in mix_sources(df, seed=seed).collect()]

    docs = documents(spark, ROWS)
    baseline = collect_order(docs, 1)
    assert baseline == collect_order(docs.repartition(3), 1) != collect_order(docs, 2)
    assert len(set(baseline)) == len(baseline)
    assert sum(a < b for a, b in pairwise(baseline)) == pytest.approx(
        len(baseline) / 2, rel=0.05
    )


def test_replicates_edge_case_rows_unchanged(spark):
    mixed_df = mix_sources(documents(spark, [], odd=True), temperature=1, epochs=15)
    assert set(to_multiset(mixed_df.select("doc_id", "text", "source"))) == set(
        edge_case_rows()
    )
    assert set(
        to_multiset(mixed_df.filter("doc_id = 9005").select("copy")).values()
    ) == {2}
    assert set(to_sorted_tuples(mixed_df, "size", "row")) == {("extra", "extra")}
    assert mixed_df.first().rate == pytest.approx(15)


def test_empty_input_or_weights_yield_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert mix_sources(documents(spark, ["a"]), {}).count() == 0
    with pytest.raises(InvalidRequest):
        mix_sources(documents(spark, []), {"web": -1})
