"""Tests for sharded HNSW search against a brute-force reference."""

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, to_sorted_tuples
from watchfloor.llm.neighbours.hnsw import Graph
from watchfloor.llm.neighbours.index import GraphSettings, build_index, search_index

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_vectors(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(count, 32))
    return {
        "even": noise,
        "varied lengths": noise * rng.lognormal(sigma=1, size=(count, 1)),
        "a few giants": noise * np.where(np.arange(count) < 3, 1e30, 1)[:, None],
        "clusters": rng.normal(size=(40, 32))[np.arange(count) % 40] + noise / 20,
    }[distribution]


@pytest.mark.parametrize(
    "shape", ["even", "varied lengths", "a few giants", "clusters"]
)
def test_single_graph_search_has_high_recall(shape):
    vectors = np.random.default_rng(1).permutation(generate_vectors(shape, 3000))
    graph = Graph.build(vectors, degree=16, beam=80)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    expected = np.argsort(-vectors[-100:] @ vectors.T)[:, :20]
    actual = graph.search(vectors[-100:], 160)[:, :20]
    assert np.mean([np.isin(a, b) for a, b in zip(expected, actual)]) >= 0.95


def test_persisted_index_merges_results_across_shards(shuffling_spark, tmp_path):
    vectors = generate_vectors("even", 1500)
    vectors[::3] = vectors[0]
    vectors_df = create_df(shuffling_spark, SCHEMA, list(enumerate(vectors.tolist())))
    build_index(vectors_df, str(tmp_path / "index"), GraphSettings(shard_rows=500))
    index = shuffling_spark.read.parquet(str(tmp_path / "index"))
    assert index.count() == 3

    actual = to_sorted_tuples(
        search_index(index, vectors_df.filter("vec_id % 20 = 0"), 20, block_rows=30)
    )
    scores = np.cumsum(vectors[::20, None] * vectors, axis=2)[:, :, -1]
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    expected = np.argsort(-scores, kind="stable")[:, :20]
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 1500, 20) for r in range(1, 21)
    ]
    assert all(
        score == scores[query_id // 20, neighbour_id]
        for query_id, _, neighbour_id, score in actual
    )
    rank_matches = [
        neighbour_id == expected[query_id // 20, rank - 1]
        for query_id, rank, neighbour_id, _ in actual
    ]
    assert np.mean(rank_matches) > 0.97


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        *[(3, [2.0, -5.0])] * 2,
        (4, [-1e100, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    edge_cases = [
        (None, [9.0, 9.0]),
        (2, [1.0, 1.0]),
        (20, [1.0]),
        (21, [3.0]),
        (22, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, start=10), *edge_cases],
        )
    )
    index = build_index(vectors_df, str(tmp_path / "index"))
    assert to_sorted_tuples(
        search_index(index, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20)
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1e100),
        (20, 1, 21, 3.0),
        (21, 1, 20, 3.0),
    ]


def test_empty_index_returns_no_neighbours(spark, tmp_path):
    index = build_index(create_df(spark, SCHEMA, []), str(tmp_path / "index"))
    assert search_index(index, create_df(spark, SCHEMA, [(1, [1.0])]), 5).count() == 0
