"""Tests for SetSketch, and for near-duplicate grouping against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    make_document_rows,
    documents,
    random_text,
    split_on_whitespace,
)
from tests.support import to_multiset, create_df, to_sorted_tuples, written_plans
from watchfloor.llm.arrays import lengths_to_bounds
from watchfloor.llm.near_duplicates import grouping
from watchfloor.llm.near_duplicates.grouping import (
    drop_near_duplicates,
    group_near_duplicates,
)
from watchfloor.llm.near_duplicates.set_sketch import SetSketch

SKETCH = SetSketch()


def compute_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return SKETCH.of(
        np.concatenate(hash_sets), lengths_to_bounds(list(map(len, hash_sets)))
    )


def random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(0, len(words), 10), num_edits):
        words[index] = "changed"
    return " ".join(words)


def groups(rows: list[tuple]) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = split_on_whitespace(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingles, labels = [extract_shingles(text) for _, text, _ in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def build_expected_row(n: int) -> tuple:
        member_ids = {
            row[0] for row, label in zip(rows, labels) if label == labels[n]
        } - {None}
        min_id = min(member_ids, default=None)
        return rows[n][0], len(shingles[n]), min_id, min_id == rows[n][0]

    return Counter(map(build_expected_row, range(len(rows))))


def test_merged_sketches_equal_sketch_of_union():
    hashes = random_hashes(0, 900)
    left, right, union, empty = compute_sketches(
        hashes[:600], hashes[300:], hashes, hashes[:0]
    )
    assert (SKETCH.merge(left, right) == union).all()
    assert (SKETCH.merge(left, empty) == left).all()


@pytest.mark.parametrize(
    "own, shared, other", [(50, 300, 50), (0, 300, 100), (150, 100, 250)]
)
def test_jaccard_estimate_is_unbiased_and_rejects_only_dissimilar_sets(
    own, shared, other
):
    true_jaccard = shared / (own + shared + other)
    results = []
    for seed in range(100):
        hashes = random_hashes(seed, own + shared + other)
        sketches = compute_sketches(hashes[: own + shared], hashes[own:])
        sizes = np.array([own + shared, shared + other])
        estimate = SKETCH.estimate(sketches[0], sizes[0], sketches[1:], sizes[1:], 0.75)
        results.append(
            np.concatenate([*estimate, SKETCH.share_band(sketches[0], sketches[1:])])
        )
    estimates, evidence, band_collisions = np.array(results).T
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.015)
        and estimates.std() < 0.04
    )
    assert (
        (evidence.max() < 8 and band_collisions.all())
        if true_jaccard >= 0.75
        else evidence.min() > 50
    )


@pytest.mark.parametrize("block_texts", [256, 8])
def test_groups_match_brute_force(shuffling_spark, block_texts):
    base_text = random_text(1, 100)
    chain_words = random_text(2, 400).split()
    prefix = random_text(3, 90)
    texts = [apply_random_edits(base_text, n, n % 6) for n in range(70)]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(300, -1, -12)
    ]
    texts += [f"{prefix} {random_text(n, 10 + n % 50)}" for n in range(100, 140)]
    texts += [
        random_text(4, 34),
        random_text(4, 44),
        random_text(5, 34),
        random_text(5, 45),
        base_text.upper(),
    ]
    texts += [
        "Two words",
        "two\nWORDS",
        "two words more",
        "Ä",
        "ä",
        (None, base_text, None),
    ]
    result_df = group_near_duplicates(
        documents(shuffling_spark, texts, True), block_texts=block_texts
    )
    assert to_multiset(result_df.drop("key")) == groups(
        make_document_rows(texts, odd=True)
    )


def test_texts_are_not_replicated_per_candidate_group(spark, monkeypatch):
    row_counts = []
    original_compare = grouping._compare

    def compare_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_compare(cells_df, *args)

    monkeypatch.setattr(grouping, "_compare", compare_spy)
    texts = [apply_random_edits(random_text(1, 400), n, 3) for n in range(200)]
    result_df = group_near_duplicates(documents(spark, texts))
    assert to_multiset(result_df.drop("key")) == groups(make_document_rows(texts))
    assert sum(row_counts) < 2 * len(texts)


def test_texts_are_shuffled_once_by_key_and_once_for_comparison(shuffling_spark):
    base_text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (7, base_text, "web"),
        (7, other_text, "web"),
        (3, apply_random_edits(base_text, 0, 1), None),
        (1, other_text, None),
    ]
    rows += [
        (None, base_text, "web"),
        (None, random_text(3, 50), "web"),
        (8, None, "web"),
    ] * 2
    with written_plans() as plans:
        result_df = group_near_duplicates(documents(shuffling_spark, rows))
    assert to_multiset(result_df.drop("key")) == groups(rows)
    [fetch_plan] = [plan for plan in plans if "first(text" in plan]
    [compare_plan] = [plan for plan in plans if "FlatMapGroupsInArrow" in plan]
    assert "Exchange" not in fetch_plan.partition("first(text")[0]
    assert compare_plan.count("Exchange") == 1


def test_coalesces_candidate_groups_only_with_sufficient_overlap(spark):
    overlapping = [
        (0, leader, node) for leader in range(4) for node in range(leader, 8)
    ]
    disjoint = [
        (10, leader, leader + n) for leader in range(10, 50, 2) for n in range(2)
    ]
    candidates_df = create_df(
        spark, "family bigint, leader bigint, node bigint", overlapping + disjoint
    )
    coalesced_df = grouping._coalesce_groups(
        candidates_df.selectExpr("*", "node AS component", "1 AS places"), 4
    )
    expected = [(0, 0, node) for node in range(8)] + disjoint
    assert to_sorted_tuples(coalesced_df, "family", "leader", "node") == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            random_text(1, 101),
            random_text(1, 100),
            random_text(1, 100),
            random_text(2, 100),
        ],
        odd=True,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [
        None,
        None,
        0,
        3,
        9000,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9006,
        9008,
        9009,
    ]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "key") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
