"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_document_rows,
    documents,
    expected_multiset,
    random_text,
    split_on_whitespace,
)
from tests.support import to_multiset
from watchfloor.llm.arrays import lengths_to_bounds
from watchfloor.llm.substrings.dedup import remove_repeats
from watchfloor.llm.substrings.fm_index import FMIndex, WaveletTree

SEQUENCES = st.lists(st.lists(st.integers(0, 3), max_size=25), max_size=5)


def to_ragged_array(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), dtype=np.int64), lengths_to_bounds(
        list(map(len, sequences))
    )


def expected_without_repeats(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text, _ in rows for ngram in get_ngrams(split_on_whitespace(text))
    )

    def remove_repeated_ngrams(text: str | None) -> tuple:
        words = split_on_whitespace(text)
        starts = (n for n, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1)
        removed_indices = {start + k for start in starts for k in range(window)}
        return (
            len(words),
            len(removed_indices),
            " ".join(w for n, w in enumerate(words) if n not in removed_indices),
        )

    return expected_multiset(rows, remove_repeated_ngrams)


def test_wavelet_tree_rank_matches_prefix_counts():
    symbols = np.random.default_rng(0).zipf(1.3, 700) % 90
    tree = WaveletTree(symbols, lengths_to_bounds(np.bincount(symbols)))
    for symbol in range(symbols.max() + 1):
        ranks = tree.rank(np.full(701, symbol), np.arange(701))
        assert ranks.tolist() == lengths_to_bounds(symbols == symbol).tolist()


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics_match_brute_force(corpus, queries, min_count):
    corpus, queries = [[3], *corpus], [*queries, *corpus]
    counts = Counter(
        tuple(seq[start:end])
        for seq in corpus
        for end in range(len(seq) + 1)
        for start in range(end)
    )
    expected = [
        sum(
            counts[tuple(seq[start:end])] >= min_count
            for end in range(start + 1, len(seq) + 1)
        )
        for seq in queries
        for start in range(len(seq))
    ]
    index = FMIndex(*to_ragged_array(corpus))
    actual = index.matching_statistics(
        *to_ragged_array(queries), np.full(len(queries), min_count)
    )
    assert actual.tolist() == expected


def test_matching_statistics_support_long_matches():
    sequences = to_ragged_array([[0] * 300, [1, 0]])
    match_lengths = FMIndex(*sequences).matching_statistics(
        *sequences, np.array([2, 2])
    )
    assert match_lengths.tolist() == [299, *range(299, 0, -1), 0, 1]


@pytest.mark.parametrize("shard_words", [500_000, 200])
def test_remove_repeats_matches_brute_force(shuffling_spark, shard_words):
    passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    boilerplate = random_text(3, 50)
    texts = [
        f"{random_text(4, 20)} {passage}",
        passage.replace(" ", "\n\t") + f" {random_text(5, 9)}",
        passage.upper(),
        f"a {short_passage} b",
        f"c {short_passage} d",
        f"{random_text(6, 40)} and again {random_text(6, 40)}",
        "same " * 35,
        "twice " * 36,
        "one two three " * 30,
        *(
            f"{random_text(n, n % 40)} {boilerplate} {random_text(-n, 30)}"
            for n in range(100, 130)
        ),
    ]
    result_df = remove_repeats(
        documents(shuffling_spark, texts, odd=True), shard_words=shard_words
    )
    assert to_multiset(result_df.drop("removed")) == expected_without_repeats(
        make_document_rows(texts, odd=True), 35
    )


def test_removes_random_repeats_with_small_vocabulary(spark):
    texts = [
        random_text(n, random.Random(n).randrange(90), vocabulary=3) for n in range(150)
    ]
    result_df = remove_repeats(documents(spark, texts), window=9, shard_words=1800)
    assert to_multiset(result_df.drop("removed")) == expected_without_repeats(
        make_document_rows(texts), 9
    )


def test_removed_spans_are_merged_within_each_document(spark):
    texts = ["x a b c d y e f g", "e f g a b c", "b c d", "q"]
    rows = sorted(remove_repeats(documents(spark, texts), window=3).collect())
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [(1, 5), (6, 9)],
        [(0, 6)],
        [(0, 3)],
        [],
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_remove_repeats_handles_empty_tables_and_texts(spark, texts):
    result_df = remove_repeats(documents(spark, texts))
    assert to_multiset(result_df.drop("removed")) == expected_without_repeats(
        make_document_rows(texts), 35
    )
