"""Sparse logistic regression over the character n-grams and word prefixes of deobfuscated text.

Weights are non-negative, so padding a toxic text with benign content cannot lower its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import (
    lengths_to_bounds,
    ngram_hashes,
    iter_chunks,
    concat_ranges,
    is_run_start,
)
from watchfloor.llm.toxicity.character_model import (
    to_code_points,
    encode_ngrams,
    encode_symbols,
    find_word_starts,
)

_LASSO, _RIDGE = 0.1, 1.0
# Log ratio of an n-gram's per-class rates at which the penalties above apply unscaled.
_MIN_ASSOCIATION_RATIO = 4.0
# Log-likelihood ratio cutoff for p = 0.01: half the chi-squared critical value.
_SIGNIFICANCE_THRESHOLD = 6.635 / 2
_NUM_EPOCHS = 40
# Cap term frequency so that document length alone cannot turn a weak feature into a strong one.
_SATURATION = 15
_BLOCK_CHARACTERS = 1 << 17
_EMPTY_NGRAMS = np.empty(0, dtype=np.int64)


@dataclass(frozen=True)
class NgramClassifier:
    """Logistic model whose log odds are `bias` plus weight * log(1 + count) for each n-gram."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        row, gram_idx, count = _compute_term_frequencies(texts, self.grams)
        weighted_sum = np.bincount(
            row, self.weights[gram_idx] * np.log1p(count), minlength=len(texts)
        )
        return _sigmoid(self.bias + weighted_sum)


def fit_classifier(examples: DataFrame) -> NgramClassifier:
    """Fit the classifier on a materialized (text, label) sample of bounded size.

    Feature selection runs in Spark and keeps every n-gram significantly associated with label 1,
    with no limit on their number. Only nonzero counts are collected, at five bytes each.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    toxic_prior = (class_counts.get(1, 0) + 0.5) / (sum(class_counts.values()) + 2)
    doc_freqs = (
        examples.mapInArrow(
            _compute_document_frequencies, "gram long, toxic double, holders long"
        )
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders"))
    )
    candidates = doc_freqs.where(F.col("toxic") > F.col("holders") * toxic_prior)
    association = _log_likelihood_ratio(toxic_prior).alias("association")
    selected = candidates.select("gram", association).where(
        F.col("association") >= _SIGNIFICANCE_THRESHOLD
    )
    ranked = selected.toArrow().sort_by(
        [("association", "descending"), ("gram", "ascending")]
    )
    grams = ranked["gram"].to_numpy()

    schema = "label int, places binary, counts binary"
    table = examples.mapInArrow(partial(_count_ngrams, grams=grams), schema).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    weights, bias = _descend(_build_inverted_index(table), table["label"].to_numpy())
    return NgramClassifier(grams[weights > 0], weights[weights > 0], bias)


def _log_likelihood_ratio(toxic_prior: float) -> Column:
    """Return the log-likelihood ratio of each n-gram's observed toxic rate against the prior."""

    def term(observed: Column, prior: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / (F.col("holders") * prior)), F.lit(0.0)
        )

    toxic_count = F.col("toxic")
    return term(toxic_count, toxic_prior) + term(
        F.col("holders") - toxic_count, 1 - toxic_prior
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a 5-gram and a word-prefix hash for each position from a word's third symbol onward.

    Features are emitted in blocks split on word boundaries, each a ragged array over all texts.
    """
    characters, bounds = to_code_points(texts)
    ends = np.flatnonzero(characters <= ord(" ")) + 1
    block_bounds = np.union1d(
        [0, len(characters)], ends[is_run_start(ends // _BLOCK_CHARACTERS)]
    )
    for start, end in pairwise(block_bounds):
        block = characters[start:end]
        grams = encode_ngrams(block)
        starts = find_word_starts(encode_symbols(block))
        lengths = np.maximum(np.diff(starts, append=len(grams)) - 2, 0)
        positions = concat_ranges(starts + 2, lengths)
        hash_sums = lengths_to_bounds(
            ngram_hashes(ngram_hashes(grams.view(np.uint64), 1), 1).view(np.int64)
        )
        prefix_hashes = hash_sums[positions + 1] - np.repeat(hash_sums[starts], lengths)
        pairs = np.column_stack([grams[positions], prefix_hashes])
        yield pairs.ravel(), 2 * np.searchsorted(positions, bounds - start)


def _compute_term_frequencies(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse term frequencies as (text index, vocabulary index, capped count) arrays."""
    index = pd.Index(vocabulary)
    matches = [_EMPTY_NGRAMS]
    for grams, bounds in _extract_ngrams(texts):
        gram_idx = index.get_indexer(grams)
        positions = np.flatnonzero(gram_idx >= 0)
        rows = np.searchsorted(bounds, positions, side="right") - 1
        matches.append(rows << 32 | gram_idx[positions])
    pairs = np.sort(np.concatenate(matches))
    run_starts = np.flatnonzero(is_run_start(pairs))
    counts = np.minimum(np.diff(run_starts, append=len(pairs)), _SATURATION)
    return pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts


def _compute_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        blocks = (pd.unique(grams) for grams, _ in _extract_ngrams(chunk["text"]))
        unique_grams = pd.unique(np.concatenate([_EMPTY_NGRAMS, *blocks]))
        row, gram_idx, _ = _compute_term_frequencies(chunk["text"], unique_grams)
        toxic_counts = np.bincount(gram_idx, chunk["label"].to_numpy()[row]).astype(
            np.float64
        )
        yield pa.record_batch(
            {
                "gram": unique_grams,
                "toxic": toxic_counts,
                "holders": np.bincount(gram_idx),
            }
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        row, gram_idx, count = _compute_term_frequencies(chunk["text"], grams)
        row_splits = np.searchsorted(row, np.arange(1, len(chunk)))
        indices, counts = (
            pa.array(
                [row_values.tobytes() for row_values in np.split(values, row_splits)],
                pa.binary(),
            )
            for values in (gram_idx.astype(np.int32), count.astype(np.uint8))
        )
        yield pa.record_batch(
            {"label": chunk["label"], "places": indices, "counts": counts}
        )


def _build_inverted_index(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a posting list of (example indices, counts) for each n-gram."""
    gram_idx = np.frombuffer(b"".join(table["places"].to_pylist()), np.int32)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8)
    lengths = pc.binary_length(table["counts"]).to_numpy()
    order = np.argsort(gram_idx, kind="stable")
    rows, counts = (
        np.repeat(np.arange(len(table), dtype=np.int32), lengths)[order],
        counts[order],
    )
    bounds = lengths_to_bounds(np.bincount(gram_idx))
    return [(rows[start:end], counts[start:end]) for start, end in pairwise(bounds)]


def _descend(
    postings: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimize elastic-net regularized log loss by coordinate descent with damped Newton steps.

    Class weights are balanced. Features are scaled by their class association, so a rare insult is
    penalized far less than a common syllable (Wang and Manning, "Baselines and bigrams", 2012).
    """
    # Add one empty pseudo-example per class to keep all values finite with no training data.
    n_toxic = labels.sum() + 0.1
    n_clean = len(labels) - labels.sum() + 1
    sample_weights = np.append(np.where(labels == 1, n_clean / n_toxic, 1), [0.1, 1])
    labels = np.append(labels, [1, 0])

    def smoothed_rate(class_indicator: np.ndarray, class_size: float) -> np.ndarray:
        doc_freqs = np.array([class_indicator[rows].sum() for rows, _ in postings])
        return doc_freqs / class_size + 1 / (n_toxic + n_clean)

    log_ratio = np.log(
        smoothed_rate(labels, n_toxic) / smoothed_rate(1 - labels, n_clean)
    )
    scale = (np.maximum(log_ratio, 0) / _MIN_ASSOCIATION_RATIO) ** 2
    weights, bias, log_odds = np.zeros(len(postings)), 0.0, np.zeros(len(labels))

    def compute_derivatives(
        rows: np.ndarray | slice, values: np.ndarray
    ) -> tuple[float, float]:
        prob = _sigmoid(log_odds[rows])
        weighted = sample_weights[rows] * values
        return (prob - labels[rows]) @ weighted, (
            prob * (1 - prob) * values
        ) @ weighted + _RIDGE

    for _ in range(_NUM_EPOCHS):
        for gram_idx, (rows, counts) in enumerate(postings):
            values = np.log1p(counts, dtype=np.float64) * scale[gram_idx]
            gradient, hessian = compute_derivatives(rows, values)
            gradient += _LASSO + _RIDGE * weights[gram_idx]
            step = max(min(-gradient / hessian, 1.0), -1.0, -weights[gram_idx])
            weights[gram_idx] += step
            log_odds[rows] += step * values
        gradient, hessian = compute_derivatives(slice(None), np.ones(len(labels)))
        step = max(min(-gradient / hessian, 1.0), -1.0)
        bias += step
        log_odds += step
    return weights * scale, float(bias)
