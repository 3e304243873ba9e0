"""Character 5-gram language model trained on the words in the corpus.

Each n-gram is packed into one integer, with its last symbol in the lowest bits. Any non-letter is
a word boundary and resets the context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import (
    TokenizedTexts,
    lengths_to_bounds,
    iter_chunks,
    split_words,
)
from watchfloor.llm.corpus import text_or_empty

BOUNDARY = 1

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
# A task flushes its partial counts once it has accumulated this many distinct n-grams.
_NGRAMS_PER_BATCH = 1 << 19
# Pseudo-count weight of the next lower order, and the base probability of an unseen symbol.
_SMOOTHING = 1.0
_UNSEEN_PROBABILITY = 1e-2
# A prefix or suffix is rare if it starts or ends a word in under this fraction of its occurrences.
_RARE_THRESHOLD = 0.01
# Matches all-Latin or all-non-Latin words, with optional surrounding punctuation.
_PLAIN_WORD = r"^\pP?(?:\p{Latin}+|[^\PL\p{Latin}]+)\pP*$"


def _bit_mask(num_symbols: int | np.ndarray) -> int | np.ndarray:
    return (1 << num_symbols * _SYMBOL_BITS) - 1


def _pack_boundaries(count: int) -> int:
    return _bit_mask(count) // _bit_mask(1) * BOUNDARY


WORD_START = _pack_boundaries(_NGRAM_ORDER - 1)
# The n-gram produced by consecutive boundaries; it contains no letters.
BOUNDARY_NGRAM = _pack_boundaries(_NGRAM_ORDER)


@dataclass(frozen=True)
class CharacterModel:
    """Corpus counts of every n-gram and context, each stored under a unique key."""

    keys: np.ndarray
    counts: np.ndarray

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        # Missing keys map to index -1, which selects the appended zero.
        return pd.Index(self.keys), np.append(self.counts, np.float32(0))

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus count of each n-gram or context."""
        index, counts = self._table
        return counts[index.get_indexer(keys)]

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol given its context."""
        codes, unique_grams = pd.factorize(grams)
        prob = np.full(len(unique_grams), _UNSEEN_PROBABILITY)
        keys = np.array(list(_keys_by_order(unique_grams)))
        for gram_count, context_count in self.count(keys.ravel()).reshape(keys.shape):
            prob = (gram_count + _SMOOTHING * prob) / (context_count + _SMOOTHING)
        return np.where(unique_grams == BOUNDARY_NGRAM, 0, -np.log(prob))[codes]

    def may_continue(self, words: TokenizedTexts) -> np.ndarray:
        """Flag words that may be a continuation of the previous word, ignoring text boundaries.

        A word qualifies if its prefix or the previous word's suffix is rare, and the letters at
        the split (up to two on each side) occur together in some word of the corpus.
        """
        characters, bounds = to_code_points(words.vocabulary)
        grams = encode_ngrams(characters)
        breaks = np.flatnonzero(encode_symbols(characters) == BOUNDARY)
        starts, ends = bounds[:-1], bounds[1:] - 1
        prefix_len = np.minimum(
            breaks[np.searchsorted(breaks, starts)] - starts, _NGRAM_ORDER - 1
        )
        run_lengths = np.diff(breaks, prepend=-1) - 1
        suffix_len = np.minimum(
            run_lengths[np.searchsorted(breaks, ends)], _NGRAM_ORDER - 1
        )

        prefix = grams[starts + prefix_len - 1] & _bit_mask(prefix_len)
        suffix = grams[ends - 1] & _bit_mask(suffix_len)
        start_grams = grams[starts + np.minimum(prefix_len, _NGRAM_ORDER - 2)]
        has_rare_prefix = self.count(start_grams) < _RARE_THRESHOLD * self.count(prefix)
        has_rare_suffix = self.count(grams[ends]) < _RARE_THRESHOLD * self.count(suffix)

        left, right = np.roll(words.ids, 1), words.ids
        is_candidate = (
            (has_rare_suffix[left] | has_rare_prefix[right])
            & (suffix_len > 0)[left]
            & (prefix_len > 0)[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        width = np.minimum(prefix_len[right], 2)
        before = suffix[left] & _bit_mask(2)
        after = grams[starts[right] + width - 1] & _bit_mask(width)
        is_candidate[np.flatnonzero(is_candidate)] = (
            self.count(before << width * _SYMBOL_BITS | after) > 0
        )
        return is_candidate


def train_character_model(documents: DataFrame) -> CharacterModel:
    """Train on the unobfuscated words in `text`, collecting only per-key totals to the driver.

    The first shuffle carries only full-order n-grams. Lower-order n-gram and context counts are
    derived from the aggregated result.
    """
    texts = documents.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    counts = (
        texts.mapInArrow(_count_ngrams, "gram long, count double")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(_count_keys, "key long, count double")
    )
    totals = (
        counts.groupBy("key").agg(F.sum("count").cast("float").alias("count")).toArrow()
    )
    return CharacterModel(totals["key"].to_numpy(), totals["count"].to_numpy())


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a ragged array of code points, terminating each with a line feed."""
    lines = "\n".join([*strings.to_numpy(zero_copy_only=False), ""])
    lengths = pc.utf8_length(strings).to_numpy() + 1
    return np.frombuffer(lines.encode("utf-32-le"), "<i4"), lengths_to_bounds(lengths)


def encode_symbols(characters: np.ndarray) -> np.ndarray:
    """Map code points to model symbols; letters at or above 2048 share 2048 hash buckets."""
    bucketed = np.where(characters < 2048, characters, 2048 | characters & 2047)
    return np.where(
        np.strings.isalpha(characters.view("<U1")), bucketed, BOUNDARY
    ).astype(np.int64)


def advance(context: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Append each symbol to its context and return the resulting n-grams and next contexts."""
    grams = context << _SYMBOL_BITS | symbols
    return grams, np.where(
        symbols == BOUNDARY, WORD_START, grams & _bit_mask(_NGRAM_ORDER - 1)
    )


def find_word_starts(symbols: np.ndarray) -> np.ndarray:
    """Return the positions that follow a boundary. The input must end with a boundary."""
    return np.flatnonzero(np.roll(symbols, 1) == BOUNDARY)


def encode_ngrams(characters: np.ndarray) -> np.ndarray:
    """Return the packed n-gram ending at each character. The input must end with a boundary."""
    symbols = encode_symbols(characters)
    grams, starts = symbols, find_word_starts(symbols)
    for context_len in range(1, _NGRAM_ORDER):
        grams = np.roll(grams, 1)
        grams[starts] = _pack_boundaries(context_len)
        grams <<= _SYMBOL_BITS
        grams |= symbols
    return grams


def _keys_by_order(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (suffix, context) keys of the n-grams for each order, starting with unigrams.

    A context key has its last symbol zeroed. No symbol is zero, so keys never collide.
    """
    for order in range(1, _NGRAM_ORDER + 1):
        suffix = grams & _bit_mask(order)
        yield suffix, suffix & ~_bit_mask(1)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(codes, counts).astype(np.float64)


def _emit_key_counts(grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for keys in chain.from_iterable(_keys_by_order(grams)):
        unique_keys, totals = _sum_by_key(keys, counts)
        yield pa.record_batch({"key": unique_keys, "count": totals})


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _emit_key_counts(batch["gram"].to_numpy(), batch["count"].to_numpy())


def _filter_word_ngrams(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    is_word_gram = (counts > 0) & (grams != BOUNDARY_NGRAM)
    return pa.record_batch({"gram": grams[is_word_gram], "count": counts[is_word_gram]})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = np.empty(0, dtype=np.int64)
    counts = np.empty(0)
    for chunk in iter_chunks(batches):
        words = split_words(pc.utf8_lower(chunk["text"]))
        characters, bounds = to_code_points(words.vocabulary)

        # Exclude obfuscated words from training: embedded symbols, mixed scripts, tripled letters.
        is_plain = np.array(pc.match_substring_regex(words.vocabulary, _PLAIN_WORD))
        is_repeat = characters[1:] == characters[:-1]
        triple_starts = np.flatnonzero(is_repeat[1:] & is_repeat[:-1])
        is_plain[np.searchsorted(bounds, triple_starts, side="right") - 1] = False
        word_counts = np.bincount(words.ids, minlength=len(is_plain)) * is_plain

        grams, counts = _sum_by_key(
            np.append(grams, encode_ngrams(characters)),
            np.append(counts, np.repeat(word_counts, np.diff(bounds))),
        )
        if len(grams) >= _NGRAMS_PER_BATCH:
            yield _filter_word_ngrams(grams, counts)
            grams, counts = grams[:0], counts[:0]
    yield _filter_word_ngrams(grams, counts)
