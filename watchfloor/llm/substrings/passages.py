"""Split texts into overlapping passages so that identical word windows get the same anchor.

A window's anchor is its minimizer, the smallest hash among its n-grams, so it depends only on the
window itself. Consecutive windows usually share that n-gram and are merged into one passage.
Within a passage, the n-gram has a different offset in each window, so the windows are distinct.
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003.)
"""

from typing import NamedTuple

import numpy as np

from watchfloor.llm.arrays import (
    TokenizedTexts,
    ngram_hashes,
    concat_ranges,
    is_run_start,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Passages(NamedTuple):
    """Parallel arrays of each passage's source row, start offset, length and anchor hash.

    `first` is an offset into the flattened words of all rows.
    """

    row: np.ndarray
    first: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def split_passages(words: TokenizedTexts, window: int) -> Passages:
    """Split texts so that every window of `window` words falls in exactly one passage."""
    # N-grams a third of the window long rarely repeat by chance, yet only about one in twelve
    # becomes an anchor.
    ngram_size = -(-window // 3)
    hashes = ngram_hashes(words.vocabulary_hashes()[words.ids], ngram_size)
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    anchor_positions = (
        _sliding_minimum(sort_keys, window - ngram_size + 1)[window_starts]
        & _POSITION_MASK
    )
    first_windows = np.flatnonzero(is_run_start(anchor_positions))
    passage_starts = window_starts[first_windows]
    return Passages(
        row=np.searchsorted(words.bounds, passage_starts, side="right") - 1,
        first=passage_starts,
        length=np.diff(first_windows, append=len(window_starts)) + window - 1,
        anchor=hashes[anchor_positions[first_windows]].view(np.int64),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
