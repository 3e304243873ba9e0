"""Ragged arrays and words as flat numpy arrays, for the work inside one task.

A ragged array is its items laid end to end, and `bounds`: row i is items[bounds[i]:bounds[i + 1]].
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 2 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each pair, laid end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), dtype=bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Runs of whole texts of about 2 MB, so that memory follows the longest text, not the batch."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        is_run_start(lengths_to_bounds(sizes)[:-1] // _CHUNK_BYTES)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, cut by the `chunk_slices` of their column `text`."""
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            yield batch[rows]
        # Workers live on between tasks, and Arrow's allocator would keep its peak for good.
        pa.default_memory_pool().release_unused()


class TokenizedTexts(NamedTuple):
    """The words of some texts, as a ragged array of `ids` into their `vocabulary`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def texts(self) -> pa.Array:
        """Each row's words, joined by one space."""
        rows = pa.LargeListArray.from_arrays(
            self.bounds, self.vocabulary.take(self.ids)
        )
        return pc.binary_join(rows, pa.scalar(" ", self.vocabulary.type))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts that aren't null at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(pa.array(is_word)).dictionary_encode()
    bounds = lengths_to_bounds(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive hashes, by its first place."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, dtype=np.uint64)
    for step in range(width):
        combined += hashes[step : step + count]
        combined *= _GOLDEN_RATIO
        combined ^= combined >> np.uint64(32)
    return combined
