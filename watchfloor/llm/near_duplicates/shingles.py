"""Task-level near-duplicate detection: sketch texts and link similar texts within a group."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchfloor.llm.arrays import (
    TokenizedTexts,
    lengths_to_bounds,
    ngram_hashes,
    iter_chunks,
    row_indices,
    concat_ranges,
    split_words,
    is_run_start,
)
from watchfloor.llm.near_duplicates.set_sketch import REGISTER_DTYPE, SetSketch

# At this cutoff, a true match is pruned before verification with a probability of about 1e-8.
_MAX_EVIDENCE = 16.0


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if the Jaccard similarity of their `shingle_words`-grams is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75
    sketch: SetSketch = SetSketch()


def sketch_texts(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with its shingle count (`n_shingles`) and sketch (`registers`)."""
    for chunk in iter_chunks(batches):
        hashes, bounds = _hashed_shingle_sets(chunk["text"], similarity.shingle_words)
        registers = [row.tobytes() for row in similarity.sketch.of(hashes, bounds)]
        yield (
            chunk.drop_columns("text")
            .append_column("n_shingles", pa.array(np.diff(bounds)))
            .append_column("registers", pa.array(registers, pa.binary()))
        )


def count_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Yield each hashed shingle's partial document frequency and one `node` that contains it."""
    for chunk in iter_chunks(batches):
        hashes, bounds = _hashed_shingle_sets(chunk["text"], similarity.shingle_words)
        signed_hashes = hashes.view(np.int64)
        shingles, first_idx, doc_counts = np.unique(
            signed_hashes, return_index=True, return_counts=True
        )
        node = chunk["node"].take(row_indices(bounds)[first_idx])
        yield pa.record_batch(
            {"shingle": shingles, "holders": doc_counts, "node": node}
        )


def link_similar_texts(group: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return a minimal set of edges (a, b) connecting `component` values that have similar texts.

    Candidate pairs must share an LSH band and pass the sketch likelihood test before they are
    verified on the exact shingle sets. Pairs that are already connected are skipped.
    """
    sketch = similarity.sketch
    threshold = similarity.percent / 100
    registers = np.frombuffer(b"".join(group["registers"].to_pylist()), REGISTER_DTYPE)
    registers = registers.reshape(len(group), -1)
    sizes = group["n_shingles"].to_numpy()
    initial_labels = group["component"].to_numpy()
    labels = initial_labels.copy()
    get_exact_sets = cache(
        lambda: _exact_shingle_sets(
            group["text"].combine_chunks(), similarity.shingle_words
        )
    )

    for row in range(len(group) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        candidates = candidates[
            sketch.share_band(registers[row], registers[candidates])
        ]
        if not len(candidates):
            continue
        _, evidence = sketch.estimate(
            registers[row],
            sizes[row],
            registers[candidates],
            sizes[candidates],
            threshold,
        )
        candidates = candidates[evidence <= _MAX_EVIDENCE]
        if not len(candidates):
            continue
        intersection, union = _intersection_and_union_sizes(
            *get_exact_sets(), row, candidates
        )
        matched_labels = labels[
            [row, *candidates[100 * intersection >= similarity.percent * union]]
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table(
        {
            "a": initial_labels[initial_labels != labels],
            "b": labels[initial_labels != labels],
        }
    )


def _pad_for_shingles(
    values: np.ndarray, words: TokenizedTexts, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad each text's values and return them with a ragged array of shingle start offsets.

    The padding completes the single shingle of a text that is shorter than `width`.
    """
    lengths = np.diff(words.bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], width - 1), 0)
    return (
        padded,
        concat_ranges(lengths_to_bounds(lengths + width - 1)[:-1], counts),
        lengths_to_bounds(counts),
    )


def _deduplicate_per_row(
    items: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(bounds.tolist()):
        items[start:end].sort()
    is_first = is_run_start(items) | is_run_start(row_indices(bounds))
    return items[is_first], lengths_to_bounds(is_first)[bounds]


def _hashed_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes, starts, bounds = _pad_for_shingles(
        words.vocabulary_hashes()[words.ids], words, width
    )
    return _deduplicate_per_row(ngram_hashes(hashes, width)[starts], bounds)


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set, dictionary-encoded to avoid hash collisions."""
    words = split_words(pc.ascii_lower(texts))
    ids, starts, bounds = _pad_for_shingles(words.ids + 1, words, width)
    shingles = np.lib.stride_tricks.sliding_window_view(ids, width)[starts]
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(width * ids.itemsize), len(starts), [None, pa.py_buffer(shingles)]
    )
    return _deduplicate_per_row(
        shingle_bytes.dictionary_encode().indices.to_numpy().copy(), bounds
    )


def _intersection_and_union_sizes(
    shingles: np.ndarray, bounds: np.ndarray, row: int, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the set at `row` with each candidate set."""
    sizes = np.diff(bounds)
    in_row = np.zeros(len(shingles), dtype=bool)
    in_row[shingles[bounds[row] : bounds[row + 1]]] = True
    matches = in_row[shingles[concat_ranges(bounds[candidates], sizes[candidates])]]
    intersection = np.add.reduceat(
        matches, lengths_to_bounds(sizes[candidates])[:-1], dtype=np.int64
    )
    return intersection, sizes[row] + sizes[candidates] - intersection
