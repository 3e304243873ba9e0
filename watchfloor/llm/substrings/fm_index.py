"""FM-index for a single shard. All operations are vectorized over an array of queries.

(Ferragina and Manzini, 2000; Ohlebusch, Gog and Kügel, "Computing matching statistics and
maximal exact matches on compressed full-text indexes", 2010.)
"""

import numpy as np

from watchfloor.llm.arrays import lengths_to_bounds, is_run_start

_SEPARATOR = 0
_LEAF = -1


class WaveletTree:
    """Wavelet tree for rank queries, using space close to the sequence's entropy.

    Each node splits its symbol range into two halves of similar total frequency, so frequent
    symbols have leaves near the root. All node bitmaps are stored in one packed bit vector.
    """

    def __init__(self, symbols: np.ndarray, cum_counts: np.ndarray) -> None:
        """Build the tree, where `cum_counts[s]` is the number of symbols less than s.

        The alphabet must be zero-based and have at least two symbols.
        """
        start = np.array([0])
        end = np.array([len(cum_counts) - 1])
        bits, sizes, splits, children = [], [], [], []
        num_nodes = 1
        while len(start):
            midpoint = (cum_counts[start] + cum_counts[end]) // 2
            split = np.searchsorted(cum_counts, midpoint).clip(start + 1, end - 1)
            sizes.append(cum_counts[end] - cum_counts[start])
            splits.append(split)
            bits.append(symbols >= np.repeat(split, sizes[-1]))

            start = np.concatenate([start, split])
            end = np.concatenate([split, end])
            is_internal = end - start > 1
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T
            )
            num_nodes += is_internal.sum()
            partitioned = np.concatenate([symbols[~bits[-1]], symbols[bits[-1]]])
            symbols = partitioned[
                np.repeat(is_internal, cum_counts[end] - cum_counts[start])
            ]
            start, end = start[is_internal], end[is_internal]

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_block = lengths_to_bounds(np.bitwise_count(self._blocks))
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()
        self._offset = lengths_to_bounds(np.concatenate(sizes))[:-1]
        self._ones_before_node = self._ones_before(self._offset)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = np.empty(len(positions), dtype=np.int64)
        pending, node = np.arange(len(positions)), np.zeros(
            len(positions), dtype=np.int64
        )
        while len(pending):
            goes_right = symbols >= self._split[node]
            ones = (
                self._ones_before(self._offset[node] + positions)
                - self._ones_before_node[node]
            )
            positions = np.where(goes_right, ones, positions - ones)
            node = self._child[2 * node + goes_right]
            internal = np.flatnonzero(node != _LEAF)
            if len(internal) < len(pending):
                ranks[pending] = positions
                pending, node, symbols, positions = (
                    x[internal] for x in (pending, node, symbols, positions)
                )
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        lower_bits = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones_before_block[block] + np.bitwise_count(
            self._blocks[block] & lower_bits
        )


class FMIndex:
    """FM-index over a ragged array of zero-based symbols with at least one non-empty row.

    Matches never span rows. The index stores the Burrows-Wheeler transform in a wavelet tree and
    the longest common prefix (LCP) array, but not the text or its suffix array.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], _SEPARATOR)
        suffixes, self._common = _build_suffix_array(text)
        self._size = len(text)
        self._smaller = lengths_to_bounds(np.bincount(text))
        self._transform = WaveletTree(text[suffixes - 1], self._smaller)
        self._previous_lower = _nearest_smaller_indices(self._common, -1)
        self._next_lower = _nearest_smaller_indices(self._common, 1)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest sufficiently frequent match starting at each position.

        `min_counts` is the required occurrence count per row. Symbols must be in the index's
        alphabet. Rows are scanned right to left, extending each match by backward search. When a
        match cannot be extended, it is truncated on the right until it has more occurrences.
        """
        lengths = np.zeros(len(symbols), dtype=np.int64)
        rows = np.flatnonzero(np.diff(bounds))
        pos = bounds[rows + 1] - 1
        low, high, length = (np.full(len(rows), value) for value in (0, self._size, 0))
        while len(rows):
            next_low, next_high = self._prepend(symbols[pos] + 1, low, high)
            can_extend = next_high - next_low >= min_counts[rows]
            must_shorten = ~can_extend & (length > 0)
            low, high = np.where(can_extend, next_low, low), np.where(
                can_extend, next_high, high
            )
            length += can_extend
            low[must_shorten], high[must_shorten], length[must_shorten] = self._shorten(
                low[must_shorten], high[must_shorten]
            )
            lengths[pos] = length
            pos -= ~must_shorten
            active = pos >= bounds[rows]
            rows, pos, low, high, length = (
                x[active] for x in (rows, pos, low, high, length)
            )
        return lengths

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        ranks = self._transform.rank(np.tile(symbols, 2), np.concatenate([low, high]))
        return self._smaller[symbols] + ranks.reshape(2, -1)

    def _shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        boundary = np.where(self._common[low] > self._common[high], low, high)
        return (
            self._previous_lower[boundary],
            self._next_lower[boundary],
            self._common[boundary],
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its LCP array by prefix doubling.

    Each separator is treated as a distinct symbol. The LCP array is padded with -1 at both ends.
    """
    size = len(text)
    suffixes, tied = np.arange(size), np.arange(size)
    keys = np.where(text == _SEPARATOR, suffixes - size, text)
    rank = np.empty(size, dtype=np.int32)
    ranks_by_level = []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = is_run_start(keys[order])
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        width = 1 << len(ranks_by_level)
        ranks_by_level.append(rank.copy())
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * size + rank[suffixes[tied] + width]
        )

    lcp = np.zeros(size - 1, dtype=np.min_scalar_type(-width - 1))
    for level, rank in reversed(list(enumerate(ranks_by_level[:-1]))):
        equal = rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]
        lcp += equal.astype(lcp.dtype) << level
    return suffixes, np.pad(lcp, 1, constant_values=-1)


def _nearest_smaller_indices(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of the nearest smaller value in `direction` for each interior position."""
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending):
        pending = pending[values[nearest[pending]] >= values[pending]]
        nearest[pending] = nearest[nearest[pending]]
    return nearest
