"""Sum-of-squares bin packing heuristic (Csirik et al., 2006)."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_NUM_PASSES = 6


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first; return each item's bin (the index of its first item) and offset.

    Each pass leaves some bins partially filled. The full bins and the fullest quarter of the
    others are closed, and the remaining items are repacked as long as that reduces the number
    of bins.
    """
    bins = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), dtype=np.int64)
    pending = np.argsort(-sizes, kind="stable")
    for _ in range(_NUM_PASSES):
        new_bins, new_offsets = pack_in_order(sizes[pending].tolist(), capacity)
        loads = np.bincount(new_bins, sizes[pending])
        if np.count_nonzero(loads) >= len(np.unique(bins[pending])):
            break
        bins[pending], offsets[pending] = pending[new_bins], new_offsets
        open_loads = np.sort(loads[(loads > 0) & (loads < capacity)])
        if not len(open_loads):
            break
        pending = pending[loads[new_bins] < open_loads[len(open_loads) * 3 // 4]]
    return bins, offsets


def pack_in_order(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run one packing pass in input order, returning bins and offsets as in `pack_sizes`.

    Let N(g) be the number of open bins with a gap (remaining capacity) of g. Each item is placed to
    minimize the sum of N(g) squared. This keeps gaps of all sizes available, so later items can fit
    exactly. Ties go to the smallest gap, and a new bin counts as the largest.
    """
    gap_counts = np.zeros(capacity + 1)
    # Change in the sum from adding or removing a bin with each gap. Full and empty bins don't count.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0] = remove_cost[capacity] = 0

    def update_gap_count(gap: int, delta: int) -> None:
        gap_counts[gap] += delta
        add_cost[gap] = 2 * gap_counts[gap] + 1
        remove_cost[gap] = 1 - 2 * gap_counts[gap] if gap_counts[gap] else np.inf

    bins_by_gap = defaultdict(list)
    bins, offsets = np.empty((2, len(sizes)), dtype=np.int64)
    for item, size in enumerate(sizes):
        gap = size + int(
            (remove_cost[size:] + add_cost[: capacity + 1 - size]).argmin()
        )
        if gap == capacity:
            bins[item] = item
        else:
            bins[item] = bins_by_gap[gap].pop()
            update_gap_count(gap, -1)
        if gap > size:
            bins_by_gap[gap - size].append(bins[item])
            update_gap_count(gap - size, 1)
        offsets[item] = capacity - gap
    return bins, offsets
