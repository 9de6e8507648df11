"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# (total size, item indexes)
Window = tuple[int, list[int]]


def fit_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most ``capacity``, and return each window's item indexes.

    Item sizes must be between 1 and ``capacity``. The window count starts at its lower bound and, whenever a window
    exceeds capacity, grows by enough to hold the overflow.
    """
    n_windows = math.ceil(sum(sizes) / capacity)
    while True:
        windows = partition_balanced(sizes, n_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        n_windows += math.ceil(overflow / capacity)


def partition_balanced(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Split items into at most ``n_windows`` windows of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest imbalance (maximum load
    minus minimum load) are merged repeatedly until one remains. Each partition is stored as a heap of its
    non-empty windows, so the cost of a merge scales with the smaller side.
    """
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(queue)
    while len(queue) > 1:
        (_, tie_breaker, first_max, first), (_, _, second_max, second) = heappop(
            queue
        ), heappop(queue)
        smaller, merged = sorted((first, second), key=len)
        max_load = max(
            first_max, second_max, _merge_partitions(merged, smaller, n_windows)
        )
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heappush(queue, (min_load - max_load, tie_breaker, max_load, merged))
    return queue[0][-1] if queue else []


def _merge_partitions(
    heap: list[Window], other_windows: list[Window], n_windows: int
) -> int:
    """Merge ``other_windows`` into ``heap`` in place, pairing the largest loads with the smallest.

    Returns the maximum load among the merged windows.
    """
    n_empty = n_windows - len(heap)
    least_loaded = [
        (0, []) if index < n_empty else heappop(heap)
        for index in range(len(other_windows))
    ]
    max_load = 0
    for (load, items), (other_load, other_items) in zip(
        least_loaded, sorted(other_windows, reverse=True)
    ):
        items.extend(other_items)
        heappush(heap, (load + other_load, items))
        max_load = max(max_load, load + other_load)
    return max_load
