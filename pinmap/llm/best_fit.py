"""Best-fit-decreasing bin packing over a histogram of item sizes.

Best fit assigns an item to the bin with the least remaining capacity that can hold it. That bin
stays the best fit for items of the same size while they fit, so a run of equal items is placed in
one step. The cost depends on the number of distinct sizes and bins, not the number of items.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]
# Run-length encoded bin assignments: (bin id, item count) pairs in histogram order.
Runs = list[tuple[int, int]]


def pack_bins(histogram: Histogram, capacity: int) -> Runs:
    """Pack items into bins of `capacity` using best fit. Each oversized item gets its own bin."""
    num_oversized = sum(count for size, count in histogram if size > capacity)
    within_capacity = [(size, count) for size, count in histogram if size <= capacity]
    return _prepend_singleton_bins(
        num_oversized, _pack_best_fit(within_capacity, repeat(capacity))
    )


def pack_bins_evenly(histogram: Histogram, num_bins: int) -> Runs:
    """Balance items across `num_bins` bins by searching for the minimum capacity best fit needs.

    An item larger than the average bin load gets its own bin, and the rest are rebalanced. As many
    bins as possible are then shrunk by one unit, so the slack does not all end up in the last bin.
    """
    remaining = list(histogram)
    total_size = sum(size * count for size, count in histogram)
    num_singletons = 0
    while remaining and remaining[0][0] * (num_bins - num_singletons) > total_size:
        size, count = remaining.pop(0)
        total_size = total_size - size * count
        num_singletons = num_singletons + count
    num_shared = num_bins - num_singletons

    def try_pack(capacity: int, num_full_size: int) -> Runs | None:
        return _pack_best_fit(
            remaining,
            [capacity] * num_full_size + [capacity - 1] * (num_shared - num_full_size),
        )

    min_capacity, step = -(-total_size // num_shared), 1
    while try_pack(min_capacity + step - 1, num_shared) is None:
        min_capacity, step = min_capacity + step, 2 * step
    candidates = range(min_capacity, min_capacity + step - 1)
    min_capacity += bisect_left(
        candidates, True, key=lambda capacity: bool(try_pack(capacity, num_shared))
    )
    num_full_size = bisect_left(
        range(num_shared), True, key=lambda n: bool(try_pack(min_capacity, n))
    )
    return _prepend_singleton_bins(
        num_singletons, try_pack(min_capacity, num_full_size)
    )


def _prepend_singleton_bins(num_singletons: int, runs: Runs) -> Runs:
    return [
        *zip(range(num_singletons), repeat(1)),
        *((bin_id + num_singletons, count) for bin_id, count in runs),
    ]


def _pack_best_fit(histogram: Histogram, capacities: Iterable[int]) -> Runs | None:
    """Pack items, opening bins of the given capacities on demand. Return None if packing fails."""
    unopened_bins = enumerate(capacities)
    open_bins = BinCapacityTreap()
    runs = []
    for size, count in histogram:
        while count:
            if best_bin := open_bins.pop_tightest(size):
                free_space, bin_id = best_bin
            else:
                bin_id, free_space = next(unopened_bins, (None, -1))
                if free_space < size:
                    return None
            num_packed = min(count, free_space // size) if size else count
            runs.append((bin_id, num_packed))
            open_bins.add(free_space - num_packed * size, bin_id)
            count -= num_packed
    return runs


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class BinCapacityTreap:
    """A treap (randomized binary search tree) of open bins, keyed by (free space, bin id)."""

    def __init__(self):
        self._root, self._random = None, random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge_treaps(
            _merge_treaps(left, _Node((free_space, bin_id), self._random.random())),
            right,
        )

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its (free space, bin id), if any."""
        node, best_key = self._root, None
        while node:
            node, best_key = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_key)
            )
        if best_key:
            self._root = _remove_node(self._root, best_key)
        return best_key


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right


def _remove_node(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key == node.key:
        return _merge_treaps(node.left, node.right)
    if key < node.key:
        node.left = _remove_node(node.left, key)
    else:
        node.right = _remove_node(node.right, key)
    return node
