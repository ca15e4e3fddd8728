"""Bin packing of one shard by bin completion (Korf, AAAI 2002), with best-fit solutions as incumbents."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack items in decreasing size order, placing each in the fullest bin it fits in."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(open_bins, (size, 0))
        if pos == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(pos)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Each item over half the capacity needs its own bin. Space there that smaller items cannot fill counts as waste.
    """
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = unplaced = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            unplaced += small_sizes.pop()
        waste += max(free_space - unplaced, 0)
        unplaced = max(unplaced - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[list[int]]:
    """Pack items using branch and bound. The result is optimal unless ``max_steps`` is exhausted."""
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    """Depth-first search with one bin per level.

    A completion's items are removed from ``stock`` while its branch is being explored.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(sizes)
        self.stock = Counter(sizes)
        self.in_stock = sorted(self.stock)
        self.stock_bits = sum(1 << size for size in self.in_stock)
        self.wasted = 0
        self.best = best_fit_decreasing(sizes, capacity)
        self.floor = lower_bound(sizes, capacity)

    def run(self) -> list[list[int]]:
        bins: list[list[int]] = []
        stack = [self._fillings()]
        best_fit_depth = len(self.best) // 2
        while stack and len(self.best) > self.floor and self.steps_left > 0:
            del bins[len(stack) - 1 :]
            completion = next(stack[-1], None)
            if completion is None:
                stack.pop()
                continue
            bins.append(completion)
            # Complete the partial packing with best fit each time the search covers half the remaining depth.
            if len(bins) > best_fit_depth or not self.in_stock:
                self.best = min(
                    self.best,
                    bins + best_fit_decreasing(self.stock.elements(), self.capacity),
                    key=len,
                )
                best_fit_depth = (len(bins) + len(self.best)) // 2
            if self.in_stock:
                stack.append(self._fillings())
        return self.best

    def _fillings(self) -> Iterator[list[int]]:
        """Yield undominated completions of the largest item's bin that could beat the incumbent, fullest first."""
        largest = self.in_stock[-1]
        self._take(largest, 1)
        for waste in range(self.capacity - largest + 1):
            if (
                self.total + self.wasted + waste > (len(self.best) - 1) * self.capacity
                or self.steps_left <= 0
            ):
                break
            target = self.capacity - largest - waste
            self.wasted += waste
            for count in range(target // self.in_stock[0] + 1 if self.in_stock else 1):
                for subset in self._subsets(target, count, largest):
                    if not self._dominated(subset, waste):
                        yield [largest, *subset]
            self.wasted -= waste
        self._put_back(largest, 1)

    def _subsets(self, target: int, count: int, max_size: int) -> Iterator[list[int]]:
        """Yield each subset of exactly ``count`` items, none larger than ``max_size``, that sums to ``target``."""
        self.steps_left -= 1
        if count == 0 or not self.in_stock:
            if count == target == 0:
                yield []
            return
        start = bisect_left(self.in_stock, target / count)
        end = bisect_right(
            self.in_stock, min(max_size, target - (count - 1) * self.in_stock[0])
        )
        for size in reversed(self.in_stock[start:end]):
            for copies in range(min(self.stock[size], count, target // size), 0, -1):
                if self.steps_left <= 0:
                    return
                self._take(size, copies)
                for rest in self._subsets(
                    target - size * copies, count - copies, size - 1
                ):
                    yield [size] * copies + rest
                self._put_back(size, copies)

    def _dominated(self, subset: list[int], waste: int) -> bool:
        """Check whether one remaining item could be added, or replace items in ``subset`` without adding waste."""
        # Subset-sum bitsets: bit n is set if some of the items sum to n.
        subset_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        dominating_sizes = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_sizes |= (subset_sums | 1) << gain
        return bool(dominating_sizes & self.stock_bits)

    def _take(self, size: int, count: int) -> None:
        self.stock[size] -= count
        if not self.stock[size]:
            del self.in_stock[bisect_left(self.in_stock, size)]
            self.stock_bits ^= 1 << size

    def _put_back(self, size: int, count: int) -> None:
        if not self.stock[size]:
            insort(self.in_stock, size)
            self.stock_bits ^= 1 << size
        self.stock[size] += count
