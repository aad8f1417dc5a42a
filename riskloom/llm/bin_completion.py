"""Bin completion (Korf, 2002): pack one shard's items by branch and bound over whole bins."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size, 0))
        remaining, bin_idx = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_idx))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute the Martello and Toth (1990) lower bound on the number of bins."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_sizes = np.cumsum(counts * np.arange(capacity + 1))
    thresholds = np.arange(1, capacity // 2 + 1)
    dedicated_bins = cum_counts[-1] - cum_counts[capacity - thresholds]
    shared_bins = -(
        (cum_sizes[thresholds - 1] - cum_sizes[capacity - thresholds]) // capacity
    )
    return int(
        np.max(
            dedicated_bins + shared_bins,
            initial=cum_counts[-1] - cum_counts[capacity // 2],
        )
    )


class _SearchState:
    """Tracks the unpacked items and the remaining search step budget."""

    def __init__(self, sizes: Sequence[int], steps: int):
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.steps = steps

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def fillings(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bin completions for the largest item, in order of increasing waste."""
        largest = self.sizes[-1]
        for waste in range(min(max_waste, capacity - largest) + 1):
            for completion in self._extend(
                [largest], capacity - largest - waste, largest
            ):
                if not self._dominated(completion, waste):
                    yield completion
                    if not waste and len(completion) <= 2:
                        return

    def _extend(self, partial_bin: Bin, target: int, max_size: int) -> Iterator[Bin]:
        """Yield ``partial_bin`` extended with items up to ``max_size`` that sum to ``target``."""
        self.steps -= 1
        if not target:
            yield partial_bin
        elif target <= max_size and self.counts[target] > partial_bin.count(target):
            yield [*partial_bin, target]
        for idx in reversed(
            range(bisect_right(self.sizes, min(target - self.sizes[0], max_size)))
        ):
            size = self.sizes[idx]
            if self.steps < 0 or -(target // -size) * self.sizes[0] > target:
                return
            for n in range(
                min(self.counts[size] - partial_bin.count(size), target // size), 0, -1
            ):
                remaining, self.steps = target - n * size, self.steps - 1
                if not 0 < remaining < self.sizes[0]:
                    yield from self._extend(
                        partial_bin + [size] * n, remaining, size - 1
                    )

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether one excluded item could replace some added items with no extra waste."""
        item_sizes, subset_sums = set(), set()
        for size in completion[1:]:
            subset_sums |= {total + size for total in item_sizes | subset_sums}
            item_sizes.add(size)
        ranges = [(size + 1, size + waste) for size in (0, *item_sizes)]
        ranges += [(total, total + waste) for total in subset_sums]
        return any(
            self.counts[size] > completion.count(size)
            for low, high in ranges
            for size in self.sizes[
                bisect_left(self.sizes, low) : bisect_right(self.sizes, high)
            ]
        )


def bin_completion(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps``.

    Best-fit decreasing provides the initial incumbent. A branch is pruned when it wastes too much
    space to use fewer bins than the incumbent. If the step budget is exhausted, best-fit
    decreasing completes the current branch; otherwise the result is optimal.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    if len(incumbent) == lower_bound:
        return incumbent
    state, path = _SearchState(sizes, max_steps), []
    waste_budget = (len(incumbent) - 1) * capacity - sum(sizes)
    branches = [state.fillings(capacity, waste_budget)]
    while branches and len(incumbent) > lower_bound:
        completion = next(branches[-1], None)
        if state.steps < 0:
            fallback = path + best_fit_decreasing(
                list(state.counts.elements()), capacity
            )
            return min(incumbent, fallback, key=len)
        if completion is None or capacity - sum(completion) > waste_budget:
            branches.pop()
            if path:
                waste_budget += capacity - sum(path[-1])
                state.put_back(path.pop())
            continue
        path.append(completion)
        state.take(completion)
        waste_budget -= capacity - sum(completion)
        if state.sizes:
            branches.append(state.fillings(capacity, waste_budget))
        else:
            waste_budget -= (len(incumbent) - len(path)) * capacity
            incumbent = list(path)
            branches.append(iter(()))
    return incumbent
