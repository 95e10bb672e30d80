"""Bin packing of sequence lengths using bin completion (Korf), initialized with best-fit decreasing."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        insort(open_bins, (free_space - length, bin_index))
    return list(map(tuple, bins))


def _waste_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, assuming short items can be split across bins.

    Free space next to a long item counts as waste if no remaining short item fits into it.
    """
    short_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while short_lengths and short_lengths[-1] <= free_space:
            carry += short_lengths.pop()
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(lengths) + waste) // capacity)


def _slot_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, measuring capacity in slots the size of a short item.

    A long item uses every slot that does not fit into its bin's remaining space.
    """
    distinct, counts = np.unique(np.array(lengths, np.int64), return_counts=True)
    is_long, bound = 2 * distinct > capacity, 0
    for slot_size in distinct[~is_long].tolist():
        slots_per_bin = capacity // slot_size
        slots_used = np.where(
            is_long,
            slots_per_bin - (capacity - distinct) // slot_size,
            distinct // slot_size,
        )
        bound = max(bound, -(-int(slots_used @ counts) // slots_per_bin))
    return bound


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing."""
    return max(
        _waste_lower_bound(lengths, capacity), _slot_lower_bound(lengths, capacity)
    )


class _RemainingItems:
    """Sorted multiset of the item lengths that are not packed yet."""

    def __init__(self, lengths: Sequence[int]):
        self.counts = Counter(lengths)
        self.distinct = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.distinct, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self.distinct[bisect_left(self.distinct, length)]

    def longest_up_to(self, limit: int) -> int:
        pos = bisect_right(self.distinct, limit)
        return self.distinct[pos - 1] if pos else 0


class _BinCompletionSearch:
    """Depth-first branch-and-bound search over bins.

    The generators remove the items they yield from the remaining items and restore them when resumed.
    """

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self._capacity = capacity
        self._total = sum(lengths)
        self._steps = steps
        self._stock = _RemainingItems(lengths)
        self._bound = lower_bound(lengths, capacity)
        self._best = best_fit_decreasing(lengths, capacity)

    def _can_improve(self, waste: int) -> bool:
        return (
            self._steps > 0
            and self._total + waste <= (len(self._best) - 1) * self._capacity
        )

    def _fillings(
        self, target: int, max_length: int, infeasible: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield the multisets of lengths up to ``max_length`` that sum to ``target``, longest items first.

        ``infeasible`` memoizes, per target, the largest ``max_length`` known to have no solution.
        """
        if not target:
            yield ()
            return
        items, found = self._stock, False
        length = items.longest_up_to(min(target, max_length))
        while length > infeasible.get(target, 0) and self._steps > 0:
            for count in range(min(items.counts[length], target // length), 0, -1):
                self._steps -= 1
                remainder = target - count * length
                if remainder and min(remainder, length - 1) <= max(
                    infeasible.get(remainder, 0), items.distinct[0] - 1
                ):
                    continue
                items.change(length, -count)
                for shorter_items in self._fillings(remainder, length - 1, infeasible):
                    found = True
                    yield (length,) * count + shorter_items
                items.change(length, count)
            length = items.longest_up_to(length - 1)
        if not found:
            infeasible[target] = max(infeasible.get(target, 0), max_length)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether one unpacked item can replace a (possibly empty) subset of ``completion`` at no loss."""
        sums, multi_item_sums = {0}, set()
        for length in completion:
            multi_item_sums |= {total + length for total in sums if total}
            sums |= {total + length for total in sums}
        return any(
            self._stock.longest_up_to(total + waste)
            >= total + (total not in multi_item_sums)
            for total in sums
        )

    def _completions(self, prior_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield the undominated bins containing the longest item, fullest first, each with the cumulative waste."""
        longest = self._stock.distinct[-1]
        self._stock.change(longest, -1)
        free_space = self._capacity - longest
        infeasible = {}
        for waste in range(free_space + 1):
            if not self._can_improve(prior_waste + waste):
                break
            for completion in self._fillings(free_space - waste, longest, infeasible):
                if self._can_improve(prior_waste + waste) and not self._is_dominated(
                    completion, waste
                ):
                    yield (longest, *completion), prior_waste + waste
        self._stock.change(longest, 1)

    def run(self) -> list[Bin]:
        bins: list[Bin] = []
        branches = [self._completions(0)]
        while branches and len(self._best) > self._bound and self._steps > 0:
            del bins[len(branches) - 1 :]
            completed_bin, total_waste = next(branches[-1], (None, 0))
            if completed_bin is None:
                branches.pop()
            elif self._stock.distinct:
                bins.append(completed_bin)
                branches.append(self._completions(total_waste))
            else:
                self._best = [*bins, completed_bin]
        return self._best


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, steps: int
) -> list[Bin]:
    """Pack lengths between 1 and ``capacity`` into the fewest bins found within a search budget of ``steps``.

    Best-fit decreasing provides the initial solution. A branch is pruned as soon as its waste rules out
    saving a bin. The result always contains every item and is optimal unless the budget is exhausted.
    """
    return _BinCompletionSearch(lengths, capacity, steps).run()
