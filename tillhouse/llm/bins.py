"""Bin packing of one shard's item lengths: dominance reduction, then best-fit decreasing.

The reduction follows Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing
Problem" (1990). One completion of an item's bin dominates another if the other's items can be partitioned
into subsets that are each no larger than a distinct item of the first. If a completion dominates all
others, some optimal packing contains it, so that bin can be fixed.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, repeat


class _RemainingLengths:
    """A sorted multiset of unpacked lengths. Search cost depends only on the number of distinct lengths."""

    def __init__(self, lengths: Iterable[int]):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1

    def largest_within(self, capacity: int) -> int:
        """Return the largest length that fits in `capacity`, or 0 if none does."""
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else 0

    def several_fit(self, count: int, capacity: int, longer_than: int = 0) -> bool:
        """Return whether some `count` items, each exceeding `longer_than`, fit in `capacity` together."""
        start = bisect_right(self.lengths, longer_than)
        items = chain.from_iterable(
            repeat(length, self.counts[length])
            for length in self.lengths[start:][:count]
        )
        smallest = list(islice(items, count))
        return len(smallest) == count and sum(smallest) <= capacity

    def pair_sums(self, capacity: int) -> Iterator[int]:
        """Yield each length's largest sum within `capacity` when paired with an item at least as long."""
        for shorter in self.lengths[: bisect_right(self.lengths, capacity // 2)]:
            longer = self.largest_within(capacity - shorter)
            if longer > shorter or self.counts[shorter] > 1:
                yield shorter + longer


def _find_dominant_fill(
    remaining: _RemainingLengths, free_space: int
) -> tuple[int, ...] | None:
    """Return a dominant completion of up to two items for `free_space`, or None if dominance cannot be proven."""
    largest = remaining.largest_within(free_space)
    if not largest:
        return ()
    if largest == free_space:
        return (largest,)
    if remaining.several_fit(3, free_space):
        return None
    if all(pair_sum <= largest for pair_sum in remaining.pair_sums(free_space)):
        return (largest,)
    remaining.take(largest)
    second = remaining.largest_within(free_space - largest)
    remaining.put_back(largest)
    # Every other pair is dominated, unless both of its items are longer than `second`.
    return (
        (largest, second)
        if second and not remaining.several_fit(2, free_space, longer_than=second)
        else None
    )


def reduce_by_dominance(
    lengths: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the bins that can be fixed without losing optimality, and the remaining lengths."""
    remaining = _RemainingLengths(lengths)
    fixed_bins = []
    prev_bin_count = None
    # Repeat until convergence: fixing bins removes alternatives, which may make other completions dominant.
    while len(fixed_bins) != prev_bin_count:
        prev_bin_count = len(fixed_bins)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length]:
                remaining.take(length)
                completion = _find_dominant_fill(remaining, capacity - length)
                if completion is None:
                    remaining.put_back(length)
                    break
                for other_length in completion:
                    remaining.take(other_length)
                fixed_bins.append([length, *completion])
    return fixed_bins, list(remaining.counts.elements())


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the fullest bin with enough free space."""
    bins = []
    free_spaces = _RemainingLengths([])
    bins_by_free_space = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect_left(free_spaces.lengths, length)
        if best_fit_idx < len(free_spaces.lengths):
            free_space = free_spaces.lengths[best_fit_idx]
            free_spaces.take(free_space)
            bin_items = bins_by_free_space[free_space].pop()
        else:
            free_space, bin_items = capacity, []
            bins.append(bin_items)
        bin_items.append(length)
        free_spaces.put_back(free_space - length)
        bins_by_free_space[free_space - length].append(bin_items)
    return bins


def place(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack the items into bins and return each item's (bin index, offset), in input order."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be between 1 and {capacity}")
    fixed_bins, remaining = reduce_by_dominance(lengths, capacity)
    placements = defaultdict(list)
    for bin_idx, bin_items in enumerate(
        fixed_bins + best_fit_decreasing(remaining, capacity)
    ):
        offset = 0
        for length in bin_items:
            placements[length].append((bin_idx, offset))
            offset += length
    return [placements[length].pop() for length in lengths]
