"""Bin packing for one group of item lengths, using bin completion (Korf, 2002 and 2003).

Items of equal length are interchangeable, so a bin is a tuple of lengths. Sets of lengths and of
subset sums are stored as integer bitsets.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

Bin = tuple[int, ...]

# Exact fits can use up the short items too early. A search that exhausts its step budget restarts
# with the next tolerance, trying a single item first if it leaves at most this fraction empty.
_TOLERANCES = (0, 1 / 128, 1 / 16)


def pack_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all `lengths` into bins. Each length must be between 1 and `capacity`.

    The result is optimal if the search ends within `max_steps`. Otherwise it is the best one found,
    which never uses more bins than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    for fraction in _TOLERANCES:
        search = _BranchAndBoundSearch(
            incumbent, capacity, int(fraction * capacity), max_steps // len(_TOLERANCES)
        )
        incumbent = search.run()
        if search.steps_left > 0:
            break
    return incumbent


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that can fit it."""
    bins_by_residual = defaultdict(list)
    residual_bitset = 0
    for length in sorted(lengths, reverse=True):
        residual, contents = capacity, []
        if feasible := residual_bitset >> length:
            residual = length + (feasible & -feasible).bit_length() - 1
            contents = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        contents.append(length)
        bins_by_residual[residual - length].append(contents)
        residual_bitset |= 1 << (residual - length)
    return [tuple(contents) for bins in bins_by_residual.values() for contents in bins]


def waste_lower_bound(counts: Sequence[int]) -> int:
    """Return a lower bound on wasted space, given item counts for each length up to the capacity.

    The gap left by an item larger than half a bin only fits items no longer than the gap. The bound
    is the space that would stay empty even if those could be split (Martello and Toth, 1990).
    """
    capacity = len(counts) - 1
    waste = carryover = 0
    for gap in range(1, (capacity + 1) // 2):
        carryover += gap * (counts[gap] - counts[capacity - gap])
        if carryover < 0:
            waste, carryover = waste - carryover, 0
    return waste


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each level completes the bin of the longest remaining item."""

    def __init__(
        self, incumbent: list[Bin], capacity: int, tolerance: int, max_steps: int
    ):
        self.incumbent = incumbent
        self.capacity = capacity
        self.tolerance = tolerance
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        for length in chain.from_iterable(incumbent):
            self._put_back(length)
        self.total = sum(map(sum, incumbent))
        self.fewest = -(-(self.total + waste_lower_bound(self.counts)) // capacity)

    def run(self) -> list[Bin]:
        path, stack, max_depth = [], [self._bins(0)], 0
        while stack and len(self.incumbent) > self.fewest:
            del path[len(stack) - 1 :]
            contents, waste = next(stack[-1], (None, None))
            if contents is None:
                stack.pop()
                # The deepest dead end so far is worth completing with best-fit decreasing.
                if len(path) > max_depth:
                    max_depth = len(path)
                    self._offer(path)
                if self.steps_left <= 0:
                    break
            else:
                path.append(contents)
                if self.present:
                    stack.append(self._bins(waste))
                else:
                    self._offer(path)
        return self.incumbent

    def _offer(self, path: list[Bin]) -> None:
        remaining = [
            length for length, count in enumerate(self.counts) for _ in range(count)
        ]
        self.steps_left -= len(remaining)
        self.incumbent = min(
            self.incumbent,
            path + best_fit_decreasing(remaining, self.capacity),
            key=len,
        )

    def _allowed_waste(self) -> int:
        """Return the total waste of a packing that uses one bin fewer than the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total

    def _bins(self, waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield undominated bins containing the longest item, fullest first, with cumulative waste.

        A bin's items stay marked as used until the generator is advanced.
        """
        longest = self.present.bit_length() - 1
        residual = self.capacity - longest
        self._take(longest)
        for completion in self._fillings_in_order(residual, waste):
            slack = residual - sum(completion)
            if waste + slack <= self._allowed_waste() and not self._is_dominated(
                completion, slack
            ):
                yield (longest, *completion), waste + slack
        self._put_back(longest)

    def _fillings_in_order(self, residual: int, waste: int) -> Iterator[Bin]:
        best_fit = (self.present & ((2 << residual) - 1)).bit_length() - 1
        try_single_first = best_fit > 0 and residual - best_fit <= self.tolerance
        if try_single_first:
            self._take(best_fit)
            yield (best_fit,)
            self._put_back(best_fit)
        # A single item that fills the bin dominates every other completion.
        if best_fit == residual:
            return
        subset_sums = self._reachable_sums(residual)
        for target in _iter_set_bits_descending(subset_sums):
            if waste + residual - target > self._allowed_waste():
                return
            for completion in self._fillings(target, residual, subset_sums):
                if not try_single_first or completion != (best_fit,):
                    yield completion

    def _reachable_sums(self, residual: int) -> int:
        subset_sums = 1
        residual_mask = (2 << residual) - 1
        for length in _iter_set_bits_descending(self.present & residual_mask):
            for _ in range(min(self.counts[length], residual // length)):
                subset_sums |= (subset_sums << length) & residual_mask
        self.steps_left -= 1 + (self.present & residual_mask).bit_count() // 8
        return subset_sums

    def _fillings(
        self, target: int, max_length: int, subset_sums: int
    ) -> Iterator[Bin]:
        """Yield combinations of items up to `max_length` that sum to `target`, long items first."""
        if target == 0:
            yield ()
            return
        for length in _iter_set_bits_descending(
            self.present & ((2 << min(target, max_length)) - 1)
        ):
            self.steps_left -= 1
            if self.steps_left <= 0:
                return
            for n_items in range(min(self.counts[length], target // length), 0, -1):
                if subset_sums >> (remainder := target - n_items * length) & 1:
                    self._take(length, n_items)
                    for completion in self._fillings(
                        remainder, length - 1, subset_sums
                    ):
                        yield (length,) * n_items + completion
                    self._put_back(length, n_items)

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether a remaining item can extend the completion or replace a subset of it."""
        single_item_sums = multi_item_sums = 0
        for length in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        subset_sums = 1 | single_item_sums | multi_item_sums
        return bool(multi_item_sums & self.present) or any(
            subset_sums << gain & self.present for gain in range(1, slack + 1)
        )

    def _take(self, length: int, n_items: int = 1) -> None:
        self.counts[length] -= n_items
        if not self.counts[length]:
            self.present ^= 1 << length

    def _put_back(self, length: int, n_items: int = 1) -> None:
        self.counts[length] += n_items
        self.present |= 1 << length


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        yield (highest := bits.bit_length() - 1)
        bits ^= 1 << highest
