"""Bin packing for a single shard: best-fit decreasing, improved by swap-based local search.

The search increases the sum of squared bin loads, which shifts load from the emptiest bins to
fuller ones until bins can be removed. See Fleszar and Hindi, "New heuristics for one-dimensional
bin-packing", 2002. Items of equal size are interchangeable, so a bin is a list of sizes.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations_with_replacement

# By default, the search stops after this many consecutive passes that do not empty a bin.
MAX_STALLED_ROUNDS = 4


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def improve_by_swaps(
    bins: list[list[int]], capacity: int, max_stalled_rounds: int = MAX_STALLED_ROUNDS
) -> list[list[int]]:
    """Swap items between underfull bins until the bin count reaches its lower bound or stalls."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    packed_bins, stalled_rounds = [_Bin(sizes, capacity) for sizes in bins], 0
    while len(packed_bins) > min_bins and stalled_rounds < max_stalled_rounds:
        if not _run_swap_pass([bin_ for bin_ in packed_bins if bin_.room]):
            break
        stalled_rounds = (
            stalled_rounds + 1 if all(bin_.sizes for bin_ in packed_bins) else 0
        )
        packed_bins = [bin_ for bin_ in packed_bins if bin_.sizes]
    return [bin_.sizes for bin_ in packed_bins]


class _Bin:
    """A bin's item sizes and its swap candidates, ``singles`` and ``pairs``, keyed by total size."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes = list(sizes)
        self.room = capacity - sum(sizes)
        self.trade((), ())

    def trade(self, outgoing: tuple[int, ...], incoming: tuple[int, ...]) -> None:
        for size in outgoing:
            self.sizes.remove(size)
        self.sizes += incoming
        self.room += sum(outgoing) - sum(incoming)
        counts = Counter(self.sizes if self.room else [])
        size_pairs = combinations_with_replacement(counts, 2)
        self.singles = {size: (size,) for size in counts}
        self.pairs = {a + b: (a, b) for a, b in size_pairs if a != b or counts[a] > 1}


class _SwapIndex:
    """Index of donor bins by swap candidate size, with a bitset to find the largest that fits."""

    def __init__(self):
        self.amounts, self.givers = 0, defaultdict(dict)

    def add(self, donor: _Bin, candidates: dict[int, tuple]) -> None:
        for total_size, sizes in candidates.items():
            self.givers[total_size][donor] = sizes
            self.amounts |= 1 << total_size

    def withdraw(self, donor: _Bin, candidates: dict[int, tuple]) -> None:
        for total_size in candidates:
            del self.givers[total_size][donor]
            if not self.givers[total_size]:
                self.amounts ^= 1 << total_size

    def gain_over(self, total_size: int, free_space: int) -> int:
        return (self.amounts >> total_size & (2 << free_space) - 1).bit_length() - 1


def _run_swap_pass(underfull_bins: list[_Bin]) -> bool:
    """Fill each bin, fullest first, by swapping with the rest. Return whether any bin changed."""
    single_index = _SwapIndex()
    pair_index = _SwapIndex()
    changed = False

    def update_indexes(operation, donor: _Bin) -> None:
        operation(single_index, donor, donor.singles)
        operation(pair_index, donor, donor.pairs)

    # The last bin indexed for a size is chosen as the donor, so the emptiest bins are drained first.
    underfull_bins = sorted(underfull_bins, key=lambda bin_: bin_.room)
    for bin_ in underfull_bins:
        update_indexes(_SwapIndex.add, bin_)
    heap = [(bin_.room, bin_index) for bin_index, bin_ in enumerate(underfull_bins)]
    while heap:
        free_space, bin_index = heappop(heap)
        receiver = underfull_bins[bin_index]
        if receiver.room > free_space:
            heappush(heap, (receiver.room, bin_index))
            continue
        update_indexes(_SwapIndex.withdraw, receiver)
        while swap := _find_best_swap(receiver, single_index, pair_index):
            donor, donor_items, receiver_items = swap
            update_indexes(_SwapIndex.withdraw, donor)
            donor.trade(donor_items, receiver_items)
            receiver.trade(receiver_items, donor_items)
            update_indexes(_SwapIndex.add, donor)
            changed = True
    return changed


def _find_best_swap(
    receiver: _Bin, single_index: _SwapIndex, pair_index: _SwapIndex
) -> tuple[_Bin, tuple, tuple] | None:
    """Return the move, 1-for-1 or 2-for-1 swap that most increases the receiver's load, if any."""
    options = [
        (single_index, items)
        for items in ((), *receiver.singles.values(), *receiver.pairs.values())
    ]
    options += [(pair_index, items) for items in receiver.singles.values()]
    gains = [
        swap_index.gain_over(sum(items), receiver.room) for swap_index, items in options
    ]
    if (best_gain := max(gains)) <= 0:
        return None
    swap_index, receiver_items = options[gains.index(best_gain)]
    donor, donor_items = next(
        reversed(swap_index.givers[sum(receiver_items) + best_gain].items())
    )
    return donor, donor_items, receiver_items
