"""Bin packing for a bounded group of items: best-fit decreasing followed by local search.

The search shifts load between two bins by moving a single item or by swapping one for one, two for
one or one for two. Each step must increase the sum of squared bin loads, which favors filling some
bins while emptying others and guarantees termination.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

# The items in one bin, as indices into the list of sizes.
Items = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Items]:
    """Assign each item, largest first, to the bin with the least free space that fits it."""
    bins: list[Items] = []
    free_slots: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        position = bisect_left(free_slots, (sizes[item], 0))
        if position == len(free_slots):
            bins.append([])
            free_space, bin_index = capacity, len(bins) - 1
        else:
            free_space, bin_index = free_slots.pop(position)
        bins[bin_index].append(item)
        insort(free_slots, (free_space - sizes[item], bin_index))
    return bins


def improve_by_exchanges(
    packing: list[Items], sizes: Sequence[int], capacity: int
) -> list[Items]:
    """Swap items between underfull bins until a local optimum is reached, then drop empty bins."""
    bins = [_Bin(items, sizes, capacity) for items in packing]
    changed = set(bins)
    while changed:
        underfull = sorted((b for b in bins if b.is_underfull()), key=lambda b: b.fill)
        # Skip pairs where neither bin has changed since they were last compared.
        previously_changed, changed = changed, set()
        dirty_bins = [b for b in underfull if b in previously_changed]
        for source in underfull:
            for target in reversed(
                underfull if source in previously_changed else dirty_bins
            ):
                if (
                    source.offers & target.accepts
                    and target is not source
                    and target.take_from(source)
                ):
                    changed.update((source, target))
    return [b.items for b in bins if b.items]


class _Bin:
    """A bin with bitsets of the loads it can swap out (``offers``) and swap in (``accepts``)."""

    def __init__(self, items: Items, sizes: Sequence[int], capacity: int):
        self._sizes, self._capacity = sizes, capacity
        self._hold(items)

    def is_underfull(self) -> bool:
        return 0 < self.fill < self._capacity

    def take_from(self, source: "_Bin") -> bool:
        """Apply the swap that maximizes this bin's load, if it raises the sum of squared loads."""
        best_gain = max(source.fill - self.fill, 0)
        best_swap = None
        for load, outgoing in self._bundles.items():
            candidate_loads = (
                source.offers if len(outgoing) < 2 else source._single_offers
            )
            max_load = load + self._capacity - self.fill
            incoming_load = (candidate_loads & ((2 << max_load) - 1)).bit_length() - 1
            if incoming_load - load > best_gain:
                best_gain = incoming_load - load
                best_swap = (outgoing, source._bundles[incoming_load])
        if best_swap:
            outgoing, incoming = best_swap
            self._hold(
                [item for item in self.items if item not in outgoing] + list(incoming)
            )
            source._hold(
                [item for item in source.items if item not in incoming] + list(outgoing)
            )
        return best_swap is not None

    def _hold(self, items: Items) -> None:
        self.items, self.fill = items, sum(self._sizes[item] for item in items)
        self.offers = self.accepts = self._single_offers = 0
        self._bundles: dict[int, tuple[int, ...]] = {0: ()}
        if not self.is_underfull():
            return
        by_size = defaultdict(list)
        for item in items:
            by_size[self._sizes[item]].append(item)
        # Two items per size cover every pair sum, no matter how many small items the bin has.
        for pair in combinations(
            (item for group in by_size.values() for item in group[:2]), 2
        ):
            self._bundles[self._sizes[pair[0]] + self._sizes[pair[1]]] = pair
        for size, group in by_size.items():
            self._bundles[size] = (group[0],)
            self._single_offers |= 1 << size
        free_space_mask = (1 << (self._capacity - self.fill)) - 1
        for load in self._bundles:
            self.offers |= 1 << load
            self.accepts |= free_space_mask << (load + 1)
