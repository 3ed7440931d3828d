"""A single island of a grouping genetic algorithm for bin packing.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996), where each gene is a whole bin. A
packing is an array that maps each item to its bin. Bins are numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

_INJECTED_BINS = 3
_DISSOLVED_BINS = 3
_ORDER_NOISE = 0.1


class Island:
    """A population of packings for items with the given `sizes`, sorted by descending fitness."""

    def __init__(
        self,
        sizes: np.ndarray,
        capacity: int,
        population_size: int,
        rng: np.random.Generator,
    ) -> None:
        self.sizes = sizes.astype(np.int32)
        self.capacity = capacity
        self._population = population_size
        self._random = rng
        self._ranked: list[tuple[tuple[int, int], np.ndarray]] = []
        self._fewest_bins = bin_count_lower_bound(sizes, capacity)

    def packings(self) -> list[np.ndarray]:
        return [packing for _, packing in self._ranked]

    def is_optimal(self) -> bool:
        return self._ranked[0][0][0] <= self._fewest_bins

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing unless one of equal fitness exists, evicting the least fit if the population is full.

        Fewer bins means higher fitness. Ties go to the higher sum of squared loads, which is closer to emptying a bin.
        """
        loads = self._fills(packing).astype(np.int64)
        cost = len(loads), -int(loads @ loads)
        if all(cost != existing_cost for existing_cost, _ in self._ranked):
            insort(self._ranked, (cost, packing), key=lambda entry: entry[0])
            del self._ranked[self._population :]

    def populate(self) -> None:
        """Seed the population with best-fit decreasing and with best-fit on randomly perturbed orderings.

        This guarantees that the best packing is never worse than best-fit decreasing.
        """
        for noise in [0] + [_ORDER_NOISE] * (self._population - 1):
            weights = self.sizes * (1 + noise * self._random.random(len(self.sizes)))
            self.admit(
                pack_best_fit(
                    self.sizes, np.argsort(-weights, kind="stable"), self.capacity
                )
            )
            if self.is_optimal():
                return

    def evolve(self, patience: int) -> None:
        """Cross tournament winners with random donors, stopping at the optimum or when progress stalls.

        Progress has stalled once `patience` consecutive children fail to improve on the best packing.
        """
        stall_count = 0
        while stall_count < patience and not self.is_optimal():
            best_cost = self._ranked[0][0]
            *tournament, donor_idx = self._random.integers(len(self._ranked), size=3)
            self.admit(
                self.crossover(
                    self._ranked[min(tournament)][1], self._ranked[donor_idx][1]
                )
            )
            stall_count = 0 if self._ranked[0][0] < best_cost else stall_count + 1

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled `donor` bins into `parent`, remove the conflicting bins, and reinsert unassigned items.

        The injected bins are the donor's fullest among those containing items that the parent packs poorly. As a
        mutation, a few of the parent's underfilled bins are removed as well.
        """
        parent_loads = self._fills(parent)
        donor_loads = self._fills(donor)
        sampling_keys = (self.capacity - parent_loads) / self._random.exponential(
            size=len(parent_loads)
        )
        mutated_bins = np.argsort(-sampling_keys)[:_DISSOLVED_BINS]
        candidate_bins = np.unique(donor[np.isin(parent, mutated_bins)])
        candidate_bins = candidate_bins[
            donor_loads[candidate_bins] >= donor_loads.mean()
        ]
        is_injected = np.isin(
            donor,
            candidate_bins[
                np.argsort(-donor_loads[candidate_bins], kind="stable")[:_INJECTED_BINS]
            ],
        )

        is_removed = np.zeros(len(parent_loads), bool)
        is_removed[mutated_bins] = is_removed[parent[is_injected]] = True
        child = np.where(
            is_injected,
            donor + len(parent_loads),
            np.where(is_removed[parent], -1, parent),
        )
        return self._refit(child)

    def _refit(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert the unassigned items (bin -1), largest first.

        Each item goes where it leaves the least free space: it is either added to a bin or swapped with a smaller
        item, which is then queued for reinsertion.
        """
        sizes, is_assigned = self.sizes, packing >= 0
        is_used = np.bincount(packing[is_assigned]) > 0
        packing[is_assigned] = (np.cumsum(is_used) - 1)[packing[is_assigned]]
        unassigned = sorted(
            np.flatnonzero(~is_assigned).tolist(), key=sizes.__getitem__
        )

        # Pad with one empty bin per unassigned item. The last entry is a sentinel for bin -1 and has no free space.
        loads = np.bincount(
            packing[is_assigned],
            sizes[is_assigned],
            int(is_used.sum()) + len(unassigned) + 1,
        )
        free_space = (self.capacity - loads).astype(np.int32)
        free_space[-1] = 0
        while unassigned:
            item = unassigned.pop()
            target_bin = int((free_space - sizes[item]).view(np.uint32).argmin())
            if free_space[target_bin] > sizes[item]:
                size_deltas = sizes[item] - sizes
                swap_slack = np.where(
                    size_deltas > 0, free_space[packing] - size_deltas, -1
                )
                swap_item = int(swap_slack.view(np.uint32).argmin())
                if swap_slack[swap_item] >= 0 and (
                    swap_slack[swap_item] < free_space[target_bin] - sizes[item]
                    or free_space[target_bin] == self.capacity
                ):
                    target_bin, packing[swap_item] = packing[swap_item], -1
                    free_space[target_bin] += sizes[swap_item]
                    insort(unassigned, swap_item, key=sizes.__getitem__)
            packing[item] = target_bin
            free_space[target_bin] -= sizes[item]
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes)


def pack_best_fit(sizes: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, in `order`, to the fullest bin that can hold it, opening a new bin if none can."""
    open_bins: list[tuple[int, int]] = []
    assignments, num_bins = [], 0
    for size in sizes[order].tolist():
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        assignments.append(bin_id)
    packing = np.empty(len(sizes), np.int64)
    packing[order] = assignments
    return packing


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound of Martello and Toth (1990) on the number of bins."""
    sizes = np.sort(sizes).astype(np.int64)
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    thresholds = np.concatenate([[0], sizes[2 * sizes <= capacity]])
    # For each threshold, ignore smaller items. An item that leaves less free space than the threshold takes a full bin.
    start = np.searchsorted(sizes, thresholds)
    end = np.searchsorted(sizes, capacity - thresholds, "right")
    volume_bounds = (
        len(sizes) - end - (prefix_sums[start] - prefix_sums[end]) // capacity
    )
    return int(max(volume_bounds.max(), (2 * sizes > capacity).sum()))
