"""Operators of a grouping genetic algorithm for bin packing, run by each island on a bounded pool of items.

The genes are whole bins (Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996). A packing is an
array mapping each item to its bin; bins are numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

# Maximum number of bins injected by a crossover or emptied by a mutation.
MAX_BINS_MOVED = 12

_UNPLACED = -1


@dataclass(frozen=True, eq=False)
class Island:
    """One island of the search, with item `lengths` from 1 to the bin `capacity` and its own random generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize. Favors fewer bins, then uneven loads, which make a bin easier to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the bin count has reached the lower bound, ceil(total length / capacity)."""
        return packing.max() * self.capacity < self.lengths.sum()

    def first_population(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized packings of full bins.

        Including best-fit decreasing guarantees that the result is never worse than that baseline.
        """
        baseline = self.best_fit(np.full(len(self.lengths), _UNPLACED))
        return [baseline, *(self.best_fit(self._full_bins()) for _ in range(size - 1))]

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Breed up to `n_children` and return the best `size` packings, best first and deduplicated by cost."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            by_cost = {cost: by_cost[cost] for cost in sorted(by_cost)[:size]}
            parents = list(by_cost.values())
            if self.is_optimal(parents[0]):
                break
            donor_idx, *tournament = self.random.integers(len(parents), size=3)
            child = self.crossover(parents[min(tournament)], parents[donor_idx])
            for packing in (child, self.mutate(child)):
                by_cost[self.cost(packing)] = packing
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole donor bins, remove the receiver's bins that held their items, and repack the displaced items.

        Selection favors donor bins that are fullest relative to the receiver's bin for the same item.
        """
        gains = self._fills(donor)[donor] - self._fills(receiver)[receiver]
        is_injected = np.isin(donor, donor[self._draw_greatest(gains)])
        is_displaced = np.isin(receiver, receiver[is_injected])
        child = np.where(is_displaced, _UNPLACED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty some of the least filled bins and repack their items."""
        emptied_bins = self._draw_greatest(self.capacity - self._fills(packing))
        return self.best_fit(
            np.where(np.isin(packing, emptied_bins), _UNPLACED, packing)
        )

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the tightest bin that fits it, or to a new bin."""
        packing = partial_packing.copy()
        unplaced = np.flatnonzero(partial_packing == _UNPLACED)
        loads = self._fills(partial_packing + 1)[1:]
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        n_bins = len(loads)
        for length, item in sorted(
            zip(self.lengths[unplaced].tolist(), unplaced.tolist()), reverse=True
        ):
            index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            packing[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _full_bins(self) -> np.ndarray:
        """A packing that gives the longest item left the one or two others that fill its bin best, again and again."""
        length_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        length_counts[0] = 2 * len(self.lengths) + 2
        by_length = np.lexsort((self.random.random(len(self.lengths)), self.lengths))
        offsets = np.searchsorted(self.lengths[by_length], np.arange(self.capacity + 1))
        packing = np.full(len(self.lengths), _UNPLACED)
        n_bins = 0
        for longest in np.unique(self.lengths)[::-1].tolist():
            while length_counts[longest]:
                free_space = self.capacity
                selected_lengths = (longest,)
                while any(selected_lengths):
                    for length in filter(None, selected_lengths):
                        length_counts[length] -= 1
                        packing[by_length[offsets[length] + length_counts[length]]] = (
                            n_bins
                        )
                        free_space -= length
                    selected_lengths = (
                        self._filling(length_counts, free_space) if free_space else ()
                    )
                n_bins += 1
        return packing

    def _filling(self, length_counts: np.ndarray, free_space: int) -> tuple[int, ...]:
        """Pick an available length or random pair totaling `free_space`, else the longest that fits, if any."""
        if length_counts[free_space]:
            return (free_space,)
        half = free_space // 2
        pair_counts = (
            length_counts[: half + 1]
            * length_counts[free_space : free_space - half - 1 : -1]
        )
        if 2 * half == free_space and length_counts[half] < 2:
            pair_counts[half] = 0
        shorter_lengths = np.flatnonzero(pair_counts)
        if len(shorter_lengths):
            length = int(
                shorter_lengths[
                    -1 - int(len(shorter_lengths) * self.random.random() ** 4)
                ]
            )
            return length, free_space - length
        return (int(np.flatnonzero(length_counts[:free_space])[-1]),)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _draw_greatest(self, scores: np.ndarray) -> np.ndarray:
        """Sample up to `MAX_BINS_MOVED` indexes, biased towards high scores."""
        count = min(self.random.integers(1, MAX_BINS_MOVED + 1), len(scores))
        return np.argpartition((scores + 1) * self.random.random(len(scores)), -count)[
            -count:
        ]
