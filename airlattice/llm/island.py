"""A single island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin ID, with IDs contiguous from 0. Genes are whole bins rather than individual
items, so offspring inherit the item combinations that fill a bin well.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

_INJECTED_BINS = 3
_MUTATED_BINS = 2
_ORDER_NOISE = 0.05


class Island:
    """A population of packings of the same items, ranked by ascending cost."""

    def __init__(
        self,
        sizes: np.ndarray,
        capacity: int,
        packings: Iterable[np.ndarray],
        rng: np.random.Generator,
    ):
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        self._by_cost = {self.cost(packing): packing for packing in packings}

    @property
    def packings(self) -> list[np.ndarray]:
        return [self._by_cost[cost] for cost in sorted(self._by_cost)]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        The tiebreaker favours concentrating free space in a few bins, since a bin must be empty to be eliminated.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def emptiest_first(self, packing: np.ndarray) -> np.ndarray:
        """Return the packing with its bins renumbered by ascending load."""
        return np.argsort(np.argsort(self._fills(packing), kind="stable"))[packing]

    def populate(self, count: int) -> None:
        """Seed the population using best-fit decreasing, randomly perturbing the item order after the first run."""
        for i in range(count):
            noise = self._random.lognormal(0, _ORDER_NOISE * (i > 0), len(self._sizes))
            packing = self._best_fit(
                np.full(len(self._sizes), -1),
                np.argsort(-self._sizes * noise, kind="stable"),
            )
            self._by_cost.setdefault(self.cost(packing), packing)

    def evolve(self, num_offspring: int, population_size: int) -> None:
        """Run steady-state evolution, one child at a time. Packings are deduplicated by cost to preserve diversity."""
        for _ in range(num_offspring):
            ranked = self.packings
            candidates = self._random.integers(len(ranked), size=3)
            child = self.cross(ranked[candidates[:2].min()], ranked[candidates[2]])
            self._by_cost.setdefault(self.cost(child), child)
            self._by_cost = {
                cost: self._by_cost[cost]
                for cost in sorted(self._by_cost)[:population_size]
            }

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover: inject donor bins, remove overlapping recipient bins, and repack the displaced items.

        The injected bins are the fullest donor bins containing items from a sample of underfilled recipient bins.
        As a mutation, a few randomly sampled underfilled bins are also removed.
        """
        free_space = self._capacity - self._fills(recipient)
        donor_loads = self._fills(donor)
        sampled = np.zeros(len(free_space), bool)
        sampled[self._draw(free_space, _INJECTED_BINS)] = True
        candidates = np.unique(donor[sampled[recipient]])
        injected = np.isin(
            donor,
            candidates[
                np.argsort(-donor_loads[candidates], kind="stable")[:_INJECTED_BINS]
            ],
        )

        removed = np.zeros(len(free_space), bool)
        removed[recipient[injected]] = True
        removed[self._draw(free_space, _MUTATED_BINS)] = True
        child = np.where(removed, -1, np.cumsum(~removed) - 1)[recipient]
        child[injected] = (
            np.count_nonzero(~removed)
            + np.unique(donor[injected], return_inverse=True)[1]
        )
        displaced = np.flatnonzero(child < 0)
        return self._best_fit(
            child, displaced[np.argsort(-self._sizes[displaced], kind="stable")]
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load of each bin, ignoring unassigned items (bin -1)."""
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def _draw(self, free_space: np.ndarray, count: int) -> np.ndarray:
        """Sample bins with replacement, weighted by free space."""
        cumulative = np.cumsum(free_space)
        return np.searchsorted(cumulative, self._random.random(count) * cumulative[-1])

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the tightest bin that fits it, opening a new bin if none does."""
        free_space = self._capacity - self._fills(packing)
        usable = np.flatnonzero(
            free_space >= self._sizes[items].min(initial=self._capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        num_bins = len(free_space)
        bin_ids = []
        for size in self._sizes[items].tolist():
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                available, bin_id = open_bins.pop(index)
            else:
                available = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if available > size:
                insort(open_bins, (available - size, bin_id))
            bin_ids.append(bin_id)
        packing[items] = bin_ids
        return packing
