"""A grouping genetic algorithm for bin packing, run on a single island's population.

Each bin of a packing is one gene. See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin
Packing" (1996).
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# The bin index of each item. Bins are numbered consecutively from 0.
Packing = np.ndarray

_DISPLACED = -1
_INJECTED_BINS = 4
_DISSOLVED_BINS = 24


class Island:
    """Evolves packings of items with ascending ``sizes``. Deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]) -> None:
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self.fewest_bins = max(
            -(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum())
        )

    def cost(self, packing: Packing) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then fuller ones, which leave one near empty."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int, with_greedy: bool) -> list[Packing]:
        """Build the initial population using best-fit decreasing on randomly perturbed sizes.

        If ``with_greedy`` is set, the first packing uses the exact sizes.
        """
        unassigned = np.full(len(self._sizes), _DISPLACED)
        packings = []
        for i in range(count):
            noise = self._random.normal(
                1, 0.05 * (i + (not with_greedy)), len(unassigned)
            )
            packings.append(
                self._best_fit(unassigned.copy(), np.argsort(-self._sizes * noise))
            )
        return packings

    def evolve(
        self, population: list[Packing], population_size: int, generations: int
    ) -> list[Packing]:
        """Evolve the population and return its ``population_size`` best packings, best first.

        Each generation produces one child. Stops early once a packing is provably optimal.
        """
        population = sorted(
            population, key=lambda packing: (self.cost(packing), packing.tobytes())
        )
        for _ in range(generations):
            if population[0].max() < self.fewest_bins:
                break
            recipient_idx = self._random.integers(len(population), size=2).min()
            donor_idx = (
                recipient_idx + self._random.integers(1, max(len(population), 2))
            ) % len(population)
            child = self.repair(
                self.mutate(
                    self.cross(population[recipient_idx], population[donor_idx])
                )
            )
            if not any(np.array_equal(child, packing) for packing in population):
                insort(population, child, key=self.cost)
            del population[population_size:]
        return population[:population_size]

    def cross(self, recipient: Packing, donor: Packing) -> Packing:
        """Apply crossover: insert well-filled donor bins and remove overlapping recipient bins.

        Selection favours donor bins whose items are packed most wastefully in the recipient.
        """
        donor_loads = self._loads(donor)
        waste = np.bincount(donor, self._capacity - self._loads(recipient)[recipient])
        scores = (waste + 1) * self._random.random(len(waste))
        scores[donor_loads < np.median(donor_loads)] = 0
        selected_bins = np.argsort(-scores)[
            : self._random.integers(1, _INJECTED_BINS + 1)
        ]
        is_injected = np.isin(donor, selected_bins[scores[selected_bins] > 0])
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _DISPLACED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return _renumber_bins(child)

    def mutate(self, packing: Packing) -> Packing:
        """Remove random bins, favouring the emptiest, and mark their items as displaced."""
        free_space = self._capacity - self._loads(packing)
        count = self._random.integers(
            1, min(_DISSOLVED_BINS, len(free_space) // 3 + 1) + 1
        )
        removed_bins = np.argsort(
            -(free_space + 1) * self._random.random(len(free_space))
        )[:count]
        return _renumber_bins(
            np.where(np.isin(packing, removed_bins), _DISPLACED, packing)
        )

    def repair(self, packing: Packing) -> Packing:
        """Swap displaced items with smaller packed ones where they fit, then best-fit the rest."""
        sizes = self._sizes
        free_space = np.append(self._capacity - self._loads(packing), 0)
        for item in np.flatnonzero(packing == _DISPLACED)[::-1]:
            while True:
                start, stop = sizes.searchsorted(
                    [sizes[item] - free_space.max(), sizes[item]]
                )
                fits = (
                    sizes[start:stop] + free_space[packing[start:stop]] >= sizes[item]
                )
                if not fits.any():
                    break
                smaller = start + fits.argmax()
                free_space[packing[smaller]] -= sizes[item] - sizes[smaller]
                packing[item], packing[smaller], item = (
                    packing[smaller],
                    _DISPLACED,
                    smaller,
                )
        return self._best_fit(packing, np.flatnonzero(packing == _DISPLACED)[::-1])

    def _best_fit(self, packing: Packing, items: np.ndarray) -> Packing:
        """Assign each item to the tightest bin that fits it, opening a new bin if none does."""
        free_space = self._capacity - self._loads(packing)
        min_size = self._sizes[items].min(initial=self._capacity)
        num_bins = len(free_space)
        assignments = []
        usable = np.flatnonzero(free_space >= min_size)
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        for size in self._sizes[items].tolist():
            tightest = bisect_left(open_bins, (size, 0))
            if tightest == len(open_bins):
                remaining = self._capacity
                target_bin = num_bins
                num_bins = num_bins + 1
            else:
                remaining, target_bin = open_bins.pop(tightest)
            if remaining - size >= min_size:
                insort(open_bins, (remaining - size, target_bin))
            assignments.append(target_bin)
        packing[items] = assignments
        return packing

    def _loads(self, packing: Packing) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)


def _renumber_bins(packing: Packing) -> Packing:
    used = np.bincount(packing + 1) > 0
    used[0] = True
    return np.cumsum(used)[packing + 1] - 2
