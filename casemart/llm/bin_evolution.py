"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin ID, with IDs contiguous from 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1

# Maximum number of bins inherited from the second parent in a crossover, or emptied by a mutation.
_BINS_PER_STEP = 8
_MUTATION_RATE = 0.5


class Island:
    """Evolves packings of items with the given positive ``sizes`` into bins of ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_possible = max(
            -(-self.sizes.sum() // capacity), np.sum(2 * self.sizes > capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and, as a tiebreaker favouring uneven loads, the negated sum of squared bin loads."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and random packings with many full bins.

        Seeding with best-fit decreasing guarantees that the final result is no worse than that baseline.
        """
        population = [self._best_fit(np.full(len(self.sizes), _UNASSIGNED))]
        while (
            len(population) < population_size
            and self.cost(population[-1])[0] > self.fewest_possible
        ):
            population.append(self._exact_fills())
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve ``population`` and return the top ``population_size`` packings, best first.

        Each generation produces one child. Stops early if the bin count reaches its lower bound.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            if min(packings_by_cost)[0] <= self.fewest_possible:
                break
            costs = sorted(packings_by_cost)[:population_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            child = self.crossover(
                packings_by_cost[costs[min(rank_a, rank_b)]],
                packings_by_cost[costs[donor_rank]],
            )
            if self.random.random() < _MUTATION_RATE:
                child = self.mutate(child)
            packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, drop the ``host`` bins that share items with them, and repair."""
        host_loads = self._fills(host)
        donor_loads = self._fills(donor)
        fuller_bins = np.flatnonzero(
            np.bincount(donor[donor_loads[donor] > host_loads[host]])
        )
        fuller_bins = self.random.permutation(fuller_bins)
        bin_count = self.random.integers(1, _BINS_PER_STEP + 1)
        is_injected = np.isin(
            donor,
            fuller_bins[
                np.argsort(-donor_loads[fuller_bins], kind="stable")[:bin_count]
            ],
        )
        child = np.where(np.isin(host, host[is_injected]), _UNASSIGNED, host)
        child[is_injected] = len(host_loads) + donor[is_injected]
        return self._best_fit(self._trade_up(child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, favouring those with the most free capacity, and repair."""
        slack = self.capacity - self._fills(packing)
        sampling_keys = self.random.exponential(size=len(slack)) / (
            slack + slack.mean() + 1e-9
        )
        emptied_bins = np.argsort(sampling_keys)[
            : self.random.integers(2, _BINS_PER_STEP + 1)
        ]
        return self._best_fit(
            self._trade_up(
                np.where(np.isin(packing, emptied_bins), _UNASSIGNED, packing)
            )
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.sizes)[1:].astype(np.int64)

    def _loose(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return unassigned[np.argsort(-self.sizes[unassigned], kind="stable")]

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with the smaller item that gives the tightest fit. Small items are easier to place."""
        slack = np.append(self.capacity - self._fills(packing), 0)
        assigned = np.flatnonzero(slack[packing] > 0)
        bins = packing[assigned]
        sizes = self.sizes[assigned]
        for item in self._loose(packing):
            new_slack = slack[bins] + sizes - self.sizes[item]
            if len(
                candidates := np.flatnonzero(
                    (new_slack >= 0) & (sizes < self.sizes[item])
                )
            ):
                best = candidates[new_slack[candidates].argmin()]
                packing[assigned[best]], packing[item], slack[bins[best]] = (
                    _UNASSIGNED,
                    bins[best],
                    new_slack[best],
                )
                assigned[best], sizes[best] = item, self.sizes[item]
        return packing

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place the unassigned items using best-fit decreasing, opening new bins as needed."""
        loads = self._fills(packing)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip(
                (self.capacity - loads[partial_bins]).tolist(),
                partial_bins.tolist(),
                strict=True,
            )
        )
        unassigned = self._loose(packing)
        bin_count = len(loads)
        for item, size in zip(
            unassigned.tolist(), self.sizes[unassigned].tolist(), strict=True
        ):
            if (index := bisect_left(open_bins, (size,))) < len(open_bins):
                slack, bin_id = open_bins.pop(index)
            else:
                slack = self.capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            packing[item] = bin_id
            if slack > size:
                insort(open_bins, (slack - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _exact_fills(self) -> np.ndarray:
        """Greedily fill each bin with the largest item that fits, unless a random pair of items fills it exactly."""
        counts = np.bincount(self.sizes, minlength=self.capacity + 1)
        items_by_size = np.argsort(self.sizes, kind="stable")
        offsets = np.cumsum(counts) - counts
        packing = np.empty(len(self.sizes), np.int64)
        num_remaining = len(self.sizes)
        bin_id = 0
        slack = self.capacity
        while num_remaining:
            if not len(fitting_sizes := counts[: slack + 1].nonzero()[0]):
                bin_id, slack = bin_id + 1, self.capacity
                continue
            selected_sizes = [fitting_sizes[-1]]
            if fitting_sizes[-1] < slack < self.capacity:
                cum_pairs = np.cumsum(
                    counts[fitting_sizes]
                    * (counts[slack - fitting_sizes] - (2 * fitting_sizes == slack))
                )
                if cum_pairs[-1]:
                    size = fitting_sizes[
                        np.searchsorted(
                            cum_pairs, self.random.integers(cum_pairs[-1]), side="right"
                        )
                    ]
                    selected_sizes = [size, slack - size]
            for size in selected_sizes:
                counts[size] -= 1
                packing[items_by_size[offsets[size] + counts[size]]] = bin_id
                num_remaining = num_remaining - 1
                slack = slack - size
        return packing
