"""Bin packing with a grouping genetic algorithm (Falkenauer, 1996), in which each gene is a whole bin.

A packing is an array that maps each item to its bin id. Bin ids are contiguous and start at 0.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

POPULATION = 6
GENERATIONS = 60
MAX_INJECTED_BINS = 3
MAX_ELIMINATED_BINS = 4
# Maximum relative jitter applied to item lengths when sorting them in decreasing order.
ORDER_NOISE = 0.15

UNPLACED = -1


class Island:
    """Evolves one population for a bin packing problem, using its own random number generator."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int] = ()):
        self._lengths = lengths
        self._capacity = capacity
        self._random = np.random.default_rng([0, *seed])
        self._fewest_bins = max(
            -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity), 1
        )

    def evolve(
        self, population: list[np.ndarray], generations: int = GENERATIONS
    ) -> list[np.ndarray]:
        """Fill the population, breed one child per generation, and return the packings sorted best first.

        An empty population is seeded with best-fit decreasing, and the best packing always survives (elitism).
        Evolution stops early once the bin count reaches its lower bound.
        """
        empty_packing = np.full(len(self._lengths), UNPLACED, np.int32)
        by_cost = {
            self.cost(packing): packing
            for packing in population or [self._best_fit(empty_packing, 0)]
        }
        for generation in range(len(by_cost) - POPULATION, generations):
            costs = sorted(by_cost)[:POPULATION]
            if costs[0][0] <= self._fewest_bins:
                break
            if generation < 0:
                child = self._best_fit(empty_packing, ORDER_NOISE)
            else:
                receiver_idx, donor_idx = np.sort(
                    self._random.integers(len(costs), size=2)
                )
                child = self.cross(
                    by_cost[costs[receiver_idx]], by_cost[costs[donor_idx]]
                )
            by_cost = {
                **{cost: by_cost[cost] for cost in costs},
                self.cost(child): child,
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:POPULATION]]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key favouring fewer bins, then uneven loads, as nearly empty bins are easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads).sum())

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject donor bins, eliminate overlapping receiver bins, and best-fit the unplaced items.

        A few underfilled receiver bins are sampled, weighted by unused capacity, and the fullest donor bins
        that share items with them are injected. As a mutation, the sampled bins are also eliminated.
        """
        slack = self._capacity - self._loads(receiver) + 1e-9
        num_eliminated = self._random.integers(MAX_ELIMINATED_BINS) + 1
        eliminated_bins = self._random.choice(
            len(slack), num_eliminated, p=slack / slack.sum()
        )
        candidate_bins = np.unique(donor[np.isin(receiver, eliminated_bins)])
        ranked_bins = candidate_bins[
            np.argsort(-self._loads(donor)[candidate_bins], kind="stable")
        ]
        is_injected = np.isin(
            donor, ranked_bins[: self._random.integers(MAX_INJECTED_BINS) + 1]
        )

        is_displaced = np.isin(
            receiver, np.append(receiver[is_injected], eliminated_bins)
        )
        child = np.where(
            is_injected, donor + len(slack), np.where(is_displaced, UNPLACED, receiver)
        )
        return self._best_fit(child, ORDER_NOISE)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, jittering the order by `noise` and opening bins as needed."""
        is_used = np.bincount(partial_packing + 1)[1:] > 0
        packing = np.append(np.cumsum(is_used) - 1, UNPLACED).astype(np.int32)[
            partial_packing
        ]
        slack = self._capacity - self._loads(packing)
        open_bins = sorted(
            zip(slack[slack > 0].tolist(), np.flatnonzero(slack > 0).tolist())
        )
        num_bins = len(slack)

        items = np.flatnonzero(packing == UNPLACED)
        jittered_lengths = self._lengths[items] * self._random.uniform(
            1 - noise, 1 + noise, len(items)
        )
        items = items[np.argsort(-jittered_lengths, kind="stable")]
        assigned_bins = []
        for length in self._lengths[items].tolist():
            if (best_idx := bisect_left(open_bins, (length,))) < len(open_bins):
                free_space, bin_id = open_bins.pop(best_idx)
            else:
                free_space = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
            assigned_bins.append(bin_id)
        packing[items] = assigned_bins
        return packing
