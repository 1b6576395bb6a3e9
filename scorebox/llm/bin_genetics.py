"""Grouping genetic algorithm for bin packing, run for each of the packer's islands within a task.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Each gene is a
whole bin. A child inherits well-filled bins from one parent, drops the other parent's bins that
contain the same items, and reinserts the displaced items using best fit.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 24
_MAX_MUTATED_BINS = 8


@dataclass(frozen=True)
class Packing:
    """An item-to-bin assignment with the load of each bin. No bin is empty."""

    bin_of: np.ndarray
    loads: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Sort key favoring fewer bins, then fuller ones, which make the rest easier to empty."""
        return len(self.loads), -int(self.loads @ self.loads)


class Island:
    """Evolves packings of items with the given `lengths` into bins of size `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng

    def packing(self, assignments: np.ndarray) -> Packing:
        """Build a packing from item-to-bin `assignments`, renumbering the bins without gaps."""
        loads = np.bincount(assignments, self._lengths).astype(np.int64)
        return Packing((np.cumsum(loads > 0) - 1)[assignments], loads[loads > 0])

    def founders(self, count: int) -> list[Packing]:
        """Create the initial population using best-fit decreasing with increasing sort noise."""
        unassigned = np.full(len(self._lengths), _UNPLACED)
        return [self._best_fit(unassigned.copy(), noise=0.03 * n) for n in range(count)]

    def evolve(
        self, population: list[Packing], size: int, num_children: int
    ) -> list[Packing]:
        """Breed `num_children` sequentially and return the top `size` distinct packings, best first."""
        population = _select_fittest(population, size)
        for _ in range(num_children):
            recipient = population[self._random.integers(len(population), size=2).min()]
            donor = population[self._random.integers(len(population))]
            population = _select_fittest(
                [self.crossover(recipient, donor), *population], size
            )
        return population

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Create a child of `recipient` by injecting `donor` bins that give an item a fuller bin."""
        gain = donor.loads[donor.bin_of] - recipient.loads[recipient.bin_of]
        well_filled = (donor.loads >= donor.loads.mean())[donor.bin_of]
        donor_bins = donor.bin_of[
            self._some(np.maximum(gain, 0) * well_filled, _MAX_INJECTED_BINS)
        ]
        is_injected = _in_bins_mask(donor.bin_of, donor_bins)
        # Remove recipient bins containing an injected item, plus a few non-full bins as a mutation.
        mutated_bins = self._some(self._capacity - recipient.loads, _MAX_MUTATED_BINS)
        is_displaced = _in_bins_mask(
            recipient.bin_of, np.append(recipient.bin_of[is_injected], mutated_bins)
        )
        assignments = np.where(is_displaced, _UNPLACED, recipient.bin_of)
        assignments[is_injected] = len(recipient.loads) + donor.bin_of[is_injected]
        return self._best_fit(assignments, noise=self._random.choice([0, 0.1]))

    def _some(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Sample up to `max_samples` indices with replacement, in proportion to `weights`."""
        cumulative_weights = np.cumsum(weights)
        count = (
            self._random.integers(1, max_samples + 1) if cumulative_weights[-1] else 0
        )
        return cumulative_weights.searchsorted(
            self._random.random(count) * cumulative_weights[-1], "right"
        )

    def _best_fit(self, assignments: np.ndarray, noise: float) -> Packing:
        """Assign unplaced items using best-fit decreasing, with `noise` perturbing the order."""
        is_placed = assignments != _UNPLACED
        loads = np.bincount(assignments[is_placed], self._lengths[is_placed]).astype(
            np.int64
        )
        bins_by_free_space = defaultdict(list)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        for bin_id, free_space in zip(
            open_bins.tolist(), (self._capacity - loads[open_bins]).tolist()
        ):
            bins_by_free_space[free_space].append(bin_id)
        free_space_bitset = sum(1 << free_space for free_space in bins_by_free_space)
        num_bins = len(loads)

        items = np.flatnonzero(~is_placed)
        noisy_lengths = self._lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        target_bins = []
        for length in self._lengths[items].tolist():
            if candidate_bits := free_space_bitset >> length:
                free_space = (
                    length + (candidate_bits & -candidate_bits).bit_length() - 1
                )
                target_bin = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    free_space_bitset ^= 1 << free_space
            else:
                free_space, target_bin, num_bins = (
                    self._capacity,
                    num_bins,
                    num_bins + 1,
                )
            bins_by_free_space[free_space - length].append(target_bin)
            free_space_bitset |= 1 << free_space - length
            target_bins.append(target_bin)
        assignments[items] = target_bins
        return self.packing(assignments)


def _in_bins_mask(assignments: np.ndarray, bins: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(len(assignments), bool)
    is_selected[bins] = True
    return is_selected[assignments]


def _select_fittest(population: list[Packing], size: int) -> list[Packing]:
    by_cost = {packing.cost: packing for packing in reversed(population)}
    return [by_cost[cost] for cost in sorted(by_cost)[:size]]
