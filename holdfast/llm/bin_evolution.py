"""One epoch on one island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A genome maps each piece to a bin. The bins act as genes, so crossover transfers whole bins.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_NUM_INJECTED_BINS = 4
_NUM_ELIMINATED_BINS = 3
_SWAPS_PER_CHILD = 48


@dataclass(frozen=True)
class Island:
    """Per-island state: piece lengths in descending order, bin capacity and a dedicated RNG."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomly perturbed variants."""
        unassigned = np.full(len(self.lengths), -1, np.int32)
        noises = [
            0.01 * i * self.random.random(len(self.lengths)) for i in range(count)
        ]
        orders = [
            np.argsort(-self.lengths * (1 + noise), kind="stable") for noise in noises
        ]
        return [self._best_fit(unassigned.copy(), order) for order in orders]

    def evolve(
        self, genomes: list[np.ndarray], size: int, num_children: int
    ) -> list[np.ndarray]:
        """Evolve and return the top ``size`` genomes, best first. Stop early at the lower bound."""
        min_bins = self.lower_bound()
        population = sorted(
            ((self.cost(genome), genome) for genome in genomes), key=_cost
        )[:size]
        for _ in range(num_children):
            if population[0][0][0] <= min_bins:
                break
            base, challenger, donor = self.random.integers(len(population), size=3)
            child = self.crossover(
                population[min(base, challenger)][1], population[donor][1]
            )
            if (cost := self.cost(child)) not in map(_cost, population):
                insort(population, (cost, child), key=_cost)
                del population[size:]
        return [genome for _, genome in population]

    def cost(self, genome: np.ndarray) -> tuple[int, float]:
        """Return the bin count and the negated sum of squared loads, which favours full bins."""
        loads = self._loads(genome)
        return len(loads), -float(np.square(loads, dtype=float).sum())

    def lower_bound(self) -> int:
        """Compute Martello and Toth's L2 lower bound on the number of bins."""
        ascending = self.lengths[::-1].astype(np.int64)
        prefix_sums = np.append(0, np.cumsum(ascending))
        cutoffs = np.append(0, np.unique(ascending[2 * ascending <= self.capacity]))
        large_start = np.searchsorted(ascending, self.capacity - cutoffs, side="right")
        medium_total = (
            prefix_sums[large_start] - prefix_sums[np.searchsorted(ascending, cutoffs)]
        )
        bounds = len(ascending) - large_start - (-medium_total // self.capacity)
        return int(max(bounds.max(), np.count_nonzero(2 * ascending > self.capacity)))

    def crossover(self, base: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins into the base genome and repair the result.

        Base bins that now contain a duplicate are eliminated, along with a few underfilled bins as
        a mutation. Their remaining pieces are reinserted using best-fit decreasing.
        """
        base_slack, donor_slack = (
            self.capacity - self._loads(parent) for parent in (base, donor)
        )
        # Prefer well-filled donor bins whose pieces are in underfilled bins of the base genome.
        gain = np.bincount(donor, base_slack[base]) * (
            donor_slack <= np.median(donor_slack)
        )
        injected = self._draw(gain, _NUM_INJECTED_BINS)[donor]
        eliminated = self._draw(
            np.square(base_slack, dtype=float), _NUM_ELIMINATED_BINS
        )
        eliminated[base[injected]] = True

        child = np.where(
            injected, len(base_slack) + donor, np.where(eliminated[base], -1, base)
        )
        self._trade_for_shorter(child)
        return self._best_fit(child, np.flatnonzero(child < 0))

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of up to ``count`` bins, sampled in proportion to their weights."""
        mask = np.zeros(len(weights), bool)
        cumsum = np.cumsum(weights)
        if cumsum[-1]:
            mask[
                np.searchsorted(cumsum, self.random.random(count) * cumsum[-1], "right")
            ] = True
        return mask

    def _trade_for_shorter(self, genome: np.ndarray) -> None:
        """Swap unassigned pieces with shorter assigned ones, which are easier to reinsert."""
        slack = np.append(self.capacity - self._loads(genome), -self.capacity)
        unassigned = np.flatnonzero(genome < 0).tolist()
        for _ in range(_SWAPS_PER_CHILD):
            if not unassigned:
                break
            piece = unassigned.pop(0)
            load_delta = self.lengths[piece] - self.lengths[piece:]
            new_slack = slack[genome[piece:]] - load_delta
            candidates = np.flatnonzero((load_delta > 0) & (new_slack >= 0))[::-1]
            if candidates.size:
                best = candidates[new_slack[candidates].argmin()]
                shorter = piece + int(best)
                slack[genome[shorter]] = new_slack[best]
                genome[piece], genome[shorter] = genome[shorter], -1
                unassigned.append(shorter)

    def _best_fit(self, genome: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Assign each piece to the fullest bin it fits in, then renumber bins consecutively."""
        loads = self._loads(genome)
        slack = self.capacity - loads
        num_bins = len(loads)
        assignments = []
        is_open = (loads > 0) & (
            slack >= self.lengths[pieces].min(initial=self.capacity)
        )
        open_bins = sorted(
            zip(slack[is_open].tolist(), np.flatnonzero(is_open).tolist())
        )
        for length in self.lengths[pieces].tolist():
            if (best_index := bisect_left(open_bins, (length, 0))) < len(open_bins):
                free, bin_id = open_bins.pop(best_index)
            else:
                free = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if free > length:
                insort(open_bins, (free - length, bin_id))
        genome[pieces] = assignments
        return (np.cumsum(np.bincount(genome) > 0, dtype=np.int32) - 1)[genome]

    def _loads(self, genome: np.ndarray) -> np.ndarray:
        return np.bincount(genome + 1, self.lengths)[1:].astype(np.int64)


def _cost(member: tuple[tuple[int, float], np.ndarray]) -> tuple[int, float]:
    return member[0]
