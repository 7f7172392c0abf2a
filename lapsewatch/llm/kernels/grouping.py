"""A grouping genetic algorithm for bin packing (Falkenauer 1996), in which each gene is a bin.

A packing is an array that maps each item to its bin id. Bin ids are contiguous and start at 0.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1

# Upper limits on the bins injected per crossover, the bins emptied per mutation, and the length
# of the replacement chain started by one displaced item.
_INJECTED_BINS = 8
_EMPTIED_BINS = 8
_REPLACEMENTS = 32


@dataclass(frozen=True)
class BinPacking:
    """A bin packing problem. Item `lengths` must be positive and no greater than `capacity`."""

    lengths: np.ndarray
    capacity: int

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing + 1, self.lengths, 1)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then favour uneven loads, since a nearly empty bin is easier to remove."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_possible(self) -> int:
        """Return a lower bound on the number of bins (Martello and Toth 1990)."""
        sizes = np.arange(self.capacity + 1)
        counts = np.bincount(self.lengths, minlength=len(sizes))
        suffix_count, suffix_length = (
            np.append(np.cumsum(x[::-1])[::-1], 0) for x in (counts, counts * sizes)
        )
        small_cutoffs = sizes[: self.capacity // 2 + 1]
        large_cutoffs = self.capacity - small_cutoffs + 1
        shared_bins = -(
            (suffix_length[large_cutoffs] - suffix_length[small_cutoffs])
            // self.capacity
        )
        return int(
            max(
                (suffix_count[large_cutoffs] + shared_bins).max(),
                suffix_count[self.capacity // 2 + 1],
            )
        )

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of `items`, in order, to the fullest bin with enough free space."""
        loads = self.fills(packing)
        slack = self.capacity - loads
        open_bins = np.flatnonzero(
            (loads > 0) & (slack >= self.lengths[items].min(initial=self.capacity))
        )
        bins_by_slack = defaultdict(list)
        for bin_id, bin_slack in zip(
            open_bins.tolist(), slack[open_bins].tolist(), strict=True
        ):
            bins_by_slack[bin_slack].append(bin_id)
        # Bit r of the mask is set while some bin has exactly r tokens of free space.
        slack_mask = sum(1 << bin_slack for bin_slack in bins_by_slack)
        n_bins = len(loads)
        assignments = []
        for length in self.lengths[items].tolist():
            if fit_mask := slack_mask >> length:
                bin_slack = length + (fit_mask & -fit_mask).bit_length() - 1
                bin_id = bins_by_slack[bin_slack].pop()
                if not bins_by_slack[bin_slack]:
                    slack_mask ^= 1 << bin_slack
            else:
                bin_slack, bin_id, n_bins = self.capacity, n_bins, n_bins + 1
            bins_by_slack[bin_slack - length].append(bin_id)
            slack_mask |= 1 << bin_slack - length
            assignments.append(bin_id)
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _repaired(
        self, packing: np.ndarray, noise: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Pack unassigned items by best-fit decreasing, perturbing the sort order with `noise`."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        noisy_lengths = self.lengths[unassigned] * (
            1 + noise * rng.standard_normal(len(unassigned))
        )
        return self.best_fit(
            packing, unassigned[np.argsort(-noisy_lengths, kind="stable")]
        )

    def _tightened(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with a shorter packed item whose bin has enough free space.

        This fills the bins further and leaves shorter items unassigned, which are easier to place.
        """
        packing, slack = packing.copy(), np.append(
            self.capacity - self.fills(packing), 0
        )
        candidates = np.flatnonzero(slack[packing] > 0)
        bins = packing[candidates]
        lengths = self.lengths[candidates]
        for item in (
            np.flatnonzero(packing == _UNASSIGNED)[::-1] if len(candidates) else ()
        ):
            for _ in range(_REPLACEMENTS):
                load_delta = self.lengths[item] - lengths
                best = np.argmax(load_delta * (load_delta <= slack[bins]))
                if not 0 < load_delta[best] <= slack[bins[best]]:
                    break
                slack[bins[best]] -= load_delta[best]
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                lengths[best], candidates[best], item = (
                    self.lengths[item],
                    item,
                    candidates[best],
                )
        return packing

    def founder(self, noise: float, rng: np.random.Generator) -> np.ndarray:
        """Build an initial packing. With zero noise this is plain best-fit decreasing."""
        return self._repaired(np.full(len(self.lengths), _UNASSIGNED), noise, rng)

    def child(
        self, base: np.ndarray, donor: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Create a child by injecting well-filled `donor` bins into `base` and repacking by best fit.

        Crossover favours full donor bins whose items are poorly packed in `base`, and empties every
        `base` bin that contains an injected item. Mutation also empties a few underfilled `base` bins.
        """
        base_loads = self.fills(base)
        donor_loads = self.fills(donor)
        waste_ratio = (self.capacity - base_loads) / base_loads
        gain = np.bincount(donor, waste_ratio[base] * self.lengths) - (
            self.capacity - donor_loads
        )
        weights = np.maximum(gain, 0) * (donor_loads >= donor_loads.mean())
        is_injected = self._drawn(weights, _INJECTED_BINS, rng)[donor]

        is_emptied = self._drawn(waste_ratio, _EMPTIED_BINS, rng)
        is_emptied[base[is_injected]] = True
        packing = np.where(is_emptied[base], _UNASSIGNED, base)
        packing[is_injected] = len(base_loads) + donor[is_injected]
        return self._repaired(self._tightened(packing), 0.2 * rng.random(), rng)

    @staticmethod
    def _drawn(
        weights: np.ndarray, max_bins: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample up to `max_bins` bins in proportion to their weights and return a boolean mask."""
        is_selected = np.zeros(len(weights), bool)
        cum_weights = np.cumsum(weights)
        draws = rng.random(rng.integers(max_bins) + 1) * cum_weights[-1]
        is_selected[np.searchsorted(cum_weights, draws)] = cum_weights[-1] > 0
        return is_selected

    def evolved(
        self,
        population: list[np.ndarray],
        size: int,
        n_children: int,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the best `size` packings, sorted by cost.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self.fewest_possible()
        for _ in range(n_children):
            costs = sorted(by_cost)[:size]
            if costs[0][0] <= lower_bound:
                break
            base_rank = min(rng.integers(len(costs), size=2))
            donor_rank = rng.integers(len(costs))
            child = self.child(
                by_cost[costs[base_rank]], by_cost[costs[donor_rank]], rng
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]
