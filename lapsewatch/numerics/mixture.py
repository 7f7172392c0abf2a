"""Record linkage by EM on pair counts, separating duplicate records from coincidentally similar events.

This is the Fellegi-Sunter (1969) mixture model without the conditional independence assumption,
which fails when a prescription determines both the drug and the supply. The classes are separated by
time lag instead: non-matches are spread uniformly over the calendar, while duplicates are close together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 2_000

# An agreement pattern can only contain matches if its count of close pairs exceeds the count expected
# by chance by this many standard deviations.
_MIN_EXCESS = 3

# Pseudocount of non-matches added to every agreement pattern, so that no match probability reaches 1.
_PRIOR_PAIRS = 1

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixtureEstimate:
    """Expected counts of `matches` and non-matches (`chance`), by agreement pattern (row) and lag (column)."""

    matches: np.ndarray
    chance: np.ndarray

    @property
    def probabilities(self) -> np.ndarray:
        """The match probability for each agreement pattern and lag."""
        return self.matches / (self.matches + self.chance)

    def log_posterior(self, counts: np.ndarray) -> float:
        """Return the EM objective: the Poisson log likelihood of `counts` plus the log prior."""
        expected = self.matches + self.chance
        log_prior = _PRIOR_PAIRS * np.log(self.chance.sum(axis=1)).sum()
        return float((counts * np.log(expected) - expected).sum() + log_prior)


def iter_em_steps(
    counts: np.ndarray, may_match: np.ndarray, max_lag: int
) -> Iterator[MixtureEstimate]:
    """Yield the estimate after each EM iteration, until convergence or `MAX_STEPS`.

    `counts` holds pair counts by agreement pattern and lag in days. Matches are limited to lags of at
    most `max_lag` and to the patterns flagged in `may_match`. Each pattern has its own match and
    non-match counts, and all patterns share one lag distribution.
    """
    lags = np.arange(counts.shape[1])
    # Lags are absolute, so each non-zero lag counts twice, once per direction.
    background = np.where(lags == 0, 1, 2) / (2 * len(lags) - 1)
    lag_probs = background * (lags <= max_lag)
    totals = counts.sum(axis=1)
    close_prob = lag_probs.sum()
    excess = counts[:, lag_probs > 0].sum(axis=1) - totals * close_prob
    is_significant = excess >= _MIN_EXCESS * np.sqrt(
        totals * close_prob * (1 - close_prob)
    )

    n_matches = np.where(may_match & is_significant, excess, 0.0)
    match_counts = np.outer(n_matches, lag_probs / close_prob)
    prev_probs = np.inf
    for _ in range(MAX_STEPS):
        n_matches = match_counts.sum(axis=1)
        lag_probs = match_counts.sum(axis=0) / (match_counts.sum() or 1)
        n_non_matches = totals - n_matches + _PRIOR_PAIRS
        estimate = MixtureEstimate(
            np.outer(n_matches, lag_probs), np.outer(n_non_matches, background)
        )
        yield estimate
        if np.abs(estimate.probabilities - prev_probs).max(initial=0) < _TOLERANCE:
            return
        prev_probs = estimate.probabilities
        match_counts = counts * prev_probs
