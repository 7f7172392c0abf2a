"""Decision list learning by sequential covering with reduced-error pruning (Cohen 1995)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: `>` if `above` is set, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the predicate on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its true and false positives among previously uncovered rows."""

    conditions: tuple[Condition, ...]
    n_right: int
    n_wrong: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _filter_covered_rows(
    conditions: list[Condition], statistics: Statistics, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.holds(statistics[condition.statistic][rows])]
    return rows


def _find_best_condition(
    statistics: Statistics, target: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the midpoint split with the highest FOIL gain, or None if no split has positive gain."""
    best_condition = None
    best_gain = 0.0
    n_positives = target[rows].sum()
    for name, column in statistics.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        values = column[order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        if not len(splits):
            continue
        left_pos = np.cumsum(target[order])[splits]
        sides = {
            False: (left_pos, splits + 1),
            True: (n_positives - left_pos, len(rows) - splits - 1),
        }
        for above, (true_pos, n_covered) in sides.items():
            gains = true_pos * np.log2(
                np.maximum(true_pos, 1) * len(rows) / (n_covered * n_positives)
            )
            if gains.max() > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                midpoint = (values[split] + values[split + 1]) / 2
                threshold = midpoint if midpoint < values[split + 1] else values[split]
                best_condition = Condition(name, above, float(threshold))
    return best_condition


def _grow_rule(
    statistics: Statistics,
    target: np.ndarray,
    rows: np.ndarray,
    max_conditions: int | None,
) -> list[Condition]:
    conditions = []
    while len(conditions) != max_conditions and 0 < target[rows].sum() < len(rows):
        condition = _find_best_condition(statistics, target, rows)
        if condition is None:
            break
        conditions.append(condition)
        rows = _filter_covered_rows([condition], statistics, rows)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    statistics: Statistics,
    target: np.ndarray,
    rows: np.ndarray,
) -> list[Condition]:
    """Return the shortest rule prefix that maximises true positives minus false positives on `rows`."""

    def score_prefix(length: int) -> int:
        covered_labels = target[
            _filter_covered_rows(conditions[:length], statistics, rows)
        ]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    prefix = conditions[
        : max(range(1, len(conditions) + 1), key=score_prefix, default=0)
    ]
    # Deduplicate by statistic and direction, keeping the last bound because it is the tightest.
    return list(
        {
            (condition.statistic, condition.above): condition for condition in prefix
        }.values()
    )


def learn_rules(
    statistics: Statistics,
    target: np.ndarray,
    max_rules: int | None = None,
    max_conditions: int | None = None,
    min_support: int = 3,
    min_precision: float = 0.8,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the rows where `target` is true.

    Each rule is grown on two thirds of the uncovered rows and pruned on the held-out third. Learning
    stops after three consecutive splits yield a rule that falls below the minimum support or precision,
    or that fails validation on the holdout. Rule count and rule length are unbounded by default.
    """
    rng = np.random.default_rng(seed)
    rules = []
    uncovered = np.arange(len(target))
    failures = 0
    while (
        len(rules) != max_rules
        and failures < 3
        and target[uncovered].sum() >= min_support
    ):
        is_holdout = rng.random(len(uncovered)) < 1 / 3
        conditions = _grow_rule(
            statistics, target, uncovered[~is_holdout], max_conditions
        )
        conditions = _prune_rule(conditions, statistics, target, uncovered[is_holdout])
        covered = _filter_covered_rows(conditions, statistics, uncovered)
        holdout_labels = target[
            _filter_covered_rows(conditions, statistics, uncovered[is_holdout])
        ]
        true_pos = int(target[covered].sum())
        meets_thresholds = true_pos >= max(min_support, min_precision * len(covered))
        if (
            conditions
            and meets_thresholds
            and 2 * holdout_labels.sum() > len(holdout_labels)
        ):
            rules.append(Rule(tuple(conditions), true_pos, len(covered) - true_pos))
            uncovered = np.setdiff1d(uncovered, covered)
            failures = 0
        else:
            failures += 1
    return rules
