"""Multiple-choice knapsack: select one option per group to maximise value within a budget."""

from fractions import Fraction

import numpy as np
import pyarrow as pa


def solve_multiple_choice_knapsack(
    costs: list[np.ndarray], values: list[np.ndarray], budget: int, tolerance: float
) -> list[int]:
    """Return one option index per group, with a total value of at least `1 - tolerance` of the optimum.

    Each group's options must ascend in cost and value, and the first options together must fit the
    budget. Dynamic programming tracks the minimum cost of each total gain. Gains are quantised with a
    total relative error of at most `tolerance`, so the table size does not grow with the values and
    problems with small values are solved exactly.
    """
    slack = budget - sum(int(group[0]) for group in costs)
    extra_costs = [group[group - group[0] <= slack] - group[0] for group in costs]
    gains = [
        group[: len(extra)] - group[0]
        for group, extra in zip(values, extra_costs, strict=True)
    ]
    lower_bound = sum(int(group[0]) for group in values) + max(
        int(gain[-1]) for gain in gains
    )
    unit = max(int(tolerance * lower_bound / len(costs)), 1)

    min_cost, backpointers = np.zeros(1, np.int64), []
    for extra, gain in zip(extra_costs, gains, strict=True):
        scaled_gains = gain // unit
        next_cost = np.full(len(min_cost) + scaled_gains[-1], slack + 1)
        best_option = np.zeros(len(next_cost), np.min_scalar_type(len(scaled_gains)))
        for option, (cost, shift) in enumerate(zip(extra, scaled_gains, strict=True)):
            improved = np.flatnonzero(
                min_cost + cost < next_cost[shift : shift + len(min_cost)]
            )
            next_cost[improved + shift], best_option[improved + shift] = (
                min_cost[improved] + cost,
                option,
            )
        min_cost = next_cost[: np.flatnonzero(next_cost <= slack)[-1] + 1]
        backpointers.append((best_option, scaled_gains))

    total_gain, selection = len(min_cost) - 1, []
    for best_option, scaled_gains in reversed(backpointers):
        selection.append(int(best_option[total_gain]))
        total_gain -= scaled_gains[selection[-1]]
    return selection[::-1]


def allocate_budget(
    options: pa.Table, budget_share: Fraction, tolerance: float
) -> pa.Table:
    """Select one of a single model's options per `age_band`, adding `budget` and `feasible` columns."""
    options = options.sort_by([("age_band", "ascending"), ("n_flagged", "ascending")])
    bands = options["age_band"].combine_chunks().dictionary_encode().indices.to_numpy()
    selected = np.flatnonzero(np.diff(bands, prepend=-1))
    costs, values = (
        np.split(options[name].to_numpy(), selected[1:]) for name in ("n_flagged", "tp")
    )
    budget = int(budget_share * int(options["n"].to_numpy()[selected].sum()))
    feasible = sum(int(group[0]) for group in costs) <= budget
    if feasible:
        selected += solve_multiple_choice_knapsack(costs, values, budget, tolerance)
    allocation = options.take(selected).append_column(
        "budget", pa.repeat(budget, len(selected))
    )
    return allocation.append_column("feasible", pa.repeat(feasible, len(selected)))
