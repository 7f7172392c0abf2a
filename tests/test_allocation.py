"""Tests that compare outreach plans with exact searches over all thresholds."""

from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.evaluation.allocation import with_age_band, with_planned_flags
from lapsewatch.numerics.knapsack import solve_multiple_choice_knapsack
from lapsewatch.plans.risk import fair_outreach_plan
from lapsewatch.plans.shared_sql import SUBGROUPS, VALID_SCORE
from lapsewatch.sources.tables import read_tables
from tests.helpers import run_sql

BANDED_SCORES = f"FROM score_log JOIN {SUBGROUPS} USING (patient_id) WHERE {VALID_SCORE} AND outcome IN (0, 1)"
STEPS = st.lists(
    st.tuples(st.integers(1, 9), st.integers(1, 9)), min_size=1, max_size=5
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(STEPS, min_size=1, max_size=4),
    st.integers(0, 60),
    st.sampled_from([1, 10**9 + 7]),
)
def test_knapsack_is_optimal_at_small_scale_and_within_tolerance_at_large_scale(
    groups, slack, scale
):
    costs, values = (
        [np.cumsum(steps, axis=0)[:, column] * scale for steps in groups]
        for column in (0, 1)
    )
    budget = sum(int(group_costs[0]) for group_costs in costs) + slack * scale

    def sum_selected(amounts: list[np.ndarray], choice) -> int:
        return sum(
            group_amounts[option]
            for group_amounts, option in zip(amounts, choice, strict=True)
        )

    all_choices = product(*(range(len(group_costs)) for group_costs in costs))
    best_value = max(
        sum_selected(values, choice)
        for choice in all_choices
        if sum_selected(costs, choice) <= budget
    )
    solution = solve_multiple_choice_knapsack(costs, values, budget, 0.004)
    assert sum_selected(costs, solution) <= budget
    assert sum_selected(values, solution) >= (
        best_value if scale == 1 else 0.996 * best_value
    )


@pytest.mark.parametrize(
    ("folder", "share", "floor"),
    [
        ("odd_dir", "0.4", "0.6"),
        ("odd_dir", "0.25", "0"),
        ("odd_dir", "1", "1"),
        ("medium_dir", "0.4", "0.6"),
    ],
)
def test_plans_satisfy_constraints_and_match_exact_search(
    spark, request, folder, share, floor
):
    input_dir = request.getfixturevalue(folder)
    plans_df = fair_outreach_plan(spark, input_dir, None, float(share), float(floor))
    plans = plans_df.toPandas().set_index(["model_name", "age_band"])
    scores = run_sql(input_dir, BANDED_SCORES).to_pandas()
    assert sorted(plans.index) == sorted(set(zip(scores.model_name, scores.age_band)))
    for model, model_rows in scores.groupby("model_name"):
        budget = int(Fraction(share) * len(model_rows))
        min_flagged = 0
        max_tp = np.zeros(budget + 1)
        for band, band_rows in model_rows.groupby("age_band"):
            plan, required_tp = plans.loc[model, band], Fraction(floor) * int(
                band_rows.outcome.sum()
            )
            flagged = band_rows[band_rows.score >= plan.threshold]
            assert (plan.n, plan.n_positive, plan.budget) == (
                len(band_rows),
                band_rows.outcome.sum(),
                budget,
            )
            assert (plan.n_flagged, plan.tp) == (len(flagged), flagged.outcome.sum())
            assert int(plan.tp) >= required_tp
            curve = (
                band_rows.groupby("score")
                .outcome.agg(["size", "sum"])[::-1]
                .cumsum()
                .drop_duplicates("sum")
            )
            options = [
                (n, tp)
                for n, tp in [(0, 0), *curve.to_numpy().tolist()]
                if tp >= required_tp
            ]
            prev_max_tp = max_tp
            max_tp = np.full(budget + 1, -np.inf)
            min_flagged = min_flagged + options[0][0]
            for n, tp in options:
                np.maximum(
                    max_tp[n:],
                    prev_max_tp[: max(budget + 1 - n, 0)] + tp,
                    out=max_tp[n:],
                )
        plan = plans.loc[model]
        assert set(plan.feasible) == {min_flagged <= budget}
        if min_flagged <= budget:
            assert plan.n_flagged.sum() <= budget
            assert plan.tp.sum() >= max_tp[-1] * (1 if folder == "odd_dir" else 0.99)
        else:
            assert plan.n_flagged.sum() == min_flagged

    score_log, patients = read_tables(spark, input_dir, "score_log", "patients")
    applied_df = with_planned_flags(
        with_age_band(score_log.where("outcome IN (0, 1)"), patients), plans_df
    )
    assert applied_df.where("flagged").count() == plans.n_flagged.sum()


def test_empty_input_returns_no_plan_and_budget_share_above_1_raises(spark, empty_dir):
    assert fair_outreach_plan(spark, empty_dir).collect() == []
    with pytest.raises(ValueError, match="0 to 1"):
        fair_outreach_plan(spark, empty_dir, budget_share=40)
