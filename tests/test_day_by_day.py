"""Compare jobs that use closed-form calculations with a day-by-day simulation."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import pytest

from lapsewatch.plans import therapy
from lapsewatch.streaming.jobs import stream_lapse_alerts
from lapsewatch.study import STUDY_END, STUDY_START
from tests.helpers import assert_rows
from tests.odd_rows import make_edge_case_tables

FIRST = STUDY_START.toordinal()
ANCHOR = STUDY_END.toordinal()


@pytest.fixture(scope="module")
def supplies() -> dict[tuple[str, str], list[tuple[int, int]]]:
    """Return (day, supply) for each distinct fill before the anchor, by patient and normalized drug class."""
    fills = defaultdict(list)
    for _, _, patient, drug_class, day, supply, *_ in set(
        make_edge_case_tables()["refills"]
    ):
        if patient is not None and day and day < STUDY_END and (supply or 0) > 0:
            fills[patient, (drug_class or "").strip(" ").lower()].append(
                (day.toordinal(), supply)
            )
    return fills


def get_covered_days(fills: list[tuple[int, int]], since: int = 0) -> set[int]:
    return {
        day + offset
        for day, supply in fills
        if day >= since
        for offset in range(supply)
    }


def test_carryover_consumes_one_unit_of_stock_per_day(spark, odd_dir, supplies):
    window = set(range(ANCHOR - 180, ANCHOR))
    expected = []
    for (patient, drug_class), fills in supplies.items():
        supply_by_day = Counter()
        for day, supply in fills:
            supply_by_day[day] += supply
        stock = adjusted_days = 0
        for day in range(min(supply_by_day), ANCHOR):
            stock += supply_by_day.get(day, 0)
            adjusted_days += stock > 0 and day in window
            stock = max(stock - 1, 0)
        unadjusted_days = len(get_covered_days(fills) & window)
        expected.append(
            (
                patient,
                drug_class,
                unadjusted_days,
                adjusted_days,
                adjusted_days / 180,
                stock,
            )
        )
    assert_rows(
        therapy.pdc_with_carryover(spark, odd_dir), [row for row in expected if row[1]]
    )


def test_therapy_is_discontinued_at_start_of_first_60_day_gap(spark, odd_dir, supplies):
    outcomes = defaultdict(list)
    for (_, drug_class), fills in supplies.items():
        if drug_class and (days := get_covered_days(fills, since=FIRST)):
            candidates = range(min(days), ANCHOR - 59)
            gap_starts = (
                day for day in candidates if days.isdisjoint(range(day, day + 60))
            )
            end = next(gap_starts, ANCHOR)
            outcomes[drug_class].append((end - min(days), end < ANCHOR))

    expected = []
    for drug_class, therapies in outcomes.items():
        survival = 1.0
        event_counts = Counter(
            duration for duration, discontinued in therapies if discontinued
        )
        for duration, n_events in sorted(event_counts.items()):
            at_risk = sum(observed_days >= duration for observed_days, _ in therapies)
            survival *= 1 - n_events / at_risk
            expected.append((drug_class, duration, at_risk, n_events, survival))
    assert_rows(therapy.persistence_curve(spark, odd_dir), expected)


def test_lapse_alerts_match_long_coverage_gaps(spark, odd_dir, supplies):
    days_by_patient = defaultdict(set)
    for (patient, _), fills in supplies.items():
        days_by_patient[patient] |= get_covered_days(fills, since=FIRST)

    expected = []
    for patient, days in days_by_patient.items():
        for is_covered, run in groupby(
            range(min(days, default=ANCHOR), ANCHOR), days.__contains__
        ):
            run = list(run)
            if not is_covered and len(run) >= 19:
                gap_bounds = map(date.fromordinal, (run[0], run[-1]))
                expected.append((patient, *gap_bounds, len(run), run[-1] == ANCHOR - 1))
    assert_rows(stream_lapse_alerts(spark, odd_dir), expected)
