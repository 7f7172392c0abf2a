"""Test coverage, therapy and claim reports against pure-Python reference implementations using date sets."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, permutations, product

from lapsewatch.plans import intake, measures, population, therapy, upkeep
from lapsewatch.study import STUDY_END, STUDY_START
from tests.helpers import assert_rows
from tests.plain import (
    COHORT,
    FILLS_WITH_PATIENT_ID,
    ROWS,
    group_by_patient,
    get_covered_dates,
    group_rows,
    mean,
    get_subgroups,
    get_supply_end,
    normalize_class,
    get_window_dates,
)

DAY = timedelta(1)
CLASSIFIED_FILLS = [
    fill for fill in set(FILLS_WITH_PATIENT_ID) if normalize_class(fill.drug_class)
]
PICKED_UP_FILLS = [fill for fill in CLASSIFIED_FILLS if get_supply_end([fill])]


def group_by_therapy(fills=CLASSIFIED_FILLS):
    return group_rows(
        fills, lambda fill: (fill.patient_id, normalize_class(fill.drug_class))
    )


def get_cohort_covered_dates(fills=FILLS_WITH_PATIENT_ID):
    fills_by_patient = group_by_patient(fills)
    return {patient: get_covered_dates(fills_by_patient[patient]) for patient in COHORT}


def in_period(day):
    return day is not None and STUDY_START <= day <= STUDY_END


def test_clipped_intervals(spark, odd_dir):
    window_dates, expected = get_window_dates(180), []
    for fill in set(FILLS_WITH_PATIENT_ID):
        if overlap := get_covered_dates([fill]) & window_dates:
            days_before = (min(overlap) - fill.fill_date).days
            lengths = (
                len(overlap),
                days_before,
                fill.days_supply - days_before - len(overlap),
            )
            expected.append(
                (fill.refill_id, fill.patient_id, min(overlap), max(overlap), *lengths)
            )
    assert_rows(measures.clipped_intervals(spark, odd_dir), expected)


def test_coverage_days(spark, odd_dir):
    recent_fills = (
        fill
        for fill in FILLS_WITH_PATIENT_ID
        if (fill.fill_date or date.min) >= date(2023, 7, 4)
    )
    counts = Counter(
        (fill.patient_id, day)
        for fill in recent_fills
        for day in get_covered_dates([fill])
    )
    assert_rows(
        measures.coverage_days(spark, odd_dir), [(*key, n) for key, n in counts.items()]
    )


def test_coverage_episodes(spark, odd_dir):
    expected = []
    for patient, fills in group_by_patient(set(FILLS_WITH_PATIENT_ID)).items():
        days = get_covered_dates(fills)
        starts = sorted(day for day in days if day - DAY not in days)
        ends = sorted(day for day in days if day + DAY not in days)
        for index, (start, end) in enumerate(zip(starts, ends, strict=True)):
            n_fills = sum(
                start <= fill.fill_date <= end
                for fill in fills
                if get_covered_dates([fill])
            )
            gap = (start - ends[index - 1]).days - 1 if index else None
            expected.append(
                (patient, index + 1, start, end, (end - start).days + 1, n_fills, gap)
            )
    assert_rows(measures.coverage_episodes(spark, odd_dir), expected)


def test_rolling_gap_features(spark, odd_dir):
    expected = []
    for patient, fills in group_by_patient(
        fill for fill in FILLS_WITH_PATIENT_ID if fill.fill_date
    ).items():
        for previous, day in pairwise(
            [None, *sorted({fill.fill_date for fill in fills})]
        ):
            ages_and_gaps = [
                ((day - fill.fill_date).days, fill.refill_gap_days) for fill in fills
            ]
            recent_gaps = [gap for age, gap in ages_and_gaps if 0 <= age <= 90]
            means = mean(recent_gaps), mean(
                gap for age, gap in ages_and_gaps if 90 <= age <= 180
            )
            delta = 0.0 if None in means else means[0] - means[1]
            days_since_previous = previous and (day - previous).days
            expected.append(
                (patient, day, days_since_previous, len(recent_gaps), *means, delta)
            )
    assert_rows(measures.rolling_gap_features(spark, odd_dir), expected)


def test_rolling_pdc(spark, odd_dir):
    month_ends = sorted(
        day for day in get_window_dates(365, STUDY_END + DAY) if (day + DAY).day == 1
    )
    expected = []
    for patient, days in get_cohort_covered_dates().items():
        previous_n, streak = None, 0
        for as_of in month_ends:
            n = len(days & get_window_dates(90, as_of))
            streak = (streak + 1) * (n < 72)
            change = None if previous_n is None else n - previous_n
            expected.append((patient, as_of, n, n / 90, int(n < 72), change, streak))
            previous_n = n
    assert_rows(population.rolling_pdc(spark, odd_dir), expected)


def test_pdc_by_drug_class(spark, odd_dir):
    pooled = group_by_patient(CLASSIFIED_FILLS)
    expected = []
    for (patient, drug_class), fills in group_by_therapy().items():
        n_class, n_pooled = (
            len(get_covered_dates(rows) & get_window_dates(180))
            for rows in (fills, pooled[patient])
        )
        expected.append(
            (patient, drug_class, n_class, n_class / 180, n_class < 144 <= n_pooled)
        )
    assert_rows(therapy.pdc_by_drug_class(spark, odd_dir), expected)


def test_yearly_adherence_rates(spark, odd_dir):
    fills = [
        fill
        for fill in PICKED_UP_FILLS
        if fill.fill_date.year == 2023 and fill.patient_id in COHORT
    ]
    expected = []
    for drug_class, class_fills in group_rows(
        fills, lambda fill: normalize_class(fill.drug_class)
    ).items():
        pdcs = []
        for patient_fills in group_by_patient(class_fills).values():
            dates = {fill.fill_date for fill in patient_fills}
            period = get_window_dates(
                (STUDY_END - min(dates)).days + 1, STUDY_END + DAY
            )
            if len(dates) > 1 and len(period) >= 91:
                pdcs.append(
                    len(get_covered_dates(patient_fills) & period) / len(period)
                )
        adherent = [pdc >= 0.8 for pdc in pdcs]
        counts = len(group_by_patient(class_fills)), len(pdcs), sum(adherent)
        expected.append((drug_class, *counts, mean(adherent), mean(pdcs)))
    assert_rows(therapy.yearly_adherence_rates(spark, odd_dir), expected)


def test_concurrent_therapy(spark, odd_dir):
    n_classes = Counter(
        (key[0], day)
        for key, fills in group_by_therapy().items()
        for day in get_covered_dates(fills)
    )
    expected = []
    for patient in COHORT:
        daily_counts = [n_classes[patient, day] for day in get_window_dates(180)]
        histogram = (
            daily_counts.count(1),
            daily_counts.count(2),
            sum(n > 2 for n in daily_counts),
        )
        expected.append((patient, max(daily_counts), *histogram, mean(daily_counts)))
    assert_rows(therapy.concurrent_therapy(spark, odd_dir), expected)


def test_class_switches(spark, odd_dir):
    expected = []
    for patient_fills in group_by_patient(PICKED_UP_FILLS).values():
        for (old_key, old_fills), (new_key, new_fills) in permutations(
            group_by_therapy(patient_fills).items(), 2
        ):
            old_end = get_supply_end(old_fills)
            new_start = min(fill.fill_date for fill in new_fills)
            last_fill_date = max(fill.fill_date for fill in old_fills)
            if (
                old_end <= STUDY_END
                and last_fill_date < new_start <= old_end + 30 * DAY
            ):
                expected.append(
                    (*old_key, new_key[1], new_start, (new_start - old_end).days)
                )
    assert_rows(therapy.class_switches(spark, odd_dir), expected)


def test_refill_reminders(spark, odd_dir):
    expected = []
    for key, fills in group_by_therapy(PICKED_UP_FILLS).items():
        last_fill_date = max(fill.fill_date for fill in fills)
        due_date = get_supply_end(fills)
        if (
            key[0] in COHORT
            and -7 <= (days_overdue := (STUDY_END - due_date).days) <= 30
        ):
            expected.append(
                (
                    *key,
                    last_fill_date,
                    due_date,
                    days_overdue,
                    "overdue" if days_overdue > 0 else "due",
                )
            )
    assert_rows(therapy.refill_reminders(spark, odd_dir), expected)


def test_daily_covered_patients(spark, odd_dir):
    patient_days = [
        (key[1], day, day - DAY not in days, day + DAY not in days)
        for key, fills in group_by_therapy().items()
        for days in [get_covered_dates(fills)]
        for day in filter(in_period, days)
    ]
    expected = [
        (*key, len(rows), sum(row[2] for row in rows), sum(row[3] for row in rows))
        for key, rows in group_rows(patient_days, lambda row: row[:2]).items()
    ]
    assert_rows(therapy.daily_covered_patients(spark, odd_dir), expected)


def test_first_fill_delay(spark, odd_dir):
    fills = [
        fill for fill in ROWS["refills"] + ROWS["claims"] if in_period(fill.fill_date)
    ]

    def get_delay(rx):
        days = [
            (fill.fill_date - rx.rx_start_date).days
            for fill in fills
            if fill.rx_id == rx.rx_id
        ]
        return min((day for day in days if day >= 0), default=None)

    def get_group_key(rx):
        return normalize_class(rx.drug_class) or "unknown", rx.rx_start_date.replace(
            day=1
        )

    prescriptions = [rx for rx in ROWS["prescriptions"] if in_period(rx.rx_start_date)]
    expected = []
    for key, group in group_rows(prescriptions, get_group_key).items():
        delays = list(map(get_delay, group))
        n_within_30_days = sum(days in range(31) for days in delays)
        expected.append(
            (*key, len(group), delays.count(None), n_within_30_days, mean(delays))
        )
    assert_rows(therapy.first_fill_delay(spark, odd_dir), expected)


def test_claim_arrival_lag(spark, odd_dir):
    claims = [claim for claim in set(ROWS["claims"]) if in_period(claim.fill_date)]
    expected = []
    for month, month_claims in group_rows(
        claims, lambda claim: claim.fill_date.replace(day=1)
    ).items():
        lags = [
            (claim.received_at.date() - claim.fill_date).days for claim in month_claims
        ]
        cdf = {
            limit: mean(lag <= limit for lag in lags) for limit in (7, 30, 90, *lags)
        }
        p95 = min(lag for lag in lags if cdf[lag] >= 0.95)
        expected.append(
            (month, len(month_claims), cdf[7], cdf[30], cdf[90], p95, max(lags))
        )
    assert_rows(intake.claim_arrival_lag(spark, odd_dir), expected)


def test_enrich_claims(spark, odd_dir):
    expected = [
        (*claim[:2], rx.patient_id, rx.drug_class, claim.fill_date)
        + (rx.days_supply if claim.days_supply is None else claim.days_supply,)
        + COHORT[rx.patient_id][1:3]
        for claim, rx in product(set(ROWS["claims"]), ROWS["prescriptions"])
        if claim.rx_id == rx.rx_id and rx.patient_id in COHORT
    ]
    assert_rows(intake.enrich_claims(spark, odd_dir), expected)


def test_restated_labels(spark, odd_dir):
    fills = {fill.refill_id: fill for fill in ROWS["refills"]}
    for change in sorted(
        ROWS["refill_changes"], key=lambda row: (row.changed_at, row.change_id)
    ):
        if change.change_type == "upsert":
            fills[change.refill_id] = change
        elif change.change_type == "delete":
            fills.pop(change.refill_id, None)
    before = get_cohort_covered_dates()
    after = get_cohort_covered_dates(fills.values())
    expected = []
    for patient in COHORT:
        n_before, n_after = (
            len(days[patient] & get_window_dates(90)) for days in (before, after)
        )
        if (n_before < 72) != (n_after < 72):
            expected.append(
                (patient, n_before, n_after, int(n_before < 72), int(n_after < 72))
            )
    assert expected
    assert_rows(upkeep.restated_labels(spark, odd_dir), expected)


def test_adherence_by_subgroup(spark, odd_dir):
    cube_rows = [
        (key, len(days & get_window_dates(90)))
        for patient, days in get_cohort_covered_dates().items()
        for key in product(
            *((value, "all") for value in get_subgroups(COHORT[patient]).values())
        )
    ]
    expected = []
    for key, rows in group_rows(cube_rows, lambda row: row[0]).items():
        lapsed = [n < 72 for _, n in rows]
        mean_days = mean(n for _, n in rows)
        expected.append(
            (*key, len(rows), sum(lapsed), 1 - mean(lapsed), mean_days / 90)
        )
    assert_rows(population.adherence_by_subgroup(spark, odd_dir), expected)


def test_label_sensitivity(spark, odd_dir):
    calendars = get_cohort_covered_dates().values()

    def compute_labels(window_days, threshold_pct):
        return [
            100 * len(days & get_window_dates(window_days))
            < threshold_pct * window_days
            for days in calendars
        ]

    expected = []
    for params in product((30, 90, 180, 365), range(50, 101, 10)):
        labels = compute_labels(*params)
        n_changed = sum(
            a != b for a, b in zip(labels, compute_labels(90, 80), strict=True)
        )
        expected.append((*params, sum(labels), mean(labels), n_changed))
    assert_rows(population.label_sensitivity(spark, odd_dir), expected)


def test_adherence_projection(spark, odd_dir):
    states = ("uncovered", "partial", "adherent")
    quarters = [
        get_window_dates(90, STUDY_END - offset * DAY) for offset in (270, 180, 90, 0)
    ]
    counts = [
        [len(days & quarter) for quarter in quarters]
        for days in get_cohort_covered_dates().values()
    ]
    paths = [
        [states[(n > 0) + (n >= 72)] for n in patient_counts]
        for patient_counts in counts
    ]
    transitions = group_rows(
        (pair for path in paths for pair in pairwise(path)), lambda pair: pair[0]
    )

    def get_transition_prob(origin, target):
        return mean(
            end == target for _, end in transitions[origin] or [(origin, origin)]
        )

    shares, expected = {
        state: mean(path[-1] == state for path in paths) for state in states
    }, []
    for step in range(9):
        expected += [(step, *pair) for pair in shares.items()]
        shares = {
            new: sum(shares[old] * get_transition_prob(old, new) for old in states)
            for new in states
        }
    assert_rows(population.adherence_projection(spark, odd_dir), expected)
