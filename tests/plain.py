"""The edge-case tables as named tuples, with pure-Python reference implementations of the basic measures."""

import statistics
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from lapsewatch.sources.schemas import INPUT_TABLES
from lapsewatch.study import LABEL, STUDY_END
from tests.odd_rows import make_edge_case_tables

ROWS = {
    name: list(map(namedtuple(name, INPUT_TABLES[name].names)._make, rows))
    for name, rows in make_edge_case_tables().items()
}
COHORT = {patient.patient_id: patient for patient in ROWS["patients"]}
FILLS_WITH_PATIENT_ID = [
    fill for fill in ROWS["refills"] if fill.patient_id is not None
]


def group_rows(rows: Iterable, key: Callable) -> defaultdict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_patient(fills: Iterable = FILLS_WITH_PATIENT_ID) -> defaultdict:
    return group_rows(fills, lambda fill: fill.patient_id)


def mean(values: Iterable) -> float | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def normalize_class(drug_class: str | None) -> str:
    return (drug_class or "").strip(" ").lower()


def get_covered_dates(fills: Iterable) -> set[date]:
    dated_fills = (fill for fill in fills if fill.fill_date)
    return {
        fill.fill_date + timedelta(offset)
        for fill in dated_fills
        for offset in range(fill.days_supply or 0)
    }


def get_window_dates(days: int, end_exclusive: date = STUDY_END) -> set[date]:
    return {end_exclusive - timedelta(offset) for offset in range(1, days + 1)}


def get_supply_end(fills: Iterable) -> date | None:
    """Return the day after the last date covered by fills on or before `STUDY_END`, if any."""
    covered_dates = get_covered_dates(
        fill for fill in fills if fill.fill_date and fill.fill_date <= STUDY_END
    )
    return max(covered_dates) + timedelta(1) if covered_dates else None


def get_subgroups(patient) -> dict[str, str]:
    age_band = None if patient.age is None else patient.age // 10 * 10
    values = {"age_band": age_band, "chronic_flag": patient.chronic_flag}
    values["gender_proxy"] = patient.gender_proxy
    return {
        name: "unknown" if value is None else str(value)
        for name, value in values.items()
    }


def ks_distance(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    return max(
        abs(mean(a <= x for a in sample_a) - mean(b <= x for b in sample_b))
        for x in {*sample_a, *sample_b}
    )


def filter_usable_fills(fills: Iterable) -> list:
    return [fill for fill in fills if fill.fill_date and fill.days_supply is not None]


def compute_unimputed_inputs(
    patient, fills: Iterable, anchor: date = STUDY_END
) -> dict:
    fills = filter_usable_fills(fills)
    gaps = [fill.refill_gap_days for fill in fills if fill.refill_gap_days is not None]
    recent_supplies = [
        fill.days_supply for fill in fills if 0 <= (anchor - fill.fill_date).days <= 180
    ]
    n_classes = len({fill.drug_class for fill in fills} - {None})
    measures = {
        "num_prescriptions": len({fill.rx_id for fill in fills} - {None}),
        "avg_days_supply": mean(fill.days_supply for fill in fills),
        "prior_mpr": min(sum(recent_supplies) / 180, 1) if recent_supplies else None,
        "prior_pdc": len(get_covered_dates(fills) & get_window_dates(180, anchor))
        / 180,
        "avg_refill_gap_days": mean(gaps),
        "refill_gap_std": statistics.stdev(gaps) if len(gaps) > 1 else 0,
        "switch_count": n_classes - 1,
        "overlap_days": sum(fill.overlap_days or 0 for fill in fills),
        "num_drug_classes": n_classes,
        "max_refill_gap_days": max(gaps, default=None),
    }
    patient_attributes = {"age": patient.age, "chronic_flag": patient.chronic_flag}
    return patient_attributes | (measures if fills else dict.fromkeys(measures))


def reference_model_table(anchor: date | None = None) -> dict[str, dict]:
    """Return each patient's model inputs and label for the main table, or for a forecast from `anchor`."""
    table, fills_by_patient = {}, group_by_patient()
    label_window = get_window_dates(90, anchor + timedelta(90) if anchor else STUDY_END)
    for patient_id, patient in COHORT.items():
        history = [
            fill
            for fill in filter_usable_fills(fills_by_patient[patient_id])
            if not anchor or fill.fill_date < anchor
        ]
        inputs = compute_unimputed_inputs(patient, history, anchor or STUDY_END)
        table[patient_id] = {name: float(value or 0) for name, value in inputs.items()}
        table[patient_id] |= {
            LABEL: int(
                len(get_covered_dates(fills_by_patient[patient_id]) & label_window) < 72
            ),
            "n": len(history),
        }
    return table
