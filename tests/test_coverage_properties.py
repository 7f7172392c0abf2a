"""Property tests comparing bitmasks and interval sweeps with a reference built on Python sets of days."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.functions.days import SUPPLY_END_COL, EPOCH, SUPPLY_START_COL
from lapsewatch.functions.masks import DAYS_PER_WORD, DayMask
from lapsewatch.operators.coverage import (
    PATIENT_KEY,
    build_coverage_masks,
    filter_covering_fills,
    count_distinct_days,
)
from lapsewatch.sources.schemas import DATE, INT, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from tests.helpers import to_tuples

near_word_boundary = st.builds(
    lambda n, offset: n * DAYS_PER_WORD + offset, st.integers(0, 3), st.integers(-1, 1)
)
day_counts = st.one_of(near_word_boundary, st.integers(-20, 200))
fill_lists = st.lists(
    st.tuples(st.sampled_from("ABCDEFGH"), day_counts, day_counts), max_size=30
)
hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


def create_fills_df(spark, fills):
    rows = [
        (patient, EPOCH + timedelta(days=day), supply) for patient, day, supply in fills
    ]
    return create_small_df(
        spark, rows, schema(patient_id=TEXT, fill_date=DATE, days_supply=INT)
    )


def reference_covered_days(fills, window=range(-1_000, 1_000)) -> dict[str, set[int]]:
    days_by_patient: dict[str, set[int]] = {}
    for patient, fill_day, supply in fills:
        for day in range(fill_day, fill_day + supply):
            if day in window:
                days_by_patient.setdefault(patient, set()).add(day)
    return days_by_patient


@hypothesis_settings
@given(
    fills=fill_lists,
    start=st.sampled_from([0, -5, 17]),
    length=day_counts.filter(lambda n: n > 1),
)
def test_mask_counts_and_edges_match_reference(spark, fills, start, length):
    mask = DayMask(start, start + length)
    midpoint = start + length // 2
    masks = build_coverage_masks(create_fills_df(spark, fills), mask)
    expected = reference_covered_days(fills, range(mask.start, mask.stop))

    counts = to_tuples(masks.select("patient_id", mask.count(), mask.count(midpoint)))
    assert sorted(counts) == sorted(
        (patient, len(days), sum(day >= midpoint for day in days))
        for patient, days in expected.items()
    )
    assert sorted(to_tuples(mask.edges(masks, PATIENT_KEY))) == sorted(
        (patient, day, 1 if day in days else -1)
        for patient, days in expected.items()
        for day in days ^ {day + 1 for day in days}
    )


@hypothesis_settings
@given(fills=fill_lists)
def test_interval_union_counts_each_day_once(spark, fills):
    intervals = filter_covering_fills(
        create_fills_df(spark, fills + fills[:3]).repartition(3)
    )
    counts = count_distinct_days(
        intervals, {"days": (F.col(SUPPLY_START_COL), F.col(SUPPLY_END_COL))}
    )
    assert dict(to_tuples(counts)) == {
        patient: len(days) for patient, days in reference_covered_days(fills).items()
    }
