"""Test fill linkage against a brute-force pairwise comparison. All fills are synthetic."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from lapsewatch.operators.linkage import (
    SOURCES,
    find_best_candidates,
    find_mutual_best_links,
)
from lapsewatch.plans.intake import link_duplicate_fills
from lapsewatch.session import cached
from lapsewatch.sources.schemas import DATE, INT, TEXT, schema
from lapsewatch.sources.tables import read_table, create_small_df
from tests.helpers import assert_rows, write_inputs

HISTORY_SCHEMA = schema(
    refill_id=TEXT,
    patient_id=TEXT,
    source=TEXT,
    fill_date=DATE,
    rx_id=TEXT,
    drug_class=TEXT,
    days_supply=INT,
)


def day(offset: int) -> date:
    return date(2023, 3, 1) + timedelta(offset)


@pytest.mark.parametrize(("max_days", "min_agreeing"), [(3, 2), (1, 1), (2, 0)])
def test_best_candidates_and_links_match_brute_force(
    spark, as_if_large, max_days, min_agreeing
):
    choice = random.Random(max_days).choice
    fills = [
        (
            str(n),
            choice(["house"] * 15 + list("abcdefghijklmnopqrstuvwxyz")),
            choice(SOURCES),
            day(choice(range(25))),
        )
        + (
            choice(["RX1", "RX2", "", None]),
            choice(["RX1", "", None]),
            choice([30, 90, None]),
        )
        for n in range(900)
    ]
    fills += [
        (f"alike {n}", "house", "stored", day(9), "RX1", "", 30) for n in range(300)
    ]
    candidates = defaultdict(list)
    for left in fills:
        for right in fills:
            if left[1] == right[1] and left[2] != right[2]:
                n_agree = sum(
                    a is not None and a == b
                    for a, b in zip(left[4:], right[4:], strict=True)
                )
                if (
                    n_agree >= min_agreeing
                    and (days_apart := abs(left[3] - right[3]).days) <= max_days
                ):
                    candidates[*left[:3], right[2]].append(
                        (-n_agree, days_apart, right[0])
                    )
    expected = []
    for key, matches in candidates.items():
        tied = [match for match in matches if match[:2] == min(matches)[:2]]
        expected.append(
            (
                *key,
                -tied[0][0],
                tied[0][1],
                len(tied),
                tied[0][2] if len(tied) == 1 else None,
            )
        )
    best_pairs = {(row[0], row[-1]) for row in expected}
    expected_links = [
        (refill_id, other_id, patient_id, source, other_source, n_agree, days_apart)
        for refill_id, patient_id, source, other_source, n_agree, days_apart, _, other_id in expected
        if (other_id, refill_id) in best_pairs
        and SOURCES.index(source) < SOURCES.index(other_source)
    ]
    with cached(
        find_best_candidates(
            create_small_df(spark, fills, HISTORY_SCHEMA), max_days, min_agreeing
        )
    ) as best_df:
        assert_rows(best_df, expected)
        assert_rows(find_mutual_best_links(best_df), expected_links)
    assert len(expected_links) > 30


def test_job_deduplicates_fills_and_writes_ambiguous_matches_for_review(
    spark, tmp_path
):
    refills = [
        (name, "RX1", "P1", "statin", day(n), 30, 0, 0, 0)
        for name, n in (("A", 0), ("B", 40), ("C", 42))
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        patients=[("P1", 50, 0, 0)],
        prescriptions=[("RX1", "P1", " Statin", day(0), 30)],
        refills=refills,
        claims=[(n, "RX1", day(n), None, datetime(2023, 6, 1)) for n in (3, 41)],
    )
    links_df = link_duplicate_fills(spark, input_dir, str(tmp_path))
    assert_rows(links_df, [("A", "RF0000003", "P1", "stored", "claim", 3, 3)])
    ambiguous_df = spark.read.parquet(str(tmp_path / "review" / "ambiguous_fills"))
    assert_rows(ambiguous_df, [("RF0000041", "P1", "claim", "stored", 3, 1, 2)])
    history_df = read_table(spark, str(tmp_path / "linked_history"), "refills")
    assert_rows(
        history_df["refill_id", "fill_number", "refill_gap_days", "overlap_days"],
        [("A", 0, 0, 0), ("B", 1, 10, 0), ("RF0000041", 2, 0, 29), ("C", 3, 0, 29)],
    )
