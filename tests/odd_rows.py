"""Small synthetic input tables of edge-case rows.

Dates cluster around window boundaries, every nullable column contains nulls, and keys are duplicated.
The fills are skewed: one patient, one prescription and one duplicated record each account for a large share.
"""

import random
from datetime import date, datetime, timedelta

from lapsewatch.sources.schemas import REFILLS

_ANCHOR = date(2023, 12, 31)
_BOUNDARY_DATES = [
    _ANCHOR - timedelta(days=offset)
    for offset in (0, 60, 90, 180, 270, 360, 365, 540, 729)
]
_CLASSES = [
    *["statin", "antidiabetic", "antihypertensive"] * 4,
    *[
        " Statin ",
        "STATIN",
        "",
        "  ",
        None,
        "ÉTÉ",
        "été",
        "降圧薬",
        'say "hi", twice',
        "\tstatin",
    ],
    *["two\nlines", "two\r\nlines", "back\\slash\\", "#hash", "unknown", "x" * 3_000],
]
_SUPPLIES = [*[30, 60, 90] * 4, 1, 18, 19, 63, 71, 72, 0, -30, 365, 999, None]
_CHANGE_TYPES = [*["upsert"] * 5, "delete", "delete", "UPSERT", "pending", "", None]

_EDGE_CASE_DATES = [
    *("2023-02-29", "2023-1-1", " 2023-10-01", "2023-10-01T00"),
    *("0000-01-01", "0001-01-01", "1582-10-10", "9999-12-31"),
]
_EDGE_CASE_NUMBERS = ["", " 30", "30.0", "2147483648", "٣٠", "+", "1e1"]
_VALID_LINE = "RF1,RX1,P1,statin,2023-10-01,30,0,0,0"
_LINES = [
    None,
    "",
    " ",
    ",".join(REFILLS.names),
    ",".join(REFILLS.names) + " ",
    "# a comment",
    ",,,,,,,,",
    _VALID_LINE,
    _VALID_LINE,
    _VALID_LINE + ",",
    _VALID_LINE + "\n",
    _VALID_LINE.replace(",", ";"),
    '"RF1","","P1","a ""b"", c","2024-02-29","+30","-0","007",""',
    '"",RX1,P1,statin,2023-10-01,30,0,0,0',
    'RF1,RX1,P1,"never closed,2023-10-01,30,0,0,0',
    'RF1,RX1,P1,statin,2023-10-01,30,0,0,"0',
    'RF1,RX1,P1,"""",2023-10-01,30,,,',
    'RF1,RX1,P1,5" tall,2023-10-01,30,0,0,0',
    'RF1,RX1, P1 ,"two\nlines",2023-10-01,2147483647,-2147483648,0,0',
    'RF1,RX1,P1,"' + '"",' * 50_000 + '",2023-10-01,30,0,0,0',
    *(
        _VALID_LINE.replace("2023-10-01", day)
        for day in ("2023-02-29", "2023-1-1", " 2023-10-01")
    ),
    *(_VALID_LINE.replace("2023-10-01", day) for day in _EDGE_CASE_DATES),
    *(_VALID_LINE.replace(",30,", f",{number},") for number in _EDGE_CASE_NUMBERS),
    _VALID_LINE.replace(",30,", "," + "0" * 30 + "30,"),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, enforcing only each table's key constraints."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.06 else value

    def random_date() -> date | None:
        near_boundary = choice(_BOUNDARY_DATES) + timedelta(days=choice([-1, 0, 0, 1]))
        uniform_date = _ANCHOR - timedelta(days=rng.randint(-30, 800))
        outlier = choice(
            [date(1970, 1, 1), date(1969, 12, 31), date(2099, 12, 31), date(1500, 6, 1)]
        )
        return maybe_null(
            rng.choices([near_boundary, uniform_date, outlier], [30, 68, 2])[0]
        )

    def random_timestamp() -> datetime:
        return datetime(2024, 1, rng.randint(1, 3), choice([0, 23]), choice([0, 59]))

    def with_duplicates(rows: list[tuple], first_row_copies: int = 2) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * first_row_copies
        return rng.sample(rows, len(rows))

    def random_attributes() -> tuple:
        age = choice([-11, -1, 0, 999, *range(18, 90, 7)])
        return (
            maybe_null(age),
            maybe_null(choice([0, 1, 0, 1, 9])),
            maybe_null(choice([0, 1])),
        )

    cohort = [*(f"P{i}" for i in range(60)), "", " P1", "p1", 'P,"2"\n', "Ｐ3", "😀"]
    rx_ids = [*(f"RX{i}" for i in range(90)), "", "rx1"]

    def random_patient_id() -> str | None:
        return maybe_null(
            "P0"
            if rng.random() < 0.3
            else choice([*cohort[:55], *cohort[60:], "stranger"])
        )

    def random_rx_id() -> str | None:
        return maybe_null(
            "RX0" if rng.random() < 0.3 else choice([*rx_ids[:80], "", "RX-none"])
        )

    def make_fill(refill_id: str) -> tuple:
        reported_values = (
            maybe_null(choice([0, 0, 0, 1, 2, 30, -5])) for _ in range(3)
        )
        return (
            refill_id,
            random_rx_id(),
            random_patient_id(),
            choice(_CLASSES),
            random_date(),
            choice(_SUPPLIES),
            *reported_values,
        )

    def make_claim(claim_id: int) -> tuple:
        fill_date = random_date()
        clamped_date = min(max(fill_date or _ANCHOR, _BOUNDARY_DATES[-1]), _ANCHOR)
        received_at = datetime.combine(clamped_date, random_timestamp().time())
        days_supply = choice([None, None, choice(_SUPPLIES)])
        return (
            claim_id,
            random_rx_id(),
            fill_date,
            days_supply,
            received_at + timedelta(days=choice([-1, 0, 7, 8, 30, 91])),
        )

    def make_score(score_id: int) -> tuple:
        model_name = choice(
            ["fine", "fine", "Fine", "coarse", "flat", "one outcome", "broken", ""]
        )
        base_score = {
            "coarse": choice([0.0, 0.1, 0.3, 0.5, 0.7, 1.0]),
            "flat": 0.35,
            "broken": 99.0,
            "": 1e-9 * rng.random(),
        }.get(model_name, rng.random())
        score = choice([base_score] * 20 + [None, float("nan"), -1.0, float("inf")])
        outcome = choice([int(rng.random() < base_score)] * 8 + [0, 1, None, 2])
        scored_on = date(2023, rng.randint(1, 3), choice([1, 1, 1, 28]))
        return (
            score_id,
            model_name,
            random_patient_id(),
            scored_on,
            score,
            1 if model_name == "one outcome" else outcome,
        )

    def make_stay(stay_id: int) -> tuple:
        admit_date = random_date()
        duration = timedelta(days=choice([-1, 0, 0, 1, 3, 5, 17, 18, 62, 63, 89, 200]))
        return (
            stay_id,
            random_patient_id(),
            admit_date,
            maybe_null((admit_date or _ANCHOR) + duration),
        )

    hot_key_fill = ("RF-hot", "RX1", "P1", "statin", date(2023, 11, 1), 30, 0, 3, 1)
    return {
        "patients": [(patient_id, *random_attributes()) for patient_id in cohort],
        "prescriptions": [("RX0", "P0", "statin", date(2022, 6, 1), 30)]
        + [
            (
                rx_id,
                random_patient_id(),
                choice(_CLASSES),
                random_date(),
                choice(_SUPPLIES),
            )
            for rx_id in rx_ids[1:]
        ],
        "refills": with_duplicates(
            [hot_key_fill, *(make_fill(f"RF{n}") for n in range(700))], 300
        ),
        "claims": with_duplicates(
            [make_claim(i) for i in (*range(-2, 300), 10**12)], 100
        ),
        "refill_lines": [
            (n, f"file{n % 2}.csv", line) for n, line in enumerate(_LINES)
        ],
        "refill_changes": with_duplicates(
            [
                (
                    i,
                    random_timestamp(),
                    choice(_CHANGE_TYPES),
                    *make_fill(f"RF{rng.randint(560, 740)}"),
                )
                for i in range(400)
            ]
        ),
        "patient_updates": with_duplicates(
            [
                (
                    i,
                    random_timestamp(),
                    choice(_CHANGE_TYPES),
                    choice([*cohort[45:], "stranger", "new"]),
                )
                + random_attributes()
                for i in range(50)
            ]
        ),
        "score_log": with_duplicates([make_score(i) for i in range(900)], 50),
        "scorecards": [
            ("no terms", 0.25, []),
            (
                "even odds",
                0.0,
                [None, ("gone", 0.0, 1.0, 1.0), ("num_fills", 0.0, 1.0, 1.0)],
            ),
            (
                "extreme",
                -3.0,
                [("age", 50.0, 1e-6, 1e6), ("prior_pdc", None, 1.0, 1.0)],
            ),
            (
                "repeats",
                -0.7,
                [
                    ("chronic_flag", 0.0, 0.0, 1.0),
                    ("switch_count", 0.0, 1.0, 1.0),
                    ("switch_count", 0.0, 1.0, 1.0),
                    ("prior_pdc", 0.6, -0.3, 1.2),
                    ("Age", 0.0, 1.0, 1.0),
                    (None, 0.0, 1.0, 1.0),
                ],
            ),
        ],
        "hospital_stays": with_duplicates([make_stay(i) for i in range(200)], 30),
    }
