"""A hidden Markov model (HMM) of steady and slipping refill behaviour, shared by all patients.

Each Baum-Welch iteration is one pass: tasks sum the expected counts of their sequences, Spark
aggregates those few values, and the driver re-estimates the parameters. A sequence has one step per
refill date, so its length is bounded by the date range regardless of how many fills a patient has.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.rows import all_not_null
from lapsewatch.numerics.markov import (
    HmmParams,
    decode_sequences,
    compute_expected_counts,
)
from lapsewatch.session import cached
from lapsewatch.study import STANDARD_WINDOWS

HIDDEN_STATES = ("steady", "slipping")
OBSERVATIONS = ("on_time", "late", "lapse")

# Initial probabilities. They also determine which hidden state ends up as steady or slipping.
INITIAL_HMM_PARAMS = HmmParams(
    start=np.array([0.5, 0.5]),
    move=np.array([[0.9, 0.1], [0.1, 0.9]]),
    show=np.array([[0.7, 0.2, 0.1], [0.3, 0.3, 0.4]]),
)
DEFAULT_ITERATIONS = 20

_DECODED_SCHEMA = """
    patient_id string, dates array<date>, symbols array<int>, path array<long>, chance array<double>
"""


def build_refill_sequences(
    patients_df: DataFrame,
    fills_df: DataFrame,
    start_date: date,
    end_date: date,
    lapse_days: int = STANDARD_WINDOWS.lapse_days,
) -> DataFrame:
    """Return each cohort patient's refill `dates` and observation `symbols`, in date order.

    Each symbol encodes the longest refill gap on that date. A prescription's first fill has no gap
    and is excluded.
    """
    is_refill = (F.col("fill_number") > 0) & all_not_null(
        "patient_id", "refill_gap_days"
    )
    max_gap = F.max("refill_gap_days")
    return (
        fills_df.filter(is_refill & F.col("fill_date").between(start_date, end_date))
        .groupBy("patient_id", "fill_date")
        .agg(
            F.when(max_gap <= 0, 0)
            .when(max_gap < lapse_days, 1)
            .otherwise(2)
            .alias("symbol")
        )
        .groupBy("patient_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("fill_date", "symbol"))).alias("steps")
        )
        .join(patients_df, "patient_id", "left_semi")
        .selectExpr("patient_id", "steps.fill_date AS dates", "steps.symbol AS symbols")
    )


@dataclass(frozen=True)
class RefillHmm:
    """Fitted HMM parameters and the log likelihood at the start of each iteration."""

    chances: HmmParams
    log_likelihoods: list[float]

    def document(self) -> dict:
        """Return a JSON-serialisable dict with probabilities keyed by state and observation name."""

        def to_dict(names: tuple[str, ...], values: list) -> dict:
            return dict(zip(names, values, strict=True))

        start, transition, emission = (probs.tolist() for probs in self.chances)
        return {
            "start": to_dict(HIDDEN_STATES, start),
            "move": to_dict(
                HIDDEN_STATES, [to_dict(HIDDEN_STATES, row) for row in transition]
            ),
            "observation": to_dict(
                HIDDEN_STATES, [to_dict(OBSERVATIONS, row) for row in emission]
            ),
            "log_likelihoods": self.log_likelihoods,
        }

    def states(self, sequences_df: DataFrame) -> DataFrame:
        """Return the slipping probability and Viterbi state for each patient and refill date."""
        params = self.chances
        decoded_df = sequences_df.mapInArrow(
            lambda batches: (decode_sequences(batch, params) for batch in batches),
            _DECODED_SCHEMA,
        )
        step = F.explode(F.arrays_zip("dates", "symbols", "chance", "path")).alias(
            "step"
        )
        return decoded_df.select("patient_id", step).select(
            "patient_id",
            F.col("step.dates").alias("fill_date"),
            F.lit(list(OBSERVATIONS))[F.col("step.symbols")].alias("observed"),
            F.col("step.chance").alias("p_slipping"),
            F.lit(list(HIDDEN_STATES))[F.col("step.path")].alias("state"),
        )


def _baum_welch_step(
    sequence_counts_df: DataFrame, params: HmmParams
) -> tuple[HmmParams, float]:
    """Return the updated parameters and the log likelihood under the current `params`.

    A matrix row with no expected counts keeps its current probabilities.
    """
    counts_df = sequence_counts_df.mapInArrow(
        lambda batches: (compute_expected_counts(batch, params) for batch in batches),
        "place long, total double",
    )
    end_offsets = np.cumsum([probs.size for probs in params])
    totals = np.zeros(end_offsets[-1] + 1)
    for index, value in counts_df.groupBy("place").sum("total").collect():
        totals[index] = value

    def normalize_rows(expected: np.ndarray, previous: np.ndarray) -> np.ndarray:
        expected = expected.reshape(previous.shape)
        row_sums = expected.sum(axis=-1, keepdims=True)
        return np.divide(expected, row_sums, out=previous.copy(), where=row_sums > 0)

    return HmmParams(
        *map(normalize_rows, np.split(totals, end_offsets), params)
    ), float(totals[-1])


def fit_refill_hmm(
    sequences_df: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    params: HmmParams = INITIAL_HMM_PARAMS,
) -> RefillHmm:
    """Fit the HMM to the output of `build_refill_sequences` using Baum-Welch.

    Identical sequences are processed once and weighted by their count.
    """
    log_likelihoods = []
    with cached(sequences_df.groupBy("symbols").count()) as sequence_counts_df:
        for _ in range(iterations):
            params, log_likelihood = _baum_welch_step(sequence_counts_df, params)
            log_likelihoods.append(log_likelihood)
    return RefillHmm(params, log_likelihoods)
