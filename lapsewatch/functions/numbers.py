"""Numeric column expressions for ratios, flags and exact rounding, safe against division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.study import DECISION_THRESHOLD

# Scale and coefficients from Abramowitz and Stegun, formula 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def total(terms: Iterable[Column]) -> Column:
    """Sum columns from left to right, returning 0 if there are none."""
    return reduce(operator.add, terms, F.lit(0))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def clip_upper(value: Column, limit: float) -> Column:
    """Cap a value at `limit`. Unlike `least`, this preserves nulls."""
    return F.when(value > limit, limit).otherwise(value)


def rounded_ratio(numerator: Column, denominator: Column | int, places: int) -> Column:
    """Divide two integers and round to `places` decimals, with ties rounded away from zero.

    Rounding uses integer arithmetic, because a double can fall just below an exact half.
    The denominator must not be negative; the result is null where it is 0.
    """
    scale = 10**places
    divisor = F.nullif(F.lit(denominator), F.lit(0))
    rounding_offset = F.when(numerator < 0, -divisor).otherwise(divisor)
    return (
        F.call_function("div", numerator * (2 * scale) + rounding_offset, divisor * 2)
        / scale
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def normal_survival(z: Column) -> Column:
    """Approximate the standard normal survival function P(Z > z) for z >= 0, to within 1e-7."""
    t = 1 / (1 + TAIL_SCALE * z)
    series = total(
        coefficient * t**power for power, coefficient in enumerate(TAIL_COEFFICIENTS, 1)
    )
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series


def lapse_flag(
    days_covered: Column, window_days: Column | int, adherent_percent: int
) -> Column:
    """Return 1 if window coverage is below `adherent_percent`; at 80%, 72 of 90 days gives 0."""
    return (days_covered * 100 < adherent_percent * window_days).cast("int")


def is_flagged(score_col: str = "score") -> Column:
    """Check whether a risk score exceeds the decision threshold for outreach."""
    return F.col(score_col) > DECISION_THRESHOLD
