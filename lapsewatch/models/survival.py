"""Cox proportional hazards model for the time until a covered patient's medication supply lapses.

Durations are whole days, so the partial likelihood can be computed without sorting patients. Each
Newton step runs one aggregation that sums the hazards and their first and second moments by
duration. The driver accumulates this small result in descending duration order to get the risk sets.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.days import SUPPLY_END_COL, SUPPLY_START_COL
from lapsewatch.functions.masks import DayMask
from lapsewatch.functions.numbers import total
from lapsewatch.models.inputs import fit_scaling
from lapsewatch.models.newton import NewtonSolver
from lapsewatch.operators.features import align_fills_to_anchor, cross_join_anchors
from lapsewatch.session import cached
from lapsewatch.sources.files import read_json, write_json
from lapsewatch.sources.schemas import DOUBLE, INT, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.study import MODEL_INPUTS, STANDARD_SETTINGS, STANDARD_WINDOWS

# Log hazards are bucketed to the nearest multiple of this value and exponentiated relative to it, so
# that outliers such as house accounts can neither overflow a sum nor make other hazards underflow.
_LOG_HAZARD_BAND = 200

# Variances below this fraction of the largest are rounding error from constant or identical features.
_NEGLIGIBLE_VARIANCE = 1e-10

ALL_INPUTS = "all inputs"


def filter_covered_before(df: DataFrame, fills: DataFrame, as_of: date) -> DataFrame:
    """Filter to patients with medication coverage on the day before `as_of`."""
    aligned = align_fills_to_anchor(cross_join_anchors(fills, [as_of]), F.col("as_of"))
    covered = (
        aligned.filter((F.col(SUPPLY_START_COL) < 0) & (F.col(SUPPLY_END_COL) >= 0))
        .select("patient_id")
        .distinct()
    )
    return df.join(covered, "patient_id", "left_semi")


def with_time_to_lapse(
    df: DataFrame,
    fills: DataFrame,
    anchors: Sequence[date],
    follow_up_days: int,
    lapse_days: int = STANDARD_WINDOWS.lapse_days,
) -> DataFrame:
    """Filter to patients covered on the day before `as_of` and add the survival outcome columns.

    `duration_days` is the number of days until the first gap of `lapse_days` uncovered days starts.
    If no such gap fits within the follow-up, the row is censored: `lapsed` is 0 and the duration is
    the first one at which a lapse could not have been observed.
    """
    join_keys = ["as_of", "patient_id"]
    follow_up_mask = DayMask(-1, follow_up_days)
    gap_position = F.instr(follow_up_mask.as_text(), "0" * lapse_days)
    duration = F.when(gap_position > 0, gap_position - 2).otherwise(
        follow_up_days - lapse_days + 1
    )
    outcomes = (
        align_fills_to_anchor(cross_join_anchors(fills, anchors), F.col("as_of"))
        .filter(
            (F.col(SUPPLY_START_COL) < follow_up_mask.stop)
            & (F.col(SUPPLY_END_COL) > follow_up_mask.start)
        )
        .groupBy(*join_keys)
        .agg(*follow_up_mask.of_supply())
        .filter(follow_up_mask.count(-1, 0) == 1)
        .select(
            *join_keys,
            duration.alias("duration_days"),
            (gap_position > 0).cast("int").alias("lapsed"),
        )
    )
    return df.join(outcomes, join_keys)


@dataclass(frozen=True)
class CoxModel:
    """A fitted Cox model: feature scaling, coefficients and the baseline hazard at each event time."""

    inputs: list[str]
    centers: list[float]
    spreads: list[float]
    coefficients: list[float]
    standard_errors: list[float]
    durations: list[int]
    log_cumulative_hazards: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing one."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CoxModel":
        """Load a model written by `save`."""
        document = read_json(spark, path)
        if document is None:
            raise FileNotFoundError(f"No survival model has been saved at {path}")
        return cls(**document)

    def log_hazard(self) -> Column:
        """Return each row's log hazard relative to the mean training row."""
        terms = zip(
            self.inputs, self.centers, self.spreads, self.coefficients, strict=True
        )
        return total(
            (F.col(name) - center) / scale * coef for name, center, scale, coef in terms
        )

    def lapse_within(self, days: int) -> Column:
        """Return the probability that a lapse starts within the next `days` days."""
        baseline = zip(self.durations, self.log_cumulative_hazards, strict=True)
        log_baseline = max(
            (log_h for duration, log_h in baseline if duration < days),
            default=-math.inf,
        )
        return F.abs(F.expm1(-F.exp(self.log_hazard() + log_baseline)))

    def expected_days(self, horizon: int) -> Column:
        """Return the restricted mean survival time: expected days until a lapse, up to `horizon`."""
        edges = [*(min(duration, horizon) for duration in self.durations), horizon]
        widths = F.lit(np.diff(edges).tolist())
        log_baselines = F.lit(self.log_cumulative_hazards)

        def integrate_survival(log_hazard: Column) -> Column:
            areas = F.zip_with(
                widths,
                log_baselines,
                lambda days, log_h: days * F.exp(-F.exp(log_hazard + log_h)),
            )
            return F.aggregate(areas, F.lit(float(edges[0])), lambda acc, x: acc + x)

        return self._of_log_hazard(integrate_survival)

    def days_until(self, probability: float) -> Column:
        """Return the first duration where the cumulative lapse risk reaches `probability`, or null."""
        if not 0 < probability < 1:
            raise ValueError(f"A chance must lie between 0 and 1, but is {probability}")
        threshold = math.log(-math.log1p(-probability))
        log_baselines = F.lit(self.log_cumulative_hazards)
        below_threshold = self._of_log_hazard(
            lambda z: F.filter(log_baselines, lambda log_h: z + log_h < threshold)
        )
        return F.get(F.lit(self.durations), F.size(below_threshold))

    def _of_log_hazard(self, func: Callable[[Column], Column]) -> Column:
        """Apply `func` to the log hazard, bound once per row so Spark does not recompute it per duration."""
        return F.transform(F.array(self.log_hazard()), func)[0]

    def hazard_ratios(self, spark: SparkSession) -> DataFrame:
        """Return each feature's hazard ratio per standard deviation, with a 95% confidence interval."""
        terms = zip(
            self.inputs,
            self.spreads,
            self.coefficients,
            self.standard_errors,
            strict=True,
        )
        return create_small_df(
            spark,
            [
                (
                    name,
                    scale,
                    coef,
                    *(math.exp(coef + z * std_error) for z in (0, -1.96, 1.96)),
                )
                for name, scale, coef, std_error in terms
            ],
            schema(
                feature=TEXT,
                spread=DOUBLE,
                coefficient=DOUBLE,
                hazard_ratio=DOUBLE,
                ratio_low=DOUBLE,
                ratio_high=DOUBLE,
            ),
        )


@dataclass(frozen=True)
class _RiskSet:
    """Log total hazard and hazard-weighted feature moments of the rows still at risk at `duration`."""

    duration: int
    log_hazard: float
    mean: np.ndarray
    covariance: np.ndarray


def _iter_risk_sets(df: DataFrame, coefficients: np.ndarray) -> Iterator[_RiskSet]:
    """Yield every risk set for `coefficients`, using a single pass over the standardised data."""
    terms = ["1D", *MODEL_INPUTS]
    band = _LOG_HAZARD_BAND
    log_hazard_sql = " + ".join(
        f"point[{i}] * {name}" for i, name in enumerate(MODEL_INPUTS)
    )
    moments_sql = ", ".join(f"sum(hazard * factor * {term})" for term in terms)
    sums = (
        # Exploding keeps the coefficients out of the generated code, so every pass reuses the compiled stage.
        df.withColumn("point", F.explode(F.lit([coefficients.tolist()])))
        .selectExpr("*", f"{log_hazard_sql} AS z")
        .selectExpr("*", f"rint(z / {band}) * {band} AS band")
        .selectExpr("*", "exp(z - band) AS hazard")
        .selectExpr("*", f"posexplode(array({', '.join(terms)})) AS (place, factor)")
        .groupBy("duration_days", "band", "place")
        .agg(F.expr(f"array({moments_sql}) AS line"))
        .collect()
    )
    sums.sort(key=lambda row: (-row.duration_days, row.band, row.place))
    moments = np.zeros((len(terms), len(terms)))
    log_scale = -math.inf
    for duration, duration_rows in groupby(sums, lambda row: row.duration_days):
        for offset, band_rows in groupby(duration_rows, lambda row: row.band):
            band_moments = np.array([row.line for row in band_rows])
            log_max = max(log_scale, offset)
            moments = moments * math.exp(log_scale - log_max) + band_moments * math.exp(
                offset - log_max
            )
            log_scale = log_max
        mean = moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
        yield _RiskSet(duration, math.log(moments[0, 0]) + log_scale, mean, covariance)


def fit_cox(
    df: DataFrame, loss_weight: float = STANDARD_SETTINGS.loss_weight
) -> CoxModel:
    """Fit an L2-regularised Cox model, using Breslow's method for ties.

    `df` must contain the model inputs, `duration_days` and `lapsed`. The objective is half the sum of
    squared coefficients of the standardised features, minus `loss_weight` times the log partial
    likelihood.
    """
    with cached(df.select(*MODEL_INPUTS, "duration_days", "lapsed")) as train:
        scaling = fit_scaling(train).collect()
        standardised = train.withColumns(
            {name: (F.col(name) - center) / scale for name, center, scale in scaling}
        )
        by_duration = standardised.filter(F.col("lapsed") == 1).groupBy("duration_days")
        events = by_duration.agg(F.count("*"), *map(F.sum, MODEL_INPUTS)).collect()
        if not events:
            raise ValueError(
                "A survival model needs lapses, but none of the train rows has one"
            )
        n_lapses = dict(row[:2] for row in events)
        event_feature_sums = np.sum(events, axis=0)[2:]

        def compute_event_risk_sets(
            coefficients: np.ndarray,
        ) -> list[tuple[int, _RiskSet]]:
            all_risk_sets = _iter_risk_sets(standardised, coefficients)
            return [
                (n_lapses[rs.duration], rs)
                for rs in all_risk_sets
                if rs.duration in n_lapses
            ]

        solver = NewtonSolver(len(MODEL_INPUTS), intercept=None, ridge=1 / loss_weight)
        while not solver.done:
            risk_sets = compute_event_risk_sets(solver.point)
            solver.descend(
                sum(n * rs.log_hazard for n, rs in risk_sets)
                - event_feature_sums @ solver.point,
                sum(n * rs.mean for n, rs in risk_sets) - event_feature_sums,
                sum(n * rs.covariance for n, rs in risk_sets),
            )
        risk_sets = compute_event_risk_sets(solver.point)[::-1]

    information = (
        sum(n * rs.covariance for n, rs in risk_sets)
        + np.eye(len(scaling)) / loss_weight
    )
    log_daily_hazards = [math.log(n) - rs.log_hazard for n, rs in risk_sets]
    return CoxModel(
        *map(list, zip(*scaling, strict=True)),
        coefficients=solver.point.tolist(),
        standard_errors=np.sqrt(np.abs(np.diag(np.linalg.inv(information)))).tolist(),
        durations=[rs.duration for _, rs in risk_sets],
        log_cumulative_hazards=np.logaddexp.accumulate(log_daily_hazards).tolist(),
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square probability of `statistic`, using its finite series expansion."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(dof % 2 * math.erfc(math.sqrt(half)) + sum(terms), 1.0)


def check_proportional_hazards(df: DataFrame, model: CoxModel) -> DataFrame:
    """Test the proportional hazards assumption that each feature's effect is constant over time.

    This is the score test of Grambsch and Therneau (1994) for a coefficient that is linear in the
    duration. It only needs the Schoenfeld residuals summed by day, which takes two aggregations.
    The effect of refitting the constant coefficients is projected out first, so neither
    regularisation nor evaluating on data other than the training set produces a spurious trend.

    `change_per_100_days` is a one-step estimate of the trend. The `ALL_INPUTS` row holds the joint
    test. A constant feature has 0 degrees of freedom and null statistics. The same applies to every
    feature unless lapses occur on at least two distinct days.
    """
    scaling = zip(model.inputs, model.centers, model.spreads, strict=True)
    df = df.withColumns(
        {name: (F.col(name) - center) / scale for name, center, scale in scaling}
    )
    by_duration = df.filter(F.col("lapsed") == 1).groupBy("duration_days")
    events = {
        row[0]: row[1:]
        for row in by_duration.agg(F.count("*"), *map(F.sum, model.inputs)).collect()
    }

    # The first half of the score and information matrix covers the coefficients, the second the trends.
    dim = len(model.inputs)
    median_duration = np.median(list(events) or [0])
    score = np.zeros(2 * dim)
    information = np.zeros((2 * dim, 2 * dim))
    for rs in _iter_risk_sets(df, np.array(model.coefficients)):
        if rs.duration in events:
            (n, *sums), time_basis = events[rs.duration], np.array(
                [1, (rs.duration - median_duration) / 100]
            )
            score += np.kron(time_basis, sums - n * rs.mean)
            information += np.kron(np.outer(time_basis, time_basis), n * rs.covariance)
    projection = information[dim:, :dim] @ np.linalg.pinv(
        information[:dim, :dim], _NEGLIGIBLE_VARIANCE
    )
    trend_score = score[dim:] - projection @ score[:dim]
    variance = information[dim:, dim:] - projection @ information[:dim, dim:]
    cutoff = _NEGLIGIBLE_VARIANCE * information[dim:, dim:].max()

    def run_score_test(name: str, indices: list[int]) -> tuple:
        eigvals, eigvecs = np.linalg.eigh(variance[np.ix_(indices, indices)])
        components = (trend_score[indices] @ eigvecs)[eigvals > cutoff]
        eigvals = eigvals[eigvals > cutoff]
        if not len(eigvals):
            return name, None, None, 0, None
        statistic = float(components @ (components / eigvals))
        slope = (
            float(trend_score[indices[0]] / eigvals[0]) if len(indices) == 1 else None
        )
        return (
            name,
            slope,
            statistic,
            len(eigvals),
            chi_square_p_value(statistic, len(eigvals)),
        )

    feature_results = [run_score_test(name, [i]) for i, name in enumerate(model.inputs)]
    return create_small_df(
        df.sparkSession,
        [*feature_results, run_score_test(ALL_INPUTS, list(range(dim)))],
        schema(
            feature=TEXT,
            change_per_100_days=DOUBLE,
            chi_square=DOUBLE,
            degrees=INT,
            p_value=DOUBLE,
        ),
    )
