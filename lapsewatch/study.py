"""Adherence study configuration: observation period, windows, expected values and model features."""

from dataclasses import dataclass
from datetime import date

SEED = 42

# The observation period (inclusive). Its last day is the default anchor date.
STUDY_START = date(2022, 1, 1)
STUDY_END = date(2023, 12, 31)

# The drug classes and days-supply values that pharmacies are expected to report.
DRUG_CLASSES = (
    "antihypertensive",
    "antidiabetic",
    "statin",
    "antidepressant",
    "anticoagulant",
)
USUAL_SUPPLIES = (30, 60, 90)

# The label column, and the feature columns in feature vector order.
LABEL = "non_adherent_90d"
MODEL_INPUTS = (
    "age",
    "chronic_flag",
    "num_prescriptions",
    "avg_days_supply",
    "prior_mpr",
    "prior_pdc",
    "avg_refill_gap_days",
    "refill_gap_std",
    "switch_count",
    "overlap_days",
    "num_drug_classes",
    "max_refill_gap_days",
)

# A patient is flagged when their risk score is strictly above this threshold.
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class Windows:
    """Feature and label window lengths in days, and the coverage threshold for adherence."""

    feature_days: int = 180
    label_days: int = 90
    adherent_percent: int = 80

    def __post_init__(self) -> None:
        if min(self.feature_days, self.label_days) < 1:
            raise ValueError(f"A window must be at least one day long: {self}")

    @property
    def lapse_days(self) -> int:
        """The shortest gap that alone makes a label window non-adherent (19 of 90 days by default)."""
        return self.label_days * (100 - self.adherent_percent) // 100 + 1


STANDARD_WINDOWS = Windows()


@dataclass(frozen=True)
class ModelSettings:
    """Settings for a modelling run: windows, train/test split and hyperparameters of both models.

    The logistic regression minimises half the squared L2 norm of the coefficients plus `loss_weight`
    times the total log loss. The random forest takes its candidate splits from `bins` quantile bins
    per feature.
    """

    feature_days: int = STANDARD_WINDOWS.feature_days
    label_days: int = STANDARD_WINDOWS.label_days
    adherent_percent: int = STANDARD_WINDOWS.adherent_percent
    test_percent: int = 20
    loss_weight: float = 0.5
    trees: int = 200
    depth: int = 6
    leaf_rows: int = 10
    bins: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.test_percent < 100 or self.loss_weight <= 0:
            raise ValueError(
                f"Both splits need rows, and the loss a positive weight: {self}"
            )

    @property
    def windows(self) -> Windows:
        """The feature and label windows."""
        return Windows(self.feature_days, self.label_days, self.adherent_percent)


STANDARD_SETTINGS = ModelSettings()
