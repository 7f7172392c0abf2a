"""Efficiency of fitting, calibrating and scoring large cohorts. The regression data is synthetic."""

import pytest

from lapsewatch.models import classifiers
from lapsewatch.operators.features import feature_table
from lapsewatch.plans import deployment, risk, stages
from lapsewatch.study import LABEL


def test_batched_regression_matches_default_fit_without_exploding_rows(
    spark, monkeypatch
):
    df = spark.range(30_000).selectExpr(
        "id", "if(id = 0, 1e7, id % 97) AS x", "id % 13 AS y", "4 AS flat"
    )
    df = df.selectExpr("*", f"int(x / 9 + y + pmod(hash(id), 9) > 19) AS {LABEL}")

    def fit_coefficients() -> list[float]:
        model = classifiers.fit_logistic(df, ["x", "y", "flat"]).stages[-1]
        return [*model.coefficients, model.intercept]

    expected = fit_coefficients()
    monkeypatch.setattr(classifiers, "_MIN_BATCHED_ROWS", 15_000)
    monkeypatch.setattr(classifiers, "log_loss_sums", None)
    assert fit_coefficients() == pytest.approx(expected, rel=1e-6)


def test_training_and_calibration_share_cached_feature_table(
    spark, tiny_dir, monkeypatch
):
    cache_hits = []

    def feature_table_spy(*args):
        df = feature_table(*args)
        cache_hits.append(df.storageLevel.useMemory)
        return df

    for module in (risk, stages):
        monkeypatch.setattr(module, "feature_table", feature_table_spy)
    deployment.score_new_cohort(spark, tiny_dir)
    assert cache_hits == [True, True]
