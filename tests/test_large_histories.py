"""Large-table code paths for history encoding and scoring. All patients are synthetic."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorIndexer

from lapsewatch.models.classifiers import MAX_ROW_TREES_SETTING, fit_forest, with_scores
from lapsewatch.models.histories import encode_histories
from lapsewatch.operators.features import with_forecast_label
from lapsewatch.operators.joins import per_patient
from lapsewatch.operators.skew import TASK_ROWS_SETTING
from lapsewatch.plans.features import get_snapshot_anchors
from lapsewatch.session import session_settings
from lapsewatch.sources.tables import read_tables
from lapsewatch.study import LABEL, STUDY_END, ModelSettings
from tests.helpers import to_tuples

ANCHORS = get_snapshot_anchors(STUDY_END)


def test_histories_partitioned_by_patient_match_single_anchor_results(
    spark, odd_dir, as_if_large
):
    patients, fills = read_tables(spark, odd_dir, "patients", "refills")

    def encode_and_label(_, patient_fills, anchors=ANCHORS):
        return with_forecast_label(
            encode_histories(patient_fills, anchors), patient_fills, anchors
        )

    expected = [
        row
        for anchor in ANCHORS
        for row in to_tuples(encode_and_label(patients, fills, [anchor]))
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: str(fills.count() // 5)}):
        assert sorted(
            to_tuples(per_patient(patients, fills, encode_and_label))
        ) == sorted(expected)


def create_labelled_grid(spark):
    df = spark.range(3_000).selectExpr(
        "string(id) AS patient_id", "id % 61 AS x", "id % 7 AS y"
    )
    return df.selectExpr(
        "*", f"int(pmod(hash(x, y), 5) + int(patient_id) % 2 > 2) AS {LABEL}"
    )


def test_vectorized_scoring_matches_spark_ml_including_split_thresholds(spark, capsys):
    df = create_labelled_grid(spark)
    model = fit_forest(
        df, ["x", "y"], settings=ModelSettings(trees=5, depth=20, leaf_rows=1)
    )
    df = df.union(df.withColumn("x", df.x + 0.5))
    expected = to_tuples(with_scores(df, model))
    with session_settings(spark, {MAX_ROW_TREES_SETTING: "0"}):
        scored_df = with_scores(df, model)
    scored_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert to_tuples(scored_df) == expected


def test_forest_with_categorical_features_scores_identically_on_large_table(spark):
    session = spark.newSession()
    df = create_labelled_grid(session)
    stages = [
        VectorAssembler(inputCols=["x", "y"], outputCol="inputs"),
        VectorIndexer(inputCol="inputs", outputCol="features"),
        RandomForestClassifier(labelCol=LABEL, numTrees=3, seed=1),
    ]
    model = Pipeline(stages=stages).fit(df)
    expected = to_tuples(with_scores(df, model))
    with session_settings(session, {MAX_ROW_TREES_SETTING: "0"}):
        assert to_tuples(with_scores(df, model)) == expected
