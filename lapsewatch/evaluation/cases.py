"""Patient-level analysis of the score log: pairwise model agreement and prioritised call lists."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import is_valid_score
from lapsewatch.functions.days import SUPPLY_END_COL, from_epoch_day
from lapsewatch.functions.numbers import is_flagged, coalesce_zero
from lapsewatch.operators.coverage import filter_covering_fills
from lapsewatch.operators.joins import broadcast_or_salted_join
from lapsewatch.sources.workspace import checkpoint_to_shared_folder


def compute_pairwise_agreement(score_log: DataFrame) -> DataFrame:
    """Compare the flags of each pair of models on the cases (patient and date) that both scored.

    Cases are first aggregated by prediction pattern, which has at most one entry per model. Only
    the distinct patterns are exploded into model pairs, never the individual cases.
    """
    flag = is_flagged().cast("int")
    is_correct = flag.eqNullSafe(F.col("outcome"))
    pattern_counts = (
        score_log.filter(is_valid_score() & F.col("patient_id").isNotNull())
        .groupBy("patient_id", "scored_on", "model_name")
        .agg(
            F.max_by(flag, "score_id").alias("flag"),
            F.max_by(is_correct, "score_id").alias("right"),
        )
        .withColumn("verdict", F.struct("model_name", "flag", "right"))
        .groupBy("patient_id", "scored_on")
        .agg(F.sort_array(F.collect_list("verdict")).alias("verdicts"))
        .filter(F.size("verdicts") > 1)
        .groupBy("verdicts")
        .count()
    )

    def count_cases(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("count"))))

    flag_a, flag_b = F.col("a.flag"), F.col("b.flag")
    return (
        pattern_counts.select("*", F.posexplode("verdicts").alias("earlier", "b"))
        .withColumn("a", F.explode(F.slice("verdicts", 1, "earlier")))
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.sum("count").alias("n_cases"),
            count_cases(flag_a + flag_b == 2).alias("n_both"),
            count_cases(flag_a > flag_b).alias("n_only_a"),
            count_cases(flag_a < flag_b).alias("n_only_b"),
            (count_cases(flag_a == flag_b) / F.sum("count")).alias("agreement"),
            count_cases((flag_a != flag_b) & F.col("a.right")).alias("n_a_right"),
            count_cases((flag_a != flag_b) & F.col("b.right")).alias("n_b_right"),
        )
    )


def build_call_list(
    score_log: DataFrame,
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    top_n: int = 100,
) -> DataFrame:
    """Return each model's `top_n` flagged patients by latest score, with their supply end date.

    Spark applies the rank limit within each task before the shuffle, and fills are aggregated only
    for the selected patients.
    """
    risk_window = Window.partitionBy("model_name").orderBy(
        F.desc("score"), "patient_id"
    )
    top_patients = checkpoint_to_shared_folder(
        score_log.filter(is_valid_score())
        .groupBy("model_name", "patient_id")
        .agg(F.max(F.struct("scored_on", "score_id", "score")).alias("current"))
        .select("model_name", "patient_id", "current.score", "current.scored_on")
        .filter(is_flagged())
        .join(patients.select("patient_id"), "patient_id")
        .withColumn("priority", F.row_number().over(risk_window))
        .filter(F.col("priority") <= top_n)
    )
    covering_fills = filter_covering_fills(
        fills.filter(F.col("fill_date") <= as_of)
    ).select("patient_id", SUPPLY_END_COL)
    supply_ends = (
        broadcast_or_salted_join(
            covering_fills, top_patients.select("patient_id").distinct(), ["patient_id"]
        )
        .groupBy("patient_id")
        .agg(from_epoch_day(F.max(SUPPLY_END_COL)).alias("supply_end"))
    )
    return top_patients.join(supply_ends, "patient_id", "left").select(
        "model_name", "priority", "patient_id", "score", "scored_on", "supply_end"
    )
