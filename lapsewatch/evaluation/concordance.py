"""Exact Harrell's concordance index (C-index) for survival models, without enumerating pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import compute_threshold_counts
from lapsewatch.functions.numbers import coalesce_zero


def concordance(df: DataFrame, risk_col: str, max_duration_days: int) -> DataFrame:
    """Return one row with `n_pairs` and the fraction where the first to lapse has the higher risk.

    A lapse is comparable with every row that has a longer duration or is censored on the same day.
    Tied risks count as half, and `concordance` is null if there are no comparable pairs.

    Two distinct times have exactly one most significant differing bit. Each pair therefore falls in
    exactly one group: the times that share all higher bits, split into an earlier and a later half
    by that bit. Concordant pairs in each group are counted as for a ROC AUC. Each row is exploded
    once per bit.
    """
    lapsed, bit = F.col("lapsed"), F.col("bit")
    time_key = 2 * F.col("duration_days") + 1 - lapsed
    is_earlier = F.getbit(time_key, bit) == 0
    comparison_groups = (
        df.withColumn(
            "bit",
            F.explode(F.sequence(F.lit(0), F.lit(max_duration_days.bit_length()))),
        )
        .filter(~is_earlier | (lapsed == 1))
        .select(
            F.concat_ws(
                ":", bit, F.call_function("shiftright", time_key, bit + 1)
            ).alias("model_name"),
            F.col(risk_col).alias("score"),
            is_earlier.cast("int").alias("outcome"),
        )
    )
    n_earlier = F.col("positives").cast("double")
    n_later = F.col("all_negatives")
    n_lower_risk = n_later - F.col("fp") + F.col("negatives") / 2
    return compute_threshold_counts(comparison_groups).agg(
        coalesce_zero(F.sum(n_earlier * n_later)).alias("n_pairs"),
        F.try_divide(F.sum(n_earlier * n_lower_risk), F.sum(n_earlier * n_later)).alias(
            "concordance"
        ),
    )
