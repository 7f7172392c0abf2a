"""Apply manually specified linear risk models in one join, for any number of scorecards and terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import is_flagged, sigmoid
from lapsewatch.operators.joins import get_broadcast_limit
from lapsewatch.operators.skew import get_shuffle_partitions
from lapsewatch.study import MODEL_INPUTS

# In-memory size of a scorecard row excluding its name, and the maximum size of each valid term.
_CARD_BYTES, _TERM_BYTES = 64, 56


def _valid_terms() -> Column:
    """Return a scorecard's complete terms for known inputs, with feature names replaced by indices.

    A spread of 0 is replaced with 1.
    """
    feature_names = F.lit(list(MODEL_INPUTS))

    def is_valid_term(term: Column) -> Column:
        values = F.array(term["center"], term["spread"], term["weight"])
        is_complete = F.forall(
            values, lambda value: value.isNotNull() & ~F.isnan(value)
        )
        return term["feature"].isin(*MODEL_INPUTS) & is_complete

    def normalize_term(term: Column) -> Column:
        return F.struct(
            (F.array_position(feature_names, term["feature"]) - 1)
            .cast("int")
            .alias("input_no"),
            term["center"].alias("center"),
            F.when(term["spread"] == 0, 1.0).otherwise(term["spread"]).alias("spread"),
            term["weight"].alias("weight"),
        )

    return F.transform(F.filter("terms", is_valid_term), normalize_term)


class Scorecards:
    """The models in a scorecards table. Incomplete terms and unknown inputs are ignored.

    The table's size is estimated once. It is broadcast if it fits the broadcast limit, and otherwise
    replicated across hash buckets of patients for a salted join. `version` is a content hash that
    changes whenever any scorecard does.
    """

    def __init__(self, scorecards_df: DataFrame) -> None:
        self._cards = scorecards_df.select(
            "scorecard", "intercept", _valid_terms().alias("terms")
        )
        row_bytes = (
            F.octet_length("scorecard")
            + _CARD_BYTES
            + _TERM_BYTES * F.size("terms").cast("long")
        )
        total_bytes, self.version = self._cards.agg(
            F.sum(row_bytes), F.bit_xor(F.xxhash64("*"))
        ).first()
        self._fits = (total_bytes or 0) <= get_broadcast_limit(
            scorecards_df.sparkSession
        )

    def _contributions(self, features_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the term contributions (`adds`) and `log_odds` for each patient and scorecard."""
        n_buckets = 1 if self._fits else 4 * get_shuffle_partitions(features_df)
        cards_df = self._cards.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        patients_df = features_df.select(
            "patient_id",
            *extra_cols,
            F.array(*(F.col(name).cast("double") for name in MODEL_INPUTS)).alias(
                "inputs"
            ),
            F.pmod(F.xxhash64("patient_id"), F.lit(n_buckets))
            .cast("int")
            .alias("group"),
        )

        def term_contribution(term: Column) -> Column:
            value = F.get("inputs", term["input_no"])
            return term["weight"] * (value - term["center"]) / term["spread"]

        log_odds = F.col("intercept") + F.aggregate(
            "adds", F.lit(0.0), lambda acc, x: acc + x
        )
        return (
            patients_df.join(
                F.broadcast(cards_df) if self._fits else cards_df, "group"
            ).withColumn("adds", F.transform("terms", term_contribution))
            # Infinite terms of opposite sign sum to NaN, which is treated as log odds of 0.
            .withColumn("log_odds", F.nanvl(log_odds, F.lit(0.0)))
        )

    def scores(self, features_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return a score and prediction per scorecard and patient, passing through `extra_cols`."""
        return (
            self._contributions(features_df, *extra_cols)
            .select(
                "scorecard",
                "patient_id",
                *extra_cols,
                sigmoid(F.col("log_odds")).alias("score"),
            )
            .withColumn("prediction", is_flagged().cast("int"))
        )

    def strongest_terms(self, features_df: DataFrame, top_n: int = 3) -> DataFrame:
        """Return the `top_n` terms that increase risk the most for each patient a scorecard flags."""

        def sort_key(contribution: Column, index: Column) -> Column:
            feature_idx = F.get("terms", index)["input_no"]
            return F.struct(
                (-contribution).alias("relief"),
                index.alias("place"),
                feature_idx.alias("input_no"),
            )

        top_terms = F.slice(F.sort_array(F.transform("adds", sort_key)), 1, top_n)
        flagged_terms = F.when(F.col("log_odds") > 0, top_terms)
        feature_idx = F.col("term.input_no")
        return (
            self._contributions(features_df)
            .select(
                "scorecard",
                "patient_id",
                "inputs",
                F.posexplode(flagged_terms).alias("nth", "term"),
            )
            .filter(F.col("term.relief") < 0)
            .select(
                "scorecard",
                "patient_id",
                (F.col("nth") + 1).alias("driver_no"),
                F.get(F.lit(list(MODEL_INPUTS)), feature_idx).alias("feature"),
                F.get("inputs", feature_idx).alias("feature_value"),
                (-F.col("term.relief")).alias("contribution"),
            )
        )
