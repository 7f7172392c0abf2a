"""Mine fill sequences that are frequent among non-adherent patients, using prefix projection.

Patient histories are shuffled once and cached. Each pass sends the tasks a bounded list of frequent
prefixes, and Spark sums the patient support for every one-item extension of each prefix.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.days import to_epoch_day
from lapsewatch.functions.text import normalise_drug_class
from lapsewatch.numerics.projection import EXTENSIONS_SCHEMA, Pattern, count_extensions
from lapsewatch.operators.skew import get_shuffle_partitions
from lapsewatch.session import cached
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import DRUG_CLASSES, LABEL

FILL_ITEMS = tuple(
    name + timing for name in ("other", *DRUG_CLASSES) for timing in ("", ":late")
)

_MAX_ITEMS = 63


@dataclass(frozen=True)
class Mining:
    """Gap constraints, support thresholds and batch size for sequence mining.

    Consecutive items must be `min_gap_days` to `max_gap_days` apart. A sequence is frequent if its
    support among non-adherent patients reaches both the count `min_patients` and the fraction
    `min_share`. `patterns_per_pass` limits the prefixes extended per pass and does not affect results.
    """

    min_gap_days: int = 1
    max_gap_days: int = 120
    min_patients: int = 10
    min_share: float = 0.02
    patterns_per_pass: int = 50_000

    def __post_init__(self) -> None:
        min_value = min(self.min_gap_days, self.min_patients, self.patterns_per_pass)
        if min_value < 1 or self.max_gap_days < self.min_gap_days:
            raise ValueError(
                f"Gaps must be in order, and they and the counts at least 1: {self}"
            )


def build_fill_events(fills: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return each patient's sorted `events`, encoded as `epoch_day * len(FILL_ITEMS) + item_index`.

    Events are deduplicated before the shuffle, so the date range bounds the length of a history.
    """
    class_index = F.coalesce(
        F.array_position(F.lit(list(DRUG_CLASSES)), normalise_drug_class()), F.lit(0)
    )
    item_index = 2 * class_index + (F.col("refill_gap_days") > 0).eqNullSafe(True).cast(
        "int"
    )
    event = to_epoch_day("fill_date") * len(FILL_ITEMS) + item_index
    return (
        fills.filter(
            F.col("fill_date").between(first_day, last_day) & (F.col("days_supply") > 0)
        )
        .select("patient_id", event.alias("event"))
        .distinct()
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list("event")).alias("events"))
    )


def _count_extension_support(
    histories: DataFrame, prefixes: Sequence[Pattern], n_items: int, allowed_gaps: range
) -> DataFrame:
    partial_counts = histories.mapInArrow(
        lambda batches: count_extensions(batches, prefixes, n_items, allowed_gaps),
        EXTENSIONS_SCHEMA,
    )
    return partial_counts.groupBy("items").agg(
        F.sum("n_positive").alias("n_non_adherent"),
        F.sum("n_negative").alias("n_adherent"),
    )


def mine_frequent_sequences(
    labelled_histories: DataFrame,
    items: Sequence[str] = FILL_ITEMS,
    mining: Mining = Mining(),
) -> DataFrame:
    """Return all frequent sequences, of any length, in histories with `events` and a label.

    A sequence's items need not be consecutive fills. Each patient counts once towards support.
    `lift` is the non-adherence rate among patients with the sequence, divided by the overall rate.
    """
    if len(items) > _MAX_ITEMS:
        raise ValueError(
            f"A patient's items are kept as bits, so there can be at most {_MAX_ITEMS}"
        )
    allowed_gaps = range(mining.min_gap_days, mining.max_gap_days + 1)
    frequent_dfs = []
    partitioned = labelled_histories.repartition(
        get_shuffle_partitions(labelled_histories), "patient_id"
    )
    with cached(partitioned.select("events", F.col(LABEL).alias("label"))) as histories:
        n_patients, n_non_adherent = histories.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        min_support = max(
            mining.min_patients,
            math.ceil(Fraction(str(mining.min_share)) * n_non_adherent),
        )
        # Extend the longest patterns first (depth-first), which keeps the stack small even when
        # many patterns are frequent.
        prefix_stack: list[Pattern] = [()]
        while prefix_stack:
            prefixes = sorted(prefix_stack[-mining.patterns_per_pass :])
            del prefix_stack[-len(prefixes) :]
            support_counts = _count_extension_support(
                histories, prefixes, len(items), allowed_gaps
            )
            frequent_dfs.append(
                checkpoint_to_shared_folder(
                    support_counts.filter(F.col("n_non_adherent") >= min_support)
                )
            )
            prefix_stack += sorted(
                map(
                    tuple,
                    frequent_dfs[-1].select("items").toArrow()["items"].to_pylist(),
                )
            )

    support = F.col("n_non_adherent")
    item_names = F.lit(list(items))
    return reduce(DataFrame.union, frequent_dfs).select(
        F.array_join(F.transform("items", lambda item: item_names[item]), ">").alias(
            "pattern"
        ),
        F.size("items").alias("n_items"),
        support,
        "n_adherent",
        (
            support
            / (support + F.col("n_adherent"))
            * n_patients
            / max(n_non_adherent, 1)
        ).alias("lift"),
    )
