"""Build a single fill history from corrected stored fills, delivered files and raw claims."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import format_key, normalise_drug_class
from lapsewatch.operators.changes import REFILL_CHANGES
from lapsewatch.operators.csv_lines import STATUS_OK, parse_refill_lines
from lapsewatch.operators.joins import broadcast_or_salted_join
from lapsewatch.operators.sequence import DERIVED_COLUMNS, with_fill_sequence
from lapsewatch.operators.skew import Skew, build_hot_key_condition, spread
from lapsewatch.operators.validation import fill_rejection_reason, with_known_patient
from lapsewatch.sources.keyed_table import DELETED
from lapsewatch.sources.schemas import REFILLS
from lapsewatch.sources.workspace import checkpoint_to_shared_folder

# Stored fills take precedence over claims and files, but not over change records.
_STORED_PRECEDENCE = 2

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def union_fill_sources(
    fills: DataFrame, changes: DataFrame, lines: DataFrame, screened_claims: DataFrame
) -> DataFrame:
    """Union all sources, adding `source`, `precedence` and a `reason` for rows already rejected.

    The winning change for an id has the highest precedence. A delete is a tombstone row with a null
    `source`. Stored fills are read in place, duplicates included; only the other sources are
    checkpointed.
    """
    winning_changes = REFILL_CHANGES.winners(changes)
    parse_error = F.nullif("status", F.lit(STATUS_OK))
    sources = [
        screened_claims.withColumns(
            {
                "refill_id": format_key("RF", F.col("claim_no"), 7),
                "source": F.lit("claim"),
            }
        ).drop("claim_no"),
        parse_refill_lines(lines).select(
            *REFILLS.names,
            "line_id",
            F.when(parse_error.isNotNull(), F.col("line_text")).alias("line_text"),
            parse_error.alias("reason"),
            F.lit("file").alias("source"),
        ),
        fills.select(*REFILLS.names).withColumn("source", F.lit("stored")),
        winning_changes.select(
            *REFILLS.names, F.when(~F.col(DELETED), "stored").alias("source")
        ),
    ]
    sources = [
        df.withColumn("precedence", F.lit(precedence))
        for precedence, df in enumerate(sources)
    ]
    stored_fills = sources.pop(_STORED_PRECEDENCE)
    all_fills = _union_all(
        [checkpoint_to_shared_folder(_union_all(sources)), stored_fills]
    )
    return all_fills.select(
        *REFILLS.names, "source", "line_id", "line_text", "reason", "precedence"
    )


def _with_best_rank(candidates: DataFrame, rank: Column) -> DataFrame:
    """Deduplicate stored fills and add each id's highest rank as `best`, in a single shuffle."""
    skew = Skew.of(candidates, ["refill_id"])
    is_stored = F.col("precedence") == _STORED_PRECEDENCE
    is_hot = build_hot_key_condition(skew, "refill_id")
    sort_cols = ["precedence", *REFILLS.names[1:]]
    id_window = Window.partitionBy("refill_id").orderBy(*sort_cols)
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = is_stored & F.struct(*sort_cols).eqNullSafe(
        F.lag(F.struct(*sort_cols)).over(id_window)
    )
    non_hot_fills = (
        spread(
            candidates if is_hot is None else candidates.filter(~is_hot),
            skew.n_rows,
            "refill_id",
        )
        .withColumns({"best": F.max(rank).over(full_window), "is_copy": is_duplicate})
        .filter(~F.col("is_copy"))
        .drop("is_copy")
    )
    if is_hot is None:
        return non_hot_fills
    hot_fills = (
        candidates.filter(is_hot & is_stored)
        .distinct()
        .union(candidates.filter(is_hot & ~is_stored))
    )
    best_ranks = hot_fills.groupBy("refill_id").agg(F.max(rank).alias("best"))
    return non_hot_fills.unionByName(
        hot_fills.join(F.broadcast(best_ranks), "refill_id")
    )


def resolve_fill_conflicts(
    all_fills: DataFrame, patients: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Resolve conflicts in the output of `union_fill_sources`, dropping duplicate stored fills.

    At most one row per id is left without a rejection `reason`.
    """
    rank = F.struct("precedence", "line_id", "source")
    candidates = all_fills.filter(
        F.col("reason").isNull() & F.col("refill_id").isNotNull()
    )
    ranked = with_known_patient(_with_best_rank(candidates, rank), patients, candidates)
    reason = (
        F.when(F.col("best.source").isNull(), "deleted")
        .when(rank != F.col("best"), "superseded")
        .otherwise(fill_rejection_reason(first_day, last_day))
    )
    validated = ranked.filter(F.col("source").isNotNull()).withColumn("reason", reason)
    return (
        all_fills.filter(F.col("reason").isNotNull())
        .union(validated[all_fills.columns])
        .drop("precedence")
    )


def recompute_fill_sequence(valid_fills: DataFrame) -> DataFrame:
    """Normalise the drug class and recompute fill number, gap and overlap from the fill dates."""
    fills = valid_fills.select(*REFILLS.names, "source").withColumn(
        "drug_class", normalise_drug_class()
    )
    fills = fills.drop(*DERIVED_COLUMNS)
    has_rx = F.col("rx_id").isNotNull()
    sequenced = with_fill_sequence(fills.filter(has_rx), "refill_id")
    renamed = sequenced.withColumnsRenamed(
        {derived: reported for reported, derived in DERIVED_COLUMNS.items()}
    )
    return _union_all([renamed, fills.filter(~has_rx)]).select(*REFILLS.names, "source")


def remove_fills(history: DataFrame, ids_to_remove: DataFrame) -> DataFrame:
    """Remove `ids_to_remove` from a history produced by `recompute_fill_sequence`.

    Both inputs should be materialised. Fill numbers and gaps can change only for prescriptions that
    lose a fill, so only those are re-sorted.
    """
    removed_fills = broadcast_or_salted_join(
        history["refill_id", "rx_id"], ids_to_remove, ["refill_id"], "left_semi"
    )
    affected_rx = checkpoint_to_shared_folder(
        removed_fills.groupBy("rx_id").agg(F.count("*").alias("n_lost"))
    )
    flagged = broadcast_or_salted_join(history, affected_rx, ["rx_id"], "left")
    may_change = F.col("n_lost").isNotNull() | F.col("rx_id").isNull()
    remaining = broadcast_or_salted_join(
        flagged.filter(may_change), ids_to_remove, ["refill_id"], "left_anti"
    )
    return recompute_fill_sequence(checkpoint_to_shared_folder(remaining)).unionByName(
        flagged.filter(~may_change).drop("n_lost")
    )
