"""Probabilistic record linkage of fills, with match weights learned from unlabelled history.

Two fills for the same patient from different sources are compared by their days apart and their
agreement `pattern`, a bitmask of the `MATCH_FIELDS` on which they agree. All such pairs are
counted, but they are materialised only for low-volume patients. For the rest, blocking counts the
pairs that agree on at least a given set of fields, and inclusion-exclusion derives the number that
agree on exactly that set. Applying the same sums to the XOR of the fills' ID hashes identifies a
fill's candidate whenever it has exactly one.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import to_epoch_day
from lapsewatch.functions.rows import all_not_null, record, explode_records
from lapsewatch.numerics.mixture import iter_em_steps
from lapsewatch.operators.joins import salted_join
from lapsewatch.operators.linkage import (
    MATCH_FIELDS,
    SOURCES,
    find_candidate_pairs,
    filter_near_other_source,
    source_precedence,
    assign_volume_tiers,
)
from lapsewatch.sources.schemas import DOUBLE, INT, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.sources.workspace import checkpoint_to_shared_folder

MATCH_WEIGHTS_SCHEMA = schema(
    crowding=INT,
    original_source=TEXT,
    duplicate_source=TEXT,
    pattern=INT,
    days_apart=INT,
    agreeing=TEXT,
    n_pairs=DOUBLE,
    match_probability=DOUBLE,
    match_weight=DOUBLE,
)

_COMPARISON_KEYS = [
    "crowding",
    "original_source",
    "duplicate_source",
    "pattern",
    "days_apart",
]
_CELL_KEYS = ["patient_id", "crowding", "fields", "block", "day", "source"]
_AGREEMENT_PATTERNS = range(1 << len(MATCH_FIELDS))


@dataclass(frozen=True)
class Matching:
    """Thresholds for probabilistic linkage.

    Two records of the same fill are at most `max_days_apart` days apart, and a link requires a match
    probability of at least `min_probability`. Pairs further apart, up to `control_days`, serve as
    controls for estimating how often distinct fills agree by chance.
    """

    max_days_apart: int = 3
    control_days: int = 14
    min_probability: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.max_days_apart < self.control_days:
            raise ValueError(
                "The control days must reach beyond the days between two reports"
            )
        if not 0 < self.min_probability <= 1:
            raise ValueError(
                "The least probability of a link must be above 0 and at most 1"
            )


def with_volume_tier(history_df: DataFrame) -> DataFrame:
    """Keep fills with a patient, date and known source, and add the volume tier as `crowding`.

    Agreement is weaker evidence for high-volume patient IDs such as house accounts, so each tier
    has its own match weights.
    """
    is_linkable = all_not_null("patient_id", "fill_date") & F.col("source").isin(
        *SOURCES
    )
    fills_df = history_df.filter(is_linkable).select(
        "refill_id", "patient_id", "fill_date", "source", *MATCH_FIELDS
    )
    return assign_volume_tiers(fills_df)


def _get_agreeing_fields(pattern: int) -> list[str]:
    return [name for bit, name in enumerate(MATCH_FIELDS) if pattern >> bit & 1]


def _explode_blocking_keys(fills_df: DataFrame) -> DataFrame:
    """Emit one row per fill and subset of its non-null match fields, including the empty subset.

    `fields` is the subset's bitmask and `block` holds its values.
    """

    def blocking_key(field_mask: int) -> Column:
        field_names = _get_agreeing_fields(field_mask)
        block = record(
            {
                name: F.when(F.lit(name in field_names), F.col(name))
                for name in MATCH_FIELDS
            }
        )
        return F.when(
            all_not_null("patient_id", *field_names),
            record({"fields": field_mask, "block": block}),
        )

    blocking_keys = F.inline(F.array(*map(blocking_key, _AGREEMENT_PATTERNS)))
    blocked_df = fills_df.select(
        "refill_id", "patient_id", "crowding", "day", "source", blocking_keys
    )
    return blocked_df.filter(all_not_null("fields"))


def _join_neighbouring_cells(blocked_df: DataFrame, max_days: int) -> DataFrame:
    """Pair each cell with every `other` cell in its block from another source within `max_days`.

    A cell aggregates a block's fills for one source and day, so the number of cells is bounded
    regardless of how many fills the block holds.
    """
    day_window = (
        Window.partitionBy("patient_id", "block")
        .orderBy("day")
        .rangeBetween(-max_days, max_days)
    )
    return (
        blocked_df.groupBy(*_CELL_KEYS)
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("refill_id")).alias("tags"))
        .withColumn(
            "other",
            F.collect_list(F.struct("day", "source", "n", "tags")).over(day_window),
        )
        .select(*_CELL_KEYS, "n", F.explode("other").alias("other"))
        .filter(F.col("other.source") != F.col("source"))
    )


def _explode_exact_patterns(neighbours_df: DataFrame) -> DataFrame:
    """Expand rows paired with an `other` cell into inclusion-exclusion terms.

    Each row is repeated for every `pattern` that is a subset of its `fields`, with the term's `sign`.
    """
    field_mask = F.col("fields")
    is_original = source_precedence("source") < source_precedence("other.source")
    patterns = F.explode(F.lit(list(_AGREEMENT_PATTERNS))).alias("pattern")
    terms_df = neighbours_df.select("*", patterns).filter(
        field_mask.bitwiseOR(F.col("pattern")) == field_mask
    )
    return terms_df.withColumns(
        {
            "sign": 1 - 2 * (F.bit_count(field_mask - F.col("pattern")) % 2),
            "days_apart": F.abs(F.col("other.day") - F.col("day")).cast("int"),
            "original_source": F.when(is_original, F.col("source")).otherwise(
                F.col("other.source")
            ),
            "duplicate_source": F.when(is_original, F.col("other.source")).otherwise(
                F.col("source")
            ),
        }
    )


def count_comparisons(fills_df: DataFrame, max_days: int) -> DataFrame:
    """Count fill pairs within `max_days` by volume tier, sources, agreement pattern and days apart.

    `fills_df` is the output of `with_volume_tier`.
    """
    high_volume_df = fills_df.filter(F.col("crowding") > 0).withColumn(
        "day", to_epoch_day("fill_date")
    )
    cell_pairs_df = _join_neighbouring_cells(
        _explode_blocking_keys(high_volume_df), max_days
    )
    unique_pairs_df = cell_pairs_df.filter(
        source_precedence("source") < source_precedence("other.source")
    )
    # Use decimals: a house account's pair count can overflow 64 bits, and terms must cancel exactly.
    n_pairs = F.sum((F.col("sign") * F.col("n")).cast("decimal(18)") * F.col("other.n"))
    block_counts_df = (
        _explode_exact_patterns(unique_pairs_df)
        .groupBy(*_COMPARISON_KEYS)
        .agg(n_pairs.alias("n_pairs"))
    )
    direct_counts_df = (
        find_candidate_pairs(fills_df, max_days)
        .groupBy(*_COMPARISON_KEYS)
        .agg(F.count("*").alias("n_pairs"))
    )
    return block_counts_df.filter(F.col("n_pairs") > 0).unionByName(direct_counts_df)


def fit_match_weights(
    fills_df: DataFrame, settings: Matching = Matching()
) -> DataFrame:
    """Estimate match weights from the output of `with_volume_tier` by expectation-maximisation.

    Returns one `MATCH_WEIGHTS_SCHEMA` row per observed comparison. `match_weight` is the base-2 log
    odds of a match, or null where the odds are zero. Pairs that agree on no field never match. Only
    the counts are collected to the driver: at most 216 rows per control day.
    """
    counts_by_tier = defaultdict(
        lambda: defaultdict(lambda: np.zeros(settings.control_days + 1))
    )
    count_rows = count_comparisons(fills_df, settings.control_days).collect()
    for tier, *comparison, days_apart, n_pairs in sorted(count_rows):
        counts_by_tier[tier][tuple(comparison)][days_apart] = n_pairs

    rows = []
    for tier, tier_counts in counts_by_tier.items():
        comparisons, counts = list(tier_counts), np.array(list(tier_counts.values()))
        can_match = np.array([pattern > 0 for *_, pattern in comparisons])
        *_, mixture = iter_em_steps(counts, can_match, settings.max_days_apart)
        for comparison_idx, days_apart in np.argwhere(counts).tolist():
            comparison = comparisons[comparison_idx]
            index = (comparison_idx, days_apart)
            odds = mixture.matches[index] / mixture.chance[index]
            stats = (
                float(counts[index]),
                float(odds / (1 + odds)),
                math.log2(odds) if odds else None,
            )
            rows.append(
                (
                    tier,
                    *comparison,
                    days_apart,
                    ",".join(_get_agreeing_fields(comparison[-1])),
                    *stats,
                )
            )
    return create_small_df(fills_df.sparkSession, rows, MATCH_WEIGHTS_SCHEMA)


def find_most_likely_candidates(
    fills_df: DataFrame, weights_df: DataFrame, settings: Matching = Matching()
) -> DataFrame:
    """Return each fill's best candidate per other source, among those meeting `min_probability`.

    `fills_df` is the output of `with_volume_tier` and must have unique fill IDs. `n_tied` counts the
    equally likely candidates. `other_tag` is the hash of the candidate's ID, or null if there is a
    tie. Null field values never agree.
    """
    likely_weights_df = F.broadcast(
        weights_df.filter(F.col("match_probability") >= settings.min_probability)
    )
    high_volume_df = fills_df.filter(F.col("crowding") > 0).join(
        likely_weights_df, "crowding", "left_semi"
    )
    nearby_df = checkpoint_to_shared_folder(
        filter_near_other_source(high_volume_df, settings.max_days_apart, "crowding")
    )
    blocked_df = _explode_blocking_keys(nearby_df)
    neighbours_df = salted_join(
        blocked_df,
        _join_neighbouring_cells(blocked_df, settings.max_days_apart),
        _CELL_KEYS,
    )
    block_candidates_df = _explode_exact_patterns(neighbours_df).withColumns(
        {"n": F.col("sign") * F.col("other.n"), "tags": F.col("other.tags")}
    )
    both_directions = explode_records(
        {
            "refill_id": F.col(f"{side}_id"),
            "source": F.col(f"{side}_source"),
            "n": 1,
            "tags": F.xxhash64(f"{other_side}_id"),
        }
        for side, other_side in permutations(["original", "duplicate"])
    )
    pairs_df = find_candidate_pairs(fills_df, settings.max_days_apart)
    direct_candidates_df = pairs_df.select(
        "patient_id", *_COMPARISON_KEYS, both_directions
    )

    fill_keys = [
        "refill_id",
        "patient_id",
        "source",
        "original_source",
        "duplicate_source",
    ]
    probability_rank = F.rank().over(
        Window.partitionBy(*fill_keys).orderBy(F.desc("match_probability"))
    )
    n_tied = F.sum("n")
    return (
        direct_candidates_df.union(block_candidates_df[direct_candidates_df.columns])
        .join(likely_weights_df, _COMPARISON_KEYS)
        .groupBy(*fill_keys, "match_probability", "agreeing", "days_apart")
        .agg(F.sum("n").alias("n"), F.bit_xor("tags").alias("tags"))
        .filter(F.col("n") > 0)
        .withColumn("standing", probability_rank)
        .filter(F.col("standing") == 1)
        .groupBy(*fill_keys, "match_probability")
        .agg(
            n_tied.alias("n_tied"),
            *(
                F.when(n_tied == 1, F.min(name)).alias(name)
                for name in ("agreeing", "days_apart")
            ),
            F.when(n_tied == 1, F.min("tags")).alias("other_tag"),
        )
    )


def find_probabilistic_links(candidates_df: DataFrame) -> DataFrame:
    """Return the mutual best matches in the output of `find_most_likely_candidates`.

    The fill from the more trusted source is the original.
    """
    unambiguous_df = candidates_df.filter(all_not_null("other_tag"))
    id_hash = F.xxhash64("refill_id")
    is_original = F.col("source") == F.col("original_source")
    originals_df = unambiguous_df.filter(is_original).withColumn(
        "tags", F.array(id_hash, "other_tag")
    )
    duplicates_df = unambiguous_df.filter(~is_original).select(
        F.col("refill_id").alias("duplicate_id"),
        F.array("other_tag", id_hash).alias("tags"),
    )
    return originals_df.join(duplicates_df, "tags").select(
        F.col("refill_id").alias("original_id"),
        "duplicate_id",
        "patient_id",
        "original_source",
        "duplicate_source",
        "agreeing",
        "days_apart",
        "match_probability",
    )
