"""Record linkage for fills that two sources reported under different ids.

Pairwise comparison is used only for patients with few fills. All other fills use blocking: a fill
joins one block for each set of fields it could match on, and a block keeps only a count and one id
per source and day. That is enough to identify a fill's best candidate and whether it is unique, so
the cost per fill stays constant even for a house account with thousands of similar fills a day.
"""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import to_epoch_day
from lapsewatch.functions.numbers import coalesce_zero, total
from lapsewatch.functions.rows import all_not_null, record, explode_records
from lapsewatch.operators.joins import broadcast_or_salted_join, salted_join
from lapsewatch.sources.workspace import checkpoint_to_shared_folder

# Sources in descending order of trust, and the fields compared when matching two fill records.
SOURCES = ("stored", "file", "claim")
MATCH_FIELDS = ("rx_id", "drug_class", "days_supply")

MAX_DAYS_APART = 3
MIN_AGREEING_FIELDS = 2

# A patient's volume tier (`crowding`) rises by one each time their fill count grows by a factor of
# two to this power.
_VOLUME_TIER_BITS = 7


def source_precedence(source_col: str) -> Column:
    """Return the 1-based position in `SOURCES` of the value in `source_col`."""
    return F.array_position(F.lit(list(SOURCES)), F.col(source_col))


def assign_volume_tiers(fills: DataFrame) -> DataFrame:
    """Add the patient's volume tier as `crowding`, which is 0 except for high-volume patients."""
    volume_tier = F.floor((F.length(F.bin(F.count("*"))) - 1) / _VOLUME_TIER_BITS).cast(
        "int"
    )
    high_volume_patients = (
        fills.groupBy("patient_id")
        .agg(volume_tier.alias("crowding"))
        .filter("crowding > 0")
    )
    tiered = broadcast_or_salted_join(
        fills, checkpoint_to_shared_folder(high_volume_patients), ["patient_id"], "left"
    )
    return tiered.withColumn("crowding", coalesce_zero("crowding"))


def find_candidate_pairs(fills: DataFrame, max_days_apart: int) -> DataFrame:
    """Pair each tier-0 patient's fills that differ in source and are at most `max_days_apart` apart.

    The original is the fill from the more trusted source. `pattern` is a bitmask of the
    `MATCH_FIELDS` that agree. Patients with `crowding` 0 have fewer than 128 fills, so the number of
    pairs is linear in the number of fills.
    """

    def build_join_side(prefix: str, excluded_source: str) -> DataFrame:
        eligible = fills.filter(
            (F.col("crowding") == 0) & (F.col("source") != excluded_source)
        )
        columns = {"id": F.col("refill_id"), "day": to_epoch_day("fill_date")}
        columns |= {name: F.col(name) for name in ("source", *MATCH_FIELDS)}
        return eligible.select(
            "patient_id", *(columns[name].alias(f"{prefix}_{name}") for name in columns)
        )

    agreement_pattern = total(
        F.when(
            F.col(f"original_{name}") == F.col(f"duplicate_{name}"), 1 << bit
        ).otherwise(0)
        for bit, name in enumerate(MATCH_FIELDS)
    )
    days_apart = F.abs(F.col("original_day") - F.col("duplicate_day"))
    return (
        build_join_side("original", SOURCES[-1])
        .join(build_join_side("duplicate", SOURCES[0]), "patient_id")
        .filter(days_apart <= max_days_apart)
        .filter(
            source_precedence("original_source") < source_precedence("duplicate_source")
        )
        .withColumns(
            {
                "crowding": F.lit(0),
                "pattern": agreement_pattern,
                "days_apart": days_apart.cast("int"),
            }
        )
    )


def _find_multi_source_days(
    fills: DataFrame, keys: list[str], max_days_apart: int
) -> DataFrame:
    """Return each `keys` and `day` with nearby fills from multiple sources, flagged `is_shared`."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    range_window = day_window.rangeBetween(-max_days_apart, max_days_apart)
    precedence = source_precedence("source")
    return (
        fills.groupBy(*keys, "day")
        .agg(F.min(precedence).alias("first"), F.max(precedence).alias("last"))
        .withColumn(
            "is_shared",
            F.min("first").over(range_window) < F.max("last").over(range_window),
        )
        .filter("is_shared")
        .drop("first", "last")
    )


def filter_near_other_source(
    history: DataFrame, max_days_apart: int, *extra_cols: str
) -> DataFrame:
    """Keep fills whose patient has a fill from another source within `max_days_apart` days.

    An `rx_id` that no other source reports in that range cannot match, so it is set to null, which
    excludes the fill from most blocks.
    """
    fills = history.withColumn("day", to_epoch_day("fill_date")).filter(
        all_not_null("patient_id", "day")
    )
    fills = fills.select(
        "refill_id", "patient_id", "day", "source", *MATCH_FIELDS, *extra_cols
    )
    rx_keys = ["patient_id", "rx_id"]
    rx_days = checkpoint_to_shared_folder(
        _find_multi_source_days(
            fills.filter(all_not_null("rx_id")), rx_keys, max_days_apart
        )
    )
    flagged = broadcast_or_salted_join(fills, rx_days, [*rx_keys, "day"], "left")
    comparable = flagged.withColumn("rx_id", F.when(F.col("is_shared"), F.col("rx_id")))
    patient_days = _find_multi_source_days(fills, ["patient_id"], max_days_apart)
    return salted_join(
        comparable[fills.columns], patient_days, ["patient_id", "day"], "left_semi"
    )


def _explode_blocking_keys(fills: DataFrame, min_agreeing: int) -> DataFrame:
    """Emit a row per fill and set of at least `min_agreeing` non-null match fields.

    `block` holds the blocking key and `n_agree` the number of fields in it.
    """

    def build_blocking_key(key_fields: tuple[str, ...]) -> Column:
        block = record(
            {
                name: F.when(F.lit(name in key_fields), F.col(name))
                for name in MATCH_FIELDS
            }
        )
        is_complete = all_not_null("patient_id", *key_fields)
        return F.when(is_complete, record({"block": block, "n_agree": len(key_fields)}))

    sizes = range(min_agreeing, len(MATCH_FIELDS) + 1)
    blocking_keys = F.array(
        *(
            build_blocking_key(fields)
            for size in sizes
            for fields in combinations(MATCH_FIELDS, size)
        )
    )
    block_members = fills.select(
        "refill_id", "patient_id", "day", "source", F.inline(blocking_keys)
    )
    return block_members.filter(F.col("n_agree").isNotNull())


def find_best_candidates(
    history: DataFrame,
    max_days_apart: int = MAX_DAYS_APART,
    min_agreeing: int = MIN_AGREEING_FIELDS,
) -> DataFrame:
    """Return each fill's best match candidate in every `other_source` that has one.

    Candidates have the same patient, dates at most `max_days_apart` apart, and at least
    `min_agreeing` equal `MATCH_FIELDS`; nulls never match. They are ranked by highest `n_agree`,
    then lowest `days_apart`. `n_tied` counts the top-ranked candidates, and `other_id` is the id of
    the best one, or null on a tie. Ids in `history` must be unique.
    """
    if max_days_apart < 0 or not 0 <= min_agreeing <= len(MATCH_FIELDS):
        raise ValueError(
            f"Dates cannot be {max_days_apart} apart with {min_agreeing} fields agreeing"
        )
    fills = assign_volume_tiers(history.filter(all_not_null("patient_id", "fill_date")))
    high_volume_fills = fills.filter(F.col("crowding") > 0)
    block_members = _explode_blocking_keys(
        checkpoint_to_shared_folder(
            filter_near_other_source(high_volume_fills, max_days_apart)
        ),
        min_agreeing,
    )
    join_keys = ["patient_id", "block", "day", "source"]
    block_window = Window.partitionBy("patient_id", "block").orderBy("day")
    neighbours = F.collect_list(F.struct("day", "source", "n", "id"))
    candidate_groups = (
        block_members.groupBy(*join_keys)
        .agg(F.count("*").alias("n"), F.min("refill_id").alias("id"))
        .withColumn(
            "other",
            neighbours.over(block_window.rangeBetween(-max_days_apart, max_days_apart)),
        )
        .select(*join_keys, F.explode("other").alias("other"))
        .filter(F.col("other.source") != F.col("source"))
    )
    joined = salted_join(block_members, candidate_groups, join_keys).withColumns(
        {
            "other_source": F.col("other.source"),
            "days_apart": F.abs(F.col("other.day") - F.col("day")),
        }
    )
    block_candidates = joined.withColumns(
        {"n": F.col("other.n"), "id": F.col("other.id")}
    )
    both_directions = explode_records(
        {
            "refill_id": F.col(f"{side}_id"),
            "source": F.col(f"{side}_source"),
            "other_source": F.col(f"{other_side}_source"),
            "n": 1,
            "id": F.col(f"{other_side}_id"),
        }
        for side, other_side in permutations(["original", "duplicate"])
    )
    pairwise_candidates = (
        find_candidate_pairs(fills, max_days_apart)
        .withColumn("n_agree", F.bit_count("pattern"))
        .filter(F.col("n_agree") >= min_agreeing)
        .select("patient_id", "n_agree", "days_apart", both_directions)
    )
    # A candidate can share several blocks with a fill, but only one at its highest `n_agree`, so it
    # is not double-counted.
    group_keys = ["refill_id", "patient_id", "source", "other_source"]
    candidate_rank = F.rank().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("n_agree"), "days_apart")
    )
    n_tied = F.sum("n")
    return (
        pairwise_candidates.union(block_candidates[pairwise_candidates.columns])
        .withColumn("standing", candidate_rank)
        .filter(F.col("standing") == 1)
        .groupBy(*group_keys, "n_agree", "days_apart")
        .agg(n_tied.alias("n_tied"), F.when(n_tied == 1, F.min("id")).alias("other_id"))
    )


def find_mutual_best_links(best_candidates: DataFrame) -> DataFrame:
    """Return the mutual best matches in the output of `find_best_candidates`.

    The fill from the more trusted source is the original.
    """
    unique_matches = best_candidates.filter(F.col("other_id").isNotNull())
    is_original = source_precedence("source") < source_precedence("other_source")
    pair_keys = ["refill_id", "other_id"]
    reverse_matches = (
        unique_matches.filter(~is_original)
        .select(*reversed(pair_keys))
        .toDF(*pair_keys)
    )
    return (
        unique_matches.filter(is_original)
        .join(reverse_matches, pair_keys, "left_semi")
        .select(
            F.col("refill_id").alias("original_id"),
            F.col("other_id").alias("duplicate_id"),
            "patient_id",
            F.col("source").alias("original_source"),
            F.col("other_source").alias("duplicate_source"),
            "n_agree",
            F.col("days_apart").cast("int"),
        )
    )
