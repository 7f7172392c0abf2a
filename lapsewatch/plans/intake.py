"""Ingestion jobs for CSV exports, delivered refill files and raw claims."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.matching import (
    Matching,
    fit_match_weights,
    find_most_likely_candidates,
    find_probabilistic_links,
    with_volume_tier,
)
from lapsewatch.operators import claims, history, linkage
from lapsewatch.operators.csv_lines import STATUS_OK, parse_refill_lines
from lapsewatch.operators.profile import profile_columns
from lapsewatch.operators.skew import Skew
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.csv_folders import read_csv, write_csv
from lapsewatch.sources.files import child
from lapsewatch.sources.schemas import INPUT_TABLES
from lapsewatch.sources.tables import append_new, read_table, read_tables, write_table
from lapsewatch.sources.workspace import resolve_output_folder
from lapsewatch.study import STUDY_END, STUDY_START

RAW_TABLES = ("patients", "prescriptions", "refills")


def load_raw_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables to CSV, read them back as temp views, and profile their columns."""
    folder = resolve_output_folder(spark, output_dir, "load_raw_tables")

    def round_trip_and_profile(name: str) -> DataFrame:
        path = child(folder, "exchange", name)
        write_csv(read_table(spark, input_dir, name), path)
        read_csv(spark, path, INPUT_TABLES[name]).createOrReplaceTempView(name)
        return profile_columns(spark.table(name), name)

    profiles = run_concurrently(
        spark, *(partial(round_trip_and_profile, name) for name in RAW_TABLES)
    )
    return reduce(DataFrame.unionByName, profiles)


def ingest_refill_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines into typed refills, and quarantine invalid lines with a reason.

    Only new lines are appended to each table, so reloading a delivery is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_refill_csv")
    with cached(
        parse_refill_lines(read_table(spark, input_dir, "refill_lines"))
    ) as lines:
        is_valid = F.col("status") == STATUS_OK
        valid_df = lines.filter(is_valid).drop("line_text", "status")
        invalid_df = lines.filter(~is_valid).select(
            "line_id", "file_name", "line_text", F.col("status").alias("reason")
        )
        accepted, rejected = run_concurrently(
            spark,
            partial(
                append_new, valid_df, child(folder, "delivered_refills"), ["line_id"]
            ),
            partial(
                append_new,
                invalid_df,
                child(folder, "quarantine", "refill_lines"),
                ["line_id"],
            ),
        )
    rejected_report = rejected.select(
        "line_id", "file_name", F.col("reason").alias("status")
    )
    accepted_report = accepted.withColumn("status", F.lit(STATUS_OK))
    return rejected_report.unionByName(accepted_report, allowMissingColumns=True)


def enrich_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich claims with the prescription's patient, class and supply, plus age and chronic flag."""
    return claims.enriched(
        *read_tables(spark, input_dir, "claims", "prescriptions", "patients")
    )


def claims_to_refills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Convert the period's raw claims into a refills table, and quarantine invalid claims."""
    folder = resolve_output_folder(spark, output_dir, "claims_to_refills")
    raw_claims, prescriptions = read_tables(spark, input_dir, "claims", "prescriptions")
    skew = Skew.of(raw_claims, ["rx_id"])
    with cached(
        claims.validate_claims(raw_claims, prescriptions, first_day, last_day, skew)
    ) as validated_claims:
        is_valid = F.col("reason").isNull()
        write_table(
            validated_claims.filter(~is_valid), child(folder, "quarantine", "claims")
        )
        fills = claims.convert_to_refills(validated_claims.filter(is_valid), skew)
        return write_table(fills, child(folder, "claim_refills"))


def consolidate_fill_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Merge the corrected stored fills, delivered files and claims into a single fill history.

    Fills are deduplicated by ID, with sources taking precedence in that order; among files, the
    last line is kept. Reversed fills are excluded from every source. Gaps are recomputed across all
    three sources. The history is written to the `refills` table in `fill_history`, and all other
    rows are quarantined with a reason.
    """
    folder = resolve_output_folder(spark, output_dir, "consolidate_fill_history")
    table_names = (
        "refills",
        "refill_changes",
        "refill_lines",
        "claims",
        "prescriptions",
        "patients",
    )
    fills, changes, lines, raw_claims, prescriptions, patients = read_tables(
        spark, input_dir, *table_names
    )
    validated_claims = claims.validate_claims(
        raw_claims, prescriptions, first_day, last_day
    )
    candidate_fills = history.union_fill_sources(
        fills, changes, lines, validated_claims
    )
    with cached(
        history.resolve_fill_conflicts(candidate_fills, patients, first_day, last_day)
    ) as resolved_fills:
        is_accepted = F.col("reason").isNull()
        write_table(
            resolved_fills.filter(~is_accepted),
            child(folder, "quarantine", "fill_history"),
        )
        accepted_fills = history.recompute_fill_sequence(
            resolved_fills.filter(is_accepted)
        )
        return write_table(
            accepted_fills, child(folder, "fill_history", "refills.parquet")
        )


def _publish_deduplicated_fills(
    fills: DataFrame, links: DataFrame, folder: str
) -> None:
    duplicate_ids = links.select(F.col("duplicate_id").alias("refill_id"))
    write_table(
        history.remove_fills(fills, duplicate_ids), child(folder, "refills.parquet")
    )


def link_duplicate_fills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
    max_days_apart: int = linkage.MAX_DAYS_APART,
) -> DataFrame:
    """Link and deduplicate fills that two sources reported under different IDs.

    The consolidated history is published first. Two fills are linked if each is the other's unique
    best candidate in its source. Fills with tied best candidates are written to
    `review/ambiguous_fills`. The deduplicated history, with gaps recomputed, is written to the
    `refills` table in `linked_history`.
    """
    folder = resolve_output_folder(spark, output_dir, "link_duplicate_fills")
    fills = consolidate_fill_history(spark, input_dir, folder, first_day, last_day)
    with cached(linkage.find_best_candidates(fills, max_days_apart)) as best_candidates:
        ambiguous_fills = best_candidates.filter(F.col("n_tied") > 1).drop("other_id")
        write_table(ambiguous_fills, child(folder, "review", "ambiguous_fills"))
        links = write_table(
            linkage.find_mutual_best_links(best_candidates),
            child(folder, "duplicate_links"),
        )
    _publish_deduplicated_fills(fills, links, child(folder, "linked_history"))
    return links


def fill_match_weights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
    matching: Matching = Matching(),
) -> DataFrame:
    """Fit match weights that show how strongly each agreement pattern indicates a duplicate fill.

    The result has one row per agreement pattern between a patient's fills from two sources, with
    the number of pairs and the estimated probability that such a pair is the same fill.
    """
    folder = resolve_output_folder(spark, output_dir, "fill_match_weights")
    fills = consolidate_fill_history(spark, input_dir, folder, first_day, last_day)
    weights = fit_match_weights(with_volume_tier(fills), matching)
    return write_table(weights, child(folder, "models", "match_weights"))


def probable_duplicate_fills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
    matching: Matching = Matching(),
) -> DataFrame:
    """Link duplicate fills using match weights fitted on the history, with a probability per link.

    Unlike the deterministic rule in `link_duplicate_fills`, this creates no links where similar
    fills are no more common than expected by chance. The weights are written to
    `models/match_weights`, fills with equally likely candidates to `review/tied_fills`, and the
    deduplicated history to the `refills` table in `matched_history`.
    """
    folder = resolve_output_folder(spark, output_dir, "probable_duplicate_fills")
    fills = consolidate_fill_history(spark, input_dir, folder, first_day, last_day)
    with cached(with_volume_tier(fills)) as tiered_fills:
        weights = fit_match_weights(tiered_fills, matching)
        write_table(weights, child(folder, "models", "match_weights"))
        with cached(
            find_most_likely_candidates(tiered_fills, weights, matching)
        ) as best_candidates:
            tied_fills = best_candidates.filter(F.col("n_tied") > 1).drop(
                "agreeing", "days_apart", "other_tag"
            )
            write_table(tied_fills, child(folder, "review", "tied_fills"))
            links = write_table(
                find_probabilistic_links(best_candidates),
                child(folder, "probable_links"),
            )
    _publish_deduplicated_fills(fills, links, child(folder, "matched_history"))
    return links


def claim_arrival_lag(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Report claim arrival lag, to decide how long after an anchor date features become reliable."""
    return claims.compute_arrival_lags(
        read_table(spark, input_dir, "claims"), first_day, last_day
    )
