"""Change-point detection for sustained shifts in a patient's coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.days import from_epoch_day
from lapsewatch.functions.masks import DayMask
from lapsewatch.numerics.partitioning import SEGMENTS_SCHEMA, find_optimal_segments

# The reduction in squared error needed to justify another segment: about 20 days at the opposite
# coverage level.
SEGMENT_PENALTY = 20.0


def segment_coverage(
    masks: DataFrame, window: DayMask, penalty: float = SEGMENT_PENALTY
) -> DataFrame:
    """Split each `build_coverage_masks` row into minimum-cost segments from its first covered day.

    A segment of n days, c of them covered, costs `c * (n - c) / n + penalty`: the squared error
    around its own PDC plus a per-segment penalty. Ties are broken by fewest segments, then earliest
    change points. Each patient is passed to the search as a single row with one bit per day.
    """
    if penalty <= 0:
        raise ValueError(f"A segment must have a positive penalty, not {penalty}")
    daily_coverage = masks.select("patient_id", window.as_text().alias("days"))
    segments = daily_coverage.mapInArrow(
        lambda batches: (find_optimal_segments(batch, penalty) for batch in batches),
        SEGMENTS_SCHEMA,
    )
    start, stop = F.col("start"), F.col("stop")
    pdc = F.col("days_covered") / (stop - start)
    return segments.select(
        "patient_id",
        F.col("segment_no").cast("int"),
        from_epoch_day(window.start + start).alias("start_date"),
        from_epoch_day(window.start + stop - 1).alias("end_date"),
        "days_covered",
        pdc.alias("pdc"),
        (pdc - F.col("previous_pdc")).alias("pdc_change"),
    )
