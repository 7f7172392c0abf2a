"""String expressions for normalising drug classes and formatting subgroup labels and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def normalise_drug_class() -> Column:
    """Trim and lowercase `drug_class`, returning null if it is blank."""
    trimmed = F.trim("drug_class")
    return F.when(trimmed != "", F.lower(trimmed))


def drug_class_or_unknown() -> Column:
    """Return the normalised drug class, or `UNKNOWN` if it is missing."""
    return F.coalesce(normalise_drug_class(), F.lit(UNKNOWN))


def subgroup_columns() -> dict[str, Column]:
    """Return a patient's ten-year age band, chronic status and gender proxy as string columns."""
    age = F.col("age").cast("long")
    subgroups = {
        "age_band": age - F.pmod(age, F.lit(10)),
        "chronic_flag": F.col("chronic_flag"),
        "gender_proxy": F.col("gender_proxy"),
    }
    return {
        name: F.coalesce(value.cast("string"), F.lit(UNKNOWN))
        for name, value in subgroups.items()
    }


def format_key(prefix: str, number: Column, digits: int) -> Column:
    """Format a zero-padded key such as RF0000042. Longer numbers are never truncated."""
    return F.format_string(f"{prefix}%0{digits}d", number)
