"""Date helpers. Epoch days are 64-bit so that no reported supply can overflow date arithmetic."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)

# A fill's supply is the half-open interval of epoch days [SUPPLY_START_COL, SUPPLY_END_COL).
SUPPLY_START_COL = "supply_start"
SUPPLY_END_COL = "supply_end"


def day_of(day: date) -> int:
    """Convert a Python date to an epoch day."""
    return (day - EPOCH).days


def subtract_days(day: date, days: int) -> date:
    """Return the date `days` days before `day`."""
    return day - timedelta(days=days)


def month_boundaries(as_of: date, months: int) -> list[date]:
    """Return the `months + 1` boundaries of the last full calendar months ending by `as_of`."""
    next_day = as_of + timedelta(days=1)
    end_month = next_day.year * 12 + next_day.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - months, end_month + 1)
    ]


def to_epoch_day(day: Column | str) -> Column:
    """Convert a date column to epoch days."""
    return F.unix_date(day).cast("long")


def from_epoch_day(day: Column) -> Column:
    """Convert epoch days to dates, returning null outside the range of the date type."""
    return F.date_from_unix_date(day.try_cast("int"))


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def truncate_to_week(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")
