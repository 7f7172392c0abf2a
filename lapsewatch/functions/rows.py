"""Row-level expressions for building structs, exploding records and validating values."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def record(fields: Mapping[str, object]) -> Column:
    """Build a struct from a mapping of field names to columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression for `select` that yields one row per record."""
    return F.inline(F.array(*map(record, records)))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
