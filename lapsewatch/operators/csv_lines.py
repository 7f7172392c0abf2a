"""Strict parsing of raw CSV lines into refills, with a reason for every rejected line.

Spark's CSV reader tolerates much of what must be rejected here (unclosed quotes, padded numbers,
non-standard dates) and cannot report why a line is malformed, so fields are split and validated
with regular expressions.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lapsewatch.functions.rows import all_not_null, first_failed_check
from lapsewatch.sources.schemas import DATE, INT, REFILLS

STATUS_OK = "ok"

_HEADER = ",".join(REFILLS.names)

# Matches one field and its trailing comma. Possessive quantifiers avoid backtracking and stack
# overflows on very long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|),'
_TYPE_PATTERNS = {
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    INT: r"\A[+-]?[0-9]++\z",
}


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, or return null if a quote is not closed at the end of its field."""
    terminated_line = F.concat(line, F.lit(","))
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN)), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"), unquoted_fields
    )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Cast a field to its declared type, or return null if it is empty or malformed."""
    if data_type not in _TYPE_PATTERNS:
        return F.when(raw_value != "", raw_value)
    return F.when(
        raw_value.rlike(_TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )


def parse_refill_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into a `status` and typed refill columns, which are null unless it is 'ok'."""
    line = F.col("line_text")
    raw_values = {
        name: F.get("fields", index) for index, name in enumerate(REFILLS.names)
    }
    integer_checks = (
        F.col(column.name).isNotNull() | (raw_values[column.name] == "")
        for column in REFILLS
        if column.dataType == INT
    )
    rejection_reason = first_failed_check(
        {
            "bad_shape": F.size("fields") == len(REFILLS),
            "missing_key": all_not_null("refill_id", "patient_id"),
            "bad_date": F.col("fill_date").isNotNull(),
            "bad_number": reduce(
                operator.and_, integer_checks, F.col("days_supply").isNotNull()
            ),
        }
    )
    is_valid = F.col("status") == STATUS_OK
    return (
        lines.filter(~line.isin("", _HEADER))
        .withColumn("fields", _split_fields(line))
        .withColumns(
            {
                name: _cast_field(raw_value, REFILLS[name].dataType)
                for name, raw_value in raw_values.items()
            }
        )
        .withColumn("status", F.coalesce(rejection_reason, F.lit(STATUS_OK)))
        .select(
            *lines.columns,
            "status",
            *(F.when(is_valid, F.col(name)).alias(name) for name in REFILLS.names),
        )
    )
