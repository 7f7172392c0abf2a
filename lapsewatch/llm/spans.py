"""Find and replace text spans using only Spark's built-in functions.

Offsets are zero-based code point positions with exclusive ends. These helpers avoid the
O(text length * span count) cost of calling `substring` or `locate` once per span.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SubstringFn = Callable[[Column, Column], Column]

# Decoding strips a leading byte-order mark, so prepend one to preserve any in the substring itself.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often a lambda references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an array of non-negative numbers.

    Uses a Hillis-Steele scan: each step combines elements at twice the previous step's stride.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return bind_once(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each match. `pattern` must never match empty text."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            prefix_scan(end_deltas, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(F.size(values) > 0, add_offsets(values)).otherwise(
            F.array()
        ),
    )


def with_substring_fn(text: Column, func: Callable[[SubstringFn], Column]) -> Column:
    """Return `func(substring)`, where `substring(start, end)` runs in O(end - start) time.

    The text is encoded as fixed-width UTF-32, so each position maps directly to a byte offset.
    """

    def make_substring_fn(encoded: Column) -> SubstringFn:
        def substring(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                encoded, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return substring

    return bind_once(
        F.encode(text, "UTF-32"), lambda encoded: func(make_substring_fn(encoded))
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `replacement(span, width)`. `spans` must be sorted by `start`.

    `width` is the number of characters in the span that no earlier span covers. Spans with no such
    characters are skipped.
    """

    def build_text(spans: Column, max_ends: Column, substring: SubstringFn) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            width = span["end"] - F.greatest(span["start"], prev_end)
            return F.when(
                width > 0,
                F.concat(substring(prev_end, span["start"]), replacement(span, width)),
            )

        suffix = substring(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def apply_replacements(spans: Column) -> Column:
        return bind_once(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: with_substring_fn(
                text, lambda substring: build_text(spans, max_ends, substring)
            ),
        )

    return bind_once(
        spans,
        lambda spans: F.when(F.size(spans) > 0, apply_replacements(spans)).otherwise(
            text
        ),
    )
