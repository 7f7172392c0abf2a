"""Sets of days represented as bitmasks.

The union of supply intervals is a bitwise OR, which Spark partially aggregates before the shuffle.
Even for a patient with a billion fills, a reducer receives at most one row per map task. No sort
is needed, and fills are never exploded into days.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.days import SUPPLY_END_COL, SUPPLY_START_COL
from lapsewatch.functions.numbers import coalesce_zero, total

# Use 63 of a long's 64 bits, because the JVM treats a shift by 64 as a shift by 0.
DAYS_PER_WORD = 63
_ALL_DAYS_MASK = (1 << DAYS_PER_WORD) - 1


@dataclass(frozen=True)
class DayMask:
    """Bitmask layout that maps epoch days [start, stop) to long columns, one bit per day."""

    start: int
    stop: int
    name: str = "covered"

    def named(self, name: str) -> "DayMask":
        """Return the same layout with a new column prefix, so that a row can hold two masks."""
        return replace(self, name=name)

    @property
    def words(self) -> dict[str, range]:
        """Mapping from each column name to the days it holds, least significant bit first."""
        return {
            f"{self.name}_{index}": range(
                first_day, min(first_day + DAYS_PER_WORD, self.stop)
            )
            for index, first_day in enumerate(
                range(self.start, self.stop, DAYS_PER_WORD)
            )
        }

    def of_supply(self) -> list[Column]:
        """Build aggregates that set the days in any supply interval, ignoring null or empty ones."""

        def suffix_mask_sql(bound_col: str, days: range) -> str:
            offset = f"least(greatest({bound_col} - ({days.start}), 0), {len(days)})"
            return f"shiftleft(-1L, CAST({offset} AS INT))"

        return [
            F.expr(
                f"bit_or({suffix_mask_sql(SUPPLY_START_COL, days)} & ~{suffix_mask_sql(SUPPLY_END_COL, days)})"
            ).alias(name)
            for name, days in self.words.items()
        ]

    def count(self, start: int | None = None, stop: int | None = None) -> Column:
        """Count the days set in [start, stop), by default the whole mask. A null mask gives 0."""
        start = self.start if start is None else start
        stop = self.stop if stop is None else stop
        if start < self.start or stop > self.stop:
            raise ValueError(f"The days [{start}, {stop}) lie outside {self}")
        counts = []
        for name, days in self.words.items():
            range_mask = sum(
                1 << bit for bit, day in enumerate(days) if start <= day < stop
            )
            if range_mask:
                counts.append(F.bit_count(F.col(name).bitwiseAND(range_mask)))
        return coalesce_zero(total(counts)).cast("long")

    def as_text(self) -> Column:
        """Format the mask as a chronological bit string: 1 for each day that is set, else 0."""
        bit_strings = (
            F.lpad(F.bin(name), len(days), "0") for name, days in self.words.items()
        )
        return F.concat(*map(F.reverse, bit_strings))

    def count_pooled(self) -> Column:
        """Build an aggregate that counts the days in the union of a group's masks."""
        return total(F.bit_count(F.bit_or(name)) for name in self.words)

    def edges(self, masks: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per `day` on which coverage turns on (`step` 1) or off (`step` -1).

        Days outside the mask count as uncovered, so the steps of each mask sum to 0.
        """
        words = [*map(F.col, self.words), F.lit(0).cast("long")]
        word_structs = []
        for index, word in enumerate(words):
            carry = (
                F.shiftright(words[index - 1], DAYS_PER_WORD - 1) if index else F.lit(0)
            )
            prev_day_bits = F.shiftleft(word, 1).bitwiseOR(carry)
            word_structs.append(
                F.struct(
                    F.lit(self.start + index * DAYS_PER_WORD)
                    .cast("long")
                    .alias("first_day"),
                    word.alias("word"),
                    word.bitwiseXOR(prev_day_bits)
                    .bitwiseAND(_ALL_DAYS_MASK)
                    .alias("changes"),
                )
            )
        bit = F.col("bit")
        return (
            masks.select(*keys, F.inline(F.array(*word_structs)))
            .filter(F.col("changes") != 0)
            .withColumn(
                "bit", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WORD - 1)))
            )
            .filter(F.getbit("changes", bit) == 1)
            .select(
                *keys,
                (F.col("first_day") + bit).alias("day"),
                (F.getbit("word", bit).cast("int") * 2 - 1).alias("step"),
            )
        )
