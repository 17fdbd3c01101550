"""Pseudo-random column values that depend only on a seed, a label and the row ID."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    date_from_unix_date,
    initcap,
    lit,
    pmod,
    substring,
    unix_date,
    xxhash64,
)

from starmart.model.spec import MONEY, TIMESTAMP

# All two-letter syllables used in synthetic words, concatenated into one string.
_SYLLABLES = "".join(
    consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"
)


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Value generator for one column, deterministic across task retries and any partitioning."""

    seed: int
    label: str
    row_id: str

    def part(self, name: object) -> RandomColumnGenerator:
        """Derive an independent generator for one component of the value."""
        return replace(self, label=f"{self.label}.{name}")

    def integer(self, min_value: Column | int, max_value: Column | int) -> Column:
        row_hash = xxhash64(lit(f"{self.seed}.{self.label}"), self.row_id)
        return pmod(row_hash, max_value - min_value + 1) + min_value

    def money(self, min_value: float, max_value: float) -> Column:
        return (
            self.integer(round(100 * min_value), round(100 * max_value)) / 100
        ).cast(MONEY)

    def day(self, now: Column, min_years_ago: int, max_years_ago: int) -> Column:
        """Generate a midnight timestamp strictly between the given numbers of years before ``now``."""
        first_day = unix_date(add_months(now, -12 * max_years_ago)) + 1
        last_day = unix_date(add_months(now, -12 * min_years_ago)) - 1
        return date_from_unix_date(self.integer(first_day, last_day).cast("int")).cast(
            TIMESTAMP
        )

    def word(self) -> Column:
        """Generate a synthetic lowercase word of three syllables."""
        indices = (self.part(n).integer(0, len(_SYLLABLES) // 2 - 1) for n in range(3))
        return concat(
            *(substring(lit(_SYLLABLES), 2 * index + 1, 2) for index in indices)
        )

    def name(self, num_words: int = 1) -> Column:
        """Generate a name of ``num_words`` capitalized synthetic words."""
        return initcap(concat_ws(" ", *(self.part(n).word() for n in range(num_words))))
