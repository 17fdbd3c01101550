"""What a table declares about itself.

Parquet files carry no keys, widths or business rules, so these live in plain values that the
audits, the cleansing and the loads all read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
FRACTION = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column. ``width`` is the longest text it should hold, in code points."""

    name: str
    data_type: DataType
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values should be ids of a parent table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class RangeRule:
    """A number that must not be negative. ``reason`` labels the rows that break the rule."""

    column: str
    reason: str
    allow_zero: bool


@dataclass(frozen=True, eq=False)
class Table:
    """A table with its keys and the rules that apply to its values.

    Attributes:
        key: The primary key. Extracts may repeat it.
        immutable: Rows are never edited, so rows that share a key are plain copies.
        partition_by: Columns by which the stored table is split into folders.
        ranges: Rules whose violation makes cleansing remove a row, in order of precedence.
        trimmed: Columns that cleansing strips of outer spaces.
        spellings: Per column, the variants that cleansing replaces and their standard forms.
        tidied: Columns that staging puts into title case.
        emails: Columns that staging validates as email addresses.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    immutable: bool = False
    partition_by: tuple[str, ...] = ()
    ranges: tuple[RangeRule, ...] = ()
    trimmed: tuple[str, ...] = ()
    spellings: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    tidied: tuple[str, ...] = ()
    emails: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [item.name for item in self.fields]

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def required_columns(self) -> list[str]:
        return [
            item.name for item in self.fields if item.required or item.name in self.key
        ]

    @property
    def parent_keys(self) -> list[ForeignKey]:
        """The foreign keys that point to other tables."""
        return [link for link in self.foreign_keys if link.parent != self.name]

    @property
    def schema(self) -> StructType:
        """Every column is nullable, because extracts break their declarations."""
        return StructType(
            [StructField(item.name, item.data_type) for item in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def columns_of_type(self, *data_types: DataType) -> list[str]:
        return [item.name for item in self.fields if item.data_type in data_types]


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables into generations, so that each comes after those of its parents given."""
    waiting = list(tables)
    generations = []
    while waiting:
        names = {table.name for table in waiting}
        ready = [
            table
            for table in waiting
            if names.isdisjoint(link.parent for link in table.parent_keys)
        ]
        if not ready:
            raise ValueError(f"foreign keys form a cycle among {sorted(names)}")
        generations.append(ready)
        waiting = [table for table in waiting if table not in ready]
    return generations
