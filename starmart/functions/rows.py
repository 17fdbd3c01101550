"""Row-level expressions for tables with a declared schema."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from starmart.model.spec import ID, TEXT, RangeRule, Table

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = [when(condition, label) for label, condition in cases]
    return coalesce(*labels, lit(otherwise).cast(TEXT))


def breaks(rule: RangeRule) -> Column:
    """Return whether a row violates the range rule, or null if the value is null."""
    value = col(rule.column)
    return value < 0 if rule.allow_zero else value <= 0


def table_name(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def row_id_columns(table: Table) -> list[Column]:
    """Return the table name and row ID columns, aliased consistently across all tables."""
    return [table_name(table), col(table.id_column).alias("row_id")]


def row_key_columns(table: Table) -> list[Column]:
    """Return ``row_id_columns`` plus the second column of a composite key as ``second_id``."""
    second_id = col(table.key[1]) if len(table.key) > 1 else lit(None).cast(ID)
    return [*row_id_columns(table), second_id.alias("second_id")]


def row_to_json(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), JSON_OPTIONS).alias("row_json")
