"""Normalization and denormalization of dimensions.

Surrogate keys are preserved, so existing facts stay valid. Results are written to a separate
directory because later loads still need the dimensions in their declared schema. The first column
of each table is its primary key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from starmart.operators.frames import require_columns
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import TableFolder, Tables

_KEY_SUFFIXES = ("_key", "_id")


def normalize_dimension(
    warehouse: Tables,
    dimension: str,
    columns: Sequence[str],
    new_table: str,
    target: TableFolder,
) -> None:
    """Move columns into a table of their distinct combinations, referenced by ``<new_table>_id``.

    The join is null-safe, so every row of the dimension gets an id.
    """
    target.require_apart_from(warehouse)
    members = warehouse[dimension]
    id_column = f"{new_table}_id"
    _validate_split(members, dimension, columns, new_table)

    members_with_struct = members.withColumn("_moved", struct(*columns)).drop(*columns)
    with ScratchSpace(target.spark, "combinations") as scratch:
        combinations = members.select(*columns).distinct().orderBy(*columns)
        numbered = number_rows(combinations, id_column, scratch=scratch).rows
        subdimension = target.replace(new_table, numbered.select(id_column, *columns))
    id_lookup = subdimension.select(struct(*columns).alias("_moved"), id_column)
    target.replace(
        dimension, lookup_join(members_with_struct, id_lookup, "_moved").drop("_moved")
    )


def denormalize_dimensions(
    warehouse: Tables, dimensions: Sequence[str], new_table: str, target: TableFolder
) -> DataFrame:
    """Write the result of ``join_dimensions`` to ``new_table`` and return it."""
    if new_table in dimensions:
        raise ValueError(f"{new_table} is one of the dimensions to combine")
    return target.replace(new_table, join_dimensions(warehouse, dimensions))


def join_dimensions(warehouse: Tables, dimensions: Sequence[str]) -> DataFrame:
    """Inner join a chain of dimensions on their keys, dropping unmatched rows.

    Each join key is unique on one side, so the joins cannot produce duplicates.
    """
    if len(dimensions) < 2:
        raise ValueError("name at least two dimensions to combine")
    joined = warehouse[dimensions[0]]
    primary_key = joined.columns[0]
    for name in dimensions[1:]:
        table = warehouse[name]
        key = table.columns[0]
        shared_columns = [
            column for column in table.columns if column in joined.columns
        ]
        if shared_columns == [key]:
            joined = lookup_join(joined, table, key, "inner")
        elif shared_columns == [primary_key]:
            joined, primary_key = lookup_join(table, joined, primary_key, "inner"), key
        elif shared_columns:
            conflicts = [
                column for column in shared_columns if column not in (key, primary_key)
            ] or shared_columns
            raise ValueError(
                f"columns of {name} clash with earlier ones: {', '.join(conflicts)}"
            )
        else:
            raise ValueError(f"{name} shares no key with the dimensions before it")
    return joined.select(primary_key, *(c for c in joined.columns if c != primary_key))


def _validate_split(
    members: DataFrame, dimension: str, columns: Sequence[str], new_table: str
) -> None:
    if len(members.columns) <= 2:
        raise ValueError(f"{dimension} has too few columns to be split")
    if not columns or len(set(columns)) < len(columns):
        raise ValueError("name each column to move once")
    require_columns(members, columns, dimension)
    keys = [
        name
        for name in columns
        if name.endswith(_KEY_SUFFIXES) or name == members.columns[0]
    ]
    if keys:
        raise ValueError(f"key columns cannot be moved: {', '.join(keys)}")
    if new_table == dimension or f"{new_table}_id" in members.columns:
        raise ValueError(f"the name {new_table} is taken")
