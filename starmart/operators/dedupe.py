"""Deduplicate rows by key and map duplicate records to a canonical ID."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number, struct

from starmart.model.spec import Table
from starmart.operators.joins import lookup_join
from starmart.operators.repeats import resolve_duplicates


def deduplicate_by_key(
    df: DataFrame, table: Table, columns: Iterable[str] | None = None
) -> DataFrame:
    """Keep the first row per key, sorting columns left to right, nulls last, text by code point.

    Nothing indicates which version of a duplicate key is newer, so all jobs use this deterministic
    tie-break. ``columns`` restricts the result to the key and those columns. Columns further right
    cannot affect the result and are never read. Spark keeps one row per key and task before the
    shuffle, so a heavily duplicated key costs no more than any other. After ``flag_duplicates``,
    only rows with duplicate keys are shuffled.
    """
    requested_columns = set(table.columns if columns is None else columns)
    value_columns = [name for name in table.value_columns if name in requested_columns]
    if table.immutable or not value_columns:
        return resolve_duplicates(
            df, lambda rows_df: rows_df.select(*table.key, *value_columns).distinct()
        )
    sort_columns = table.value_columns[
        : table.value_columns.index(value_columns[-1]) + 1
    ]
    window = Window.partitionBy(*table.key).orderBy(*map(asc_nulls_last, sort_columns))

    def keep_first_row(rows_df: DataFrame) -> DataFrame:
        ranked_df = rows_df.select(
            *table.key, *value_columns, row_number().over(window).alias("_place")
        )
        return ranked_df.where("_place = 1").drop("_place")

    return resolve_duplicates(df, keep_first_row)


def map_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Map the IDs of rows that match on all other columns to the lowest ID in their group.

    Input rows must be distinct, and the comparison is null-safe. The result has the shared
    ``content`` as a struct, ``old_id``, ``kept_id`` and ``group_size``. Groups are aggregated and
    joined back because a window would process each group in a single task.
    """
    content = struct(*(name for name in df.columns if name != id_column))
    content_df = df.select(content.alias("content"), col(id_column).alias("old_id"))
    duplicate_groups_df = (
        content_df.groupBy("content")
        .agg(F.min("old_id").alias("kept_id"), count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return lookup_join(content_df, duplicate_groups_df, "content", "inner").where(
        "old_id != kept_id"
    )
