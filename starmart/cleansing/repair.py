"""Repair source data by merging duplicate records and clamping future dates to the current time.

Unlike cleansing, repair never drops sales or tracks.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    xxhash64,
)

from starmart.concurrency import map_concurrently
from starmart.functions.dates import clamp_timestamp, to_local_timestamp
from starmart.functions.numbers import null_to_zero
from starmart.functions.rows import any_of, row_id_columns, row_to_json
from starmart.model import shop
from starmart.model.spec import Table
from starmart.operators.dedupe import deduplicate_by_key, map_duplicate_ids
from starmart.operators.frames import records_frame, union_all
from starmart.operators.joins import lookup_join
from starmart.quality.profile import row_counts
from starmart.sources.scratch import materialize
from starmart.sources.tables import TableFolder, Tables

# Tables in which rows that differ only by ID represent the same entity.
MERGED_TABLES = (shop.ARTIST, shop.GENRE, shop.MEDIA_TYPE, shop.PLAYLIST)


def find_redundant_ids(source: Tables, tables: Sequence[Table]) -> DataFrame:
    """Map each duplicate ID to the canonical ID that a merge would keep, across all given tables.

    Duplicates are rare, so a first pass finds the content hashes shared by multiple IDs. Only
    those candidate rows are then grouped and compared in full.
    """

    def with_digest(df: DataFrame, table: Table) -> DataFrame:
        return df.withColumn("digest", xxhash64(*table.value_columns))

    digests_df = union_all(
        with_digest(source[table.name], table).select("digest", *row_id_columns(table))
        for table in tables
    )
    digest_flags_df = digests_df.groupBy("digest").agg(
        (F.min("row_id") != F.max("row_id")).alias("shared")
    )
    shared_digests_df = materialize(
        digest_flags_df.where("shared").select("digest"), "shared-digests"
    )

    def find_candidates(table: Table) -> DataFrame:
        hashed_df = with_digest(deduplicate_by_key(source[table.name], table), table)
        candidates_df = lookup_join(hashed_df, shared_digests_df, "digest", "semi")
        return candidates_df.select(
            *row_id_columns(table), row_to_json(table.value_columns)
        )

    id_mapping_df = map_duplicate_ids(
        materialize(union_all(map(find_candidates, tables)), "contents"), "row_id"
    )
    return id_mapping_df.select("content.table_name", "old_id", "kept_id", "group_size")


def merge_duplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate rows by their value columns, keeping the lowest ID in each group."""
    grouped = deduplicate_by_key(df, table).groupBy(*table.value_columns)
    return grouped.agg(F.min(table.id_column).alias(table.id_column)).select(
        *table.columns
    )


def remap_foreign_keys(
    source: Tables, child_table: Table, merged_tables: Sequence[Table]
) -> DataFrame:
    """Remap a table's foreign keys to the canonical IDs of its merged parent tables.

    Each output row includes the number of source rows it represents (``source_rows``) and how many
    of them changed (``rows_changed``). If a remapped foreign key is part of the primary key, rows
    that now share a key are merged; otherwise all rows are preserved.
    """
    parents_by_name = {table.name: table for table in merged_tables}
    foreign_keys = [
        fk for fk in child_table.foreign_keys if fk.parent in parents_by_name
    ]
    df = source[child_table.name].withColumn("changed", lit(False))
    for fk in foreign_keys:
        parent = parents_by_name[fk.parent]
        id_mapping_df = map_duplicate_ids(
            deduplicate_by_key(source[parent.name], parent), parent.id_column
        )
        id_mapping_df = id_mapping_df.select(col("old_id").alias(fk.column), "kept_id")
        updates = {
            fk.column: coalesce("kept_id", fk.column),
            "changed": col("changed") | isnotnull("kept_id"),
        }
        df = (
            lookup_join(df, id_mapping_df, fk.column)
            .withColumns(updates)
            .drop("kept_id")
        )
    if any(fk.column in child_table.key for fk in foreign_keys):
        return df.groupBy(*child_table.columns).agg(
            count("*").alias("source_rows"), count_if("changed").alias("rows_changed")
        )
    return df.select(
        *child_table.columns,
        lit(1).cast("bigint").alias("source_rows"),
        col("changed").cast("bigint").alias("rows_changed"),
    )


def clamp_future_dates(df: DataFrame, column: str, now: datetime | None) -> DataFrame:
    """Clamp future timestamps to ``now`` and flag the affected rows in ``was_clamped``."""
    timestamp = col(column)
    upper_bound = to_local_timestamp(now)
    return df.withColumns(
        {
            column: clamp_timestamp(timestamp, upper_bound),
            "was_clamped": any_of([timestamp > upper_bound]),
        }
    )


def repair_database(
    source: Tables, target: TableFolder, now: datetime | None
) -> tuple[Tables, DataFrame]:
    """Repair the affected tables and write them to ``target``.

    Returns the repaired database, which falls back to the source for unaffected tables, and a
    summary of the rows read, written and changed per output table.
    """
    target.require_apart_from(source)
    merged_names = {table.name for table in MERGED_TABLES}
    child_tables = [
        table
        for table in shop.TABLES.values()
        if any(fk.parent in merged_names for fk in table.foreign_keys)
    ]

    def repair_table(table: Table) -> DataFrame:
        if table in child_tables:
            return remap_foreign_keys(source, table, MERGED_TABLES)
        if table in MERGED_TABLES:
            return merge_duplicate_rows(source[table.name], table).withColumn(
                "rows_changed", lit(0)
            )
        invoices_df = clamp_future_dates(source[table.name], "invoice_date", now)
        return invoices_df.withColumn("rows_changed", col("was_clamped").cast("bigint"))

    def write_table(table: Table) -> dict:
        metrics = {"rows_changed": null_to_zero(F.sum("rows_changed"))}
        counts = target.replace_measured(table.name, repair_table(table), metrics)
        return {"table_name": table.name, **counts}

    tables = [*MERGED_TABLES, *child_tables, shop.INVOICE]
    records = map_concurrently(target.spark, write_table, tables)
    summary_df = (
        row_counts(source, tables, "rows_in")
        .join(row_counts(target, tables, "rows_out"), "table_name")
        .join(
            records_frame(
                target.spark, records, "table_name string, rows_changed bigint"
            ),
            "table_name",
        )
    )
    return (
        ChainMap({table.name: target[table.name] for table in tables}, source),
        summary_df,
    )
