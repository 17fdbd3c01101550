"""Jobs that repair and cleanse an extract."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from starmart.cleansing import cleanse, repair, widths
from starmart.concurrency import map_concurrently, run_concurrently
from starmart.functions.dates import local_now
from starmart.functions.numbers import null_to_zero, whole_number
from starmart.model import shop
from starmart.model.spec import Table
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import output_tables, shop_tables

logger = logging.getLogger(__name__)


def cleanse_source_database(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Write all tables deduplicated by key, with standardized text and no invalid or orphan rows.

    Returns per-table counts of removed rows, broken down by reason, and of modified rows.
    """
    source = shop_tables(spark, source_dir)
    target = shop_tables(spark, target_dir)
    return cleanse.cleanse_database(source, list(shop.TABLES.values()), target)


def cleanse_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate customers, standardize their text and drop those that reference an unknown rep."""
    return cleanse.cleanse_table(shop_tables(spark, source_dir), shop.CUSTOMER)


def cleanse_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate tracks, trim their names and drop out-of-range and orphan rows."""
    return cleanse.cleanse_table(shop_tables(spark, source_dir), shop.TRACK)


def quarantine_invoice_lines(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Quarantine the invoice lines that cleansing rejects, each with its rejection reason.

    Valid lines are written to ``kept_lines`` and rejected lines to ``quarantined_lines``.
    """
    target = output_tables(spark, target_dir)
    with ScratchSpace(spark, "judged-lines") as scratch:
        flagged_df = scratch.store(
            cleanse.judge(shop_tables(spark, source_dir), shop.INVOICE_LINE)
        )
        _, quarantined_df = run_concurrently(
            spark,
            lambda: target.replace(
                "kept_lines", flagged_df.where("reason is null").drop("reason")
            ),
            lambda: target.replace(
                "quarantined_lines", flagged_df.where("reason is not null")
            ),
        )
    return quarantined_df


def repair_source_database(
    spark: SparkSession,
    source_dir: str,
    *,
    now: datetime | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Merge duplicate artists, genres, media types and playlists, and clamp future invoice dates.

    Returns the number of rows read, written and changed for each of the eight output tables.
    """
    source = shop_tables(spark, source_dir)
    target = shop_tables(spark, target_dir)
    _, summary_df = repair.repair_database(source, target, now or local_now(spark))
    return summary_df


def map_redundant_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map the ID of each duplicate record to the canonical ID that a merge would keep."""
    tables = [table for table in shop.TABLES.values() if table.value_columns]
    return repair.find_redundant_ids(shop_tables(spark, source_dir), tables)


def merge_duplicate_playlists(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Merge playlists with the same name, then remap and deduplicate their playlist-track pairs."""
    source = shop_tables(spark, source_dir)
    target = output_tables(spark, target_dir)
    target.require_apart_from(source)
    merged_df = repair.merge_duplicate_rows(source["playlist"], shop.PLAYLIST)
    remapped_df = repair.remap_foreign_keys(
        source, shop.PLAYLIST_TRACK, [shop.PLAYLIST]
    ).drop("rows_changed")
    playlists_df, playlist_tracks_df = run_concurrently(
        spark,
        lambda: target.replace("playlist", merged_df),
        lambda: target.replace("playlist_track", remapped_df),
    )
    joined_df = lookup_join(playlist_tracks_df, playlists_df, "playlist_id")
    return joined_df.select("playlist_id", "track_id", "playlist_name", "source_rows")


def clamp_future_invoice_dates(
    spark: SparkSession, source_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Set invoice dates that lie in the future to now, and log how many there are."""
    invoices_df = shop_tables(spark, source_dir)["invoice"]
    now = now or local_now(spark)
    clamped_df = repair.clamp_future_dates(invoices_df, "invoice_date", now)
    logger.info(
        "%d invoice dates are set to %s", clamped_df.where("was_clamped").count(), now
    )
    return clamped_df


def fit_text_to_widths(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Write the tables with text truncated to the declared widths and list every truncated value."""
    source = shop_tables(spark, source_dir)
    target = shop_tables(spark, target_dir)
    target.require_apart_from(source)
    tables = [
        table for table in shop.TABLES.values() if widths.get_column_widths(table)
    ]

    def write_table(table: Table) -> DataFrame:
        df = source[table.name]
        target.replace(table.name, widths.truncate_text_columns(df, table))
        return widths.find_truncated_values(df, table)

    return union_all(map_concurrently(spark, write_table, tables))


def coerce_numeric_text(
    spark: SparkSession,
    source_dir: str,
    *,
    table: str = "invoice",
    column: str = "billing_postal_code",
) -> DataFrame:
    """Parse the codes in a text column as integers, returning null for non-numeric values.

    Each distinct code is parsed once. Logs the number of rows whose parsed value is null.
    """
    code_counts_df = (
        shop_tables(spark, source_dir)[table]
        .groupBy(col(column).alias("raw_code"))
        .count()
    )
    parsed_df = code_counts_df.select(
        "raw_code",
        whole_number(col("raw_code")).alias("numeric_code"),
        col("count").alias("row_count"),
    )
    null_rows = null_to_zero(F.sum(when(isnull("numeric_code"), col("row_count"))))
    stored_df, metrics = ScratchSpace(spark, "codes").store_measured(
        parsed_df, null_rows=null_rows
    )
    logger.info(
        "%d rows of %s.%s are null as numbers", metrics["null_rows"], table, column
    )
    return stored_df
