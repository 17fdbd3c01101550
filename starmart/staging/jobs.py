"""Jobs that standardise the text columns of a source extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.rows import row_id_columns
from starmart.functions.text import tidy
from starmart.model import shop
from starmart.model.spec import Table
from starmart.operators.frames import union_all
from starmart.quality.profile import exact_statistics
from starmart.sources.tables import shop_tables
from starmart.staging.stage import stage_database, stage_table


def stage_source_database(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the nine staging tables and return per-column statistics and change counts."""
    staging = shop_tables(spark, target_dir)
    changes_df = stage_database(
        shop_tables(spark, source_dir), shop.SALES_TABLES, staging
    )
    stats_df = exact_statistics(staging, shop.SALES_TABLES)
    return stats_df.join(changes_df, ["table_name", "column_name"]).select(
        "table_name",
        "column_name",
        "row_count",
        "values_changed",
        "null_count",
        "distinct_count",
    )


def stage_catalog_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw and staged names of artists, albums, genres and media types."""
    source = shop_tables(spark, source_dir)
    return union_all(
        source[table.name].select(
            *row_id_columns(table),
            col(name).alias("raw_name"),
            tidy(col(name)).alias("staged_name"),
        )
        for table in (shop.ARTIST, shop.ALBUM, shop.GENRE, shop.MEDIA_TYPE)
        for name in table.tidied
    )


def stage_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return tracks with standardised track and composer names."""
    return _read_and_stage(spark, source_dir, shop.TRACK)


def stage_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return employees with standardised names, titles and addresses, and validated emails."""
    return _read_and_stage(spark, source_dir, shop.EMPLOYEE)


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with standardised names, companies and addresses, and validated emails."""
    return _read_and_stage(spark, source_dir, shop.CUSTOMER)


def stage_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoices with standardised billing addresses."""
    return _read_and_stage(spark, source_dir, shop.INVOICE)


def _read_and_stage(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    return stage_table(shop_tables(spark, source_dir)[table.name], table)
