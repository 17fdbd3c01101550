"""Ingestion jobs that load the shop's source data into an extract for downstream jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.model import shop
from starmart.quality.profile import exact_statistics
from starmart.sources.database import Database
from starmart.sources.ingest import extract_tables, ingest_csv
from starmart.sources.tables import shop_tables


def ingest_csv_extract(
    spark: SparkSession,
    extract_dir: str,
    *,
    crlf: bool = False,
    target_dir: str | None = None,
) -> DataFrame:
    """Recreate the eleven typed tables from one CSV folder per table, leaving values unchanged.

    Returns statistics for every stored column, for reconciliation with the source system.
    """
    target = shop_tables(spark, target_dir)
    tables = list(shop.TABLES.values())
    ingest_csv(extract_dir, tables, target, "\r\n" if crlf else "\n")
    return exact_statistics(target, tables)


def extract_database(
    spark: SparkSession,
    url: str,
    *,
    options: Mapping[str, str] | None = None,
    connections: int = 8,
    target_dir: str | None = None,
) -> DataFrame:
    """Extract the eleven tables over JDBC and return statistics for every stored column."""
    target = shop_tables(spark, target_dir)
    tables = list(shop.TABLES.values())
    extract_tables(Database(url, options or {}, connections), tables, target)
    return exact_statistics(target, tables)
