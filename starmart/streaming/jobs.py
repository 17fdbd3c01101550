"""Streaming jobs that process all available input files and then stop.

Each job resumes from the checkpoint in its ``target_dir``. For a long-running query, call
``start(..., every="1 minute")`` on the corresponding stream class instead.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.shop import INVOICE, INVOICE_LINE
from starmart.sources.tables import shop_tables, warehouse_tables
from starmart.streaming.deliveries import read_file_stream
from starmart.streaming.loads import DateStream, FactStream
from starmart.streaming.matching import InvoiceMatchStream
from starmart.streaming.revenue import GenreRevenueStream
from starmart.streaming.validation import LineAuditStream


def catch_up_fact(
    spark: SparkSession, lines_dir: str, *, source_dir: str, target_dir: str
) -> DataFrame:
    """Append new invoice lines to the warehouse fact table exactly once."""
    stream = FactStream(warehouse_tables(spark, target_dir))
    stream.prepare(shop_tables(spark, source_dir))
    stream.start(read_file_stream(spark, INVOICE_LINE, lines_dir)).awaitTermination()
    return stream.result()


def catch_up_dates(
    spark: SparkSession, invoices_dir: str, *, target_dir: str
) -> DataFrame:
    """Add the dates of new invoices to the date dimension and count invoices per day."""
    stream = DateStream(warehouse_tables(spark, target_dir))
    stream.start(read_file_stream(spark, INVOICE, invoices_dir)).awaitTermination()
    return stream.result()


def catch_up_genre_revenue(
    spark: SparkSession, lines_dir: str, *, source_dir: str, target_dir: str
) -> DataFrame:
    """Add new invoice lines to the daily revenue per genre."""
    stream = GenreRevenueStream(spark, target_dir)
    stream.prepare(shop_tables(spark, source_dir))
    stream.start(read_file_stream(spark, INVOICE_LINE, lines_dir)).awaitTermination()
    return stream.result()


def catch_up_invoice_match(
    spark: SparkSession, lines_dir: str, *, invoices_dir: str, target_dir: str
) -> DataFrame:
    """Match new invoices and invoice lines, and return the match status per invoice id."""
    stream = InvoiceMatchStream(spark, target_dir)
    invoices_df = read_file_stream(spark, INVOICE, invoices_dir)
    stream.start(
        invoices_df, read_file_stream(spark, INVOICE_LINE, lines_dir)
    ).awaitTermination()
    return stream.result()


def catch_up_line_audit(
    spark: SparkSession, lines_dir: str, *, source_dir: str, target_dir: str
) -> DataFrame:
    """Accept or quarantine new invoice lines and count them per validation verdict."""
    stream = LineAuditStream(spark, target_dir)
    stream.prepare(shop_tables(spark, source_dir))
    stream.start(read_file_stream(spark, INVOICE_LINE, lines_dir)).awaitTermination()
    return stream.result()
