"""Streaming loads into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from starmart.concurrency import run_concurrently
from starmart.functions.dates import date_parts
from starmart.model import star
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import TableFolder, Tables, output_tables
from starmart.sources.versions import VersionedTable
from starmart.streaming.deliveries import (
    get_first_seen_rows,
    start_foreach_batch,
    with_delivery_counts,
)
from starmart.warehouse import load

_DAILY_COUNTS_SCHEMA = "sale_date date, invoice_count bigint"


class FactStream:
    """Appends incoming invoice lines to the fact table exactly once.

    Lines are deduplicated against the fact table itself, so the stream is stateless, can take
    over from batch loads, and is idempotent when a micro-batch is replayed.
    """

    def __init__(self, warehouse: TableFolder):
        self._warehouse = warehouse
        self._folder = f"{warehouse.root}/fact_stream"
        self._lookups = output_tables(warehouse.spark, self._folder)

    def prepare(self, source: Tables) -> None:
        """Load the dimensions and write the invoice and track key lookups for the micro-batches."""
        warehouse = self._warehouse
        with ScratchSpace(warehouse.spark, "load") as scratch:
            source = load.flag_source_duplicates(source, scratch)
            load.load_dimensions(source, warehouse, star.DIMENSIONS)
            warehouse.ensure(star.FACT.name)
            key_maps = {
                dim: load.read_key_map(warehouse, dim) for dim in star.FACT_DIMENSIONS
            }
            orders_df, tracks_df = load.build_fact_lookups(source, key_maps)
            run_concurrently(
                warehouse.spark,
                lambda: self._lookups.replace("orders", orders_df),
                lambda: self._lookups.replace("tracks", tracks_df),
            )

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Call ``prepare`` first."""
        orders_df, tracks_df = self._lookups["orders"], self._lookups["tracks"]
        fact_count = load.get_stored_count(self._warehouse, star.FACT)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            nonlocal fact_count
            fact_count = load.insert_new_sales(
                self._warehouse, fact_count, batch_df, orders_df, tracks_df
            )

        return start_foreach_batch(lines_df, process_batch, self._folder, every)

    def result(self) -> DataFrame:
        return self._warehouse[star.FACT.name].select(*star.FACT_COLUMNS)


class DateStream:
    """Adds the dates of incoming invoices to the date dimension and counts invoices per day."""

    def __init__(self, warehouse: TableFolder, keep_versions: int | None = None):
        self._warehouse = warehouse
        self._folder = f"{warehouse.root}/date_stream"
        self._counts = VersionedTable(
            warehouse.spark,
            f"{self._folder}/counts",
            _DAILY_COUNTS_SCHEMA,
            keep_versions,
        )

    def start(self, invoices_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Each distinct (invoice id, sale date) pair is counted once."""
        dates_df = invoices_df.select(
            "invoice_id", to_date("invoice_date").alias("sale_date")
        ).dropna()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = get_first_seen_rows(batch_df, dates_df.columns)
            daily_counts_df = new_df.groupBy("sale_date").agg(
                count("*").alias("invoice_count")
            )
            members_df = daily_counts_df.withColumns(date_parts(col("sale_date")))
            load.insert_new_members(self._warehouse, star.DATE, members_df)
            self._counts.add_once(batch_id, daily_counts_df, ["sale_date"])

        return start_foreach_batch(
            with_delivery_counts(dates_df, dates_df.columns),
            process_batch,
            self._folder,
            every,
        )

    def result(self) -> DataFrame:
        """Return the dates seen so far with their surrogate keys, date parts and invoice counts."""
        self._warehouse.ensure(star.DATE.table.name)
        return self._warehouse[star.DATE.table.name].join(
            self._counts.latest(), "sale_date"
        )
