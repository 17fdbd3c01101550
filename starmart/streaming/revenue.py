"""Daily revenue per genre, updated incrementally from a stream of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starmart.concurrency import run_concurrently
from starmart.model.shop import INVOICE_LINE
from starmart.operators.joins import filter_by_keys
from starmart.plans.star import SourceStar, join_sales
from starmart.sources.tables import Tables, output_tables
from starmart.sources.versions import VersionedTable
from starmart.streaming.deliveries import (
    get_first_seen_rows,
    start_foreach_batch,
    with_delivery_counts,
)

_CELL_COLUMNS = ["sale_date", "genre_name"]
_TOTALS_SCHEMA = (
    "sale_date date, genre_name string, line_count bigint, total_amount decimal(20,2)"
)


class GenreRevenueStream:
    """Adds each line exactly once to the total for its date and genre, however late it arrives."""

    def __init__(
        self, spark: SparkSession, output_dir: str, keep_versions: int | None = None
    ):
        self._folder = output_dir
        self._lookups = output_tables(spark, output_dir)
        self._totals = VersionedTable(
            spark, f"{output_dir}/totals", _TOTALS_SCHEMA, keep_versions
        )

    def prepare(self, source: Tables) -> None:
        """Write the invoice date and track genre lookups for the micro-batches."""
        star = SourceStar(source)
        run_concurrently(
            self._lookups.spark,
            lambda: self._lookups.replace("orders", star.orders(*_CELL_COLUMNS)),
            lambda: self._lookups.replace("tracks", star.tracks(*_CELL_COLUMNS)),
        )

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Call ``prepare`` first."""
        orders_df = self._lookups["orders"]
        tracks_df = self._lookups["tracks"]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_lines_df = get_first_seen_rows(batch_df, INVOICE_LINE.key)
            sold_tracks_df = filter_by_keys(tracks_df, batch_df, "track_id")
            sales_df = join_sales(
                new_lines_df,
                orders_df,
                sold_tracks_df,
                [*_CELL_COLUMNS, "total_amount"],
            )
            self._totals.add_once(
                batch_id, sales_df.withColumn("line_count", lit(1)), _CELL_COLUMNS
            )

        return start_foreach_batch(
            with_delivery_counts(lines_df, INVOICE_LINE.key),
            process_batch,
            self._folder,
            every,
        )

    def result(self) -> DataFrame:
        """Return the running line count and revenue per date and genre."""
        return self._totals.latest()
