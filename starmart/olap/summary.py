"""A quarterly summary of the cube, updated incrementally without rereading historical sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws, lit

from starmart.functions.numbers import money_sum_or_zero
from starmart.sources.scratch import ScratchSpace
from starmart.sources.versions import PartitionedVersionedTable

_QUARTER_COLUMNS = ["sale_year", "sale_quarter"]
CELL_COLUMNS = [*_QUARTER_COLUMNS, "genre_name", "artist_name"]


def open_summary(spark: SparkSession, folder: str) -> PartitionedVersionedTable:
    """Open the summary table stored in a folder. Call ``latest()`` to read its cells."""
    schema = """sale_year int, sale_quarter int, genre_name string, artist_name string,
        line_count bigint, total_amount decimal(20,2), last_batch int"""
    return PartitionedVersionedTable(spark, folder, schema, _QUARTER_COLUMNS)


def merge_batch(
    summary: PartitionedVersionedTable, batch_id: int, sales_df: DataFrame
) -> None:
    """Merge a batch of cube sales, which may span any dates, into the stored summary.

    Only the quarter partitions affected by the batch are read and written. The merge is idempotent
    and atomic: a redelivered batch is detected by its ID and skipped, and a failed merge leaves
    the previous version current. New batches must arrive in ascending ID order.
    """
    batch_df = sales_df.select(
        *CELL_COLUMNS,
        lit(1).alias("line_count"),
        "total_amount",
        lit(batch_id).alias("last_batch")
    )
    quarter_key = concat_ws("-", *_QUARTER_COLUMNS)

    def merge_cells(current_df: DataFrame) -> DataFrame:
        updates_df, metrics = scratch.store_measured(
            _aggregate_cells(batch_df), quarters=collect_set(quarter_key)
        )
        return _aggregate_cells(
            current_df.where(quarter_key.isin(*metrics["quarters"])).unionByName(
                updates_df
            )
        )

    with ScratchSpace(summary.spark, "summary") as scratch:
        summary.apply_once(batch_id, merge_cells)


def _aggregate_cells(df: DataFrame) -> DataFrame:
    return df.groupBy(*CELL_COLUMNS).agg(
        F.sum("line_count").alias("line_count"),
        money_sum_or_zero("total_amount").alias("total_amount"),
        F.max("last_batch").alias("last_batch"),
    )
