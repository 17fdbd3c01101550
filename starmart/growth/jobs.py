"""Job that appends synthetic data to a copy of an extract."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.concurrency import map_concurrently
from starmart.functions.dates import local_now
from starmart.functions.rows import row_to_json, table_name
from starmart.growth.generate import append_synthetic_batches
from starmart.model import shop
from starmart.operators.frames import union_all
from starmart.sources.tables import shop_tables

_INVOICES_PER_BATCH = 1000


def grow_source_database(
    spark: SparkSession,
    source_dir: str,
    *,
    seed: int = 0,
    now: datetime | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Append related synthetic rows to a copy of all eleven tables, one batch per 1,000 invoices.

    Tables that already exist in the target are appended to. Returns the new rows as stored,
    excluding playlist entries, which have no ID of their own.
    """
    source = shop_tables(spark, source_dir)
    target = shop_tables(spark, target_dir)
    missing_tables = [name for name in shop.TABLES if name not in target]
    map_concurrently(
        spark, lambda name: target.replace(name, source[name]), missing_tables
    )
    num_batches = max(1, math.ceil(source["invoice"].count() / _INVOICES_PER_BATCH))

    def read_new_rows(name: str, ids: range) -> DataFrame:
        table = shop.TABLES[name]
        id_col = col(table.id_column)
        appended_df = target[name].where(id_col >= ids.start)
        return appended_df.select(
            table_name(table), id_col.alias("new_id"), row_to_json(table.columns)
        )

    new_ids = append_synthetic_batches(
        target, num_batches, seed, now or local_now(spark)
    )
    return union_all(read_new_rows(name, ids) for name, ids in new_ids.items())
