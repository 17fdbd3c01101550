"""Shared helpers for corpus operators: text cleanup, hashing, deduplication and prefix sums."""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.functions.numbers import null_to_zero
from starmart.llm.ragged import lengths_to_offsets
from starmart.llm.tasks import ship_library
from starmart.sources.scratch import ScratchSpace, materialize

_BROADCAST_BYTES = 32 << 20


def sanitize_text(column: str) -> Column:
    """Cast to string, mapping null to empty and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash. A 64-bit hash would likely collide at ten billion distinct values."""
    seeds = {"high": 1, "low": 2}
    return struct(
        *(xxhash64(lit(seed), *columns).alias(name) for name, seed in seeds.items())
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per id, ordering by all columns left to right, ascending with nulls last.

    Rows with a null id are dropped only if they are exact duplicates. Duplicate detection reads
    only the id column, so a table with unique ids is not shuffled.
    """
    key = col(id_column)
    id_counts = df.groupBy(key.alias("id")).count()
    duplicate_ids = materialize(
        id_counts.where("count > 1").select("id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return df
    join_condition = df[id_column].eqNullSafe(duplicate_ids["id"])
    duplicates_df = df.join(duplicate_ids, join_condition, "left_semi").select(
        struct("*").alias("row")
    )
    row = col("row")
    id_window = Window.partitionBy(row[id_column], when(row[id_column].isNull(), row))
    ordered_window = id_window.orderBy(
        *(row[name].asc_nulls_last() for name in df.columns)
    )
    deduped_df = duplicates_df.withColumn(
        "place", row_number().over(ordered_window)
    ).where("place = 1")
    return df.join(duplicate_ids, join_condition, "left_anti").union(
        deduped_df.select("row.*")
    )


def materialize_for_join(
    df: DataFrame, scratch: ScratchSpace, row_bytes: Column | int = 16
) -> DataFrame:
    """Materialize one side of a join, broadcasting it if small to avoid shuffling the other side.

    The size is measured during the write. Above the broadcast threshold, no join hint is added.
    """
    stored_df, metrics = scratch.store_measured(
        df, size=null_to_zero(F.sum(lit(row_bytes)))
    )
    return broadcast(stored_df) if metrics["size"] <= _BROADCAST_BYTES else stored_df


def add_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    amount: str,
    column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` as ``column``. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and summed within each partition. Only one total per
    partition is collected to the driver.
    """
    ship_library(df.sparkSession)
    schema = df.withColumn(column, col(amount).cast("bigint")).schema
    summed_df = df.orderBy(*order_by).mapInArrow(
        partial(_prefix_sum_partition, amount, column), schema
    )
    stored_df = scratch.store(summed_df.withColumn("range", spark_partition_id()))
    totals = dict(stored_df.groupBy("range").sum(amount).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = from_json(
        lit(json.dumps(list(accumulate(preceding_totals, initial=0)))), "array<bigint>"
    )
    return stored_df.withColumn(column, col(column) + get(offsets, "range")).drop(
        "range"
    )


def _prefix_sum_partition(
    amount: str, column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        prefix_sums = running_total + lengths_to_offsets(batch[amount].to_numpy())
        running_total = prefix_sums[-1]
        yield batch.append_column(column, pa.array(prefix_sums[:-1]))
