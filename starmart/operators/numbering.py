"""Global row numbers and ranks, computed without moving all rows to a single partition."""

import json
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, column: str, *, after: int = 0, scratch: ScratchSpace | None = None
) -> NumberedRows:
    """Assign consecutive row numbers from ``after + 1``, following the input's sort order, if any.

    Each row is materialized with its partition id and offset. Its number is derived from that
    offset plus the sizes of all preceding partitions, so only one count per partition is collected.
    Materializing the offsets keeps the numbers stable across task retries and repeated reads.
    """
    scratch = scratch or ScratchSpace(df.sparkSession, "numbered")
    partition_id = shiftright(column, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(column).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    indexed_df, metrics = scratch.store_measured(
        df.withColumn(column, monotonically_increasing_id()),
        size=count("*"),
        last_partition=F.max(partition_id),
    )
    preceding_ids = range(metrics["last_partition"] or 0)
    sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if preceding_ids
        else {}
    )
    starts = list(
        accumulate((sizes.get(index, 0) for index in preceding_ids), initial=after + 1)
    )
    start = get(from_json(lit(json.dumps(starts)), "array<bigint>"), partition_id)
    return NumberedRows(
        indexed_df.withColumn(column, start + row_offset), metrics["size"]
    )


def rank_descending(
    df: DataFrame, measure: str, unique_key: str, column: str
) -> DataFrame:
    """Rank rows by a non-null measure in descending order, with ties handled as in SQL ``RANK``.

    Using the unique key as a secondary sort key spreads a large tie across several partitions.
    """
    numbered_df = number_rows(df.orderBy(desc(measure), unique_key), column).rows
    ranks = numbered_df.groupBy(measure).agg(F.min(column).alias(column))
    return lookup_join(numbered_df.drop(column), ranks, measure).select(
        *df.columns, column
    )
