"""Small helpers for reshaping and combining DataFrames."""

import json
import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

# Target rows per task. Sorting or hashing this many takes a few hundred MB at most.
TASK_ROWS = 1_000_000

_EXPAND_CHUNK_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name in a balanced tree, since each union reanalyses its whole plan."""
    dfs = list(dfs)
    middle = len(dfs) // 2
    if not middle:
        return dfs[0]
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise a ``ValueError`` listing all missing columns, if there are any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{label} lacks the columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    require_columns(df, schema.names, label)
    types = {f"`{field.name}`": field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(f"cast({name} as {dtype}) as {name}" for name, dtype in types.items())
    )


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by the given columns into ``spark.sql.shuffle.partitions`` partitions.

    Use this before exploding rows: adaptive query execution (AQE) would otherwise coalesce
    partitions based on their current size and leave too few tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)


def estimate_task_count(table: DataFrame) -> int:
    """Estimate the task count at ``TASK_ROWS`` each. Counting a stored table reads no columns."""
    return math.ceil(table.count() / TASK_ROWS)


def is_large(table: DataFrame) -> bool:
    return estimate_task_count(table) > 1


def repeat_rows(df: DataFrame, count: str, index_column: str) -> DataFrame:
    """Repeat each row by the value of its ``count`` column, adding a zero-based ``index_column``.

    Each index range is first split into chunks and repartitioned, so a huge count causes neither
    a huge array nor a straggler task.
    """
    last = col(count).cast("bigint") - 1
    starts = explode(sequence(lit(0), greatest(last, lit(0)), lit(_EXPAND_CHUNK_SIZE)))
    chunks = spread(
        df.where(last >= 0).withColumn(index_column, starts), *df.columns, index_column
    )
    end = least(col(index_column) + _EXPAND_CHUNK_SIZE - 1, last)
    return chunks.withColumn(index_column, explode(sequence(index_column, end)))


def measure(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the DataFrame with observed metrics, and a function to read them after an action.

    Attach metrics after the last shuffle: only in the final stage does Spark count a retried task
    exactly once.
    """
    if not metrics:
        return df, dict
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *aliased_metrics), lambda: observation.get


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, counting duplicates and ignoring order.

    Compares row counts and sums of 64-bit row hashes, which avoids shuffling the rows.
    """
    # xxhash64 skips nulls, so without null flags a value swapped with an adjacent null is missed.
    hash_inputs = [expr for name in left.columns for expr in (isnull(name), col(name))]
    row_hash = xxhash64(*hash_inputs).cast("decimal(20,0)").alias("hash")
    signed_hashes = union_all(
        df.select(lit(sign).alias("sign"), row_hash)
        for sign, df in ((1, left), (-1, right))
    )
    return not any(
        signed_hashes.agg(F.sum("sign"), F.sum(col("sign") * col("hash"))).first()
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0, 0, numPartitions=1).select(*null_columns)


def records_frame(
    spark: SparkSession, records: Iterable[Mapping], columns: str
) -> DataFrame:
    """Build a DataFrame from a few records, such as run metrics, without starting Python workers.

    ``columns`` is a DDL schema string, such as ``"table_name string, row_count bigint"``.
    """
    records_json = lit(json.dumps(list(records), default=str))
    rows = inline(
        from_json(records_json, f"array<struct<{columns}>>", {"mode": "FAILFAST"})
    )
    return spark.range(0, 1, numPartitions=1).select(rows)
