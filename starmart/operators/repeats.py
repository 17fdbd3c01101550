"""Duplicate detection for tables whose values are mostly unique."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.operators.frames import is_large, estimate_task_count
from starmart.operators.joins import BROADCAST_IDS
from starmart.sources.scratch import ScratchSpace

# A key is considered hot at roughly 100,000 rows or more.
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 100

_DUPLICATE_FLAG_COLUMN = "_may_repeat"


def repeated(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated combination of column values with its ``row_count``."""
    candidates = prefilter_duplicate_keys(frame.select(*columns), columns)
    return (
        candidates.groupBy(*columns)
        .agg(count("*").alias("row_count"))
        .where("row_count > 1")
    )


def repeated_texts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``repeated``, for long values: only rows with duplicate hashes are compared in full."""
    hashed = frame.withColumn("_hash", xxhash64(*columns))
    flagged = flag_duplicates(
        hashed, "_hash", ScratchSpace(frame.sparkSession, "repeated-hashes")
    )
    candidates = (
        flagged.where(_DUPLICATE_FLAG_COLUMN)
        if _DUPLICATE_FLAG_COLUMN in flagged.columns
        else frame
    )
    return repeated(candidates, columns)


def prefilter_duplicate_keys(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter a large table to rows with duplicate keys. Return a small table unchanged.

    Adaptive query execution sizes tasks by compressed bytes and would give each over ten million
    ids, so tasks are sized by row count here. Hot keys are detected by sampling and salted across
    several tasks. The sample affects only partitioning, never which rows are returned.
    """
    num_tasks = estimate_task_count(frame)
    if num_tasks <= 1:
        return frame
    keyed = frame.withColumn("_key", struct(*key))
    sample = keyed.select("_key").sample(_SAMPLE_FRACTION, seed=0)
    sample_counts = sample.groupBy("_key").agg(count("*").alias("_seen"))
    hot_keys = broadcast(sample_counts.where(col("_seen") >= _HOT_KEY_SAMPLE_THRESHOLD))
    salt = when(isnotnull("_seen"), spark_partition_id()).alias("_share")
    salted = keyed.join(hot_keys, "_key", "left").select(*frame.columns, salt)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    shuffled = salted.repartition(max(num_tasks, parallelism), *key, "_share")
    counted = shuffled.withColumn(
        "_rows", count("*").over(Window.partitionBy(*key, "_share"))
    )
    return counted.where("_rows > 1 or _share is not null").select(*frame.columns)


def flag_duplicates(
    frame: DataFrame, id_column: str, scratch: ScratchSpace
) -> DataFrame:
    """Flag rows with a duplicate or null id, so ``resolve_duplicates`` shuffles only those rows.

    Detection shuffles only the ids. The table is returned without the flag if it is small or has
    too many duplicate ids to broadcast.
    """
    if not is_large(frame):
        return frame
    duplicate_ids = repeated(frame, [id_column]).select(
        id_column, lit(True).alias(_DUPLICATE_FLAG_COLUMN)
    )
    duplicate_ids, metrics = scratch.store_measured(duplicate_ids, size=count("*"))
    if metrics["size"] > BROADCAST_IDS:
        return frame
    flag = (isnotnull(_DUPLICATE_FLAG_COLUMN) | isnull(id_column)).alias(
        _DUPLICATE_FLAG_COLUMN
    )
    return frame.join(broadcast(duplicate_ids), id_column, "left").select(
        *frame.columns, flag
    )


def resolve_duplicates(
    frame: DataFrame, dedupe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep one row per id using ``dedupe``. Rows found unique by ``flag_duplicates`` bypass it."""
    if _DUPLICATE_FLAG_COLUMN not in frame.columns:
        return dedupe(frame)
    deduped = dedupe(frame.where(_DUPLICATE_FLAG_COLUMN).drop(_DUPLICATE_FLAG_COLUMN))
    return (
        frame.where(~col(_DUPLICATE_FLAG_COLUMN))
        .select(*deduped.columns)
        .unionByName(deduped)
    )
