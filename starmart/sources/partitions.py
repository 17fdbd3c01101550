"""Crash-safe partition swaps that never lose or duplicate rows.

Each rewrite has its own folder next to the table, ``_rewrites/<table>/<id>``. Replacement
partitions are staged in ``new``. Each swap takes two renames: the live partition moves to ``old``,
where it is kept as a backup, and the staged partition moves into the table. A partition present in
both ``old`` and ``new`` was interrupted between the renames, and ``recover_partition_swaps``
completes its swap. The file system must support atomic folder renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from starmart.sources import folders

# The placeholder Spark uses for a null value in a partition folder name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionStats(NamedTuple):
    """The number of data files in a partition, and their total size in bytes."""

    files: int
    size: int


def partition_name(column: str, value: int | None) -> str:
    return f"{column}={_NULL_PARTITION_VALUE if value is None else value}"


def get_partition_stats(
    spark: SparkSession, table_path: str
) -> dict[int | None, PartitionStats]:
    """Return the file count and size of each partition, without reading file contents.

    The table must be partitioned by a single integer column.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(table_path)
    )
    partition_value = regexp_extract("path", r"=([^/=]*)/[^/]*$", 1).try_cast("int")
    stats_df = files_df.groupBy(partition_value).agg(F.count("*"), F.sum("length"))
    return {
        value: PartitionStats(count, size) for value, count, size in stats_df.collect()
    }


def swap_partitions(
    spark: SparkSession,
    table_path: str,
    partitions: Sequence[str],
    write_staging: Callable[[str], None],
) -> str:
    """Replace the named partitions with those ``write_staging`` writes to the path it is given.

    If staging fails, the table is unchanged. Returns the backup path of the replaced partitions.
    """
    rewrite_path = f"{_rewrites_path(table_path)}/{uuid.uuid4().hex}"
    staging_path = f"{rewrite_path}/new"
    backup_path = f"{rewrite_path}/old"
    try:
        write_staging(staging_path)
    except Exception:
        fs, hadoop_path = folders.resolve_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    for name in partitions:
        folders.move(spark, f"{table_path}/{name}", f"{backup_path}/{name}")
        folders.move(spark, f"{staging_path}/{name}", f"{table_path}/{name}")
    return backup_path


def recover_partition_swaps(spark: SparkSession, table_path: str) -> None:
    """Complete interrupted swaps whose original partition has already been moved to backup.

    Other staged partitions are left alone, as the table may have gained rows since they were staged.
    """
    for staged_path in folders.glob_paths(
        spark, _rewrites_path(table_path), "*/new/*=*"
    ):
        rewrite_path, _, name = staged_path.rsplit("/", 2)
        if folders.exists(spark, f"{rewrite_path}/old/{name}"):
            folders.move(spark, staged_path, f"{table_path}/{name}")


def _rewrites_path(table_path: str) -> str:
    parent, _, table_dir = table_path.rpartition("/")
    return f"{parent}/_rewrites/{table_dir.removesuffix('.parquet')}"
