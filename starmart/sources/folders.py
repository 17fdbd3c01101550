"""Path and folder utilities for any Hadoop-compatible file system."""

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths or URIs resolve to the same fully qualified path."""
    resolved = (resolve_path(spark, first), resolve_path(spark, second))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern. Empty if the folder is missing."""
    escaped_folder = re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder)
    fs, glob_path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to an unused path. This is a no-op if it has already been moved."""
    (fs, source_path), (_, target_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        fs.rename(source_path, target_path)
    if fs.exists(source_path) or not fs.exists(target_path):
        raise OSError(f"cannot move {source} to {target}")


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of one Parquet file at or under a path, or ``None`` if none exists.

    Reads a single footer directly, because schema inference would launch a Spark job.
    """
    fs, hadoop_path = resolve_path(spark, path)
    stack = [fs.getFileStatus(hadoop_path)] if fs.exists(hadoop_path) else []
    while stack and stack[-1].isDirectory():
        statuses = fs.listStatusIterator(stack.pop().getPath())
        while statuses.hasNext() and not (stack and stack[-1].isFile()):
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                stack.append(status)
    if not stack:
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromStatus(stack[-1], fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        schema = reader.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
