"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.operators.frames import measure
from starmart.sources.folders import resolve_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet v2 pages use delta encoding, which stores ascending integers compactly.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, this defaults to a folder under the SQL warehouse directory. On a cluster that
    folder may not be visible to the executors, so the checkpoint directory must be configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A new scratch folder for intermediate tables.

    Storing a DataFrame truncates its lineage, freezes its rows and gives Spark accurate size
    statistics. When used as a context manager, the folder is deleted on exit; otherwise it is kept
    so results can be read later. ``dense`` trades CPU for better compression, which is worthwhile
    for large tables of keys.
    """

    def __init__(self, spark: SparkSession, label: str, dense: bool = False):
        self._spark = spark
        self._options = _COMPACT_WRITE_OPTIONS if dense else {}
        self._root = new_scratch_path(spark, label)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = resolve_path(self._spark, self._root)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{uuid.uuid4().hex}"
        df.write.options(**self._options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Store a DataFrame and collect aggregate metrics during the write."""
        df, get_metrics = measure(df, metrics)
        return self.store(df), get_metrics()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage so it can be reused without recomputation."""
    return ScratchSpace(df.sparkSession, label).store(df)
