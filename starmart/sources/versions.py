"""Versioned tables that write each change to a numbered folder, isolating failed writes."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from starmart.functions.numbers import null_to_zero
from starmart.operators.frames import conform_to_schema, empty_frame
from starmart.operators.joins import filter_by_keys
from starmart.sources import folders

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedTable:
    """A table stored in ``<root>/version=<n>`` folders. Only committed versions are read.

    A version holds either a full snapshot (read it with ``latest``), appended rows (``all_rows``)
    or changed rows (``current``). The table is empty until the first version is written. Writing
    an existing version number overwrites that version, so retried writes are idempotent.

    If ``keep_versions`` is set, applying a batch retains only that many of the versions applied by
    this instance. Versions from earlier runs are never deleted.
    """

    partition_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("keep at least one version")
        self._keep, self._applied_here = keep_versions, []
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        markers = folders.glob_paths(self.spark, self.root, "version=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the given version, defaulting to the next version number."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        writer = conform_to_schema(df, self.schema, self.root).write.option(
            _MARK_SUCCESS_KEY, "true"
        )
        writer.mode("overwrite").partitionBy(*self.partition_by).parquet(
            self._path(version)
        )

    def apply_once(
        self, batch_id: int, update: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write ``update(latest)`` as version ``batch_id``, unless the batch is already applied."""
        applied_ids = self.versions()
        if batch_id in applied_ids:
            return
        if applied_ids and batch_id < applied_ids[-1]:
            raise ValueError(f"batch {batch_id} cannot follow batch {applied_ids[-1]}")
        self.write(update(self.latest()), batch_id)
        self._applied_here.append(batch_id)
        if self._keep and len(self._applied_here) > self._keep:
            file_system, oldest_path = folders.resolve_path(
                self.spark, self._path(self._applied_here.pop(0))
            )
            file_system.delete(oldest_path, True)

    def add_once(
        self, batch_id: int, increments_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Idempotently add a batch to the running totals of all non-key columns, with nulls as 0."""
        sums = [
            null_to_zero(F.sum(name)).alias(name)
            for name in self.schema.names
            if name not in key
        ]
        self.apply_once(
            batch_id,
            lambda totals_df: totals_df.unionByName(increments_df)
            .groupBy(*key)
            .agg(*sums),
        )

    def latest(self) -> DataFrame:
        """Return the rows of the latest version."""
        return self._read(self.versions()[-1:])

    def all_rows(self) -> DataFrame:
        """Return the rows of all versions."""
        return self._read(self.versions())

    def current(self, key: Sequence[str], among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally only for the keys present in ``among``."""
        versions = self.versions()
        if not versions:
            return self._read(versions)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        versioned_df = reader.parquet(*map(self._path, versions))
        if among is not None:
            versioned_df = filter_by_keys(versioned_df, among, *key)
        latest_row = max_by(struct(*self.schema.names), "version").alias("newest")
        return versioned_df.groupBy(*key).agg(latest_row).select("newest.*")

    def _read(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, versions))

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"


class PartitionedVersionedTable(VersionedTable):
    """A versioned table in which each version holds only the partitions it overwrites."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_by: Sequence[str]
    ):
        super().__init__(spark, root, schema)
        self.partition_by = partition_by

    def latest(self) -> DataFrame:
        """Read each partition from the latest committed version that contains it."""
        committed_versions = set(self.versions())
        latest_by_partition = {}
        pattern = "/".join(f"{name}=*" for name in ("version", *self.partition_by))
        for path in folders.glob_paths(self.spark, self.root, pattern):
            version_dir, *partition = path.split("/")[-1 - len(self.partition_by) :]
            if (
                version := int(version_dir.removeprefix("version="))
            ) in committed_versions:
                candidate = version, path
                latest_by_partition[tuple(partition)] = max(
                    candidate, latest_by_partition.get(tuple(partition), candidate)
                )
        if not latest_by_partition:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(
            *(path for _, path in latest_by_partition.values())
        ).select(*self.schema.names)
