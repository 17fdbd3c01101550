"""Read and write a folder of Parquet tables, such as an extract, staging area or warehouse."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.concurrency import map_concurrently
from starmart.model import shop, star
from starmart.model.spec import Table
from starmart.operators.frames import conform_to_schema, empty_frame, measure
from starmart.sources import files, folders, partitions
from starmart.sources.scratch import new_scratch_path

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class TableFolder(Mapping[str, DataFrame]):
    """A lazy mapping from table name to the DataFrame stored at ``<root>/<name>.parquet``.

    Declared tables are read and written with their declared schema, and opening one fails if a
    column is missing. All folders share the same layout, so any job's output can be the next job's
    source. Interrupted partition swaps are recovered before a table is read or written.
    """

    def __init__(self, spark: SparkSession, root: str, declared: Iterable[Table] = ()):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.declared = {table.name: table for table in declared}

    def __getitem__(self, name: str) -> DataFrame:
        partitions.recover_partition_swaps(self.spark, self.path(name))
        table = self.declared.get(name)
        if table is None:
            return self.spark.read.parquet(self.path(name))
        require_stored_columns(self.spark, self.path(name), table)
        df = self.spark.read.schema(table.schema).parquet(self.path(name))
        return df.select(*table.columns) if table.partition_by else df

    def __contains__(self, name: object) -> bool:
        return folders.exists(self.spark, self.path(str(name)))

    def __iter__(self) -> Iterator[str]:
        paths = folders.glob_paths(self.spark, self.root, f"*{_SUFFIX}")
        return (path.rsplit("/", 1)[-1].removesuffix(_SUFFIX) for path in paths)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{_SUFFIX}"

    def checked(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Open tables eagerly, failing if any is missing, is not Parquet or lacks a declared column."""

        def open_table(table: Table) -> tuple[str, DataFrame]:
            if table.name not in self:
                raise FileNotFoundError(
                    f"table {table.name} is missing from {self.root}"
                )
            return table.name, self[table.name]

        return dict(map_concurrently(self.spark, open_table, tables))

    def require_apart_from(self, source: Tables) -> None:
        """Raise if this folder is also the job's source, as writing would destroy the input."""
        if isinstance(source, TableFolder) and folders.is_same_path(
            self.spark, self.root, source.root
        ):
            raise ValueError(f"{self.root} cannot be both source and target")

    def append(
        self, name: str, df: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> dict:
        """Append rows to a table, creating it if needed, and return metrics for the written rows."""
        df, get_metrics = measure(df, metrics or {})
        self._write(name, df, "append")
        return get_metrics()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with a DataFrame and return the stored table."""
        self._write(name, df, "overwrite")
        if name in self.declared:
            return self[name]
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_measured(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column],
        row_filter: Column | None = None,
    ) -> dict:
        """Overwrite a table and return aggregate metrics collected during the write.

        With ``row_filter``, only matching rows are written, but the metrics still cover all rows.
        """
        df, get_metrics = measure(df, metrics)
        self._write(
            name, df if row_filter is None else df.where(row_filter), "overwrite"
        )
        return get_metrics()

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the export ``<root>/<name>.csv`` and read it back."""
        path = f"{self.root}/{name}.csv"
        files.write_csv(df, path, "overwrite")
        return files.read_csv(self.spark, path, df.schema)

    def export_json(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the export ``<root>/<name>.json`` and read it back."""
        path = f"{self.root}/{name}.json"
        files.write_json(df, path, "overwrite")
        return files.read_json(self.spark, path, df.schema)

    def ensure(self, name: str) -> None:
        """Create a declared table if it does not exist, preserving any existing rows."""
        if name not in self:
            self._write(
                name, empty_frame(self.spark, self.declared[name].schema), "ignore"
            )

    def recreate(self, name: str) -> None:
        """Recreate a declared table as an empty table."""
        self._write(
            name, empty_frame(self.spark, self.declared[name].schema), "overwrite"
        )

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        partitions.recover_partition_swaps(self.spark, self.path(name))
        table = self.declared.get(name)
        writer = conform_to_schema(df, table.schema, name).write if table else df.write
        if table and table.partition_by:
            writer = writer.partitionBy(*table.partition_by)
        # Use a random attempt id: a shared one would also commit a killed write's completed tasks.
        writer = writer.option(_ATTEMPT_ID_KEY, secrets.randbits(31))
        writer.option("partitionOverwriteMode", "static").mode(mode).parquet(
            self.path(name)
        )


def require_stored_columns(spark: SparkSession, path: str, table: Table) -> None:
    """Raise if a table's files lack declared columns, which Spark would silently read as nulls."""
    stored_columns = folders.read_parquet_columns(spark, path)
    if stored_columns is not None:
        available_columns = {*map(str.lower, stored_columns), *table.partition_by}
        if missing_columns := [
            name for name in table.columns if name not in available_columns
        ]:
            raise ValueError(
                f"{table.name} lacks the columns: {', '.join(missing_columns)}"
            )


def shop_tables(spark: SparkSession, folder: str | None = None) -> TableFolder:
    """Return the shop tables in ``folder``, defaulting to a new, empty scratch folder."""
    declared = (*shop.TABLES.values(), *shop.NEXT_EXTRACT_TABLES.values())
    return TableFolder(spark, folder or new_scratch_path(spark, "shop"), declared)


def warehouse_tables(spark: SparkSession, folder: str | None = None) -> TableFolder:
    """Return the star schema tables in ``folder``, defaulting to a new, empty scratch folder."""
    declared = (*star.TABLES.values(), *star.PLAYLIST_TABLES)
    return TableFolder(spark, folder or new_scratch_path(spark, "warehouse"), declared)


def output_tables(spark: SparkSession, folder: str | None = None) -> TableFolder:
    """Return an output folder for tables of any schema, defaulting to a new scratch folder."""
    return TableFolder(spark, folder or new_scratch_path(spark, "output"))
