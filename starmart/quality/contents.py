"""Profile arbitrary stored tables without relying on column names or a declared schema."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from starmart.concurrency import map_concurrently
from starmart.functions.rows import JSON_OPTIONS
from starmart.operators.frames import records_frame, union_all
from starmart.sources.folders import read_parquet_columns
from starmart.sources.partitions import recover_partition_swaps
from starmart.sources.tables import TableFolder, Tables

_PROFILE_SCHEMA = (
    "table_name string, column_name string, column_position int, data_type string,"
    " row_count bigint, null_count bigint, longest_text int, is_candidate_key boolean"
)
_COLUMN_KEY = ["table_name", "column_position"]


def open_stored_tables(
    folder: TableFolder, names: Sequence[str] = (), prefix: str = ""
) -> Tables:
    """Open the named tables, or all tables in the folder, filtered by name prefix.

    Schemas are inferred from the files. The declared schema is used only when a table has no data
    files, as with an empty partitioned table. No table is skipped: a missing or non-Parquet table
    raises an error that names it.
    """
    selected_names = [
        name for name in dict.fromkeys(names or list(folder)) if name.startswith(prefix)
    ]
    if not selected_names:
        raise ValueError(
            f"{folder.root} holds no table whose name starts with {prefix!r}"
        )

    def open_table(name: str) -> DataFrame:
        if name not in folder:
            raise FileNotFoundError(f"table {name} is missing from {folder.root}")
        recover_partition_swaps(folder.spark, folder.path(name))
        try:
            if (
                name in folder.declared
                and read_parquet_columns(folder.spark, folder.path(name)) is None
            ):
                return folder[name]
            reader = folder.spark.read.options(
                mergeSchema=True, ignoreCorruptFiles=False
            )
            return reader.parquet(folder.path(name))
        except (PySparkException, Py4JJavaError) as error:
            raise ValueError(
                f"table {name} in {folder.root} cannot be read as Parquet"
            ) from error

    return dict(
        zip(selected_names, map_concurrently(folder.spark, open_table, selected_names))
    )


def profile_tables(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each column's type, row and null counts, max string length and candidate key flag.

    A candidate key is non-empty, non-null and unique. Strings are compared exactly, NaN equals NaN,
    and -0.0 equals 0.0. A first scan rules out columns with nulls and integer columns whose range
    is smaller than the row count. Only the rest are checked for duplicates, using one shuffle per
    data type.
    """
    profiles = list(
        chain(
            *map_concurrently(
                spark, lambda name: _profile_columns(name, tables[name]), tables
            )
        )
    )
    profile_df = records_frame(spark, profiles, _PROFILE_SCHEMA)
    candidates_by_type = defaultdict(lambda: defaultdict(list))
    for profile in profiles:
        if profile["is_candidate_key"]:
            candidates_by_type[profile["data_type"]][profile["table_name"]].append(
                profile["column_position"]
            )
    if not candidates_by_type:
        return profile_df
    non_unique_df = union_all(
        _find_columns_with_duplicates(tables, positions)
        for positions in candidates_by_type.values()
    )
    flagged_df = profile_df.join(
        non_unique_df.withColumn("repeats", lit(True)), _COLUMN_KEY, "left"
    )
    is_key = col("is_candidate_key") & isnull("repeats")
    return flagged_df.withColumn("is_candidate_key", is_key).select(*profile_df.columns)


def sample_tables(tables: Tables, size: int = 5) -> DataFrame:
    """Sample each table as JSON, taking the lowest row hashes so storage order has no effect."""

    def sample_table(name: str, df: DataFrame) -> DataFrame:
        row = struct(*map(_quoted_column, df.schema)).alias("row")
        hashed_df = df.select(
            xxhash64(*map(_to_hashable, df.schema)).alias("hash"), row
        )
        row_json = to_json("row", JSON_OPTIONS).alias("row_json")
        return (
            hashed_df.orderBy("hash")
            .limit(size)
            .select(lit(name).alias("table_name"), row_json)
        )

    return union_all(sample_table(name, df) for name, df in tables.items())


def _profile_columns(table_name: str, df: DataFrame) -> list[dict]:
    """Profile columns in one scan. ``is_candidate_key`` is provisional until checked for duplicates."""

    def build_stats(item: StructField) -> Column:
        column = _quoted_column(item)
        row_count = count("*")
        is_candidate = (row_count > 0) & (count(column) == row_count)
        if isinstance(item.dataType, IntegralType):
            is_candidate &= (
                F.max(column).cast("decimal(20,0)") - F.min(column) + 1 >= row_count
            )
        is_string = isinstance(item.dataType, StringType)
        return struct(
            row_count.alias("row_count"),
            (row_count - count(column)).alias("null_count"),
            (F.max(length(column)) if is_string else lit(None)).alias("longest_text"),
            is_candidate.alias("is_candidate_key"),
        )

    [column_stats] = df.agg(array(*map(build_stats, df.schema))).first()
    return [
        {
            "table_name": table_name,
            "column_name": item.name,
            "column_position": position,
            "data_type": item.dataType.simpleString(),
            **stats.asDict(),
        }
        for position, (item, stats) in enumerate(zip(df.schema, column_stats), 1)
    ]


def _find_columns_with_duplicates(
    tables: Tables, positions_by_table: dict[str, list[int]]
) -> DataFrame:
    """Return which of the given columns contain duplicates. All must have the same data type."""

    def unpivot_columns(name: str) -> DataFrame:
        fields = tables[name].schema
        entries = (
            struct(
                lit(pos).alias("column_position"),
                _to_comparable(fields[pos - 1]).alias("value"),
            )
            for pos in positions_by_table[name]
        )
        return tables[name].select(
            lit(name).alias("table_name"), inline(array(*entries))
        )

    counts_df = (
        union_all(map(unpivot_columns, positions_by_table))
        .groupBy(*_COLUMN_KEY, "value")
        .count()
    )
    return counts_df.where("count > 1").select(*_COLUMN_KEY).distinct()


def _quoted_column(item: StructField) -> Column:
    return col(f"`{item.name.replace('`', '``')}`")


def _to_comparable(item: StructField) -> Column:
    """Prepare a column for exact grouping: drop string collations and cast variants to strings."""
    needs_cast = (
        isinstance(item.dataType, StringType) or '"variant"' in item.dataType.json()
    )
    return _quoted_column(item).cast("string") if needs_cast else _quoted_column(item)


def _to_hashable(item: StructField) -> Column:
    """Prepare a column for hashing. Spark cannot hash maps, so they are cast to strings."""
    return (
        _quoted_column(item).cast("string")
        if '"map"' in item.dataType.json()
        else _to_comparable(item)
    )
