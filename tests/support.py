"""Helpers for building small test tables and comparing results with reference SQL."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.crosscheck import crosscheck_sql, with_shared_views
from starmart.model import shop
from starmart.model.spec import TIMESTAMP, Table

ALL_TABLES = {
    table.name: table
    for table in (*shop.TABLES.values(), *shop.NEXT_EXTRACT_TABLES.values())
}

# Map DuckDB type names to their Spark equivalents where the two differ.
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from mappings or positional rows, filling omitted columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: Table | str, rows: Iterable
) -> DataFrame:
    struct = schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    return spark.createDataFrame(_arrow_table(struct, rows), struct)


def write_rows(path: Path, table: Table, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table.schema, rows), path)


def write_extract(folder: Path, rows_by_table: Mapping[str, Iterable]) -> str:
    """Write all source tables; those missing from ``rows_by_table`` are written empty."""
    for name, table in ALL_TABLES.items():
        write_rows(folder / f"{name}.parquet", table, rows_by_table.get(name, []))
    return str(folder)


def read_raw_rows(folder: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_stored_rows(folder: str | Path, table_name: str) -> list[tuple]:
    """Read a Parquet table as sorted tuples, without using Spark."""
    return sort_rows(row.values() for row in read_raw_rows(folder, table_name))


def parse_row(text: str, table: Table) -> dict:
    """Parse a JSON row into the Python types that a Parquet reader returns."""
    row = json.loads(text, parse_float=Decimal)
    timestamp_columns = [name for name in table.columns_of_type(TIMESTAMP) if row[name]]
    return {
        **row,
        **{name: datetime.fromisoformat(row[name]) for name in timestamp_columns},
    }


def plain_tidy(text: str | None) -> str | None:
    return text.strip().title() if text else None


def plain_email(text: str | None) -> str | None:
    address = (text or "").strip().lower()
    user, domain, *_ = f"{address}@".split("@")
    return address if user and "." in domain[1:-1] else None


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().rsplit("\n+- == Initial Plan ==", 1)[0]


def nulls_last(row: Sequence) -> list[tuple]:
    return [(value is None, 0 if value is None else value) for value in row]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=nulls_last)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(folder: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        rows = connection.execute(statement).fetchall()
        dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in connection.description
        ]
    return [(name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes], rows


def query_rows(folder: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared views, such as ``sales``."""
    return run_sql(folder, with_shared_views(query))[1]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality, comparing floats within a tolerance and all other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, job, folder: str, surrogate_key: str | None = None
) -> None:
    """Assert that a job's result has the same columns, types and rows as its reference SQL.

    If given, ``surrogate_key`` names a column that the SQL omits. It must number the rows
    from 1 without gaps.
    """
    expected_dtypes, expected_rows = run_sql(folder, crosscheck_sql(job))
    if surrogate_key:
        assert collect_sorted_rows(result_df, surrogate_key) == [
            (n,) for n in range(1, len(expected_rows) + 1)
        ]
        result_df = result_df.drop(surrogate_key)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
