"""Row-level text cleaning for the staging layer. No rows are dropped and no shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, equal_null

from starmart.concurrency import map_concurrently
from starmart.functions.text import tidy, valid_email
from starmart.model.spec import Table
from starmart.operators.frames import records_frame
from starmart.sources.tables import TableFolder, Tables


def stage_table(df: DataFrame, table: Table) -> DataFrame:
    """Standardise names and validate emails, keeping all rows and columns."""
    return df.withColumns(_build_staging_columns(table))


def stage_database(
    source: Tables, tables: Sequence[Table], target: TableFolder
) -> DataFrame:
    """Create or replace the staging tables and return the number of changed values per column."""
    target.require_apart_from(source)

    def write_table(table: Table) -> list[dict]:
        staged_columns = _build_staging_columns(table)
        raw_columns = {f"raw_{name}": col(name) for name in staged_columns}
        change_metrics = {
            name: count_if(~equal_null(name, f"raw_{name}")) for name in staged_columns
        }
        staged_df = source[table.name].withColumns({**raw_columns, **staged_columns})
        change_counts = target.replace_measured(table.name, staged_df, change_metrics)
        return [
            {
                "table_name": table.name,
                "column_name": name,
                "values_changed": change_counts.get(name, 0),
            }
            for name in table.columns
        ]

    return records_frame(
        target.spark,
        (
            record
            for records in map_concurrently(target.spark, write_table, tables)
            for record in records
        ),
        "table_name string, column_name string, values_changed bigint",
    )


def _build_staging_columns(table: Table) -> dict[str, Column]:
    return {
        **{name: tidy(col(name)) for name in table.tidied},
        **{name: valid_email(col(name)) for name in table.emails},
    }
