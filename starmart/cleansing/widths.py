"""Truncate text to the declared column widths, which a relational target would enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, length, lit, struct, when

from starmart.functions.rows import any_of, row_id_columns
from starmart.functions.text import fit
from starmart.model.spec import Table


def get_column_widths(table: Table) -> dict[str, int]:
    return {
        field.name: field.width for field in table.fields if field.width is not None
    }


def truncate_text_columns(df: DataFrame, table: Table) -> DataFrame:
    """Truncate each text column to its declared width, preserving all rows."""
    widths = get_column_widths(table)
    return df.withColumns(
        {name: fit(col(name), width) for name, width in widths.items()}
    )


def find_truncated_values(df: DataFrame, table: Table) -> DataFrame:
    """Return each value ``truncate_text_columns`` shortens, with its original length and new text."""
    exceeds_width = {
        name: length(name) > width for name, width in get_column_widths(table).items()
    }
    truncations = [
        when(
            exceeds_width[name],
            struct(
                lit(name).alias("column_name"),
                length(name).alias("raw_length"),
                fit(col(name), width).alias("fitted_text"),
            ),
        )
        for name, width in get_column_widths(table).items()
    ]
    affected_df = df.where(any_of(exceeds_width.values()))
    exploded_df = affected_df.select(
        *row_id_columns(table), explode(array(*truncations)).alias("cut")
    )
    return exploded_df.where("cut is not null").select("table_name", "row_id", "cut.*")
