"""CSV and JSON readers and writers that round-trip data losslessly."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from starmart.functions.rows import JSON_OPTIONS

# Standard CSV. Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(frame: DataFrame, folder: str, mode: str = "error") -> None:
    """Write a folder of CSV files, with nulls as empty fields and empty strings as ``""``.

    Every file has a header, and an empty DataFrame still produces one file.
    """
    writer = frame.write.mode(mode).options(**_CSV_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        folder, lineSep="\n"
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files, failing on a header or record that does not match the schema.

    Strings may contain line breaks, so files with string columns are not splittable and each is
    read by a single task. Deliver large tables as multiple files. Files without string columns are
    split across tasks.
    """
    read_schema = StructType(
        [
            StructField(field.name, StringType()) if _is_decimal(field) else field
            for field in schema
        ]
    )
    # Spark also reads a quoted empty field as null unless nullValue is a string that never occurs.
    null_sentinel = uuid.uuid4().hex
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        read_schema,
        lineSep=line_sep,
        multiLine=any(field.dataType == StringType() for field in schema),
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
    table_name = folder.rstrip("/").rsplit("/", 1)[-1]
    return raw_df.withColumns(
        {
            field.name: _parse_exact_decimal(table_name, field)
            for field in schema
            if _is_decimal(field)
        }
    )


def write_json(frame: DataFrame, folder: str, mode: str = "error") -> None:
    """Write a folder of JSON Lines files, including null fields."""
    frame.write.mode(mode).options(**JSON_OPTIONS).json(folder)


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON records, failing on any that does not match the schema."""
    return spark.read.json(folder, schema, mode="FAILFAST")


def _is_decimal(field: StructField) -> bool:
    return isinstance(field.dataType, DecimalType)


def _parse_exact_decimal(table_name: str, field: StructField) -> Column:
    """Parse a decimal strictly, as Spark's CSV parser would drop commas and round excess digits."""
    raw_value = col(field.name)
    decimal_type = field.dataType
    pattern = rf"\A[+-]?[0-9]*+(\.[0-9]{{0,{decimal_type.scale}}}0*+)?\z"
    parsed_value = when(raw_value.rlike(pattern), raw_value.try_cast(decimal_type))
    error_message = concat(
        lit(f"{table_name}.{field.name} does not fit {decimal_type.simpleString()}: "),
        raw_value,
    )
    return when(
        raw_value.isNotNull(), coalesce(parsed_value, raise_error(error_message))
    )
