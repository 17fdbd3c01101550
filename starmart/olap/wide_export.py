"""Export the whole cube as CSV, with a row per day and a column per genre, media type and artist.

By default all columns go in one sheet. A large catalogue yields more columns than any reader
supports, so the caller can split them, sorted by name, into sheets of a given width. Every sheet
has a row for each day of the cube, in ``sheet=<n>/year=<year>/*.csv``. Each file contains a header
and a sorted range of at most 31 days; file names do not indicate order. Each column header is a
JSON array of its three names, since names may contain any delimiter. Empty cells are written as 0.

Zeros and repeated headers make up nearly all of a wide export, so one that exceeds the spreadsheet
column limit is written as ``*.csv.gz``, unless the caller specifies another compression.

Cell values and headers are first concatenated within blocks of columns, and lines are built from
those blocks. Zeros before a block's first or after its last populated cell are not shuffled; they
are generated as the lines are written.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    from_json,
    get,
    inline,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from starmart.functions.numbers import money_sum_or_zero, null_to_zero
from starmart.model.spec import MONEY_TOTAL
from starmart.olap.cube import CALENDAR_COLUMNS, CATALOG_COLUMNS
from starmart.operators.frames import repeat_rows, spread
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import TableFolder

# The lines are already formatted as CSV, so the writer must pass them through unchanged.
_RAW_CSV_OPTIONS = {"sep": "\x1f", "quote": "", "ignoreTrailingWhiteSpace": "false"}
# A header is about as large as a month of rows, so shorter ranges would barely reduce task time.
_DAYS_PER_FILE = 31
_COLUMNS_PER_BLOCK = 1024
_MAX_SPREADSHEET_COLUMNS = 16_384


def export_wide(
    cube_df: DataFrame,
    target: TableFolder,
    sheet_width: int | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Create or replace the ``sales_cube.csv`` export from the stored cube.

    Returns a daily summary of the files: column count, populated cell count and total amount.
    """
    export_dir = f"{target.root}/sales_cube.csv"
    cube_df = cube_df.select(
        *CALENDAR_COLUMNS, array(*CATALOG_COLUMNS).alias("names"), "total_amount"
    )
    with ScratchSpace(target.spark, "wide-columns") as scratch:
        sorted_names_df = cube_df.select("names").distinct().orderBy("names")
        column_map_df, column_count = number_rows(
            sorted_names_df, "column_no", after=-1, scratch=scratch
        )
        sheet_width = sheet_width or max(column_count, 1)
        column_map_df = column_map_df.selectExpr(
            "names",
            f"column_no div {sheet_width:d} as sheet",
            f"int(column_no % {sheet_width:d}) as place",
        )
        rows_df = _build_csv_rows(
            cube_df, column_map_df, math.ceil(column_count / sheet_width)
        )
        width = least(lit(sheet_width), column_count - col("sheet") * sheet_width)
        padded_line = concat(
            "text", repeat(lit(",0"), (width - 1 - col("last")).cast("int"))
        )
        lines_df = rows_df.select("sheet", "year", padded_line.alias("line"))
        writer = lines_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        # Only a year's last range is short, so a task with several starts a new file at each header.
        writer = writer.option("maxRecordsPerFile", _DAYS_PER_FILE + 1)
        exceeds_column_limit = (
            len(CALENDAR_COLUMNS) + column_count > _MAX_SPREADSHEET_COLUMNS
        )
        writer = writer.option(
            "compression", compression or ("gzip" if exceeds_column_limit else "none")
        )
        writer.partitionBy("sheet", "year").options(**_RAW_CSV_OPTIONS).csv(export_dir)
    return _summarise_export(target.spark, export_dir)


def _build_csv_rows(
    cube_df: DataFrame, column_map_df: DataFrame, sheet_count: int
) -> DataFrame:
    """Build the sorted rows of all files, as ``text`` up to the ``last`` populated position.

    Header rows have a null day, so they sort first within their ``range`` of days.
    """
    day_index = (
        row_number().over(
            Window.partitionBy("sale_year").orderBy(*CALENDAR_COLUMNS[1:])
        )
        - 1
    )
    days_df = (
        cube_df.select(*CALENDAR_COLUMNS)
        .distinct()
        .withColumn("range", floor(day_index / _DAYS_PER_FILE))
    )
    sheet_days_df = repeat_rows(
        days_df.withColumn("sheets", lit(sheet_count)), "sheets", "sheet"
    )
    row_key = ["sheet", "range", *CALENDAR_COLUMNS]
    dates_df = sheet_days_df.select(
        *row_key, *_build_segment(lit(-1), concat_ws(",", *CALENDAR_COLUMNS))
    )

    amount = col("total_amount").cast("string")
    amounts_df = _blocks(
        lookup_join(cube_df, column_map_df, "names"), amount, *CALENDAR_COLUMNS
    ).join(days_df, CALENDAR_COLUMNS)

    quoted_names = format_string('"%s"', replace(to_json("names"), lit('"'), lit('""')))
    header_text = concat_ws(
        ",", when(col("place") == 0, ",".join(CALENDAR_COLUMNS)), quoted_names
    )
    ranges_json = days_df.agg(
        to_json(collect_set(struct("sale_year", "range")))
    ).first()[0]
    ranges_array = from_json(
        lit(ranges_json), "array<struct<sale_year int, range bigint>>"
    )
    headers_df = _blocks(column_map_df, header_text).select("*", inline(ranges_array))

    segments_df = dates_df.unionByName(amounts_df).unionByName(
        headers_df, allowMissingColumns=True
    )
    rows_df = _merge_segments(
        spread(segments_df, "sheet", "sale_year", "range"), *row_key
    )
    rows_df = rows_df.withColumn("year", col("sale_year"))
    return rows_df.sortWithinPartitions("sheet", "year", "range", *CALENDAR_COLUMNS[1:])


def _build_segment(position: Column, text: Column) -> tuple[Column, ...]:
    """Build a single-field line segment: its ``first`` and ``last`` positions and its ``text``."""
    return position.alias("first"), position.alias("last"), text.alias("text")


def _blocks(fields_df: DataFrame, text: Column, *row_key: str) -> DataFrame:
    """Merge each row's fields into one segment per non-empty block of columns."""
    block_key = ["sheet", *row_key, "block"]
    with_block_df = fields_df.withColumn(
        "block", floor(col("place") / _COLUMNS_PER_BLOCK)
    )
    segments_df = with_block_df.select(*block_key, *_build_segment(col("place"), text))
    return _merge_segments(spread(segments_df, *block_key), *block_key).drop("block")


def _merge_segments(segments_df: DataFrame, *key_columns: str) -> DataFrame:
    """Concatenate the segments that share a key, filling the gaps between them with zeros."""

    def prepend_zeros(segment: Column, index: Column) -> Column:
        gap = null_to_zero(segment["first"] - get("pieces", index - 1)["last"] - 1)
        return concat(repeat(lit("0,"), gap.cast("int")), segment["text"])

    merged_df = segments_df.groupBy(*key_columns).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        sort_array(collect_list(struct("first", "last", "text"))).alias("pieces"),
    )
    text = array_join(transform("pieces", prepend_zeros), ",")
    return merged_df.select(*key_columns, "first", "last", text.alias("text"))


def _summarise_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Summarise the exported files per day.

    Only populated cells contain a decimal point, so the zeros need not be parsed.
    """
    lines_df = spark.read.option("recursiveFileLookup", "true").text(export_dir)
    line = col("value")
    date_fields = split(substring_index(line, ",", len(CALENDAR_COLUMNS)), ",")
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    rows_df = lines_df.where(~line.startswith(CALENDAR_COLUMNS[0])).select(
        *(
            date_fields[position].cast("int").alias(name)
            for position, name in enumerate(CALENDAR_COLUMNS)
        ),
        (comma_count + 1 - len(CALENDAR_COLUMNS)).alias("width"),
        regexp_extract_all(line, lit(r",(-?[0-9]++\.[0-9]++)")).alias("amounts"),
    )
    cells_df = rows_df.select(
        *CALENDAR_COLUMNS, "width", posexplode_outer("amounts").alias("place", "amount")
    )
    return cells_df.groupBy(*CALENDAR_COLUMNS).agg(
        F.sum(when(null_to_zero("place") == 0, col("width"))).alias("column_count"),
        count("amount").alias("filled_cells"),
        money_sum_or_zero(col("amount").cast(MONEY_TOTAL)).alias("total_amount"),
    )
