"""The denormalized sales table, the sales cube, and slice, dice, drill-down and roll-up queries.

Analysis excludes sales whose track has no album. The cube also excludes sales with a null in any
of its dimension columns, so its totals can be lower than those of a roll-up.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, isnull, lit, when

from starmart.functions.dates import date_parts
from starmart.functions.numbers import as_money, money_sum_or_zero, null_to_zero
from starmart.functions.rows import any_of
from starmart.model.spec import INT, MONEY_TOTAL, TEXT, Field, Table
from starmart.operators.frames import measure
from starmart.plans.star import Star
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import TableFolder

logger = logging.getLogger(__name__)

CALENDAR_COLUMNS = ["sale_year", "sale_quarter", "sale_month", "sale_day"]
CATALOG_COLUMNS = ["genre_name", "media_type_name", "artist_name"]
CUBE = Table(
    "sales_cube",
    fields=(
        *(Field(name, INT) for name in CALENDAR_COLUMNS),
        *(Field(name, TEXT) for name in CATALOG_COLUMNS),
        Field("total_amount", MONEY_TOTAL),
    ),
    key=(*CALENDAR_COLUMNS, *CATALOG_COLUMNS),
    partition_by=("sale_year",),
)

WIDE_COLUMNS = [
    *("invoice_line_id", "quantity", "unit_price", "total_amount"),
    *("sale_date", *CALENDAR_COLUMNS),
    *("customer_id", "customer_first_name", "customer_last_name", "city", "country"),
    *("track_name", "composer", "album_title", *CATALOG_COLUMNS),
    *("employee_first_name", "employee_last_name"),
]


def get_sales_with_album(star: Star, *columns: str) -> DataFrame:
    """Return the sales whose track has an album."""
    return (
        star.sales("album_key", *columns)
        .where("album_key is not null")
        .select(*columns)
    )


def get_cube_sales(star: Star, *columns: str) -> DataFrame:
    """Return the sales with no nulls in the cube's dimension columns."""
    dimension_columns = ["sale_date", *CATALOG_COLUMNS]
    sales_df = star.sales(*dict.fromkeys([*dimension_columns, *columns]))
    for name in dimension_columns:
        sales_df = sales_df.where(isnotnull(name))
    return sales_df.select(*columns)


def write_wide_sales(star: Star, target: TableFolder) -> DataFrame:
    """Write ``wide_sales``: each sale with an album, joined to all eight dimensions."""
    missing_album = isnull("album_key")
    amount = as_money(when(~missing_album, col("total_amount")))
    sales_df = star.sales("album_key", *WIDE_COLUMNS).withColumn("total_amount", amount)
    return _write_sales_table(
        target,
        "wide_sales",
        sales_df,
        WIDE_COLUMNS,
        ~missing_album,
        count_if(missing_album),
    )


def write_cube(star: Star, target: TableFolder) -> DataFrame:
    """Write ``sales_cube``: revenue per day, genre, media type and artist, for cells with sales."""
    cube_df = (
        star.sales("sale_date", *CATALOG_COLUMNS, "album_key", "total_amount")
        .groupBy("sale_date", *CATALOG_COLUMNS)
        .agg(_sum_total_amount(), count_if(isnull("album_key")).alias("without_album"))
        # Sorting by name improves compression, both in the shuffle and in the output files.
        .sortWithinPartitions(*CATALOG_COLUMNS, "sale_date")
        .withColumn("sale_year", F.year("sale_date"))
        .hint("rebalance", *CUBE.partition_by)
        .withColumns(date_parts(col("sale_date")))
    )
    is_complete = ~any_of(map(isnull, ["sale_date", *CATALOG_COLUMNS]))
    folder = TableFolder(target.spark, target.root, [CUBE])
    return _write_sales_table(
        folder,
        CUBE.name,
        cube_df,
        CUBE.columns,
        is_complete,
        null_to_zero(F.sum("without_album")),
    )


def slice_cube(cube_df: DataFrame, year: int, genre: str) -> DataFrame:
    """Return one genre's daily revenue for every day of the year that appears in the cube.

    A genre that is absent from all years returns no rows rather than zeros. Other years are
    scanned only if the genre is absent from this one. ``cube_df`` is the stored cube or its
    underlying sales.
    """
    in_year = col("sale_year") == year
    in_genre = col("genre_name") == genre
    amount = money_sum_or_zero(when(in_genre, col("total_amount"))).alias(
        "total_amount"
    )
    daily_df = (
        cube_df.where(in_year)
        .groupBy(*CALENDAR_COLUMNS[1:])
        .agg(amount, bool_or(in_genre).alias("sold"))
    )
    daily_df, metrics = ScratchSpace(cube_df.sparkSession, "slice").store_measured(
        daily_df, sold=bool_or("sold")
    )
    genre_exists = metrics["sold"] or not cube_df.where(~in_year & in_genre).isEmpty()
    return daily_df.where(lit(genre_exists)).drop("sold").orderBy(*CALENDAR_COLUMNS[1:])


def dice(
    star: Star, year: int, genres: Sequence[str], quarters: Sequence[int]
) -> DataFrame:
    """Return revenue per genre and quarter for the given genres and quarters of a year."""
    sales_df = _get_sales_for_year(star, year, "genre_name", "sale_quarter")
    filtered_df = sales_df.where(
        col("genre_name").isin(*genres) & col("sale_quarter").isin(*quarters)
    )
    return _sum_revenue_by(filtered_df, "genre_name", "sale_quarter")


def drill_down(star: Star, year: int, genre: str) -> DataFrame:
    """Return one genre's monthly revenue for a year."""
    sales_df = _get_sales_for_year(star, year, "genre_name", "sale_month")
    return _sum_revenue_by(sales_df.where(col("genre_name") == genre), "sale_month")


def roll_up(star: Star, year: int) -> DataFrame:
    """Return a year's quarterly revenue across all genres."""
    return _sum_revenue_by(
        _get_sales_for_year(star, year, "sale_quarter"), "sale_quarter"
    )


def _get_sales_for_year(star: Star, year: int, *columns: str) -> DataFrame:
    sales_df = get_sales_with_album(star, "sale_year", *columns, "total_amount")
    return sales_df.where(col("sale_year") == year)


def _sum_revenue_by(sales_df: DataFrame, *group_columns: str) -> DataFrame:
    return (
        sales_df.groupBy(*group_columns)
        .agg(_sum_total_amount())
        .orderBy(*group_columns)
    )


def _sum_total_amount() -> Column:
    return money_sum_or_zero("total_amount").alias("total_amount")


def _write_sales_table(
    target: TableFolder,
    table_name: str,
    df: DataFrame,
    columns: Sequence[str],
    row_filter: Column,
    missing_album_count: Column,
) -> DataFrame:
    measured_df, get_metrics = measure(df, {"without_album": missing_album_count})
    stored_df = target.replace(
        table_name, measured_df.where(row_filter).select(*columns)
    )
    logger.info(
        "%s leaves out %d sales without an album",
        table_name,
        get_metrics()["without_album"],
    )
    return stored_df
