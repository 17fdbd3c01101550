"""Report jobs.

``source_dir`` may point to an extract or a loaded warehouse, except for the last three jobs, which
need columns that exist only in an extract.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.model.shop import EXTRACT_TIME, REPORT_YEAR
from starmart.plans.star import open_star
from starmart.reports import operations, sales
from starmart.sources.tables import shop_tables


def report_spending_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report buyers, total spend and mean line amount per customer country, highest total first."""
    return sales.spending_by_region(open_star(spark, source_dir))


def report_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each country's percentage of all purchasing customers."""
    return sales.customer_share(open_star(spark, source_dir))


def report_track_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = REPORT_YEAR,
    sort_by: str = "revenue",
) -> DataFrame:
    """Report a year's units and revenue per track name, sorted by ``revenue`` or ``units``."""
    star = open_star(spark, source_dir, selective=True)
    return sales.year_ranking(star, "track_name", year, sort_by)


def report_album_revenue(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = REPORT_YEAR,
    sort_by: str = "revenue",
) -> DataFrame:
    """Report a year's units and revenue per album title, sorted by ``revenue`` or ``units``."""
    star = open_star(spark, source_dir, selective=True)
    return sales.year_ranking(star, "album_title", year, sort_by)


def report_top_tracks(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = REPORT_YEAR,
    size: int = 20,
    sort_by: str = "revenue",
) -> DataFrame:
    """Report a year's top track names, by default the top 20 by revenue."""
    star = open_star(spark, source_dir, selective=True)
    return sales.yearly_top(star, "track_name", size, sort_by, year).drop("sale_year")


def report_top_artists(
    spark: SparkSession, source_dir: str, *, size: int = 20, sort_by: str = "units"
) -> DataFrame:
    """Report each year's best-selling artists, by default the top 20 by units sold."""
    return sales.yearly_top(open_star(spark, source_dir), "artist_name", size, sort_by)


def genre_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue per genre, with year-to-date totals and year-over-year growth."""
    return sales.genre_trend(open_star(spark, source_dir))


def customer_cohort_retention(
    spark: SparkSession, source_dir: str, *, before: date = EXTRACT_TIME.date()
) -> DataFrame:
    """Report quarterly customer retention, with cohorts defined by quarter of first purchase."""
    return sales.cohort_retention(open_star(spark, source_dir), before)


def report_order_value_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the mean, median and maximum amount per invoice (not per line) by country and year."""
    return operations.compute_order_value_stats(shop_tables(spark, source_dir))


def report_support_rep_sales(
    spark: SparkSession, source_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank every employee by one year's revenue from the customers they support."""
    return operations.support_rep_sales(shop_tables(spark, source_dir), year)


def unsold_playlist_tracks(
    spark: SparkSession, source_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Find tracks that appear on playlists but have no sales in the given year."""
    return operations.unsold_listed_tracks(shop_tables(spark, source_dir), year)
