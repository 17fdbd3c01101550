"""Reports on data not stored in the warehouse: invoices, support rep assignments and playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from starmart.functions.numbers import money_sum_or_zero, null_to_zero
from starmart.model import shop
from starmart.model.spec import MONEY_TOTAL
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.joins import lookup_join
from starmart.operators.medians import describe_amounts
from starmart.operators.numbering import rank_descending
from starmart.plans.star import SourceStar
from starmart.sources.tables import Tables


def compute_order_value_stats(source: Tables) -> DataFrame:
    """Compute the mean, exact median and maximum order value per customer country and year."""
    orders_df = (
        SourceStar(source)
        .sales("invoice_id", "country", "sale_year", "total_amount")
        .groupBy("invoice_id", col("country").alias("region"), "sale_year")
        .agg(money_sum_or_zero("total_amount").alias("order_value"))
    )
    stats_df = describe_amounts(orders_df, ["region", "sale_year"], "order_value")
    return stats_df.toDF(
        "region",
        "sale_year",
        "order_count",
        "mean_value",
        "median_value",
        "largest_value",
    )


def support_rep_sales(source: Tables, year: int) -> DataFrame:
    """Return each employee's assigned customers and a year's buyers and revenue, ranked by revenue."""
    customer_spend_df = (
        SourceStar(source)
        .sales("customer_id", "sale_year", "total_amount")
        .where(col("sale_year") == year)
        .groupBy("customer_id")
        .agg(money_sum_or_zero("total_amount").alias("spent"))
    )
    rep_totals_df = (
        deduplicate_by_key(source["store_customer"], shop.CUSTOMER, ["support_rep_id"])
        .join(customer_spend_df, "customer_id", "left")
        .groupBy(col("support_rep_id").alias("employee_id"))
        .agg(
            count("*").alias("customers_assigned"),
            count("spent").alias("buyers"),
            F.sum("spent").alias("revenue"),
        )
    )
    employees_df = deduplicate_by_key(
        source["employee"], shop.EMPLOYEE, ["first_name", "last_name"]
    )
    employee_sales_df = employees_df.join(rep_totals_df, "employee_id", "left").select(
        "employee_id",
        "first_name",
        "last_name",
        null_to_zero("customers_assigned").alias("customers_assigned"),
        null_to_zero("buyers").alias("buyers"),
        null_to_zero("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )
    return rank_descending(employee_sales_df, "revenue", "employee_id", "revenue_rank")


def unsold_listed_tracks(source: Tables, year: int) -> DataFrame:
    """Return tracks on existing playlists with no sales in a year, and their last prior sale date."""
    playlists_df = deduplicate_by_key(source["playlist"], shop.PLAYLIST, [])
    playlist_tracks_df = lookup_join(
        source["playlist_track"].distinct(), playlists_df, "playlist_id", "semi"
    )
    playlist_counts_df = playlist_tracks_df.groupBy("track_id").agg(
        count("*").alias("playlist_count")
    )

    star = SourceStar(source)
    orders_df = star.orders("sale_date").where(F.year("sale_date") <= year)
    sales_df = lookup_join(star.lines(), orders_df, "invoice_id", "inner")
    last_sales_df = sales_df.groupBy("track_id").agg(
        F.max("sale_date").alias("last_sold")
    )

    return (
        deduplicate_by_key(source["track"], shop.TRACK, ["track_name"])
        .join(playlist_counts_df, "track_id")
        .join(last_sales_df, "track_id", "left")
        .where(isnull("last_sold") | (F.year("last_sold") < year))
    )
