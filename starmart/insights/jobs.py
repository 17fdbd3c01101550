"""Jobs for relationship analysis and approximate aggregation on a source extract."""

from pyspark.sql import DataFrame, SparkSession

from starmart.insights import baskets, estimates, identity, teams
from starmart.plans.star import open_star
from starmart.sources.tables import output_tables, shop_tables


def employee_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each employee's management chain to its root, flagging broken chains and cycles."""
    return teams.resolve_management_chains(shop_tables(spark, source_dir))


def team_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by management hierarchy into each employee's own and team revenue."""
    return teams.compute_team_revenue(shop_tables(spark, source_dir))


def link_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts linked by shared emails or phone numbers as merge candidates."""
    return identity.group_linked_accounts(
        shop_tables(spark, source_dir)["store_customer"]
    )


def similar_artist_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find artist names that differ by a single edit as merge candidates."""
    return identity.find_similar_artist_names(shop_tables(spark, source_dir)["artist"])


def albums_bought_together(
    spark: SparkSession, source_dir: str, *, min_together: int = 3
) -> DataFrame:
    """Find pairs of albums bought in the same order and compute their lift."""
    return baskets.find_album_pairs(shop_tables(spark, source_dir), min_together)


def approx_buyers_rollup(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per country by month, year and all time.

    Monthly sketches are stored as ``buyer_sketches`` and merged to estimate the longer periods.
    """
    sketches = estimates.build_monthly_buyer_sketches(open_star(spark, source_dir))
    stored_sketches = output_tables(spark, target_dir).replace(
        "buyer_sketches", sketches
    )
    return estimates.roll_up_buyer_sketches(stored_sketches)


def approx_invoice_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice totals per year and country."""
    return estimates.estimate_invoice_quantiles(
        shop_tables(spark, source_dir)["invoice"]
    )


def approx_best_sellers(
    spark: SparkSession, source_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find tracks that account for at least ``min_percent`` percent of their genre's sales."""
    return estimates.find_genre_best_sellers(
        shop_tables(spark, source_dir), min_percent
    )
