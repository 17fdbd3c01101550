"""Distinct counts, quantiles and heavy hitters computed from mergeable summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    struct,
    year,
)

from starmart.functions.rows import first_matching_label
from starmart.model import shop
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.joins import lookup_join
from starmart.plans.star import SourceStar, Star
from starmart.quality.profile import SKETCH_BITS
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

_QUANTILES = {"total_p50": 0.5, "total_p90": 0.9, "total_p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000


def build_monthly_buyer_sketches(star: Star) -> DataFrame:
    """Count sales and build an HLL sketch of buyers (at most 16 KB) per customer country and month."""
    return (
        star.sales("country", "sale_year", "sale_month", "customer_id")
        .where("sale_year is not null")
        .groupBy(col("country").alias("region"), "sale_year", "sale_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def roll_up_buyer_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per country by month, year and all time."""
    group_columns = ["region", "sale_year", "sale_month"]
    rollup_df = sketches_df.groupingSets(
        [group_columns, group_columns[:2], group_columns[:1]], *group_columns
    ).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    time_level = first_matching_label(
        [("month", isnotnull("sale_month")), ("year", isnotnull("sale_year"))],
        otherwise="all",
    )
    return rollup_df.select(
        "region", time_level.alias("time_level"), *rollup_df.columns[1:]
    )


def estimate_invoice_quantiles(invoices_df: DataFrame) -> DataFrame:
    """Estimate quantiles of invoice totals per year and billing country from raw invoices."""
    deduped_df = deduplicate_by_key(
        invoices_df, shop.INVOICE, ["invoice_date", "billing_country", "total"]
    )
    quantiles = percentile_approx(
        "total", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        deduped_df.where("total is not null")
        .groupBy(year("invoice_date").alias("sale_year"), "billing_country")
        .agg(
            count("*").alias("invoice_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_genre_best_sellers(source: Tables, min_percent: float) -> DataFrame:
    """Return tracks that account for at least ``min_percent`` percent of their genre ID's sales.

    Looking up a track's genre requires a join, which is cheapest after pre-aggregating by track.
    The counts are therefore exact, and a sketch would save nothing.
    """
    star = SourceStar(source)
    track_sales_df = (
        lookup_join(star.lines(), star.orders(), "invoice_id", "inner")
        .groupBy("track_id")
        .count()
    )
    tracks_df = deduplicate_by_key(source["track"], shop.TRACK, ["genre_id"])
    # Wrap the join key in a struct so that the join is null-safe.
    counts_df = track_sales_df.join(tracks_df, "track_id").withColumn(
        "genre", struct("genre_id")
    )
    counts_df = materialize(counts_df, "track-counts")
    genre_totals_df = counts_df.groupBy("genre").agg(
        F.sum("count").alias("genre_lines")
    )
    return (
        lookup_join(counts_df, genre_totals_df, "genre")
        .where(100 * col("count") >= min_percent * col("genre_lines"))
        .select(
            "genre_id", "track_id", "genre_lines", col("count").alias("approx_lines")
        )
    )
