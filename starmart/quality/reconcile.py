"""Reconcile billed invoice totals, invoice line amounts and cube totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from starmart.functions.numbers import line_amount, money_sum_or_zero, null_to_zero
from starmart.functions.rows import any_of, first_matching_label
from starmart.model import shop
from starmart.model.spec import MONEY_TOTAL
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.joins import flag_matches, lookup_join
from starmart.plans.star import SourceStar
from starmart.sources.tables import Tables


def find_invoice_total_mismatches(source: Tables) -> DataFrame:
    """Return invoices whose billed total does not reconcile with their lines, with the reason."""
    invoices_df = deduplicate_by_key(source["invoice"], shop.INVOICE, ["total"])
    lines_df = deduplicate_by_key(
        source["invoice_line"],
        shop.INVOICE_LINE,
        ["invoice_id", "unit_price", "quantity"],
    )
    line_totals_df = lines_df.groupBy("invoice_id").agg(
        count("*").alias("line_count"), F.sum(line_amount()).alias("line_total")
    )
    line_total = null_to_zero("line_total").cast(MONEY_TOTAL)
    finding = first_matching_label(
        [
            ("no_lines", isnull("line_count")),
            ("no_total", isnull("total")),
            ("mismatch", col("total") != line_total),
        ]
    )
    comparison_df = invoices_df.join(line_totals_df, "invoice_id", "left").select(
        "invoice_id",
        finding.alias("finding"),
        col("total").alias("billed_total"),
        null_to_zero("line_count").alias("line_count"),
        line_total.alias("line_total"),
        (col("total") - line_total).cast(MONEY_TOTAL).alias("difference"),
    )
    return comparison_df.where("finding is not null")


def summarise_line_outcomes(source: Tables) -> DataFrame:
    """Aggregate line counts and amounts by year and outcome (first exclusion reason or ``in_cube``)."""
    name_columns = ["genre_name", "media_type_name", "artist_name"]
    tracks_df = SourceStar(source).tracks("album_key", *name_columns)
    invoices_df = flag_matches(
        deduplicate_by_key(
            source["invoice"], shop.INVOICE, ["customer_id", "invoice_date"]
        ),
        "customer_id",
        source["store_customer"].select("customer_id"),
        "has_customer",
    )
    # Compute the flags on each side before the join, so lines carry booleans instead of names.
    tracks_df = tracks_df.select(
        "track_id",
        isnotnull("album_key").alias("has_album"),
        any_of(map(isnull, name_columns)).alias("lacks_name"),
    )
    invoices_df = invoices_df.selectExpr(
        "invoice_id", "has_customer", "year(invoice_date) as sale_year"
    )
    outcome = first_matching_label(
        [
            ("no_invoice", isnull("has_customer")),
            ("no_track", isnull("has_album")),
            ("no_customer", ~col("has_customer")),
            ("no_album", ~col("has_album")),
            ("no_coordinate", isnull("sale_year") | col("lacks_name")),
        ],
        otherwise="in_cube",
    )
    lines_df = deduplicate_by_key(source["invoice_line"], shop.INVOICE_LINE)
    joined_df = lookup_join(
        lookup_join(lines_df, invoices_df, "invoice_id"), tracks_df, "track_id"
    )
    return joined_df.groupBy("sale_year", outcome.alias("outcome")).agg(
        count("*").alias("line_count"),
        money_sum_or_zero(line_amount()).alias("total_amount"),
    )
