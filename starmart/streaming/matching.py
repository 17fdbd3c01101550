"""Match invoices to their lines, which arrive on separate streams and in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.numbers import line_amount, money_sum_or_zero, null_to_zero
from starmart.functions.rows import first_matching_label
from starmart.model.shop import INVOICE_LINE
from starmart.sources.versions import VersionedTable
from starmart.streaming.deliveries import (
    get_first_seen_rows,
    start_foreach_batch,
    with_delivery_counts,
)

_STATUS_SCHEMA = (
    "invoice_id bigint, match_status string, customer_id bigint, invoice_date timestamp_ntz,"
    " line_count bigint, line_total decimal(20,2)"
)


class InvoiceMatchStream:
    """Tracks whether the header, the lines or both have arrived for each invoice id.

    Input is aggregated into one fixed-size row per invoice, whereas a stream-stream join would
    keep every row of both sides in state. Each micro-batch writes only the invoices it affects.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._statuses = VersionedTable(spark, f"{output_dir}/statuses", _STATUS_SCHEMA)

    def start(
        self, invoices_df: DataFrame, lines_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        If an invoice has conflicting headers, the minimum is kept regardless of arrival order.
        """
        headers_df = invoices_df.select(
            "invoice_id", _sortable_invoice_header().alias("header")
        )
        counted_lines_df = with_delivery_counts(
            lines_df.where("invoice_id is not null"), INVOICE_LINE.key
        )
        combined_df = headers_df.unionByName(counted_lines_df, allowMissingColumns=True)
        return start_foreach_batch(combined_df, self._update, self._folder, every)

    def result(self) -> DataFrame:
        return self._statuses.current(["invoice_id"])

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._statuses.versions():
            return
        headers_df = batch_df.where("header is not null").select("invoice_id", "header")
        lines_df = get_first_seen_rows(
            batch_df.where("header is null").drop("header"), INVOICE_LINE.key
        )
        amounts_df = lines_df.select(
            "invoice_id", lit(1).alias("line_count"), line_amount().alias("line_total")
        )
        previous_df = self._statuses.current(["invoice_id"], among=batch_df).withColumn(
            "header",
            when(col("match_status") != "no_invoice", _sortable_invoice_header()),
        )
        incoming_df = headers_df.unionByName(amounts_df, allowMissingColumns=True)
        per_invoice = incoming_df.unionByName(
            previous_df.select(*incoming_df.columns)
        ).groupBy("invoice_id")
        per_invoice = per_invoice.agg(
            F.min("header").alias("header"),
            null_to_zero(F.sum("line_count")).alias("line_count"),
            money_sum_or_zero("line_total").alias("line_total"),
        )
        status = first_matching_label(
            [("no_invoice", isnull("header")), ("no_lines", col("line_count") == 0)],
            otherwise="matched",
        )
        self._statuses.write(
            per_invoice.select("*", "header.*", status.alias("match_status")), batch_id
        )


def _sortable_invoice_header() -> Column:
    """Build a struct of the invoice's customer and date that sorts nulls last."""
    return struct(
        isnull("customer_id").alias("no_customer"),
        "customer_id",
        isnull("invoice_date").alias("no_date"),
        "invoice_date",
    )
