"""Streaming validation of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.functions.numbers import line_amount
from starmart.functions.rows import any_of, breaks, first_matching_label
from starmart.model.shop import INVOICE_LINE
from starmart.model.spec import ForeignKey
from starmart.operators.frames import repeat_rows
from starmart.operators.joins import lookup_join, filter_by_keys
from starmart.quality.findings import parent_ids
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import Tables, output_tables
from starmart.sources.versions import VersionedTable
from starmart.streaming.deliveries import (
    deduplicate_batch,
    start_foreach_batch,
    with_delivery_counts,
)

_COUNTS_SCHEMA = "verdict string, row_count bigint, total_amount decimal(20,2)"


class LineAuditStream:
    """Accepts valid lines, quarantines the rest with a verdict, and maintains running counts.

    Every input row ends up in exactly one of ``accepted`` and ``quarantined``. Output is versioned
    by batch id, so a replayed micro-batch overwrites its earlier output.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, keep_versions: int | None = None
    ):
        self._spark = spark
        self._folder = output_dir
        self._parents = output_tables(spark, output_dir)
        self._accepted = VersionedTable(
            spark, f"{output_dir}/accepted", INVOICE_LINE.schema
        )
        quarantine_schema = INVOICE_LINE.schema.add("verdict", "string")
        self._quarantined = VersionedTable(
            spark, f"{output_dir}/quarantined", quarantine_schema
        )
        self._counts = VersionedTable(
            spark, f"{output_dir}/counts", _COUNTS_SCHEMA, keep_versions
        )

    def prepare(self, source: Tables) -> None:
        """Write the invoice and track ids used for foreign key checks."""

        def write_parent_ids(fk: ForeignKey) -> None:
            ids_df = parent_ids(source, fk).distinct()
            self._parents.replace(
                fk.parent, ids_df.withColumn(f"has_{fk.parent}", lit(True))
            )

        map_concurrently(self._spark, write_parent_ids, INVOICE_LINE.foreign_keys)

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Call ``prepare`` first."""
        parent_lookups = {
            fk: self._parents[fk.parent] for fk in INVOICE_LINE.foreign_keys
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchSpace(self._spark, "verdicts") as scratch:
                validated_df = scratch.store(_validate_lines(batch_df, parent_lookups))
                is_accepted = col("verdict") == "accepted"
                run_concurrently(
                    self._spark,
                    lambda: self._accepted.write(
                        validated_df.where(is_accepted), batch_id
                    ),
                    lambda: self._quarantined.write(
                        validated_df.where(~is_accepted), batch_id
                    ),
                    lambda: self._counts.add_once(
                        batch_id, _to_count_rows(validated_df), ["verdict"]
                    ),
                )

        return start_foreach_batch(
            with_delivery_counts(lines_df, INVOICE_LINE.key),
            process_batch,
            self._folder,
            every,
        )

    def accepted(self) -> DataFrame:
        return self._accepted.all_rows()

    def quarantined(self) -> DataFrame:
        return self._quarantined.all_rows()

    def result(self) -> DataFrame:
        """Return the running row count and total amount per verdict."""
        return self._counts.latest()


def _validate_lines(
    batch_df: DataFrame, parent_lookups: dict[ForeignKey, DataFrame]
) -> DataFrame:
    columns = INVOICE_LINE.columns
    deduplicated_df = deduplicate_batch(batch_df, INVOICE_LINE.key)
    new_lines_df = deduplicated_df.where("is_new")
    for fk, ids_df in parent_lookups.items():
        new_lines_df = lookup_join(
            new_lines_df, filter_by_keys(ids_df, batch_df, fk.column), fk.column
        )
    verdict = first_matching_label(
        [
            ("missing_value", any_of(map(isnull, columns))),
            ("out_of_range", any_of(map(breaks, INVOICE_LINE.ranges))),
            *((f"no_{fk.parent}", isnull(f"has_{fk.parent}")) for fk in parent_lookups),
        ],
        otherwise="accepted",
    )
    duplicate_counts_df = deduplicated_df.selectExpr(
        *columns, "copies - int(is_new) as surplus"
    )
    duplicates_df = repeat_rows(duplicate_counts_df, "surplus", "copy_no")
    return new_lines_df.select(*columns, verdict.alias("verdict")).union(
        duplicates_df.select(*columns, lit("repeat"))
    )


def _to_count_rows(validated_df: DataFrame) -> DataFrame:
    amount = line_amount().alias("total_amount")
    return validated_df.select("verdict", lit(1).alias("row_count"), amount)
