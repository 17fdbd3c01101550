"""Data quality jobs that profile, audit and reconcile an extract."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmart.concurrency import map_concurrently
from starmart.functions.dates import local_now
from starmart.functions.rows import row_key_columns
from starmart.model import shop, star
from starmart.model.spec import Table
from starmart.olap.cube import CUBE
from starmart.operators.frames import union_all
from starmart.quality import contents, findings, profile, reconcile, verify
from starmart.quality.audit import publish_audit
from starmart.sources.tables import TableFolder, output_tables, shop_tables

logger = logging.getLogger(__name__)

# Trade and event tables delivered alongside an extract, with no declared schema.
_UNDECLARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)


def profile_source_tables(
    spark: SparkSession,
    source_dir: str,
    *,
    prefix: str = "",
    every_table: bool = False,
    target_dir: str | None = None,
) -> DataFrame:
    """Profile every stored column: its type, width, keys and table row count.

    Covers the declared extract or warehouse tables whose name starts with ``prefix``. Undeclared
    tables are included if ``every_table`` is set or no declared table matches. Five sample rows per
    table are written to ``sample_rows``.
    """
    folder = TableFolder(
        spark, source_dir, [*shop.TABLES.values(), *star.TABLES.values()]
    )
    names = profile.list_tables(folder, prefix)
    if not names:
        raise ValueError(
            f"{source_dir} holds no table whose name starts with {prefix!r}"
        )
    undeclared_names = [name for name in names if name not in folder.declared]
    if not every_table and 0 < len(undeclared_names) < len(names):
        logger.info(
            "not profiled, as they are not declared: %s", ", ".join(undeclared_names)
        )
        names = [name for name in names if name not in undeclared_names]
    tables = map_concurrently(spark, partial(profile.as_stored, folder), names)
    source = TableFolder(spark, source_dir, tables)
    samples_df = union_all(
        profile.sample_rows(source[table.name], table) for table in tables
    )
    output_tables(spark, target_dir).replace("sample_rows", samples_df)
    return profile.describe_columns(source, tables)


def profile_folder(
    spark: SparkSession,
    source_dir: str,
    *,
    names: Sequence[str] = (),
    prefix: str = "",
    target_dir: str | None = None,
) -> DataFrame:
    """Profile arbitrary tables: types, row and null counts, string lengths and candidate keys.

    Covers all tables in the folder, or those selected by ``names`` or ``prefix``. Five sample rows
    per table are written to ``sample_rows``.
    """
    folder = TableFolder(spark, source_dir, [star.FACT, CUBE])
    tables = contents.open_stored_tables(folder, names, prefix)
    target = output_tables(spark, target_dir)
    target.require_apart_from(folder)
    target.replace("sample_rows", contents.sample_tables(tables))
    return contents.profile_tables(spark, tables)


def profile_stored_tables(
    spark: SparkSession,
    source_dir: str,
    *,
    names: Sequence[str] = _UNDECLARED_TABLES,
    target_dir: str | None = None,
) -> DataFrame:
    """Profile the undeclared trade and event tables delivered alongside an extract."""
    return profile_folder(spark, source_dir, names=names, target_dir=target_dir)


def profile_sample_rows(
    spark: SparkSession, source_dir: str, *, size: int = 5
) -> DataFrame:
    """Return a deterministic sample of rows from every table."""
    source = shop_tables(spark, source_dir)
    return union_all(
        profile.sample_rows(source[name], table, size)
        for name, table in shop.TABLES.items()
    )


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column in one scan: exact null counts and lengths, approximate cardinality."""
    source = shop_tables(spark, source_dir)
    return union_all(
        profile.estimated_statistics(source[name], table)
        for name, table in shop.TABLES.items()
    )


def audit_source_database(
    spark: SparkSession,
    source_dir: str,
    *,
    now: datetime | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Count nulls, duplicate keys, orphans, redundant rows, negative values and future dates."""
    source = shop_tables(spark, source_dir)
    now = now or local_now(spark)
    return publish_audit(
        source, shop.TABLES.values(), output_tables(spark, target_dir), now
    )


def verify_source_database(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Run the 28 acceptance checks that a cleansed source must pass.

    Each check's violations are written to the ``offenders`` table.
    """
    checks = verify.acceptance_checks(
        shop_tables(spark, source_dir), shop.TABLES.values()
    )
    violations_df = output_tables(spark, target_dir).replace(
        "offenders", verify.list_offenders(checks)
    )
    return verify.summarise(checks, violations_df)


def find_failing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List, as JSON, every row, key or value that fails one of the 28 acceptance checks."""
    checks = verify.acceptance_checks(
        shop_tables(spark, source_dir), shop.TABLES.values()
    )
    return verify.list_offenders(checks)


def find_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate primary keys. A ``version_count`` above 1 indicates conflicting rows."""
    source = shop_tables(spark, source_dir)
    return union_all(
        findings.repeated_keys(source[name], table)
        for name, table in shop.TABLES.items()
    )


def find_orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each orphan row once, with the foreign keys it violates."""
    source = shop_tables(spark, source_dir)
    return union_all(
        findings.orphan_rows(source, table, table.foreign_keys).select(
            *row_key_columns(table), "broken_columns", "missing_ids"
        )
        for table in shop.TABLES.values()
        if table.foreign_keys
    )


def find_invalid_rows(
    spark: SparkSession, source_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """List ids and columns with missing, out-of-range, padded, non-standard or future values."""
    source, now = shop_tables(spark, source_dir), now or local_now(spark)

    def find_violations(table: Table) -> DataFrame:
        rules = [
            *findings.null_rules(table, "missing"),
            *findings.range_rules(table, "range"),
            *findings.padding_rules(table, "padded"),
            *findings.spelling_rules(table),
            *findings.future_rules(table, "future", now),
        ]
        return findings.broken_rules(source[table.name], table, rules)

    tables = (
        shop.ALBUM,
        shop.TRACK,
        shop.EMPLOYEE,
        shop.CUSTOMER,
        shop.INVOICE,
        shop.INVOICE_LINE,
    )
    violations_df = union_all(map(find_violations, tables))
    return violations_df.groupBy(*violations_df.columns).agg(
        count("*").alias("row_count")
    )


def audit_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """List invoices with no lines, no total, or a total that differs from the sum of their lines.

    Warehouse revenue is computed from invoice lines, so these explain any difference from the
    billed totals.
    """
    return reconcile.find_invoice_total_mismatches(shop_tables(spark, source_dir))


def reconcile_source_to_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise invoice lines by whether they reach the cube or why they are excluded.

    This explains differences between the source, fact table and cube totals.
    """
    return reconcile.summarise_line_outcomes(shop_tables(spark, source_dir))
