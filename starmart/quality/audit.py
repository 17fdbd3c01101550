"""Data quality audit that counts constraint violations per table and check."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starmart.concurrency import map_concurrently
from starmart.model.spec import TEXT, Table
from starmart.operators.frames import measure, union_all
from starmart.operators.repeats import repeated, repeated_texts
from starmart.quality import findings
from starmart.sources.tables import TableFolder, Tables

logger = logging.getLogger(__name__)

_ALL_COLUMNS = "*"


def audit(source: Tables, tables: Collection[Table], now: datetime | None) -> DataFrame:
    """Audit the given tables and the foreign keys between them.

    Returns one row per table, check and column with violations. ``null_required``, ``negative``,
    ``future_date`` and ``foreign_key`` count rows. ``duplicate_key`` counts duplicated keys, and
    ``redundant_rows`` counts groups of rows that are identical in all non-key columns.
    """
    dfs = {table: source[table.name] for table in tables}

    def find_violations(table: Table) -> DataFrame:
        violations = [
            _find_value_violations(dfs[table], table, now),
            _find_key_violations(dfs, table),
        ]
        if table.value_columns:
            violations.append(_find_redundant_groups(dfs[table], table))
        return union_all(violations)

    violation_dfs = map_concurrently(
        next(iter(dfs.values())).sparkSession, find_violations, tables
    )
    by_check = union_all(violation_dfs).groupBy(
        "table_name", "check_name", "column_name"
    )
    return by_check.agg(F.sum("violations").alias("violations")).where("violations > 0")


def publish_audit(
    source: Tables, tables: Collection[Table], target: TableFolder, now: datetime | None
) -> DataFrame:
    """Write the audit results to ``audit_findings`` and log the number of findings."""
    findings_df, get_metrics = measure(
        audit(source, tables, now), {"findings": count("*")}
    )
    stored_df = target.replace("audit_findings", findings_df)
    logger.info("the audit has %d findings", get_metrics()["findings"])
    return stored_df


def _find_value_violations(
    df: DataFrame, table: Table, now: datetime | None
) -> DataFrame:
    rules = [
        *findings.null_rules(table, "null_required"),
        *findings.negative_rules(table, "negative"),
        *findings.future_rules(table, "future_date", now),
    ]
    return findings.broken_rules(df, table, rules).selectExpr(
        "table_name", "rule_name as check_name", "column_name", "1L as violations"
    )


def _find_key_violations(dfs: dict[Table, DataFrame], table: Table) -> DataFrame:
    """Find a table's duplicate keys and the orphaned rows in any table that references it.

    Primary keys and all foreign key references are counted per key in a single aggregation. This
    avoids a join, and partial aggregation reduces hot keys before the shuffle.
    """
    references = [
        (child, fk)
        for child in dfs
        for fk in child.foreign_keys
        if fk.parent == table.name
    ]
    key_dfs = [dfs[table].selectExpr(*table.key, "0 as link_no")]
    count_exprs = ["count_if(link_no = 0) as own_rows"]
    finding_exprs = [
        _build_finding_expr(
            table, "duplicate_key", _ALL_COLUMNS, "bigint(own_rows > 1)"
        )
    ]
    for index, (child, fk) in enumerate(references, 1):
        key_expr = f"`{fk.column}` as `{fk.parent_column}`"
        key_dfs.append(dfs[child].selectExpr(key_expr, f"{index} as link_no"))
        count_exprs.append(f"count_if(link_no = {index}) as rows_{index}")
        orphan_count_expr = f"if(own_rows = 0, rows_{index}, 0)"
        finding_exprs.append(
            _build_finding_expr(child, "foreign_key", fk.column, orphan_count_expr)
        )
    key_counts = union_all(key_dfs).groupBy(*table.key).agg(*map(expr, count_exprs))
    invalid_keys = key_counts.where(
        f"own_rows != 1 and `{table.id_column}` is not null"
    )
    return invalid_keys.selectExpr(f"inline(array({', '.join(finding_exprs)}))")


def _find_redundant_groups(df: DataFrame, table: Table) -> DataFrame:
    finding_expr = _build_finding_expr(table, "redundant_rows", _ALL_COLUMNS, "1L")
    find_duplicates = repeated_texts if table.columns_of_type(TEXT) else repeated
    return find_duplicates(df, table.value_columns).selectExpr(
        f"inline(array({finding_expr}))"
    )


def _build_finding_expr(
    table: Table, check: str, column: str, violations_expr: str
) -> str:
    return (
        f"struct('{table.name}' as table_name, '{check}' as check_name,"
        f" '{column}' as column_name, {violations_expr} as violations)"
    )
