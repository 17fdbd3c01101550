"""Insert-only loads of the dimension and fact tables.

A load matches existing rows by natural key only and never updates them, so the same code handles
an initial load, an incremental load, and resuming a load interrupted between two tables. New rows
are staged and assigned surrogate keys concurrently in scratch storage, then appended one table at
a time, parents first and the fact table last. Only one load may write to a warehouse at a time.
"""

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.functions.numbers import as_money, null_to_zero
from starmart.model import shop, star
from starmart.model.spec import Table
from starmart.model.star import Dimension
from starmart.operators.frames import is_large
from starmart.operators.joins import lookup_join, filter_by_keys
from starmart.operators.numbering import number_rows
from starmart.operators.repeats import flag_duplicates, resolve_duplicates
from starmart.plans.star import KeyMaps, SourceStar, get_dimension_members, join_sales
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import TableFolder, Tables, warehouse_tables

logger = logging.getLogger(__name__)

LOAD_COUNT_SCHEMA = (
    "table_name string, rows_inserted bigint, rows_stored bigint, highest_key bigint"
)

# Maximum number of id range predicates pushed down to the Parquet reader for a batch.
_ID_RANGES = 16


@dataclass(frozen=True)
class LoadCount:
    """Rows inserted into a table by a load, and the resulting row count and maximum key."""

    table_name: str
    rows_inserted: int
    rows_stored: int
    highest_key: int


@dataclass(frozen=True)
class _PendingInsert:
    """Staged rows with surrogate keys assigned, and the target table's counts before the append."""

    before: LoadCount
    rows: DataFrame
    size: int


def _sort_by_year_and_line(sales: DataFrame) -> DataFrame:
    """Sort sales so each task writes few year partitions and each file has a narrow id range."""
    return sales.orderBy(*star.FACT.partition_by, "invoice_line_id")


def load_warehouse(
    source: Tables,
    warehouse: TableFolder,
    reset: bool = False,
    layout: Callable[[DataFrame], DataFrame] = _sort_by_year_and_line,
) -> list[LoadCount]:
    """Insert the source's new members into the dimensions, then its new sales into the fact table.

    With ``reset`` the warehouse is fully reloaded, so source updates and deletes are applied and
    keys restart at 1. Existing rows are removed only after all new rows are staged, so a source
    that cannot be read or loaded leaves the warehouse unchanged.

    ``layout`` partitions the new sales; each partition is written as one file per year it
    contains. It must preserve every row, and is called after the dimensions are written.
    """
    if isinstance(source, TableFolder):
        source = source.checked(shop.SALES_TABLES)
    needs_truncate = reset and any(name in warehouse for name in star.TABLES)
    baseline = warehouse_tables(warehouse.spark) if needs_truncate else warehouse

    with ScratchSpace(warehouse.spark, "load", dense=True) as scratch:
        source = flag_source_duplicates(source, scratch)
        members, key_maps = _prepare_dimensions(
            source, baseline, star.DIMENSIONS, scratch
        )
        write_dimensions = partial(_append_dimensions, warehouse, members, key_maps)

        def prepare_fact() -> _PendingInsert:
            orders, tracks = build_fact_lookups(source, key_maps)
            before = get_stored_count(baseline, star.FACT)
            lines = source[shop.INVOICE_LINE.name]
            return _prepare_new_sales(baseline, before, lines, orders, tracks, scratch)

        if needs_truncate:
            sales = prepare_fact()
            truncate_warehouse(warehouse)
            counts = write_dimensions()
        else:
            sales, counts = run_concurrently(
                warehouse.spark, prepare_fact, write_dimensions
            )
        return [
            *counts,
            _append_rows(warehouse, replace(sales, rows=layout(sales.rows))),
        ]


def refresh_warehouse(
    source: Tables, warehouse: TableFolder, decision: str
) -> list[LoadCount]:
    """Truncate and reload the warehouse if ``decision`` is ``yes``; do nothing if it is ``no``."""
    if decision not in ("yes", "no"):
        raise ValueError(f"the decision must be 'yes' or 'no', not {decision!r}")
    return load_warehouse(source, warehouse, reset=True) if decision == "yes" else []


def truncate_warehouse(warehouse: TableFolder) -> None:
    """Recreate existing tables, children first, so an interruption leaves no orphaned keys."""
    for name in reversed(warehouse.declared):
        if name in warehouse:
            warehouse.recreate(name)


def load_dimensions(
    source: Tables, warehouse: TableFolder, dimensions: Sequence[Dimension]
) -> list[LoadCount]:
    """Insert the source's new members into ``dimensions``, which must be ordered parents first."""
    with ScratchSpace(warehouse.spark, "load", dense=True) as scratch:
        members, key_maps = _prepare_dimensions(source, warehouse, dimensions, scratch)
        return _append_dimensions(warehouse, members, key_maps)


def insert_new_members(
    warehouse: TableFolder, dimension: Dimension, members: DataFrame
) -> LoadCount:
    """Insert the members missing from a dimension. ``members`` must already be deduplicated."""
    with ScratchSpace(warehouse.spark, "load", dense=True) as scratch:
        pending = _prepare_new_members(warehouse, dimension, members, scratch)
        return _append_dimensions(warehouse, {dimension: pending}, {})[0]


def insert_new_sales(
    warehouse: TableFolder,
    before: LoadCount,
    lines: DataFrame,
    orders: DataFrame,
    tracks: DataFrame,
) -> LoadCount:
    """Insert sales for the raw invoice lines that are not yet in the fact table.

    ``before`` holds the fact table's current counts.
    """
    if not is_large(lines):
        tracks = filter_by_keys(tracks, lines, "track_id")
    with ScratchSpace(warehouse.spark, "load", dense=True) as scratch:
        sales = _prepare_new_sales(warehouse, before, lines, orders, tracks, scratch)
        return _append_rows(
            warehouse, replace(sales, rows=_sort_by_year_and_line(sales.rows))
        )


def flag_source_duplicates(source: Tables, scratch: ScratchSpace) -> Tables:
    """Flag duplicate ids once in the tables that feed both a dimension and the fact lookups."""
    tables = (shop.TRACK, shop.CUSTOMER, shop.INVOICE)

    def flag_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, flag_duplicates(source[table.name], table.id_column, scratch)

    return ChainMap(
        dict(
            map_concurrently(source[shop.TRACK.name].sparkSession, flag_table, tables)
        ),
        source,
    )


def build_fact_lookups(
    source: Tables, key_maps: KeyMaps
) -> tuple[DataFrame, DataFrame]:
    """Return lookups of the dimension keys for every invoice and every track in the source."""
    source_star = SourceStar(source, key_maps)
    return source_star.orders(*star.FACT.columns), source_star.tracks(
        *star.FACT.columns
    )


def read_key_map(warehouse: Tables, dimension: Dimension) -> DataFrame:
    """Return the natural and surrogate keys of a stored dimension."""
    return warehouse[dimension.table.name].select(dimension.natural_key, dimension.key)


def get_stored_count(warehouse: TableFolder, table: Table) -> LoadCount:
    """Return a table's current row count and maximum key, treating a missing table as empty."""
    if table.name not in warehouse:
        return LoadCount(table.name, 0, 0, 0)
    row_count, max_key = (
        warehouse[table.name]
        .agg(F.count("*"), null_to_zero(F.max(table.id_column)))
        .first()
    )
    return LoadCount(table.name, 0, row_count, max_key)


def load_run_number(previous_runs: Sequence[LoadCount]) -> Column:
    """Return the 1-based number of the load run that inserted each row.

    ``previous_runs`` holds the table's counts after each run except the last.
    """
    key = col(star.TABLES[previous_runs[0].table_name].id_column)
    runs_before = sum((key > count.highest_key).cast("int") for count in previous_runs)
    return (runs_before + 1).alias("load_run")


def _prepare_dimensions(
    source: Tables,
    warehouse: TableFolder,
    dimensions: Sequence[Dimension],
    scratch: ScratchSpace,
) -> tuple[dict[Dimension, _PendingInsert], KeyMaps]:
    """Stage each dimension's new members, and build key maps covering new and existing members."""
    key_maps = {}

    def prepare_dimension(dimension: Dimension) -> _PendingInsert:
        foreign_keys = [parent.natural_key for parent in dimension.parents]
        members = get_dimension_members(
            source, dimension, [*dimension.attributes, *foreign_keys]
        )
        pending = _prepare_new_members(warehouse, dimension, members, scratch)
        keys = pending.rows.select(dimension.natural_key, dimension.key)
        has_rows = pending.before.rows_stored > 0
        key_maps[dimension] = (
            keys.union(read_key_map(warehouse, dimension)) if has_rows else keys
        )
        return pending

    return (
        dict(
            zip(
                dimensions,
                map_concurrently(warehouse.spark, prepare_dimension, dimensions),
            )
        ),
        key_maps,
    )


def _prepare_new_members(
    warehouse: TableFolder,
    dimension: Dimension,
    members: DataFrame,
    scratch: ScratchSpace,
) -> _PendingInsert:
    """Stage new members, assigning surrogate keys above the current max in natural key order."""
    before = get_stored_count(warehouse, dimension.table)
    if before.rows_stored:
        members = members.join(
            read_key_map(warehouse, dimension), dimension.natural_key, "anti"
        )
    sorted_members = members.orderBy(dimension.natural_key)
    numbered = number_rows(
        sorted_members, dimension.key, after=before.highest_key, scratch=scratch
    )
    return _PendingInsert(before, numbered.rows, numbered.size)


def _prepare_new_sales(
    warehouse: TableFolder,
    before: LoadCount,
    lines: DataFrame,
    orders: DataFrame,
    tracks: DataFrame,
    scratch: ScratchSpace,
) -> _PendingInsert:
    is_large_batch = is_large(lines)
    new_lines = _find_new_lines(warehouse, before, lines, is_large_batch, scratch)
    sales = join_sales(
        new_lines, orders, tracks, star.FACT.value_columns, tracks_first=is_large_batch
    )
    sales = sales.withColumn("total_amount", as_money(col("total_amount")))
    rows, row_count = number_rows(
        sales, "sales_key", after=before.highest_key, scratch=scratch
    )
    return _PendingInsert(before, rows, row_count)


def _find_new_lines(
    warehouse: TableFolder,
    before: LoadCount,
    lines: DataFrame,
    is_large_batch: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Deduplicate invoice lines and drop those already in the fact table.

    For a small batch, the existing ids are first filtered to the batch's ids to avoid shuffling
    them. For a large batch, that would only add a hash table and a sort of all its ids to every
    task.
    """
    line_id = "invoice_line_id"
    flagged = flag_duplicates(lines, line_id, scratch) if is_large_batch else lines
    deduplicated = resolve_duplicates(flagged, lambda df: df.dropDuplicates([line_id]))
    if not before.rows_stored:
        return deduplicated
    existing_ids = _read_stored_ids_in_ranges(warehouse, lines)
    if not is_large_batch:
        return deduplicated.join(
            filter_by_keys(existing_ids, lines, line_id), line_id, "anti"
        )
    # Use a left join: Spark would run an anti join twice, for the unique and the duplicated lines.
    joined = deduplicated.join(
        existing_ids.withColumn("_stored", lit(True)), line_id, "left"
    )
    return joined.where("_stored is null").drop("_stored")


def _read_stored_ids_in_ranges(warehouse: TableFolder, lines: DataFrame) -> DataFrame:
    """Read the fact table's line ids that fall within the id ranges of ``lines``.

    Parquet statistics allow data outside these ranges to be skipped, so a single very old line
    does not force a scan of everything written since.
    """
    line_id = col("invoice_line_id")
    bounds = F.min(line_id), F.max(line_id)
    min_id, max_id = (lit(bound).cast("double") for bound in lines.agg(*bounds).first())
    buckets = lines.groupBy(width_bucket(line_id, min_id, max_id + 1, _ID_RANGES)).agg(
        *bounds
    )
    predicates = (line_id.between(low, high) for _, low, high in buckets.collect())
    return (
        warehouse[star.FACT.name]
        .select(line_id)
        .where(reduce(or_, predicates, lit(False)))
    )


def _append_dimensions(
    warehouse: TableFolder,
    additions: Mapping[Dimension, _PendingInsert],
    key_maps: KeyMaps,
) -> list[LoadCount]:
    counts = []
    for dimension, pending in additions.items():
        rows = pending.rows
        for parent in dimension.parents:
            keys = (
                key_maps[parent]
                if parent in key_maps
                else read_key_map(warehouse, parent)
            )
            rows = lookup_join(rows, keys, parent.natural_key)
        counts.append(_append_rows(warehouse, replace(pending, rows=rows)))
    return counts


def _append_rows(warehouse: TableFolder, pending: _PendingInsert) -> LoadCount:
    """Append staged rows, collecting the row count and maximum key during the write."""
    before = pending.before
    table = warehouse.declared[pending.before.table_name]
    write_stats = {"rows": 0, "highest": None}
    if pending.size or table.name not in warehouse:
        metrics = {"rows": F.count("*"), "highest": F.max(table.id_column)}
        write_stats = warehouse.append(table.name, pending.rows, metrics)
    logger.info("%s: %d rows inserted", table.name, write_stats["rows"])
    return LoadCount(
        table.name,
        rows_inserted=write_stats["rows"],
        rows_stored=before.rows_stored + write_stats["rows"],
        highest_key=write_stats["highest"] or before.highest_key,
    )
