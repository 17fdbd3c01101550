"""Jobs that load, refresh and reshape the warehouse.

Each job writes to ``target_dir``, defaulting to a new directory on shared storage. For the verify,
reshape and export jobs, ``source_dir`` is either a warehouse or an extract that is loaded first.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.concurrency import map_concurrently
from starmart.functions.numbers import money_sum_or_zero, null_to_zero
from starmart.model import shop, star
from starmart.model.spec import MONEY_TOTAL
from starmart.model.star import Dimension
from starmart.operators.frames import records_frame, union_all
from starmart.operators.joins import lookup_join
from starmart.plans.star import SourceStar, get_dimension_members, first_keys
from starmart.quality.verify import list_offenders, summarise
from starmart.sources.scratch import new_scratch_path
from starmart.sources.tables import (
    TableFolder,
    output_tables,
    shop_tables,
    warehouse_tables,
)
from starmart.warehouse import backfill, changes, compaction, load, playlists, reshape
from starmart.warehouse.export import export_fact
from starmart.warehouse.integrity import integrity_checks

_CATALOGUE_DIMENSIONS = (
    star.ARTIST,
    star.ALBUM,
    star.GENRE,
    star.MEDIA_TYPE,
    star.TRACK,
)


def warehouse_initial_load(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema from scratch and return the stored fact table."""
    warehouse = warehouse_tables(spark, target_dir)
    load.load_warehouse(shop_tables(spark, source_dir), warehouse, reset=True)
    return warehouse[star.FACT.name].select(*star.FACT_COLUMNS)


def warehouse_load_counts(
    spark: SparkSession,
    source_dir: str,
    *,
    reset: bool = False,
    target_dir: str | None = None,
) -> DataFrame:
    """Load an extract incrementally and return the inserted row count for each table."""
    source = shop_tables(spark, source_dir)
    warehouse = warehouse_tables(spark, target_dir)
    counts = load.load_warehouse(source, warehouse, reset)
    return records_frame(spark, map(asdict, counts), load.LOAD_COUNT_SCHEMA)


def warehouse_full_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    decision: str = "yes",
    target_dir: str | None = None,
) -> DataFrame:
    """If ``decision`` is ``yes``, truncate and reload, using the next customer extract if present.

    Source updates and deletes are applied only by a refresh. If the warehouse does not exist yet,
    it is first loaded from the source. Returns every stored customer with their sales totals.
    """
    extract = shop_tables(spark, source_dir)
    latest_customer_table = (
        shop.NEXT_EXTRACT_CUSTOMER
        if shop.NEXT_EXTRACT_CUSTOMER.name in extract
        else shop.CUSTOMER
    )
    source = extract.checked([*shop.SALES_TABLES, latest_customer_table])
    warehouse = warehouse_tables(spark, target_dir)
    if len(warehouse) == 0:
        load.load_warehouse(source, warehouse)
    refresh_source = {**source, shop.CUSTOMER.name: source[latest_customer_table.name]}
    load.refresh_warehouse(refresh_source, warehouse, decision)
    sales = (
        warehouse[star.FACT.name]
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    customers = warehouse[star.CUSTOMER.table.name].join(sales, "customer_key", "left")
    return customers.select(
        "customer_id",
        "customer_key",
        "city",
        "country",
        null_to_zero("line_count").alias("line_count"),
        null_to_zero("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
    )


def warehouse_load_restart(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Simulate a load interrupted after the catalogue dimensions, then run two normal loads.

    The second run must complete the load and the third must be a no-op. Returns the row counts
    that each run inserted into each table.
    """
    source = shop_tables(spark, source_dir).checked(shop.SALES_TABLES)
    warehouse = warehouse_tables(spark, target_dir)
    partial_counts = load.load_dimensions(source, warehouse, _CATALOGUE_DIMENSIONS)
    remaining_tables = list(star.TABLES.values())[len(partial_counts) :]
    runs = [
        partial_counts
        + [load.get_stored_count(warehouse, table) for table in remaining_tables],
        load.load_warehouse(source, warehouse),
        load.load_warehouse(source, warehouse),
    ]
    records = [
        {"load_run": run, **asdict(count)}
        for run, counts in enumerate(runs, 1)
        for count in counts
    ]
    return records_frame(spark, records, f"load_run int, {load.LOAD_COUNT_SCHEMA}")


def backfill_fact_keys(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Backfill null fact keys for late-arriving albums, genres, media types and employees.

    Late-arriving members are read from the ``_next`` extracts, falling back to the base tables.
    If the fact table is missing or empty, the warehouse is first loaded from the base tables.
    Returns every stored sale with the number of keys filled by this run, and logs the filled and
    remaining null counts per key.
    """
    extract = shop_tables(spark, source_dir)
    warehouse = warehouse_tables(spark, target_dir)
    source = extract.checked([shop.TRACK, shop.CUSTOMER])
    for table in (dimension.source for dimension in backfill.LATE_DIMENSIONS):
        next_name = shop.NEXT_EXTRACT_TABLES[table].name
        source[table.name] = extract[next_name if next_name in extract else table.name]
    if not load.get_stored_count(warehouse, star.FACT).rows_stored:
        load.load_warehouse(extract, warehouse)
    return backfill.backfill_keys(source, warehouse).sales.select(
        "invoice_line_id",
        "sales_key",
        *backfill.LATE_KEYS,
        "keys_filled",
        "total_amount",
    )


def compact_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    target_bytes: int = compaction.TARGET_BYTES,
) -> DataFrame:
    """Compact the small files in each year partition of the fact table without changing rows."""
    return compaction.compact_fact(warehouse_tables(spark, warehouse_dir), target_bytes)


def load_playlist_bridge(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Load the playlist dimension and bridge, and allocate track revenue equally across playlists.

    Tracks missing from the warehouse are loaded first. Revenue comes from the extract's sales.
    """
    source = shop_tables(spark, source_dir)
    warehouse = _load_dimension_tables(
        spark, source_dir, target_dir, *_CATALOGUE_DIMENSIONS
    )
    playlists.load_playlists(source, warehouse)
    source_star = SourceStar(
        source, {star.TRACK: load.read_key_map(warehouse, star.TRACK)}
    )
    return playlists.playlist_revenue(warehouse, source_star)


def verify_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check a warehouse for key uniqueness and referential integrity."""
    warehouse = _open_or_load_warehouse(spark, source_dir)
    checks = list(integrity_checks(warehouse))
    return summarise(checks, list_offenders(checks))


def load_catalog_dimensions(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Load the artist, album, genre and media type dimensions, and list their stored members."""
    dimensions = (star.ARTIST, star.ALBUM, star.GENRE, star.MEDIA_TYPE)
    warehouse = _load_dimension_tables(spark, source_dir, target_dir, *dimensions)
    return union_all(
        warehouse[dimension.table.name].select(
            lit(dimension.name).alias("dimension_name"),
            col(dimension.key).alias("surrogate_key"),
            col(dimension.natural_key).alias("source_id"),
            col(dimension.attributes[0]).alias("label"),
        )
        for dimension in dimensions
    )


def load_dim_track(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Load the five catalogue dimensions and return each track with its related dimension keys."""
    warehouse = _load_dimension_tables(
        spark, source_dir, target_dir, *_CATALOGUE_DIMENSIONS
    )
    artists = warehouse["dim_album"].selectExpr(
        "album_key", "artist_key as album_artist_key"
    )
    return lookup_join(warehouse["dim_track"], artists, "album_key").select(
        "track_id",
        "track_key",
        "track_name",
        "album_key",
        "media_type_key",
        "genre_key",
        "composer",
        "duration_ms",
        "size_bytes",
        "album_artist_key",
    )


def load_dim_employee(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Load the employee dimension, omitting contact details and keeping the manager's source id."""
    warehouse = _load_dimension_tables(spark, source_dir, target_dir, star.EMPLOYEE)
    employees = warehouse["dim_employee"]
    return employees.select("employee_id", "employee_key", *star.EMPLOYEE.attributes)


def load_dim_customer(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Load both customer extracts in order, inserting new ids and ignoring updates and deletes."""
    source = shop_tables(spark, source_dir)
    warehouse = warehouse_tables(spark, target_dir)
    [first_count] = load.load_dimensions(source, warehouse, [star.CUSTOMER])
    next_source = {shop.CUSTOMER.name: source[shop.NEXT_EXTRACT_CUSTOMER.name]}
    load.load_dimensions(next_source, warehouse, [star.CUSTOMER])
    return warehouse["dim_customer"].select(
        "customer_id",
        "customer_key",
        load.load_run_number([first_count]),
        *star.CUSTOMER.attributes,
    )


def build_key_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the natural-to-surrogate key mapping of an initial load for all eight dimensions."""
    source = shop_tables(spark, source_dir)

    def build_key_map(dimension: Dimension) -> DataFrame:
        return first_keys(source, dimension).select(
            lit(dimension.name).alias("dimension_name"),
            col(dimension.natural_key).cast("string").alias("natural_key"),
            col(dimension.key).alias("surrogate_key"),
        )

    return union_all(map_concurrently(spark, build_key_map, star.DIMENSIONS))


def detect_customer_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the next customer extract with the first, to help decide if a refresh is needed."""
    source = shop_tables(spark, source_dir)
    members = get_dimension_members(source, star.CUSTOMER, star.CUSTOMER.attributes)
    return changes.detect_drift(
        members, source[shop.NEXT_EXTRACT_CUSTOMER.name], star.CUSTOMER
    )


def upsert_dim_customer(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Upsert the next customer extract into the dimension, preserving surrogate keys."""
    source = shop_tables(spark, source_dir)
    folder = target_dir or new_scratch_path(spark, "dim-customer")
    dim_table = changes.open_upserted_dimension(spark, folder, star.CUSTOMER)
    if not dim_table.versions():
        changes.upsert(dim_table, source[shop.CUSTOMER.name], star.CUSTOMER)
    return changes.upsert(
        dim_table, source[shop.NEXT_EXTRACT_CUSTOMER.name], star.CUSTOMER
    )


def customer_dimension_history(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2025, 1, 1),
    later_day: date = date(2025, 2, 1),
    target_dir: str | None = None,
) -> DataFrame:
    """Track customer history across extracts (SCD Type 2) to report sales by past address."""
    source = shop_tables(spark, source_dir)
    folder = target_dir or new_scratch_path(spark, "customer-history")
    history_table = changes.open_history(spark, folder, star.CUSTOMER)
    if not history_table.versions():
        changes.record_history(
            history_table, source[shop.CUSTOMER.name], star.CUSTOMER, first_day
        )
    next_customers = source[shop.NEXT_EXTRACT_CUSTOMER.name]
    return changes.record_history(
        history_table, next_customers, star.CUSTOMER, later_day
    )


def sales_by_historic_region(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2020, 1, 1),
    later_day: date = date(2023, 1, 1),
) -> DataFrame:
    """Aggregate sales by year and by the customer's country as of the sale date.

    ``first_day`` and ``later_day`` are the effective dates of the two customer extracts. A customer
    exists if they appear in either; the region is null if no version was valid on the sale date.
    """
    history = customer_dimension_history(
        spark, source_dir, first_day=first_day, later_day=later_day
    )
    source = shop_tables(spark, source_dir).checked(
        [shop.INVOICE_LINE, shop.INVOICE, shop.TRACK]
    )
    source_star = SourceStar({**source, shop.CUSTOMER.name: history})
    orders = source_star.orders("customer_id", "sale_date")
    orders_with_country = changes.join_as_of(
        orders, "sale_date", history, star.CUSTOMER, ["country"]
    )
    sales = source_star.sales_of(
        orders_with_country, "sale_year", "country", "total_amount"
    )
    return sales.groupBy("sale_year", col("country").alias("region")).agg(
        F.count("*").alias("line_count"),
        money_sum_or_zero("total_amount").alias("total_amount"),
    )


def split_dimension(
    spark: SparkSession,
    source_dir: str,
    *,
    dimension: str,
    columns: Sequence[str],
    new_table: str,
    target_dir: str | None = None,
) -> DataFrame:
    """Normalize a dimension by moving ``columns`` into a new table of their distinct combinations.

    Returns the join of the two stored tables.
    """
    warehouse = _open_or_load_warehouse(
        spark, source_dir, *_resolve_dimension_dependencies([dimension])
    )
    target = output_tables(spark, target_dir)
    reshape.normalize_dimension(warehouse, dimension, columns, new_table, target)
    return reshape.join_dimensions(target, [dimension, new_table])


def combine_dimensions(
    spark: SparkSession,
    source_dir: str,
    *,
    dimensions: Sequence[str],
    new_table: str,
    target_dir: str | None = None,
) -> DataFrame:
    """Join a chain of dimensions on their keys and store the result as one denormalized table."""
    warehouse = _open_or_load_warehouse(
        spark, source_dir, *_resolve_dimension_dependencies(dimensions)
    )
    target = output_tables(spark, target_dir)
    return reshape.denormalize_dimensions(warehouse, dimensions, new_table, target)


def normalize_customer_dimension(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Move city, state and country from the customer dimension into a ``geography`` table.

    Returns the join of the two stored tables.
    """
    geo_columns = ["city", "state_name", "country"]
    other_columns = [
        name for name in star.CUSTOMER.attributes if name not in geo_columns
    ]
    joined = split_dimension(
        spark,
        source_dir,
        dimension="dim_customer",
        columns=geo_columns,
        new_table="geography",
        target_dir=target_dir,
    )
    return joined.select(
        "customer_id", "customer_key", *other_columns, "geography_id", *geo_columns
    )


def denormalize_track_dimension(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Denormalize the track, album and artist dimensions into one table, ``dim_catalogue``."""
    table_names = ["dim_track", "dim_album", "dim_artist"]
    catalogue = combine_dimensions(
        spark,
        source_dir,
        dimensions=table_names,
        new_table="dim_catalogue",
        target_dir=target_dir,
    )
    return catalogue.select(
        *(
            "track_id",
            "track_key",
            *star.TRACK.attributes,
            "genre_key",
            "media_type_key",
        ),
        *("album_key", "album_id", "album_title"),
        *("artist_key", "artist_id", "artist_name"),
    )


def export_fact_csv(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Export the full sales fact table as CSV files with a header, and read them back."""
    return export_fact(
        _open_or_load_warehouse(spark, source_dir), output_tables(spark, target_dir)
    )


def _load_dimension_tables(
    spark: SparkSession, source_dir: str, target_dir: str | None, *dimensions: Dimension
) -> TableFolder:
    warehouse = warehouse_tables(spark, target_dir)
    load.load_dimensions(shop_tables(spark, source_dir), warehouse, dimensions)
    return warehouse


def _resolve_dimension_dependencies(table_names: Sequence[str]) -> list[Dimension]:
    """Return the named dimensions and their transitive parents, in load order."""
    required = set(table_names)
    for dimension in reversed(star.DIMENSIONS):
        if dimension.table.name in required:
            required.update(parent.table.name for parent in dimension.parents)
    return [
        dimension for dimension in star.DIMENSIONS if dimension.table.name in required
    ]


def _open_or_load_warehouse(
    spark: SparkSession, folder: str, *dimensions: Dimension
) -> TableFolder:
    """Open the warehouse in ``folder``, or load a new one if ``folder`` holds an extract.

    A new warehouse contains only ``dimensions`` if any are given, and all tables otherwise.
    """
    existing = warehouse_tables(spark, folder)
    if not star.TABLES.keys().isdisjoint(existing):
        return existing
    if dimensions:
        return _load_dimension_tables(spark, folder, None, *dimensions)
    warehouse = warehouse_tables(spark)
    load.load_warehouse(shop_tables(spark, folder), warehouse)
    return warehouse
