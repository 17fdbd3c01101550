"""Append batches of related synthetic rows to all source tables."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from starmart.concurrency import map_concurrently
from starmart.functions.dates import to_local_timestamp
from starmart.functions.draws import RandomColumnGenerator
from starmart.functions.numbers import null_to_zero
from starmart.functions.text import fit
from starmart.model import shop
from starmart.model.spec import Field, Table, group_by_dependency_level
from starmart.sources.tables import TableFolder

# Number of rows each batch adds per table. Duplicate playlist entries are dropped.
BATCH_ROWS = {
    "artist": 10,
    "genre": 5,
    "media_type": 3,
    "album": 20,
    "track": 50,
    "employee": 5,
    "store_customer": 15,
    "invoice": 30,
    "invoice_line": 100,
    "playlist": 5,
    "playlist_track": 50,
}

_ROWS_PER_TASK = 500_000


def append_synthetic_batches(
    database: TableFolder, num_batches: int, seed: int, now: datetime
) -> dict[str, range]:
    """Append batches to the stored tables in dependency order and return each table's new IDs.

    IDs continue from the current maximum, and foreign keys reference rows from the same call.
    The new IDs are contiguous, so parent keys are sampled arithmetically without a join.
    """
    spark = database.spark

    def allocate_ids(table: Table) -> tuple[str, range]:
        database.ensure(table.name)
        start_id = (
            database[table.name].agg(null_to_zero(F.max(table.id_column))).first()[0]
            + 1
        )
        return table.name, range(
            start_id, start_id + num_batches * BATCH_ROWS[table.name]
        )

    single_key_tables = [table for table in shop.TABLES.values() if len(table.key) == 1]
    new_ids = dict(map_concurrently(spark, allocate_ids, single_key_tables))

    def append_rows(table: Table) -> None:
        row_ids = new_ids.get(table.name, range(num_batches * BATCH_ROWS[table.name]))
        new_df = generate_rows(spark, table, row_ids, new_ids, seed, now)
        if table.name not in new_ids:
            database.ensure(table.name)
            existing_df = _find_existing_rows_for_ids(database, table, new_ids)
            new_df = new_df.distinct().join(existing_df, table.columns, "anti")
        database.append(table.name, new_df)

    for level_tables in group_by_dependency_level(shop.TABLES.values()):
        map_concurrently(spark, append_rows, level_tables)
    return new_ids


def generate_rows(
    spark: SparkSession,
    table: Table,
    ids: range,
    parent_ids: Mapping[str, range],
    seed: int,
    now: datetime,
) -> DataFrame:
    """Generate one row per ID, with text within column widths and foreign keys from ``parent_ids``."""
    generators = _column_generators(
        RandomColumnGenerator(seed, table.name, "id"), to_local_timestamp(now)
    )
    fk_ranges = {fk.column: parent_ids[fk.parent] for fk in table.parent_keys}

    def generate_column(field: Field) -> Column:
        rng = RandomColumnGenerator(seed, table.name, "id").part(field.name)
        if field.name in fk_ranges:
            return rng.integer(fk_ranges[field.name][0], fk_ranges[field.name][-1])
        if field.name in table.key:
            return col("id")
        value = generators[field.name.removeprefix("billing_")](rng)
        return fit(value, field.width) if field.width else value

    ids_df = spark.range(
        ids.start, ids.stop, numPartitions=len(ids) // _ROWS_PER_TASK + 1
    )
    columns = [
        generate_column(field).cast(field.data_type).alias(field.name)
        for field in table.fields
    ]
    return ids_df.select(*columns)


def _find_existing_rows_for_ids(
    database: TableFolder, table: Table, new_ids: Mapping[str, range]
) -> DataFrame:
    """Return stored rows that reference only new IDs, as pre-existing orphan rows may happen to."""
    existing_df = database[table.name]
    for fk in table.parent_keys:
        existing_df = existing_df.where(col(fk.column) >= new_ids[fk.parent].start)
    return existing_df.distinct()


def _column_generators(
    row_rng: RandomColumnGenerator, now: Column
) -> dict[str, Callable[[RandomColumnGenerator], Column]]:
    """Return the value generator functions, keyed by column name."""

    def generate_duration() -> Column:
        return row_rng.part("duration_ms").integer(60_000, 300_000)

    def generate_phone(rng: RandomColumnGenerator) -> Column:
        return format_string("+999 %d", rng.integer(100_000_000, 999_999_999))

    return {
        "artist_name": lambda rng: rng.name(2),
        "album_title": lambda rng: rng.name(3),
        "genre_name": RandomColumnGenerator.name,
        "media_type_name": RandomColumnGenerator.name,
        "playlist_name": lambda rng: rng.name(2),
        "track_name": lambda rng: rng.name(4),
        "composer": lambda rng: rng.name(2),
        "duration_ms": lambda _: generate_duration(),
        "size_bytes": lambda rng: generate_duration() * rng.integer(50, 150),
        "unit_price": lambda rng: rng.money(0.99, 1.99),
        "quantity": lambda rng: rng.integer(1, 5),
        "total": lambda rng: rng.money(10.00, 500.00),
        "invoice_date": lambda rng: rng.day(now, 0, 5),
        "birth_date": lambda rng: rng.day(now, 25, 60),
        "hire_date": lambda rng: rng.day(now, 0, 20),
        "job_title": lambda rng: rng.name(2),
        "reports_to": lambda _: lit(None),
        "first_name": RandomColumnGenerator.name,
        "last_name": RandomColumnGenerator.name,
        "company": lambda rng: rng.name(2),
        "address": lambda rng: format_string(
            "%d %s Road", rng.integer(1, 999), rng.name()
        ),
        "city": RandomColumnGenerator.name,
        "state": RandomColumnGenerator.name,
        "state_name": RandomColumnGenerator.name,
        "country": RandomColumnGenerator.name,
        "postal_code": lambda rng: format_string("%05d", rng.integer(0, 99_999)),
        "phone": generate_phone,
        "fax": generate_phone,
        "email": lambda rng: format_string("%s%d@shop.example", rng.word(), rng.row_id),
    }
