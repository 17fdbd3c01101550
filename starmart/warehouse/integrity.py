"""Check stored Parquet tables against the constraints a relational warehouse enforces on write."""

from collections.abc import Iterator

from starmart.model import star
from starmart.operators.repeats import repeated
from starmart.quality.findings import missing_parents
from starmart.quality.verify import Check
from starmart.sources.tables import Tables


def integrity_checks(warehouse: Tables) -> Iterator[Check]:
    """Yield checks for surrogate and natural key uniqueness and for referential integrity.

    The playlist tables are checked only if they exist in the warehouse.
    """
    natural_keys = {
        dim.table: dim.natural_key for dim in (*star.DIMENSIONS, star.PLAYLIST)
    }
    natural_keys[star.FACT] = "invoice_line_id"
    optional_tables = (
        table for table in star.PLAYLIST_TABLES if table.name in warehouse
    )
    for table in (*star.TABLES.values(), *optional_tables):
        df = warehouse[table.name]
        yield Check(table.name, "unique_key", repeated(df, table.key))
        if table in natural_keys:
            yield Check(
                table.name, "unique_natural_key", repeated(df, [natural_keys[table]])
            )
        for fk in table.foreign_keys:
            yield Check(
                table.name, f"known_{fk.column}", missing_parents(warehouse, table, fk)
            )
