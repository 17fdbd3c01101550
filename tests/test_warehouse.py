import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starmart.model import shop, star
from starmart.quality.jobs import profile_source_tables
from starmart.sources.tables import (
    TableFolder,
    output_tables,
    shop_tables,
    warehouse_tables,
)
from starmart.warehouse import load
from starmart.warehouse.export import export_fact
from starmart.warehouse.jobs import verify_warehouse
from tests.support import (
    create_dataframe,
    sort_rows,
    query_rows,
    collect_sorted_rows,
    write_extract,
)

PRICE = Decimal("1.50")

INITIAL_EXTRACT = {
    "album": [(5, "Debut")],
    "track": [(20, "Opener", 5)],
    "store_customer": [(20, "Kim")],
    "invoice": [(1, 20, datetime(2023, 5, 5))],
    "invoice_line": [(10, 1, 20, PRICE, 2), (11, 2, 20, PRICE, 1)],
}
# The album is deleted, the track is renamed, and the invoice for line 11 arrives late.
INCREMENTAL_EXTRACT = {
    "track": [(20, "Renamed", 5), (10, "New")],
    "store_customer": [(20, "Kim"), (10, "Lee")],
    "invoice": [(1, 10, datetime(2024, 1, 1)), (2, 10, datetime(2021, 1, 1))],
    "invoice_line": INITIAL_EXTRACT["invoice_line"],
}


def snapshot_warehouse(warehouse):
    """Return all rows, listing sales keys separately as their assignment is nondeterministic."""
    rows_by_table = {
        name: collect_sorted_rows(warehouse[name].drop("sales_key"))
        for name in star.TABLES
    }
    return rows_by_table, collect_sorted_rows(warehouse["fact_sales"], "sales_key")


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.root).rglob("*"))


@pytest.fixture
def later(spark, tmp_path):
    return shop_tables(spark, write_extract(tmp_path / "later", INCREMENTAL_EXTRACT))


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    source_dir = write_extract(tmp_path_factory.mktemp("first"), INITIAL_EXTRACT)
    warehouse = warehouse_tables(spark, str(tmp_path_factory.mktemp("first-load")))
    load.load_warehouse(shop_tables(spark, source_dir), warehouse)
    return warehouse.root


@pytest.fixture
def loaded(spark, first_load, tmp_path):
    """Return a copy of the initially loaded warehouse that the test can modify."""
    return warehouse_tables(
        spark, str(shutil.copytree(first_load, tmp_path / "warehouse"))
    )


def test_incremental_load_inserts_only_new_keys(loaded, later):
    counts = load.load_warehouse(later, loaded)
    assert {
        count.table_name: count.rows_inserted for count in counts if count.rows_inserted
    } == {
        "dim_track": 1,
        "dim_customer": 1,
        "dim_date": 2,
        "fact_sales": 1,
    }
    tracks = collect_sorted_rows(
        loaded["dim_track"], "track_key", "track_id", "track_name"
    )
    assert tracks == [(1, 20, "Opener"), (2, 10, "New")]
    columns = [
        "sales_key",
        "invoice_line_id",
        "date_key",
        "customer_key",
        "album_key",
        "sale_year",
    ]
    assert collect_sorted_rows(loaded["fact_sales"], *columns) == [
        (1, 10, 1, 1, 1, 2023),
        (2, 11, 2, 2, 1, 2021),
    ]

    files_before = list_warehouse_files(loaded)
    assert not any(count.rows_inserted for count in load.load_warehouse(later, loaded))
    assert list_warehouse_files(loaded) == files_before


def test_full_refresh_replaces_all_existing_data(spark, loaded, later):
    load.refresh_warehouse(later, loaded, "yes")
    fresh_warehouse = warehouse_tables(spark)
    load.load_warehouse(later, fresh_warehouse)
    assert snapshot_warehouse(loaded) == snapshot_warehouse(fresh_warehouse)


def test_refresh_requires_confirmation_and_readable_source(
    spark, loaded, later, tmp_path
):
    files_before = list_warehouse_files(loaded)
    assert load.refresh_warehouse(later, loaded, "no") == []
    with pytest.raises(ValueError, match="'yes' or 'no'"):
        load.refresh_warehouse(later, loaded, "maybe")
    with pytest.raises(FileNotFoundError):
        load.refresh_warehouse(
            shop_tables(spark, str(tmp_path / "nowhere")), loaded, "yes"
        )
    assert list_warehouse_files(loaded) == files_before


class FailingWarehouse(TableFolder):
    """A warehouse that simulates a storage failure on writes to `failing_table`."""

    def __init__(self, warehouse, failing_table):
        super().__init__(warehouse.spark, warehouse.root, star.TABLES.values())
        self.failing_table = failing_table

    def _write(self, name, df, mode):
        if name == self.failing_table:
            raise OSError("storage is gone")
        super()._write(name, df, mode)


def test_interrupted_refresh_completes_on_rerun(loaded, later):
    with pytest.raises(OSError):
        load.refresh_warehouse(later, FailingWarehouse(loaded, "dim_track"), "yes")
    assert loaded["fact_sales"].count() == 0
    load.refresh_warehouse(later, loaded, "yes")
    assert collect_sorted_rows(loaded["dim_track"], "track_key", "track_name") == [
        (1, "New"),
        (2, "Renamed"),
    ]
    assert collect_sorted_rows(
        loaded["fact_sales"], "invoice_line_id", "track_key"
    ) == [(10, 2), (11, 2)]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, many_partitions, awkward_dir
):
    source = shop_tables(spark, awkward_dir)
    warehouse = warehouse_tables(spark)
    for failing_table in ("dim_genre", "fact_sales"):
        with pytest.raises(OSError):
            load.load_warehouse(source, FailingWarehouse(warehouse, failing_table))
        table_names = list(star.TABLES)
        assert set(warehouse) == set(table_names[: table_names.index(failing_table)])

    counts = load.load_warehouse(source, warehouse)
    expected_counts = dict(query_rows(awkward_dir, "FROM warehouse_sizes"))
    assert {count.table_name: count.rows_stored for count in counts} == expected_counts
    fact_df = warehouse["fact_sales"]
    assert collect_sorted_rows(fact_df, "sales_key") == list(
        zip(range(1, expected_counts["fact_sales"] + 1))
    )
    expected = query_rows(awkward_dir, "FROM unnumbered_fact")
    assert collect_sorted_rows(fact_df, *star.FACT_COLUMNS[1:]) == sort_rows(expected)


def test_dimension_resolves_parent_keys_from_previous_load(spark):
    warehouse = warehouse_tables(spark)
    artists_df = create_dataframe(spark, shop.ARTIST, [(8,), (3,)])
    load.load_dimensions({"artist": artists_df}, warehouse, [star.ARTIST])
    albums_df = create_dataframe(
        spark, shop.ALBUM, [(1, "Known", 8), (2, "Unknown", 9)]
    )
    load.load_dimensions({"album": albums_df}, warehouse, [star.ALBUM])
    assert collect_sorted_rows(warehouse["dim_album"]) == [
        (1, 1, "Known", 2),
        (2, 2, "Unknown", None),
    ]


def test_amount_overflow_fails_refresh_without_modifying_warehouse(
    spark, loaded, tmp_path
):
    rows_by_table = {
        **INITIAL_EXTRACT,
        "invoice_line": [(10, 1, 20, Decimal("99999999.99"), 2)],
    }
    files_before = list_warehouse_files(loaded)
    with pytest.raises(PySparkException, match="does not fit"):
        load.refresh_warehouse(
            shop_tables(spark, write_extract(tmp_path, rows_by_table)), loaded, "yes"
        )
    assert list_warehouse_files(loaded) == files_before


def test_dimensions_can_be_profiled_like_source_tables(spark, first_load):
    profile_df = profile_source_tables(spark, first_load, prefix="dim_al")
    assert collect_sorted_rows(
        profile_df, "column_name", "is_primary_key", "parent_table", "row_count"
    ) == [
        ("album_id", False, None, 1),
        ("album_key", True, None, 1),
        ("album_title", False, None, 1),
        ("artist_key", False, "dim_artist", 1),
    ]


def test_verification_detects_duplicate_and_orphaned_keys(spark, loaded):
    assert (
        collect_sorted_rows(verify_warehouse(spark, loaded.root), "passed")
        == [(True,)] * 29
    )
    loaded.append(
        "dim_customer", create_dataframe(spark, star.CUSTOMER.table, [(1, 5), (2, 20)])
    )
    loaded.recreate("dim_album")
    assert collect_sorted_rows(
        verify_warehouse(spark, loaded.root).where("not passed").drop("passed")
    ) == [
        ("dim_customer", "unique_key", 1),
        ("dim_customer", "unique_natural_key", 1),
        ("dim_track", "known_album_key", 1),
        ("fact_sales", "known_album_key", 1),
    ]


def test_edge_case_load_passes_verification(spark, awkward_dir):
    assert set(
        collect_sorted_rows(verify_warehouse(spark, awkward_dir), "violations")
    ) == {(0,)}


def test_fact_export_writes_header_and_overwrites_previous_export(
    spark, loaded, tmp_path
):
    def read_exported_lines():
        files = tmp_path.glob("fact_sales.csv/*.csv")
        return [line for file in files for line in file.read_text().splitlines()]

    header = ",".join(star.FACT_COLUMNS)
    target = output_tables(spark, str(tmp_path))
    export_fact(loaded, target)
    assert read_exported_lines() == [header, "1,10,1,1,1,1,,,,2,1.50,3.00"]
    assert export_fact(warehouse_tables(spark), target).count() == 0
    assert read_exported_lines() == [header]
    assert loaded["fact_sales"].count() == 1
