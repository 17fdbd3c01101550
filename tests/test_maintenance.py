"""Test key backfills, file compaction and playlist bridge loads on a persisted warehouse."""

import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starmart.model import shop, star
from starmart.olap.jobs import olap_roll_up
from starmart.operators.frames import have_same_rows
from starmart.sources import folders
from starmart.sources.tables import shop_tables, warehouse_tables
from starmart.warehouse import compaction, jobs, load
from tests.support import (
    get_executed_plan,
    create_dataframe,
    collect_sorted_rows,
    read_stored_rows,
    write_extract,
)

PRICE = Decimal("1.50")

# Album 3, genre 8 and employee 7 are late-arriving; album 99 never arrives. The next extract renames album 5.
SHOP_EXTRACT = {
    "artist": [(1, "Duo")],
    "album": [(5, "Debut", 1)],
    "album_next": [(5, "Renamed", 1), (3, "Late", 1), (3, "Later", 1), (2, "Unsold")],
    "genre_next": [(8, "Jazz")],
    "media_type": [(1, "Tape")],
    "employee_next": [(7, "Park")],
    "track": [
        (10, "Opener", 5, 1),
        (20, "Encore", 3, 1, 8),
        (30, "Lost", 99),
        (40, "Unsold"),
    ],
    "store_customer": [{"customer_id": 1}, {"customer_id": 2, "support_rep_id": 7}],
    "invoice": [
        (1, 1, datetime(2022, 5, 5)),
        (2, 2, datetime(2023, 5, 5)),
        (3, 1, None),
    ],
    "invoice_line": [
        (1, 1, 10, PRICE, 2),
        (2, 2, 20, PRICE, 1),
        (3, 2, 30, PRICE, -1),
        (4, 3, 20, PRICE, None),
        (5, 3, 10, PRICE, 4),
        (6, 2, 10, PRICE, 2),
    ],
    "playlist": [(9, "Mix"), (9, "Other"), (4, " Solo "), (6, None)],
    "playlist_track": [(9, 10), (9, 10), (4, 10), (9, 30), (4, 40), (9, 77), (88, 10)],
}
# Expected album, genre, media type and employee keys for each invoice line after the backfill.
REPAIRED_ROWS = [
    (1, 1, None, 1, None),
    (2, 3, 1, 1, 1),
    (3, None, None, None, 1),
    (4, 3, 1, 1, None),
    (5, 1, None, 1, None),
    (6, 1, None, 1, 1),
]


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("shop"), SHOP_EXTRACT)


@pytest.fixture(scope="module")
def first_load(spark, source_dir, tmp_path_factory):
    """Load a warehouse whose fact table has one file per row, and return its root path."""
    warehouse = warehouse_tables(spark, str(tmp_path_factory.mktemp("first-load")))
    load.load_warehouse(shop_tables(spark, source_dir), warehouse)
    sales_df = create_dataframe(
        spark, star.FACT, collect_sorted_rows(warehouse["fact_sales"])
    )
    writer = sales_df.write.option("maxRecordsPerFile", 1).partitionBy("sale_year")
    writer.mode("overwrite").parquet(warehouse.path("fact_sales"))
    return warehouse.root


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    return warehouse_tables(
        spark, str(shutil.copytree(first_load, tmp_path / "ware house"))
    )


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("part-*.parquet"))


def list_year_partition_files(warehouse, year):
    return list_parquet_files(f"{warehouse.path('fact_sales')}/sale_year={year}")


def run_with_crash_after_renames(monkeypatch, num_renames, job):
    """Run a job and simulate a crash once it attempts more than `num_renames` directory renames."""
    remaining_renames = iter(range(num_renames))
    original_move = folders.move

    def move_or_raise(*args):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", move_or_raise)
        job()


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse, source_dir):
    sales_rows = collect_sorted_rows(warehouse["fact_sales"])
    files_2022 = list_year_partition_files(warehouse, 2022)
    partition_bytes = sum(
        file.stat().st_size for file in list_year_partition_files(warehouse, 2023)
    )
    report_rows = collect_sorted_rows(jobs.compact_warehouse(spark, warehouse.root))
    expected = [(2022, 1, 3, 1, 1), (2023, 3, 3, 3, 1), (None, 2, 6, 2, 1)]
    assert [row[:5] for row in report_rows] == expected
    assert (
        report_rows[1][5] == partition_bytes
        and len(list_year_partition_files(warehouse, 2023)) == 1
    )
    assert (
        collect_sorted_rows(warehouse["fact_sales"]) == sales_rows
        and list_year_partition_files(warehouse, 2022) == files_2022
    )

    files = list_parquet_files(warehouse.root)
    jobs.compact_warehouse(spark, warehouse.root)
    load.load_warehouse(shop_tables(spark, source_dir), warehouse)
    assert list_parquet_files(warehouse.root) == files
    assert collect_sorted_rows(olap_roll_up(spark, warehouse.root)) == [(2, 3)]


def test_compaction_splits_oversized_partition_by_line_id(spark, warehouse):
    partition_bytes = sum(
        file.stat().st_size for file in list_year_partition_files(warehouse, 2023)
    )
    jobs.compact_warehouse(spark, warehouse.root, target_bytes=partition_bytes - 1)
    arrow_tables = map(pq.read_table, list_year_partition_files(warehouse, 2023))
    first_file_ids, second_file_ids = (
        table["invoice_line_id"].to_pylist() for table in arrow_tables
    )
    assert first_file_ids + second_file_ids == [2, 3, 6]


@pytest.mark.parametrize(
    ("loads", "parts", "expected", "shuffled"),
    [
        ([[3, 1], [4, 2]], 1, [[1, 2, 3, 4]], False),
        (
            [[None, 2], [2, 4], [5, 9], [6, 7, 8]],
            3,
            [[None, 2, 2], [4, 5, 6], [7, 8, 9]],
            False,
        ),
        ([[7], [7], [7], [7]], 3, [[7, 7, 7, 7]], False),
        ([[None], [None], [None]], 2, [[None, None, None]], False),
        (
            [[1, 9], [2, 8], [3, 7], [None, 5, 10]],
            3,
            [[None, 1, 2], [3, 5, 7], [8, 9, 10]],
            True,
        ),
    ],
)
def test_compaction_shuffles_only_when_files_cannot_be_read_by_id_range(
    spark, tmp_path, monkeypatch, loads, parts, expected, shuffled
):
    warehouse = warehouse_tables(spark, str(tmp_path))
    for line_ids in loads:
        sales_df = create_dataframe(
            spark,
            star.FACT,
            [{"invoice_line_id": n, "sale_year": 2023} for n in line_ids],
        )
        warehouse.append("fact_sales", sales_df.coalesce(1))
    partition_bytes = sum(
        file.stat().st_size for file in list_year_partition_files(warehouse, 2023)
    )
    plans = []
    original_write = type(sales_df).write.fget

    def capture_plan_and_write(df):
        plans.append(get_executed_plan(df.select("*")))
        return original_write(df)

    monkeypatch.setattr(type(sales_df), "write", property(capture_plan_and_write))
    compaction.compact_fact(warehouse, target_bytes=partition_bytes // parts + 1)
    arrow_tables = map(pq.read_table, list_year_partition_files(warehouse, 2023))
    assert [table["invoice_line_id"].to_pylist() for table in arrow_tables] == expected
    assert ["Exchange" in plan for plan in plans] == [shuffled]


def test_load_writes_fact_table_with_custom_layout(
    spark, source_dir, warehouse, tmp_path
):
    def repartition_by_parity(sales_df):
        return sales_df.repartitionById(2, (col("invoice_line_id") % 2).cast("int"))

    custom_warehouse = warehouse_tables(spark, str(tmp_path / "laid out"))
    load.load_warehouse(
        shop_tables(spark, source_dir), custom_warehouse, layout=repartition_by_parity
    )
    arrow_tables = map(pq.read_table, list_year_partition_files(custom_warehouse, 2023))
    assert [sorted(table["invoice_line_id"].to_pylist()) for table in arrow_tables] == [
        [2, 6],
        [3],
    ]
    fact_dfs = (
        tables["fact_sales"].drop("sales_key")
        for tables in (custom_warehouse, warehouse)
    )
    assert have_same_rows(*fact_dfs)


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch, moves
):
    sales_rows = collect_sorted_rows(warehouse["fact_sales"])
    run_with_crash_after_renames(
        monkeypatch, moves, lambda: jobs.compact_warehouse(spark, warehouse.root)
    )
    new_sales_df = create_dataframe(
        spark, star.FACT, [{"sales_key": 7, "sale_year": 2023}, {"sales_key": 8}]
    )
    warehouse.append("fact_sales", new_sales_df)
    assert collect_sorted_rows(
        warehouse["fact_sales"]
    ) == sales_rows + collect_sorted_rows(new_sales_df)
    assert (
        collect_sorted_rows(
            jobs.compact_warehouse(spark, warehouse.root), "files_after"
        )
        == [(1,)] * 3
    )
    assert collect_sorted_rows(
        warehouse["fact_sales"]
    ) == sales_rows + collect_sorted_rows(new_sales_df)


def test_compaction_rejects_missing_fact_table_and_zero_target_size(
    spark, warehouse, source_dir
):
    with pytest.raises(FileNotFoundError, match="fact_sales"):
        jobs.compact_warehouse(spark, source_dir)
    with pytest.raises(ValueError, match="target size"):
        jobs.compact_warehouse(spark, warehouse.root, target_bytes=0)


@pytest.mark.parametrize(
    ("rows", "equal"),
    [
        ([(2, 2), (1, None), (2, 2)], True),
        ([(2, 2), (None, 1), (2, 2)], False),
        ([(2, 2), (1, None), (1, None)], False),
        ([(1, None)], False),
        ([], False),
    ],
)
def test_have_same_rows_compares_nulls_and_duplicate_counts(spark, rows, equal):
    original_df = create_dataframe(spark, "a int, b int", [(1, None), (2, 2), (2, 2)])
    assert (
        have_same_rows(original_df, create_dataframe(spark, "a int, b int", rows))
        is equal
    )


def test_bridge_allocates_track_revenue_across_playlists(spark, warehouse, source_dir):
    expected = [
        (4, 1, " Solo ", 2, 12, 6.0),
        (6, 2, None, 0, 0, 0.0),
        (9, 3, "Mix", 2, 10.5, 4.5),
    ]
    report_df = jobs.load_playlist_bridge(spark, source_dir, target_dir=warehouse.root)
    assert collect_sorted_rows(report_df) == expected
    expected_bridge = [(1, 1, 0.5), (1, 4, 1.0), (3, 1, 0.5), (3, 3, 1.0)]
    assert read_stored_rows(warehouse.root, star.BRIDGE.name) == expected_bridge

    files = list_parquet_files(warehouse.root)
    rerun_df = jobs.load_playlist_bridge(spark, source_dir, target_dir=warehouse.root)
    assert (
        collect_sorted_rows(rerun_df) == expected
        and list_parquet_files(warehouse.root) == files
    )


def test_bridge_reflects_latest_extract_and_is_truncated_by_full_refresh(
    spark, warehouse, tmp_path
):
    next_extract = SHOP_EXTRACT | {
        "track": [(5, "New"), *SHOP_EXTRACT["track"]],
        "playlist_track": [(4, 5), (4, 10)],
    }
    for extract in (SHOP_EXTRACT, next_extract):
        extract_dir = write_extract(
            tmp_path / f"with-{len(extract['track'])}-tracks", extract
        )
        jobs.load_playlist_bridge(spark, extract_dir, target_dir=warehouse.root)
    assert read_stored_rows(warehouse.root, star.BRIDGE.name) == [
        (1, 1, 1.0),
        (1, 5, 1.0),
    ]
    load.refresh_warehouse(shop_tables(spark, extract_dir), warehouse, "yes")
    assert read_stored_rows(warehouse.root, star.BRIDGE.name) == []


def test_verification_detects_orphan_and_duplicate_bridge_keys(spark, warehouse):
    warehouse.append(
        star.PLAYLIST.table.name, create_dataframe(spark, star.PLAYLIST.table, [(1, 4)])
    )
    warehouse.append(
        star.BRIDGE.name,
        create_dataframe(spark, star.BRIDGE, [(1, 1), (1, 1), (1, 77)]),
    )
    checks_df = jobs.verify_warehouse(spark, warehouse.root)
    assert [row[:2] for row in collect_sorted_rows(checks_df.where("not passed"))] == [
        (star.BRIDGE.name, "known_track_key"),
        (star.BRIDGE.name, "unique_key"),
    ]
