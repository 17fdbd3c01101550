"""Test the query plans for large, multi-task tables by lowering the rows-per-task threshold."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from starmart.cleansing.jobs import cleanse_source_database
from starmart.model import shop, star
from starmart.olap.jobs import cube_subtotals
from starmart.operators import frames, repeats
from starmart.operators.dedupe import deduplicate_by_key
from starmart.plans.star import first_keys
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import shop_tables, warehouse_tables
from starmart.streaming.deliveries import read_file_stream
from starmart.streaming.loads import FactStream
from starmart.warehouse import jobs, load
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    create_dataframe,
    query_rows,
    collect_sorted_rows,
    write_extract,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 20)


def test_duplicate_detection_sizes_partitions_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 4000)
    key_expr = "case when id % 2 = 0 then -1 when id < 5 then null when id < 11 then 7 else id end"
    df = spark.range(0, 400_000, numPartitions=4).selectExpr(f"{key_expr} as key")
    duplicates_df = repeats.repeated(df, ["key"])
    assert collect_sorted_rows(duplicates_df) == [(-1, 200_000), (7, 3), (None, 2)]
    (num_partitions,) = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(duplicates_df)
    )
    assert int(num_partitions) >= 100
    partition_ids_df = repeats.prefilter_duplicate_keys(df, ["key"]).selectExpr(
        "spark_partition_id() as task"
    )
    assert (
        max(
            row_count
            for _, row_count in partition_ids_df.groupBy("task").count().collect()
        )
        < 200_000
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write an extract with conflicting track, customer and invoice versions, duplicate lines and orphans."""
    indexed_ids = list(enumerate([*range(24), 3, 4]))
    lines = [(n, n % 25, n % 26, Decimal("1.50"), n % 3) for n in range(170)]
    rows_by_table = {
        "artist": [(1, "Duo")],
        "album": [(1, "Debut", 1)],
        "genre": [(0, "Rock"), (1, "Jazz")],
        "media_type": [(1, "Tape")],
        "track": [
            (n, f"Take {99 - index}", 1, 1, index % 3) for index, n in indexed_ids
        ],
        "store_customer": [
            {"customer_id": n, "country": str(index % 4)} for index, n in indexed_ids
        ],
        "store_customer_next": [
            {"customer_id": n + 1, "country": str(n % 3)} for _, n in indexed_ids
        ],
        "invoice": [
            (n, 24 - index, datetime(2021 + n % 4, 1 + n % 7, 5))
            for index, n in indexed_ids
        ],
        "invoice_line": lines + lines[:9],
    }
    return write_extract(tmp_path_factory.mktemp("shop"), rows_by_table)


def test_large_incremental_load_scans_fact_table_once(spark, shop_dir, request):
    source = shop_tables(spark, shop_dir)
    warehouse = warehouse_tables(spark)
    lines_df = source["invoice_line"]
    order_lookup, track_lookup = load.build_fact_lookups(
        source, {star.DATE: first_keys(source, star.DATE)}
    )
    initial_count = load.get_stored_count(warehouse, star.FACT)
    first_load_count = load.insert_new_sales(
        warehouse,
        initial_count,
        lines_df.where("quantity = 1"),
        order_lookup,
        track_lookup,
    )

    plans = request.getfixturevalue("stored_plans")
    load.insert_new_sales(
        warehouse, first_load_count, lines_df, order_lookup, track_lookup
    )
    expected = sorted(
        query_rows(shop_dir, "SELECT invoice_line_id FROM unnumbered_fact")
    )
    assert collect_sorted_rows(warehouse["fact_sales"], "invoice_line_id") == expected
    assert (
        len(re.findall(r"FileScan parquet \[invoice_line_id#\d+L,sale_year", plans[-1]))
        == 1
    )
    assert not re.search(r"Join \[invoice_line_id.*LeftSemi", plans[-1])


@pytest.mark.parametrize("most_ids", [1, 2])
def test_deduplicates_ids_regardless_of_broadcast_threshold(
    spark, monkeypatch, most_ids
):
    monkeypatch.setattr(repeats, "BROADCAST_IDS", most_ids)
    df = create_dataframe(spark, "id bigint", zip([*range(30), 7, 7, None, None]))
    with ScratchSpace(spark, "repeats") as scratch:
        flagged = repeats.flag_duplicates(df, "id", scratch)
        deduplicated_df = repeats.resolve_duplicates(
            flagged, lambda duplicates_df: duplicates_df.distinct()
        )
        assert collect_sorted_rows(deduplicated_df) == list(zip([*range(30), None]))


def test_subtotals_use_hash_join_without_pre_aggregating_by_track(
    spark, many_partitions, shop_dir
):
    totals_df = cube_subtotals(spark, shop_dir)
    assert_matches_sql(totals_df, cube_subtotals, shop_dir)
    plan_above_join, _ = get_executed_plan(totals_df).split(
        "ShuffledHashJoin [track_id"
    )
    assert "Aggregate" not in plan_above_join.rsplit("Exchange", 1)[1]


def test_duplicate_text_detection_handles_hash_collisions(spark):
    # The hash function skips nulls, so the last two rows collide.
    rows = [*((str(n % 28), None) for n in range(30)), ("moved", None), (None, "moved")]
    duplicates_df = repeats.repeated_texts(
        create_dataframe(spark, "a string, b string", rows), ["a", "b"]
    )
    assert collect_sorted_rows(duplicates_df) == [("0", None, 2), ("1", None, 2)]


def test_dense_scratch_tables_preserve_keys_and_reduce_file_size(spark):
    keys_df = spark.range(0, 50_000, numPartitions=1)
    file_sizes = []
    for dense in (False, True):
        with ScratchSpace(spark, "keys", dense) as scratch:
            stored_df = scratch.store(keys_df)
            assert frames.have_same_rows(stored_df, keys_df)
            files_df = spark.read.format("binaryFile").load(stored_df.inputFiles())
            file_sizes.append(files_df.first()["length"])
    assert file_sizes[1] * 10 < file_sizes[0]


def test_deduplication_shuffles_only_rows_with_duplicate_ids(spark, shop_dir):
    source = shop_tables(spark, shop_dir)
    with ScratchSpace(spark, "repeats") as scratch:
        tracks_df = deduplicate_by_key(
            load.flag_source_duplicates(source, scratch)["track"], shop.TRACK
        )
        assert collect_sorted_rows(tracks_df) == collect_sorted_rows(
            deduplicate_by_key(source["track"], shop.TRACK)
        )
        assert "Exchange" not in get_executed_plan(tracks_df).split("FileScan")[0]


def test_large_full_refresh_matches_reference_sql(spark, shop_dir):
    job = jobs.warehouse_full_refresh
    assert_matches_sql(job(spark, shop_dir), job, shop_dir)


def test_sales_by_historic_region_skips_pre_aggregation_by_customer_and_date(
    spark, shop_dir
):
    totals_df = jobs.sales_by_historic_region(spark, shop_dir)
    assert_matches_sql(totals_df, jobs.sales_by_historic_region, shop_dir)
    assert not re.search(
        r"Aggregate\(keys=\[customer_id\S+ sale_date", get_executed_plan(totals_df)
    )


def test_cleansing_scans_only_id_columns_to_find_duplicates(
    spark, shop_dir, stored_plans
):
    assert_matches_sql(
        cleanse_source_database(spark, shop_dir), cleanse_source_database, shop_dir
    )
    scanned_columns = set(
        re.findall(r"FileScan parquet \[(\w+)#\d+L]", "".join(stored_plans))
    )
    assert scanned_columns == {
        "track_id",
        "customer_id",
        "invoice_id",
        "invoice_line_id",
    }


def test_large_micro_batch_joins_tracks_once(spark, shop_dir, tmp_path, request):
    source = shop_tables(spark, shop_dir)
    stream = FactStream(warehouse_tables(spark))
    stream.prepare(source)
    source["invoice_line"].write.parquet(landing_dir := f"{tmp_path}/lines")

    plans = request.getfixturevalue("stored_plans")
    stream.start(
        read_file_stream(spark, shop.INVOICE_LINE, landing_dir)
    ).awaitTermination()
    expected = query_rows(shop_dir, "FROM unnumbered_fact ORDER BY invoice_line_id")
    assert collect_sorted_rows(stream.result().drop("sales_key")) == expected
    assert len(re.findall(r"Join \[track_id", plans[-1])) == 1
