import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from starmart.growth.generate import append_synthetic_batches
from starmart.growth.jobs import grow_source_database
from starmart.model import shop
from starmart.quality.jobs import verify_source_database
from starmart.sources.tables import shop_tables
from tests.support import (
    parse_row,
    collect_sorted_rows,
    read_stored_rows,
    write_extract,
)

ROWS_PER_BATCH = {
    **{
        "artist": 10,
        "genre": 5,
        "media_type": 3,
        "album": 20,
        "track": 50,
        "employee": 5,
    },
    **{"store_customer": 15, "invoice": 30, "invoice_line": 100, "playlist": 5},
}


@pytest.fixture(scope="module")
def grown(spark, larger_dir, tmp_path_factory):
    """Return the output directory and the generated rows by table. About 7,000 invoices yield eight batches."""
    target_dir = str(tmp_path_factory.mktemp("grown"))
    new_rows = {table_name: [] for table_name in ROWS_PER_BATCH}
    added_df = grow_source_database(
        spark, larger_dir, now=shop.EXTRACT_TIME, target_dir=target_dir
    )
    for table_name, new_id, serialized_row in collect_sorted_rows(added_df):
        row = parse_row(serialized_row, shop.TABLES[table_name])
        assert row[shop.TABLES[table_name].id_column] == new_id
        new_rows[table_name].append(row)
    return target_dir, new_rows


def test_new_ids_are_sequential_and_existing_rows_are_preserved(grown, larger_dir):
    target_dir, new_rows = grown
    for table_name, rows in new_rows.items():
        existing_rows, added_rows = read_stored_rows(larger_dir, table_name), [
            tuple(row.values()) for row in rows
        ]
        first_id = existing_rows[-1][0] + 1
        assert [row[0] for row in added_rows] == list(
            range(first_id, first_id + 8 * ROWS_PER_BATCH[table_name])
        )
        assert read_stored_rows(target_dir, table_name) == existing_rows + added_rows


def test_new_rows_satisfy_constraints_and_reference_new_parent_rows(grown):
    _, new_rows = grown
    for table_name, rows in new_rows.items():
        table = shop.TABLES[table_name]
        for foreign_key in table.parent_keys:
            parent_ids = {
                parent[foreign_key.parent_column]
                for parent in new_rows[foreign_key.parent]
            }
            assert {row[foreign_key.column] for row in rows} <= parent_ids
        for row in rows:
            assert all(row[column] is not None for column in table.required_columns)
            assert all(
                len(row[field.name]) <= field.width
                for field in table.fields
                if field.width
            )


def test_new_values_are_within_expected_ranges(grown):
    _, new_rows = grown
    for table_name in ("genre", "media_type"):
        assert all(
            re.fullmatch("[A-Z][a-z]+", row[f"{table_name}_name"])
            for row in new_rows[table_name]
        )
    assert all(employee["reports_to"] is None for employee in new_rows["employee"])
    for track in new_rows["track"]:
        assert 60_000 <= track["duration_ms"] <= 300_000
        assert 50 <= track["size_bytes"] / track["duration_ms"] <= 150
    prices = {row["unit_price"] for row in new_rows["track"] + new_rows["invoice_line"]}
    assert (min(prices), max(prices)) == (Decimal("0.99"), Decimal("1.99"))
    assert {line["quantity"] for line in new_rows["invoice_line"]} == {1, 2, 3, 4, 5}
    for invoice in new_rows["invoice"]:
        assert 10 <= invoice["total"] <= 500
        assert datetime(2020, 1, 1) <= invoice["invoice_date"] < datetime(2025, 1, 1)


def test_new_playlist_tracks_are_unique_and_reference_new_rows(grown, larger_dir):
    target_dir, new_rows = grown
    new_pair_counts = Counter(read_stored_rows(target_dir, "playlist_track"))
    new_pair_counts -= Counter(read_stored_rows(larger_dir, "playlist_track"))
    assert 0 < len(new_pair_counts) <= 8 * 50 and set(new_pair_counts.values()) == {1}
    playlist_ids, track_ids = map(set, zip(*new_pair_counts))
    assert playlist_ids <= {row["playlist_id"] for row in new_rows["playlist"]}
    assert track_ids <= {row["track_id"] for row in new_rows["track"]}


def test_existing_orphan_playlist_tracks_are_not_duplicated(spark, tmp_path):
    all_pairs = [
        (playlist_id, track_id)
        for playlist_id in range(1, 6)
        for track_id in range(1, 51)
    ]
    source_dir = write_extract(tmp_path / "source", {"playlist_track": all_pairs})
    grow_source_database(spark, source_dir, target_dir=str(tmp_path))
    assert read_stored_rows(tmp_path, "playlist_track") == all_pairs


def test_generated_rows_are_deterministic_per_seed(spark, empty_dir):
    first_rows, same_seed_rows, other_seed_rows = (
        collect_sorted_rows(
            grow_source_database(spark, empty_dir, seed=seed, now=shop.EXTRACT_TIME)
        )
        for seed in (1, 1, 2)
    )
    assert first_rows == same_seed_rows != other_seed_rows


def test_fully_synthetic_database_passes_verification(spark):
    database = shop_tables(spark)
    assert append_synthetic_batches(database, 2, 0, shop.EXTRACT_TIME)[
        "artist"
    ] == range(1, 21)
    assert verify_source_database(spark, database.root).where("not passed").count() == 0
