"""Test jobs against hand-calculated results for a small dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.cli import JOBS
from tests.support import sort_rows, collect_sorted_rows, write_extract

# Track 1 is rock, 2 is jazz, 3 has no album and 4 has no genre. Customer 3 is new in 2023.
SHOP_EXTRACT = {
    "artist": [(1, "A")],
    "album": [(1, "X", 1)],
    "genre": [(1, "Rock"), (2, "Jazz")],
    "media_type": [(1, "Audio")],
    "track": [
        (1, "a", 1, 1, 1),
        (2, "b", 1, 1, 2),
        (3, "c", None, 1),
        (4, "d", 1, 1),
        (5, "e"),
    ],
    "store_customer": [
        {"customer_id": 1, "country": "Peru"},
        {"customer_id": 2, "country": "Chad"},
    ],
    "store_customer_next": [
        {"customer_id": 1, "country": "Chile"},
        {"customer_id": 3, "country": "Fiji"},
    ],
    "invoice": [
        {
            "invoice_id": invoice_id,
            "customer_id": customer_id,
            "invoice_date": invoice_date,
            "total": total,
        }
        for invoice_id, customer_id, invoice_date, total in [
            (1, 1, datetime(2022, 1, 10), Decimal(7)),
            (2, 2, datetime(2022, 3, 31), Decimal(3)),
            (3, 1, datetime(2023, 1, 1), None),
            (4, 3, datetime(2023, 6, 1), Decimal(9)),
            (5, 2, datetime(2023, 7, 1), Decimal(1)),
        ]
    ],
    "invoice_line": [
        (line_id, invoice_id, track_id, Decimal(unit_price), quantity)
        for line_id, invoice_id, track_id, unit_price, quantity in [
            (1, 1, 1, 2, 2),
            (1, 1, 1, 2, 2),
            (2, 1, 2, 3, 1),
            (3, 2, 1, 1, 1),
            (4, 3, 1, 6, 1),
            (5, 3, 3, 10, 1),
            (6, 3, 4, 20, 1),
            (7, 3, 99, 40, 1),
            (8, 4, 2, 9, 1),
            (9, 99, 1, 80, 1),
        ]
    ],
    "playlist": [(1,), (2,)],
    "playlist_track": [(1, 1), (1, 2), (1, 2), (2, 2), (2, 5), (99, 5)],
}

ROCK_2022 = ("Rock", 5, 2, 2)
JAZZ_2022 = ("Jazz", 3, 1, 1)
ALL_2022 = (None, 8, 3, 2)
SUBTOTALS_2023 = [("Rock", 6, 1, 1), (None, 6, 1, 1)]
SUBTOTALS = {
    ("all", None, None, None): [("Rock", 11, 3, 2), JAZZ_2022, (None, 14, 4, 2)],
    ("year", 2022, None, None): [ROCK_2022, JAZZ_2022, ALL_2022],
    ("quarter", 2022, 1, None): [ROCK_2022, JAZZ_2022, ALL_2022],
    ("month", 2022, 1, 1): [("Rock", 4, 1, 1), JAZZ_2022, (None, 7, 2, 1)],
    ("month", 2022, 1, 3): [("Rock", 1, 1, 1), (None, 1, 1, 1)],
    ("year", 2023, None, None): SUBTOTALS_2023,
    ("quarter", 2023, 1, None): SUBTOTALS_2023,
    ("month", 2023, 1, 1): SUBTOTALS_2023,
}

EXPECTED = {
    "cube_subtotals": [
        (*period, *cell) for period, cells in SUBTOTALS.items() for cell in cells
    ],
    "genre_monthly_trend": [
        ("Jazz", date(2022, 1, 1), 3, 3, None, None),
        ("Rock", date(2022, 1, 1), 4, 4, None, None),
        ("Rock", date(2022, 3, 1), 1, 5, None, None),
        ("Rock", date(2023, 1, 1), 6, 6, 4, 0.5),
    ],
    "customer_cohort_retention": [
        (date(2022, 1, 1), 0, 2, 2, 1.0, 8),
        (date(2022, 1, 1), 4, 2, 1, 0.5, 36),
    ],
    "reconcile_source_to_cube": [
        (2022, "in_cube", 3, 8),
        (2023, "in_cube", 1, 6),
        (2023, "no_album", 1, 10),
        (2023, "no_coordinate", 1, 20),
        (2023, "no_track", 1, 40),
        (2023, "no_customer", 1, 9),
        (None, "no_invoice", 1, 80),
    ],
    "audit_invoice_totals": [
        (2, "mismatch", 3, 1, 1, 2),
        (3, "no_total", None, 4, 76, None),
        (5, "no_lines", 1, 0, 0, 1),
    ],
    "unsold_playlist_tracks": [(2, "b", 2, date(2022, 1, 10)), (5, "e", 1, None)],
    "sales_by_historic_region": [
        (2022, "Peru", 2, 7),
        (2022, "Chad", 1, 1),
        (2023, "Chile", 3, 36),
        (2023, "Fiji", 1, 9),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("worked"), SHOP_EXTRACT)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert collect_sorted_rows(JOBS[name](spark, folder)) == sort_rows(EXPECTED[name])


def test_stored_cube_profile_uses_file_schema(spark, folder, tmp_path):
    JOBS["build_sales_cube"](spark, folder, target_dir=str(tmp_path))
    profile_df = JOBS["profile_source_tables"](spark, str(tmp_path))
    columns = collect_sorted_rows(
        profile_df, "table_name", "column_name", "data_type", "row_count"
    )
    assert (
        len(columns) == 8
        and ("sales_cube", "total_amount", "decimal(20,2)", 4) in columns
    )
