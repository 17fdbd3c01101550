import logging
from datetime import datetime
from decimal import Decimal

import pytest

from starmart.cleansing import jobs
from starmart.cleansing.widths import get_column_widths
from starmart.model import shop
from starmart.quality.jobs import find_orphan_rows, verify_source_database
from tests.support import (
    sort_rows,
    query_rows,
    read_raw_rows,
    collect_sorted_rows,
    read_stored_rows,
    write_extract,
)

PRICE = Decimal("0.99")


def test_cleansing_passes_verification_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    write_extract(tmp_path / "second", {"genre": [(999, "Left from an earlier run")]})
    jobs.cleanse_source_database(spark, awkward_dir, target_dir=first_dir)

    # Cleansing does not generate ids, so required foreign keys may still be null.
    failed_checks_df = verify_source_database(spark, first_dir).where("not passed")
    assert set(collect_sorted_rows(failed_checks_df, "table_name", "check_name")) <= {
        ("album", "required"),
        ("track", "required"),
    }
    for counts in jobs.cleanse_source_database(
        spark, first_dir, target_dir=second_dir
    ).collect():
        assert (counts.rows_out, counts.rows_edited) == (counts.rows_in, 0)
        assert read_stored_rows(second_dir, counts.table_name) == read_stored_rows(
            first_dir, counts.table_name
        )
    assert read_stored_rows(first_dir, "track") == collect_sorted_rows(
        jobs.cleanse_tracks(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.cleanse_source_database,
        jobs.repair_source_database,
        jobs.merge_duplicate_playlists,
        jobs.fit_text_to_widths,
    ],
)
def test_jobs_reject_overwriting_source_dir(spark, tmp_path, job):
    folder = write_extract(tmp_path, {"playlist": [(1, "Mix")]})
    with pytest.raises(ValueError, match="both source and target"):
        job(spark, folder, target_dir=folder)
    assert read_stored_rows(folder, "playlist") == [(1, "Mix")]


def test_quarantine_cascades_from_missing_artist_to_invoice_lines(spark, tmp_path):
    rows = {
        "album": [(1, "Without artist", 77)],
        "track": [(1, "On that album", 1), (2, "Single")],
        "invoice": [(1,), (2, 77)],
        "invoice_line": [
            (1, 1, 2, PRICE, 1),
            (2, 1, 1, PRICE, 1),
            (3, 1, 9, PRICE, 1),
            (4, 2, 9, PRICE, 1),
            (5, 9, 9, PRICE, 1),
            (6, 9, 9, -PRICE, 1),
            (7, 9, 9, -PRICE, 0),
            (8,),
        ],
    }
    folder = write_extract(tmp_path / "source", rows)
    quarantined_df = jobs.quarantine_invoice_lines(
        spark, folder, target_dir=str(tmp_path)
    )
    assert dict(collect_sorted_rows(quarantined_df, "invoice_line_id", "reason")) == {
        2: "track_removed",
        3: "track_absent",
        4: "invoice_removed",
        5: "invoice_absent",
        6: "bad_price",
        7: "bad_quantity",
    }
    assert [line_id for line_id, *_ in read_stored_rows(tmp_path, "kept_lines")] == [
        1,
        8,
    ]


def test_repair_creates_no_orphans_and_is_idempotent(spark, awkward_dir, tmp_path):
    source_rows = {name: read_raw_rows(awkward_dir, name) for name in shop.TABLES}
    repaired_dir = write_extract(tmp_path, source_rows)
    jobs.repair_source_database(spark, awkward_dir, target_dir=repaired_dir)

    for counts in jobs.repair_source_database(spark, repaired_dir).collect():
        assert (counts.rows_out, counts.rows_changed) == (counts.rows_in, 0)
    orphans_before, orphans_after = (
        set(
            collect_sorted_rows(
                find_orphan_rows(spark, folder),
                "table_name",
                "broken_columns",
                "missing_ids",
            )
        )
        for folder in (awkward_dir, repaired_dir)
    )
    assert orphans_after == orphans_before


def test_playlist_merge_deduplicates_playlist_track_pairs(spark, tmp_path):
    rows = {
        "playlist": [(1, "Mix"), (2, "Mix"), (3, None), (4, None), (5, "No tracks")],
        "playlist_track": [(1, 10), (2, 10), (2, 11), (4, 12), (8, 10)],
    }
    folder = write_extract(tmp_path / "source", rows)
    pairs_df = jobs.merge_duplicate_playlists(spark, folder, target_dir=str(tmp_path))
    assert collect_sorted_rows(pairs_df) == [
        (1, 10, "Mix", 2),
        (1, 11, "Mix", 1),
        (3, 12, None, 1),
        (8, 10, None, 1),
    ]
    assert read_stored_rows(tmp_path, "playlist") == [
        (1, "Mix"),
        (3, None),
        (5, "No tracks"),
    ]


def test_clamps_future_dates_to_given_now_and_logs_count(spark, awkward_dir, caplog):
    future_count = len(
        query_rows(awkward_dir, "FROM invoice WHERE invoice_date > '2023-01-01'")
    )
    with caplog.at_level(logging.INFO, "starmart"):
        clamped_df = jobs.clamp_future_invoice_dates(
            spark, awkward_dir, now=datetime(2023, 1, 1)
        )
    assert clamped_df.agg({"invoice_date": "max"}).first()[0] == datetime(2023, 1, 1)
    assert f"{future_count} invoice dates" in caplog.text


def test_truncates_text_to_column_widths_without_dropping_rows(
    spark, awkward_dir, tmp_path
):
    assert (
        jobs.fit_text_to_widths(spark, awkward_dir, target_dir=str(tmp_path)).count()
        > 0
    )
    for name, table in shop.TABLES.items():
        if widths := get_column_widths(table):
            rows = read_raw_rows(awkward_dir, name)
            for row in rows:
                row.update(
                    {
                        column: row[column][:width]
                        for column, width in widths.items()
                        if row[column]
                    }
                )
            assert read_stored_rows(tmp_path, name) == sort_rows(
                row.values() for row in rows
            )
    assert jobs.fit_text_to_widths(spark, str(tmp_path)).count() == 0


def test_numeric_coercion_logs_count_of_null_results(spark, tmp_path, caplog):
    codes = ["007", "NaN", "NaN", None]
    employees = [{"employee_id": 1, "postal_code": code} for code in codes]
    folder = write_extract(tmp_path, {"employee": employees})
    with caplog.at_level(logging.INFO, "starmart"):
        parsed_df = jobs.coerce_numeric_text(
            spark, folder, table="employee", column="postal_code"
        )
    assert collect_sorted_rows(parsed_df) == [
        ("007", 7, 1),
        ("NaN", None, 2),
        (None, None, 1),
    ]
    assert "3 rows of employee.postal_code" in caplog.text
