"""Compare the staging jobs with a row-by-row Python reference implementation."""

import pytest

from starmart.model import shop
from starmart.staging import jobs
from tests.support import (
    sort_rows,
    plain_email,
    plain_tidy,
    read_raw_rows,
    collect_sorted_rows,
    read_stored_rows,
)

PASSTHROUGH_TEXT_COLUMNS = {"phone", "fax", "postal_code", "billing_postal_code"}


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def expected_staged_value(column, value):
    if not isinstance(value, str) or column in PASSTHROUGH_TEXT_COLUMNS:
        return value
    return plain_email(value) if column == "email" else plain_tidy(value)


def expected_staged_rows(source_dir, table_name):
    return sort_rows(
        [expected_staged_value(*item) for item in row.items()]
        for row in read_raw_rows(source_dir, table_name)
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.stage_tracks, "track"),
        (jobs.stage_employees, "employee"),
        (jobs.stage_customers, "store_customer"),
        (jobs.stage_invoices, "invoice"),
    ],
)
def test_staged_table_matches_expected_schema_and_rows(spark, folder, job, name):
    staged_df = job(spark, folder)
    assert staged_df.schema == shop.TABLES[name].schema
    assert collect_sorted_rows(staged_df) == expected_staged_rows(folder, name)


def test_catalog_names_are_normalized(spark, folder):
    expected = [
        (table, row_id, name, plain_tidy(name))
        for table in ("artist", "album", "genre", "media_type")
        for row_id, name, *_ in read_stored_rows(folder, table)
    ]
    assert collect_sorted_rows(jobs.stage_catalog_names(spark, folder)) == sort_rows(
        expected
    )


def test_staging_is_idempotent_and_reports_exact_stats(spark, folder, tmp_path):
    jobs.stage_source_database(spark, folder, target_dir=str(tmp_path))
    stats_df = jobs.stage_source_database(spark, folder, target_dir=str(tmp_path))

    expected = []
    for table in shop.SALES_TABLES:
        assert read_stored_rows(tmp_path, table.name) == expected_staged_rows(
            folder, table.name
        )
        rows = read_raw_rows(folder, table.name)
        for column in table.columns:
            staged_values = [expected_staged_value(column, row[column]) for row in rows]
            changed_count = sum(
                row[column] != value for row, value in zip(rows, staged_values)
            )
            distinct_count = len(set(staged_values) - {None})
            expected.append(
                (
                    table.name,
                    column,
                    len(rows),
                    changed_count,
                    staged_values.count(None),
                    distinct_count,
                )
            )
    assert collect_sorted_rows(stats_df) == sort_rows(expected)
