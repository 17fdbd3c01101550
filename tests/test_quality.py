import json
import logging
from datetime import datetime

import pytest

from starmart.crosscheck import crosscheck_sql
from starmart.model import shop
from starmart.quality import jobs
from tests.support import (
    nulls_last,
    parse_row,
    read_raw_rows,
    collect_sorted_rows,
    run_sql,
    write_extract,
)


def test_profile_filters_tables_by_prefix_and_writes_samples(
    spark, sample_dir, tmp_path
):
    profile_df = jobs.profile_source_tables(
        spark, sample_dir, prefix="play", target_dir=str(tmp_path)
    )
    assert set(collect_sorted_rows(profile_df, "table_name")) == {
        ("playlist",),
        ("playlist_track",),
    }
    assert len(read_raw_rows(tmp_path, "sample_rows")) == 10
    with pytest.raises(ValueError, match="holds no table"):
        jobs.profile_source_tables(spark, sample_dir, prefix="zzz")


def test_samples_are_first_sorted_rows_with_all_columns(spark, awkward_dir):
    samples = collect_sorted_rows(jobs.profile_sample_rows(spark, awkward_dir))
    for name, table in shop.TABLES.items():
        expected_rows = sorted(
            read_raw_rows(awkward_dir, name), key=lambda row: nulls_last(row.values())
        )[:5]
        table_samples = [sample[1:] for sample in samples if sample[0] == name]
        assert [row_number for row_number, *_ in table_samples] == [1, 2, 3, 4, 5]
        for (_, row_id, second_id, serialized_row), row in zip(
            table_samples, expected_rows
        ):
            assert row_id == row[table.id_column]
            assert second_id == (
                row["track_id"] if table is shop.PLAYLIST_TRACK else None
            )
            assert parse_row(serialized_row, table) == row


def test_empty_extract_has_no_samples(spark, empty_dir):
    assert jobs.profile_sample_rows(spark, empty_dir).count() == 0


@pytest.mark.parametrize("extract", ["larger_dir", "awkward_dir", "empty_dir"])
def test_column_profile_is_exact_except_for_distinct_counts(spark, request, extract):
    source_dir = request.getfixturevalue(extract)
    rows_by_table = {name: read_raw_rows(source_dir, name) for name in shop.TABLES}
    profile = jobs.approx_column_profile(spark, source_dir).collect()
    assert len(profile) == sum(len(table.fields) for table in shop.TABLES.values())
    for stats in profile:
        values = [row[stats.column_name] for row in rows_by_table[stats.table_name]]
        distinct_values = set(values) - {None}
        lengths = [len(value) for value in distinct_values if isinstance(value, str)]
        assert (stats.row_count, stats.null_count) == (len(values), values.count(None))
        assert stats.longest_text == max(lengths, default=None)
        assert stats.approx_distinct == pytest.approx(len(distinct_values), rel=0.03)


def test_audit_uses_reference_time_and_logs_findings(spark, tmp_path, caplog):
    rows_by_table = {
        "employee": [
            (1, "Doe", "Kim", None, 1, datetime(1990, 1, 1), datetime(2020, 6, 1))
        ]
    }
    source_dir = write_extract(tmp_path, rows_by_table)
    with caplog.at_level(logging.INFO, "starmart"):
        findings_df = jobs.audit_source_database(
            spark, source_dir, now=datetime(2020, 1, 1)
        )
    assert collect_sorted_rows(findings_df) == [
        ("employee", "future_date", "hire_date", 1)
    ]
    assert "1 findings" in caplog.text


def test_failing_row_counts_match_violations_per_check(spark, awkward_dir):
    _, checks = run_sql(awkward_dir, crosscheck_sql(jobs.verify_source_database))
    failure_counts_df = (
        jobs.find_failing_rows(spark, awkward_dir)
        .groupBy("table_name", "check_name")
        .count()
    )
    assert collect_sorted_rows(failure_counts_df) == sorted(
        check[:3] for check in checks if check[2]
    )
