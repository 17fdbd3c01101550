"""Check that each stream matches the batch result after a crash, restart and out-of-order input."""

import os
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from starmart.model.shop import INVOICE, INVOICE_LINE
from starmart.streaming import jobs
from starmart.streaming.deliveries import read_file_stream
from starmart.streaming.matching import InvoiceMatchStream
from starmart.streaming.validation import LineAuditStream
from tests.support import (
    create_dataframe,
    sort_rows,
    query_rows,
    read_raw_rows,
    collect_sorted_rows,
    write_rows,
)


def crash_before_batch_commit(monkeypatch):
    """Patch `foreachBatch` to fail after processing a micro-batch but before committing it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("lost power")

        return original_foreach_batch(writer, process_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.fixture
def run_through_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that feeds a job the edge-case tables in two parts.

    The files of the second part are backdated by a year. Their micro-batch crashes before it is
    committed and is replayed on restart, so it is processed twice.
    """

    def run(job, table, **options):
        options["target_dir"] = str(tmp_path / "out")
        run_job = partial(job, spark, str(tmp_path / table.name), **options)

        def write_input_files(part_index):
            for source_table in (INVOICE, INVOICE_LINE):
                rows = read_raw_rows(awkward_dir, source_table.name)[part_index::2]
                path = tmp_path / source_table.name / f"{part_index}.parquet"
                write_rows(path, source_table, rows)
                os.utime(path, (time.time() - part_index * 365 * 24 * 3600,) * 2)

        write_input_files(0)
        first_run_rows = run_job().collect()
        write_input_files(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            crash_before_batch_commit(patch)
            run_job()
        return first_run_rows, run_job()

    return run


def test_fact_stream_loads_each_line_exactly_once(run_through_crash, awkward_dir):
    first_run_rows, fact_df = run_through_crash(
        jobs.catch_up_fact, INVOICE_LINE, source_dir=awkward_dir
    )
    expected = sort_rows(query_rows(awkward_dir, "FROM unnumbered_fact"))
    assert collect_sorted_rows(fact_df.drop("sales_key")) == expected
    assert collect_sorted_rows(fact_df, "sales_key") == list(
        zip(range(1, len(expected) + 1))
    )
    assert first_run_rows and set(first_run_rows) < set(fact_df.collect())


def test_date_stream_preserves_surrogate_keys_and_counts_each_invoice_once(
    run_through_crash, awkward_dir
):
    first_run_rows, dates_df = run_through_crash(jobs.catch_up_dates, INVOICE)
    query = """
        SELECT invoice_date::DATE, day(invoice_date), month(invoice_date), year(invoice_date),
            quarter(invoice_date), count(DISTINCT invoice_id)
        FROM invoice WHERE invoice_date IS NOT NULL GROUP BY ALL
    """
    expected = sort_rows(query_rows(awkward_dir, query))
    assert collect_sorted_rows(dates_df.drop("date_key")) == expected
    assert collect_sorted_rows(dates_df, "date_key") == list(
        zip(range(1, len(expected) + 1))
    )
    assert {row[:2] for row in first_run_rows} <= set(
        collect_sorted_rows(dates_df, "sale_date", "date_key")
    )


def test_revenue_stream_counts_each_line_once(run_through_crash, awkward_dir):
    _, totals_df = run_through_crash(
        jobs.catch_up_genre_revenue, INVOICE_LINE, source_dir=awkward_dir
    )
    query = """
        SELECT sale_date, genre_name, count(*), coalesce(sum(amount), 0) FROM sales GROUP BY ALL
    """
    assert collect_sorted_rows(totals_df) == sort_rows(query_rows(awkward_dir, query))


def test_match_stream_joins_late_arriving_invoices_and_lines(
    run_through_crash, awkward_dir, tmp_path
):
    first_run_rows, statuses_df = run_through_crash(
        jobs.catch_up_invoice_match,
        INVOICE_LINE,
        invoices_dir=str(tmp_path / "invoice"),
    )
    query = """
        SELECT invoice_id,
            CASE WHEN count(i.invoice_id) = 0 THEN 'no_invoice'
                WHEN count(l.invoice_id) = 0 THEN 'no_lines' ELSE 'matched' END,
            customer_id, invoice_date, count(l.invoice_id), coalesce(sum(quantity * unit_price), 0)
        FROM invoices i FULL JOIN lines l USING (invoice_id)
        WHERE invoice_id IS NOT NULL GROUP BY 1, 3, 4
    """
    assert collect_sorted_rows(statuses_df) == sort_rows(query_rows(awkward_dir, query))
    final_statuses = dict(
        collect_sorted_rows(statuses_df, "invoice_id", "match_status")
    )
    transitions = {
        (row.match_status, final_statuses[row.invoice_id]) for row in first_run_rows
    }
    assert {("no_invoice", "matched"), ("no_lines", "matched")} <= transitions


def test_audit_stream_writes_each_input_row_exactly_once(
    spark, run_through_crash, awkward_dir, tmp_path
):
    _, counts_df = run_through_crash(
        jobs.catch_up_line_audit, INVOICE_LINE, source_dir=awkward_dir
    )
    validation_query = """
        SELECT *, CASE
            WHEN row_number() OVER (PARTITION BY invoice_line_id) > 1 THEN 'repeat'
            WHEN invoice_id IS NULL OR track_id IS NULL OR quantity * unit_price IS NULL
                THEN 'missing_value'
            WHEN quantity <= 0 OR unit_price < 0 THEN 'out_of_range'
            WHEN invoice_id NOT IN (SELECT invoice_id FROM invoice) THEN 'no_invoice'
            WHEN track_id NOT IN (SELECT track_id FROM track) THEN 'no_track'
            ELSE 'accepted' END AS verdict
        FROM invoice_line
    """
    stream = LineAuditStream(spark, str(tmp_path / "out"))
    written_rows = [
        (*row, "accepted") for row in collect_sorted_rows(stream.accepted())
    ]
    written_rows += collect_sorted_rows(stream.quarantined())
    assert sort_rows(written_rows) == sort_rows(
        query_rows(awkward_dir, validation_query)
    )
    totals_query = f"SELECT verdict, count(*), coalesce(sum(quantity * unit_price), 0) FROM ({validation_query})"
    assert collect_sorted_rows(counts_df) == sort_rows(
        query_rows(awkward_dir, f"{totals_query} GROUP BY ALL")
    )


def test_running_stream_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    write_rows(tmp_path / "invoices" / "0.parquet", INVOICE, [])
    write_rows(tmp_path / "lines" / "0.parquet", INVOICE_LINE, [(1, 7)])
    stream = InvoiceMatchStream(spark, str(tmp_path / "out"))
    conf_before = spark.conf.getAll
    assert stream.result().count() == 0
    query = stream.start(
        read_file_stream(spark, INVOICE, str(tmp_path / "invoices")),
        read_file_stream(spark, INVOICE_LINE, str(tmp_path / "lines")),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(stream.result(), "match_status") == [("no_invoice",)]
        create_dataframe(spark, INVOICE, [(7, None), (7, 3)]).write.mode(
            "append"
        ).parquet(str(tmp_path / "invoices"))
        query.processAllAvailable()
        assert collect_sorted_rows(stream.result(), "match_status", "customer_id") == [
            ("matched", 3)
        ]
    finally:
        query.stop()
    assert spark.conf.getAll == conf_before
