import base64
import gzip
import hashlib
import re
import uuid
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit

from starmart.llm import jobs, warc
from starmart.llm.captures import archive_pages, assemble_captures, get_header_value
from tests.support import (
    get_executed_plan,
    create_dataframe,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12)


def payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(
    record_type: str, record_id: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    fields = [f"WARC-Type: {record_type}", f"warc-record-id:\r\n <{record_id}>"]
    fields += [f"WARC-Concurrent-To: <{target_id}>" for target_id in concurrent_to]
    fields += [f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def test_sample_pages_round_trip_with_matching_digests(spark, sample_dir):
    pages = read_raw_rows(sample_dir, "pages")
    expected = [
        (page["page_id"], *payload_size_and_digest(page["html"]), "response", None)
        for page in pages
    ]
    assert collect_sorted_rows(
        jobs.archive_and_list_pages(spark, sample_dir)
    ) == sort_rows(expected)


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, many_partitions
):
    # Synthetic test data: a payload and a URL that mimic WARC record syntax.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = "🙂" * 3_000_000
    rows = [(n, "http://example.org/a", warc_like_html) for n in range(40)]
    rows += [(50, None, None), (51, "x\r\nWARC-Type: request", ""), (60, "", long_html)]
    rows += [
        (70, "u", "a"),
        (70, "u", "a"),
        (70, "u", "b"),
        (None, "u", "a"),
        (None, "u", "c"),
    ]
    pages_df = create_dataframe(spark, f"{PAGES_SCHEMA}, payload int, key int", rows)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(
        jobs.archive_and_list_pages(spark, str(tmp_path))
    ) == sort_rows(
        [
            *(
                (n, *payload_size_and_digest(warc_like_html), "revisit", 39)
                for n in range(39)
            ),
            (39, *payload_size_and_digest(warc_like_html), "response", None),
            (50, *payload_size_and_digest(""), "revisit", 51),
            (51, *payload_size_and_digest(""), "response", None),
            (60, *payload_size_and_digest(long_html), "response", None),
            (70, *payload_size_and_digest("a"), "response", None),
            (None, *payload_size_and_digest("a"), "revisit", 70),
            (None, *payload_size_and_digest("c"), "response", None),
        ]
    )


def test_writes_valid_warc_files_and_nests_records_in_captures(spark, tmp_path):
    rows = [(1, "https://example.org/a b?q=1#top", "<p>é"), (2, None, "<p>é")]
    output_dir = tmp_path / "with space"
    assert (
        archive_pages(
            create_dataframe(spark, PAGES_SCHEMA, rows),
            str(output_dir),
            NOON,
            min_revisit_bytes=6,
        )
        == 6
    )

    remaining = b"".join(path.read_bytes() for path in output_dir.glob("*.warc.gz"))
    record_ids = set()
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        remaining = decompressor.unused_data
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        record_ids.add(
            uuid.UUID(re.search("WARC-Record-ID: <(.*)>", header.decode())[1])
        )
    assert len(record_ids) == 6 and {record_id.version for record_id in record_ids} == {
        3
    }

    captures_df = assemble_captures(warc.read_records(spark, str(output_dir)))
    first_page_df = captures_df.where(
        get_header_value(col("metadata")[0], "page-id") == "1"
    )
    ((_, response, (request,), _),) = first_page_df.collect()
    assert (response.record_type, response.status) == ("response", 200)
    assert (response.payload.decode(), response.date) == (
        "<p>é",
        "2024-05-01T12:00:00Z",
    )
    assert response.declared_digest == f"sha1:{payload_size_and_digest('<p>é')[1]}"
    assert request.head == "GET /a%20b?q=1 HTTP/1.1\r\nHost: example.org"
    with pytest.raises(FileExistsError):
        archive_pages(
            create_dataframe(spark, PAGES_SCHEMA, rows), str(output_dir), NOON
        )


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    plain_records = [
        ("warcinfo", "info"),
        ("response", "a"),
        ("request", "b1"),
        ("response", "c"),
    ]
    plain_records += [
        ("request", "c1", "c"),
        ("request", "lost", "missing"),
        ("resource", "d"),
    ]
    gzip_records = [
        ("request", "a1", "a"),
        ("metadata", "a2", "a1", "a"),
        ("metadata", "a3", "a"),
    ]
    gzip_records += [
        ("revisit", "b", "b1"),
        ("metadata", "b2", "b1"),
        ("metadata", "c2", "c1"),
    ]
    gzip_records += [("response", "a"), ("metadata", "a3", "a")]
    (tmp_path / "one.warc").write_bytes(
        b"".join(make_warc_record(*r) for r in plain_records)
    )
    gzip_members = (gzip.compress(make_warc_record(*r)) for r in gzip_records)
    (tmp_path / "two.warc.gz").write_bytes(b"".join(gzip_members))
    captures_df = assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_columns = (
        f"{column}.record_id" for column in ("response", "requests", "metadata")
    )
    assert collect_sorted_rows(captures_df, "capture_id", *id_columns) == [
        ("<a>", "<a>", ["<a1>"], ["<a2>", "<a3>"]),
        ("<b>", "<b>", ["<b1>"], ["<b2>"]),
        ("<c>", "<c>", ["<c1>"], ["<c2>"]),
        ("<d>", "<d>", [], []),
        ("<lost>", None, ["<lost>"], []),
    ]


def assemble_capture_ids(spark, warc_dir, records: list[tuple]) -> list[tuple]:
    (warc_dir / "all.warc").write_bytes(b"".join(make_warc_record(*r) for r in records))
    captures_df = assemble_captures(warc.read_records(spark, str(warc_dir)))
    id_columns = (
        f"{column}.record_id" for column in ("response", "requests", "metadata")
    )
    return collect_sorted_rows(captures_df, "capture_id", *id_columns)


def test_concurrent_to_links_resolve_transitively_to_nearest_response(spark, tmp_path):
    chain = ["a", *(f"m{n}" for n in range(1, 8))]
    records = [
        ("metadata", record_id, previous_id)
        for previous_id, record_id in zip(chain, chain[1:])
    ]
    records += [("response", "a"), ("response", "b", "m7"), ("request", "r", "m5")]
    assert assemble_capture_ids(spark, tmp_path, records) == [
        ("<a>", "<a>", [], ["<m1>", "<m2>", "<m3>", "<m4>"]),
        ("<b>", "<b>", ["<r>"], ["<m5>", "<m6>", "<m7>"]),
    ]


def test_records_without_response_are_grouped_by_min_record_id(spark, tmp_path):
    records = [("request", "p2"), ("metadata", "p1", "p2"), ("request", "self", "self")]
    records += [
        ("request", "q1", "absent"),
        ("metadata", "q2", "absent"),
        ("request", "alone"),
    ]
    records += [
        ("request", "r1", "r3"),
        ("metadata", "r2", "r1"),
        ("metadata", "r3", "r2"),
    ]
    assert assemble_capture_ids(spark, tmp_path, records) == [
        ("<alone>", None, ["<alone>"], []),
        ("<p1>", None, ["<p2>"], ["<p1>"]),
        ("<q1>", None, ["<q1>"], ["<q2>"]),
        ("<r1>", None, ["<r1>"], ["<r2>", "<r3>"]),
        ("<self>", None, ["<self>"], []),
    ]


def test_deduplicates_records_with_partial_aggregation(
    spark, many_partitions, tmp_path
):
    capture = make_warc_record("response", "a", block=b"body") + make_warc_record(
        "request", "a1", "a"
    )
    for file_index in range(4):
        (tmp_path / f"{file_index}.warc").write_bytes(500 * capture)
    captures_df = assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert "partial_collect_set" in get_executed_plan(captures_df)
    assert collect_sorted_rows(
        captures_df, "response.payload", "requests.record_id"
    ) == [(b"body", ["<a1>"])]


def test_files_roll_over_at_size_limit(spark, tmp_path):
    record = warc.build_record({"WARC-Type": lit("resource")}, lit(b"x"))
    record_groups_df = spark.range(0, 5, numPartitions=1).select(array(record, record))
    warc.write_records(record_groups_df, str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.iterdir())) == 5
    assert (
        len(
            set(
                collect_sorted_rows(
                    warc.read_records(spark, str(tmp_path)), "record_id"
                )
            )
        )
        == 10
    )


# Deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content", [make_warc_record("response", "a", block=b"12345")[:-6], b"<p>"]
)
def test_corrupt_file_raises_error_with_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    create_dataframe(spark, PAGES_SCHEMA, []).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert jobs.archive_and_list_pages(spark, str(tmp_path)).collect() == []
