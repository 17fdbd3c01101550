import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from starmart.llm import warc
from starmart.llm.http_bodies import decode_message
from tests.support import collect_sorted_rows

PAGE = "<p>é\r\n0\r\n\r\n".encode() * 50_000


def chunked(data: bytes, size: int = 700) -> bytes:
    chunks = (data[start : start + size] for start in range(0, len(data), size))
    return (
        b"".join(b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("field", "encode"),
    [
        ("Transfer-Encoding: chunked", chunked),
        ("Transfer-Encoding: gzip, chunked", lambda data: chunked(gzip.compress(data))),
        ("content-encoding:GZIP", gzip.compress),
        ("Content-Encoding: identity, deflate", zlib.compress),
        (
            "Content-Encoding: br",
            lambda data: pa.compress(data, "brotli", asbytes=True),
        ),
        (
            "Content-Encoding: zstd",
            lambda data: pa.compress(data, "zstd", asbytes=True),
        ),
    ],
)
def test_decodes_payload_unless_truncated(field, encode):
    head = f"HTTP/1.1 200 OK\r\n{field}"
    encoded = encode(PAGE)
    assert decode_message(head, encoded, len(PAGE)) == (
        f"HTTP/1.1 200 OK\r\nX-Original-{field}",
        PAGE,
    )
    # Deliberately truncated for the test.
    truncated = encoded[: len(encoded) // 2]
    assert decode_message(head, truncated, len(PAGE)) == (head, truncated)


# Synthetic test data: mislabelled and oversized payloads.
@pytest.mark.parametrize(
    ("head", "payload"),
    [
        ("Content-Length: 3", b"<p>"),
        ("Content-Encoding: gzip", b"<p>"),
        ("Content-Encoding: unheard-of", b"<p>"),
        ("Content-Encoding: deflate", zlib.compress(bytes(101))),
        ("Transfer-Encoding: chunked", b""),
        ("Transfer-Encoding: chunked", b"-1\r\n<p>\r\n0\r\n\r\n"),
        ("Transfer-Encoding: chunked", b"2\r\n<p>\r\n0\r\n\r\n"),
    ],
)
def test_undecodable_message_is_returned_unchanged(head, payload):
    assert decode_message(head, payload, 100) == (head, payload)


def test_decoding_is_optional_and_preserves_raw_payload_digest(spark, tmp_path):
    encoded = chunked(gzip.compress(PAGE))
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    fields = {"WARC-Type": lit("response"), "Content-Type": lit("application/http")}
    record = warc.build_record(fields, lit(head + encoded))
    warc.write_records(spark.range(1).select(array(record)), str(tmp_path))
    for decode, payload in ((False, encoded), (True, PAGE)):
        records_df = warc.read_records(spark, str(tmp_path), decode=decode)
        expected = [(payload, len(encoded), hashlib.sha1(encoded).digest())]
        assert (
            collect_sorted_rows(records_df, "payload", "payload_bytes", "payload_sha1")
            == expected
        )
