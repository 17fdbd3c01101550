"""Read and write web archive records in the WARC format (ISO 28500)."""

import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    octet_length,
    substring,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.files import create_file, create_folder, open_file
from starmart.llm.http_bodies import decode_message
from starmart.llm.tasks import ship_library

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.binary(),
        "payload": pa.binary(),
    }
)
RECORD_COLUMNS = tuple(_RECORD_SCHEMA.names)

_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 1024
_MAX_HEADER_LINE_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")

# The base-32 alphabet that Spark's conv outputs, and the standard RFC 4648 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def encode_base32(sha1: Column) -> Column:
    """Base32-encode a 20-byte SHA-1 digest for WARC. Every five bytes become eight digits."""
    hex_chunks = (F.hex(substring(sha1, start, 5)) for start in range(1, 20, 5))
    base32hex = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(base32hex, _BASE32HEX_DIGITS, _BASE32_DIGITS)


def format_header_lines(fields: Mapping[str, Column]) -> Column:
    """Format fields as WARC/HTTP header lines, omitting null values."""
    lines = (
        concat(lit(f"{name}: "), value, lit("\r\n")) for name, value in fields.items()
    )
    return concat_ws("", *lines)


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record from its header fields and binary content block."""
    header_lines = format_header_lines(
        {**fields, "Content-Length": octet_length(block).cast("string")}
    )
    header = concat(lit("WARC/1.1\r\n"), header_lines, lit("\r\n")).cast("binary")
    return concat(header, block, lit(b"\r\n\r\n"))


def write_records(
    groups_df: DataFrame,
    folder: str,
    file_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> int:
    """Write a column of record arrays to a new or empty folder and return the record count.

    Each record is compressed separately so that readers can seek to it, and the records of an
    array are written contiguously to one file. Files roll over once they reach ``file_bytes``.
    A retried task overwrites its own files.
    """
    ship_library(groups_df.sparkSession)
    folder = create_folder(groups_df.sparkSession, folder)
    write_partition = partial(_write_files, folder, file_bytes, compression_level)
    counts_df = groups_df.toDF("group").mapInArrow(write_partition, "records bigint")
    return counts_df.agg(F.sum("records")).first()[0] or 0


def read_records(
    spark: SparkSession,
    folder: str,
    *,
    payloads: bool = True,
    decode: bool = False,
    max_decoded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, streaming each, into one row per record.

    ``head`` is the text of the HTTP headers or of a WARC fields block, and ``payload`` is the raw
    remainder of the block. The payload's size and SHA-1 are always computed, but the payload
    itself is null if ``payloads`` is false. A record without an id gets one from its file path
    and index. A truncated or malformed file fails the job with an error naming the file.

    With ``decode``, chunked and compressed payloads are decoded, and the related headers are
    prefixed with ``X-Original-``. Size and SHA-1 still describe the raw payload. A payload that
    cannot be decoded, or would exceed ``max_decoded_bytes``, is returned unchanged.
    """
    ship_library(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths_df = reader.load(folder).select("path")

    def format_message(head: str, payload: bytes) -> tuple[str, bytes | None]:
        if not payloads:
            return head, None
        return (
            decode_message(head, payload, max_decoded_bytes)
            if decode
            else (head, payload)
        )

    return paths_df.mapInArrow(
        partial(_read_files, format_message), from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_files(
    folder: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    groups = (group.as_py() for batch in batches for group in batch.column(0))
    for file_index, first_group in enumerate(groups):
        file_name = (
            f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.warc.gz"
        )
        record_count = 0
        with create_file(f"{folder}/{file_name}") as file:
            for group in chain([first_group], groups):
                file.write(
                    b"".join(
                        zlib.compress(record, level, _GZIP_WBITS) for record in group
                    )
                )
                record_count += len(group)
                if file.tell() >= file_bytes:
                    break
        yield pa.record_batch({"records": [record_count]})


def _read_files(
    present: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_path in (path for batch in batches for path in batch["path"].to_pylist()):
        rows, buffered_bytes = [], 0
        with open_file(file_path) as file:
            for record_index, (fields, block) in enumerate(
                _split_records(file, file_path)
            ):
                rows.append(
                    _parse_record(
                        fields, block, f"<{file_path}#{record_index}>", present
                    )
                )
                buffered_bytes += (
                    max(len(block), len(rows[-1]["payload"] or b"")) + _HEADER_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _split_records(
    file: io.BufferedReader, file_path: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield each record's fields and block, lowercasing field names and joining repeated values."""
    lines = iter(partial(file.readline, _MAX_HEADER_LINE_BYTES), b"")
    for record_index, version in enumerate(filter(bytes.strip, lines)):
        fields, name = {}, ""
        for line in lines:
            value = line.decode(errors="replace").rstrip()
            if not value:
                break
            if value[0] not in " \t":
                name, _, value = value.partition(":")
                name = name.lower()
            fields[name] = (
                f"{fields[name]} {value}" if name in fields else value
            ).strip()
        length = fields.get("content-length", "")
        if not (version.startswith(b"WARC/") and length.isdecimal()):
            raise ValueError(
                f"record {record_index} of {file_path} has no valid WARC header"
            )
        block = file.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{file_path} ends within record {record_index}")
        yield fields, block


def _parse_record(
    fields: dict, block: bytes, fallback_id: str, present: Callable
) -> dict:
    content_type = fields.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        separator = _HEADER_END_PATTERN.search(block)
        head = block[: separator.start()]
        payload = block[separator.end() :]
    elif content_type.startswith("application/warc-fields"):
        head, payload = block.rstrip(), b""
    else:
        head, payload = b"", block
    output_head, output_payload = present(head.decode(errors="replace"), payload)
    return {
        "record_id": fields.get("warc-record-id") or fallback_id,
        "record_type": fields.get("warc-type", "").lower(),
        "concurrent_to": fields.get("warc-concurrent-to", "").split(),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "declared_digest": fields.get("warc-payload-digest"),
        "head": output_head,
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).digest(),
        "payload": output_payload,
    }
