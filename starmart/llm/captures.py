"""Write and assemble WARC captures: the request, response and metadata records of one fetch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from starmart.llm import warc
from starmart.llm.components import find_connected_components
from starmart.llm.rows import deduplicate_by_id, materialize_for_join, sanitize_text
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join, filter_by_keys
from starmart.sources.scratch import ScratchSpace

_CONTENT_RECORD_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"


def archive_pages(
    pages: DataFrame, output_dir: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write ``page_id``, ``url`` and ``html`` as WARC captures and return the record count.

    A capture consists of a response with the UTF-8 HTML, plus a request and a metadata record linked
    to it by ``WARC-Concurrent-To``. The metadata holds the ``page-id``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as the
    response and the others as revisits of it. ``captured_at`` is in UTC.

    Pages are never truncated, and null HTML becomes an empty payload. A null URL is written as
    ``about:blank``, and whitespace in URLs is percent-encoded. Rows with the same id are deduplicated
    by keeping the minimum row. Pages with a null id are written without one and rank below all
    others. Extra columns are ignored, and empty input produces an empty directory.
    """
    warc_date = lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = sanitize_text("html").cast("binary")
    unique_pages = deduplicate_by_id(
        pages.select(col("page_id").cast("bigint"), "url", "html"), "page_id"
    )
    content_hash = unhex(sha2("payload", 256))
    key_json = to_json(struct("page_id", "url", "content", warc_date.alias("date")))
    keyed_pages = (
        unique_pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("content", content_hash)
        .select(
            "page_id",
            md5(key_json).alias("key"),
            _target_uri("url"),
            "content",
            "payload",
        )
    )
    originals = (
        keyed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "key", "uri")).alias("original"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    with ScratchSpace(pages.sparkSession, "archive") as scratch:
        originals = materialize_for_join(
            originals, scratch, 160 + octet_length("original.uri")
        )
        with_originals = lookup_join(keyed_pages, originals, "content")
        with_digests = with_originals.withColumn("sha1", unhex(sha1("payload")))
        return warc.write_records(
            with_digests.select(_build_capture_records(warc_date)), output_dir
        )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group ``warc.read_records`` rows into one nested row per capture, scanning them repeatedly.

    ``capture_id`` is the record id of the ``response``, which may also be a revisit or a resource.
    ``requests`` and ``metadata`` hold the records linked to it by ``WARC-Concurrent-To``, in either
    direction, transitively and across files. A record linked to several responses is assigned to
    the nearest, with ties broken by lowest id. Records linked only to each other, or to the same
    missing record, form one capture with a null response, identified by their lowest id. The same
    applies to a single unlinked record. Each record gets ``status`` and ``fields`` parsed from its
    ``head``. Other record types and duplicates are dropped, and empty input produces no rows.
    """
    is_capture_record = col("record_type").isin(
        *_CONTENT_RECORD_TYPES, "request", "metadata"
    )
    records = records.select(*warc.RECORD_COLUMNS).where(is_capture_record)
    members = lookup_join(records, _resolve_capture_ids(records), "record_id")
    record_struct = struct(
        *(name for name in warc.RECORD_COLUMNS if name != "concurrent_to")
    )
    captures = members.groupBy(
        coalesce("capture", "record_id").alias("capture_id")
    ).agg(sort_array(collect_set(record_struct)).alias("records"))

    def filter_by_type(*record_types: str) -> Column:
        matching_records = F.filter(
            "records", lambda record: record["record_type"].isin(*record_types)
        )
        return transform(matching_records, _with_parsed_head)

    return captures.select(
        "capture_id",
        get(filter_by_type(*_CONTENT_RECORD_TYPES), 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def get_header_value(record: Column, name: str) -> Column:
    """Return the first value of a header in an assembled record. ``name`` must be lowercase."""
    return get(F.filter(record["fields"], lambda field: field["name"] == name), 0)[
        "value"
    ]


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each linked, non-response ``record_id`` to its ``capture``.

    Capture ids propagate breadth-first from the responses, one hop per iteration. Only the links
    of unresolved records are carried into the next iteration.
    """
    directed_links = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    responses = records.where(col("record_type").isin(*_CONTENT_RECORD_TYPES))
    frontier = (
        responses.select("record_id").distinct().withColumn("capture", col("record_id"))
    )
    links = _filter_unresolved_links(
        directed_links.union(directed_links.select("other", "record_id")), frontier
    )
    resolved_dfs = []
    result_scratch = ScratchSpace(records.sparkSession, "capture-ids")
    with ScratchSpace(records.sparkSession, "open-ties") as scratch:
        while True:
            candidates = lookup_join(
                links, frontier.toDF("other", "capture"), "other", "inner"
            )
            assignments = candidates.groupBy("record_id").agg(
                F.min("capture").alias("capture")
            )
            frontier, frontier_metrics = result_scratch.store_measured(
                assignments, records=count("*")
            )
            if not frontier_metrics["records"]:
                return union_all(
                    [
                        *resolved_dfs,
                        result_scratch.store(
                            _find_min_linked_ids(records, links, scratch)
                        ),
                    ]
                )
            resolved_dfs.append(frontier)
            links, link_metrics = scratch.store_measured(
                _filter_unresolved_links(links, frontier), ties=count("*")
            )
            if not link_metrics["ties"]:
                return union_all(resolved_dfs)


def _filter_unresolved_links(links: DataFrame, resolved: DataFrame) -> DataFrame:
    return (
        lookup_join(links, resolved, "record_id")
        .where("capture is null")
        .drop("capture")
    )


def _find_min_linked_ids(
    records: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Map each linked ``record_id`` to the lowest id in its connected component.

    Missing records can connect others, but their ids are never used as the capture id.
    """
    components = find_connected_components(links, scratch).toDF("record_id", "group")
    linked_ids = filter_by_keys(
        records.select("record_id").distinct(), links, "record_id"
    )
    members = lookup_join(linked_ids, components, "record_id")
    members = scratch.store(members.withColumn("group", coalesce("group", "record_id")))
    capture_ids = members.groupBy("group").agg(F.min("record_id").alias("capture"))
    return lookup_join(members, capture_ids, "group").select("record_id", "capture")


def _with_parsed_head(record: Column) -> Column:
    def parse_header(line: Column) -> Column:
        parts = split(line, r":\s*", 2)
        return struct(lower(parts[0]).alias("name"), parts[1].alias("value"))

    status = regexp_extract(record["head"], r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    lines = regexp_extract_all(record["head"], lit(r"(?m)^[\w-]+:[^\r\n]*"), 0)
    return record.withField("status", status).withField(
        "fields", transform(lines, parse_header)
    )


def _target_uri(column: str) -> Column:
    uri = coalesce(col(column).cast("string"), lit(_PLACEHOLDER_URL))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri.alias("uri")


def _record_id(capture_key: Column, record_index: int) -> Column:
    """Build a name-based UUID from the capture hash, with one digit for the record index."""
    uuid_template = f"<urn:uuid:$1-$2-3$3-8{record_index}$4-$5>"
    return regexp_replace(
        capture_key, "(.{8})(.{4})(.{3})(.{2})(.{12}).*", uuid_template
    )


def _build_capture_records(warc_date: Column) -> Column:
    key = col("key")
    uri = col("uri")
    payload = col("payload")
    is_revisit = col("original.key") != key

    def build_warc_fields(
        record_type: Column, record_index: int, content_type: str
    ) -> dict[str, Column]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(key, record_index),
            "WARC-Date": warc_date,
            "WARC-Target-URI": uri,
            "Content-Type": lit(content_type),
        } | ({"WARC-Concurrent-To": _record_id(key, 0)} if record_index else {})

    def build_http_head(start_line: Column, headers: dict[str, Column]) -> Column:
        lines = concat(
            start_line, lit("\r\n"), warc.format_header_lines(headers), lit("\r\n")
        )
        return lines.cast("binary")

    response_type = when(is_revisit, "revisit").otherwise("response")
    response_fields = build_warc_fields(
        response_type, 0, "application/http; msgtype=response"
    ) | {
        "WARC-Payload-Digest": concat(lit("sha1:"), warc.encode_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original.key"), 0)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
    }
    response_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(payload).cast("string"),
    }
    body = when(is_revisit, lit(b"")).otherwise(payload)
    response = concat(build_http_head(lit("HTTP/1.1 200 OK"), response_headers), body)

    host, path = (
        regexp_extract(uri, r"^\w+://([^/?#]*)/?([^#]*)", group_index)
        for group_index in (1, 2)
    )
    request = build_http_head(
        concat(lit("GET /"), path, lit(" HTTP/1.1")), {"Host": host}
    )
    metadata = warc.format_header_lines(
        {"page-id": col("page_id").cast("string")}
    ).cast("binary")
    return array(
        warc.build_record(
            build_warc_fields(lit("request"), 1, "application/http; msgtype=request"),
            request,
        ),
        warc.build_record(response_fields, response),
        warc.build_record(
            build_warc_fields(lit("metadata"), 2, "application/warc-fields"), metadata
        ),
    ).alias("records")
