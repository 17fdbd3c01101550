"""Jobs that run on a corpus directory, which stores each input table as ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding) and ``labels`` (doc_id, quality).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, sha2, when

from starmart.llm import warc
from starmart.llm.captures import archive_pages, assemble_captures, get_header_value
from starmart.llm.classifier import score_texts, train_classifier
from starmart.llm.corpus import (
    BYTE_TOKENIZER,
    QUALITY_THRESHOLD,
    load_document_encoder,
    is_held_out,
    read_table,
    read_training_labels,
)
from starmart.llm.encoding import BytePairEncoding
from starmart.llm.licenses import scan_licenses
from starmart.llm.main_text import extract_main_text
from starmart.llm.near_copies import find_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_rules import apply_quality_rules
from starmart.llm.similar_vectors import find_similar_vectors
from starmart.llm.token_shards import write_token_shards
from starmart.llm.tokens import resolve_tokenizer_path
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace, materialize, new_scratch_path


def extract_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    articles = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def find_licenses(
    spark: SparkSession, corpus_dir: str, catalogue_path: str | None = None
) -> DataFrame:
    """Detect the licenses in each document, whether given as full text or as a notice.

    ``catalogue_path`` points to a Parquet table of ``license_id`` and ``text`` that replaces the
    built-in license texts.
    """
    catalogue = spark.read.parquet(catalogue_path) if catalogue_path else None
    return scan_licenses(read_table(spark, corpus_dir, "documents"), catalogue)


def pack_sequences(
    spark: SparkSession,
    corpus_dir: str,
    sequence_length: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack related documents into sequences and return each segment with a token id checksum."""
    documents = read_table(spark, corpus_dir, "documents")
    segments = pack_documents(
        documents, load_document_encoder(tokenizer_dir), sequence_length
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        _checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def check_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute quality metrics and reject short, repetitive or mostly boilerplate documents."""
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return apply_quality_rules(documents).drop("text", "source", "clean_text")


def group_near_copies(
    spark: SparkSession, corpus_dir: str, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingle similarity, keeping one per cluster."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), percent=percent
    )


def archive_and_list_pages(
    spark: SparkSession,
    corpus_dir: str,
    target_dir: str | None = None,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the record details for each page.

    A revisit record reports the payload and page id of the response that it refers to.
    """
    output_dir = target_dir or new_scratch_path(spark, "archives")
    archive_pages(
        read_table(spark, corpus_dir, "pages"),
        output_dir,
        captured_at or datetime.now(UTC),
    )
    with ScratchSpace(spark, "records") as scratch:
        records = scratch.store(warc.read_records(spark, output_dir, payloads=False))
        page_id = (
            get_header_value(get("metadata", 0), "page-id")
            .cast("bigint")
            .alias("page_id")
        )
        response_fields = ("record_type", "refers_to", "payload_bytes", "payload_sha1")
        captures = assemble_captures(records).select(
            "capture_id", page_id, *(f"response.{name}" for name in response_fields)
        )
        captures = materialize(captures, "captures")

    payloads = captures.where("record_type = 'response'").selectExpr(
        "capture_id as holder",
        "page_id as holder_page",
        "payload_bytes",
        "payload_sha1",
    )
    pages = captures.selectExpr(
        "page_id", "record_type", "coalesce(refers_to, capture_id) holder"
    )
    return lookup_join(pages, payloads, "holder").select(
        "page_id",
        "payload_bytes",
        warc.encode_base32(col("payload_sha1")).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("holder_page")).alias("refers_to"),
    )


def write_and_list_tokens(
    spark: SparkSession,
    corpus_dir: str,
    target_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to searchable shards, read them back, and return one row per document."""
    documents = read_table(spark, corpus_dir, "documents")
    output_dir = target_dir or new_scratch_path(spark, "token-shards")
    shards = write_token_shards(
        documents, output_dir, load_document_encoder(tokenizer_dir)
    )
    return shards.documents().select("doc_id", "start", "n_tokens", _checksum())


def score_quality(
    spark: SparkSession, corpus_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality classifier on the training split and score every document."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    classifier = train_classifier(documents, read_training_labels(spark, corpus_dir))
    return score_texts(documents, classifier).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def group_similar_embeddings(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings connected by high cosine similarity, keeping one per cluster."""
    return find_similar_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=threshold
    )


def encode_and_decode(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    encoding = BytePairEncoding(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return encoding.round_trip(documents).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")
