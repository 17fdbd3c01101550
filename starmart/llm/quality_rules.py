"""Remove boilerplate lines repeated across a site's pages and flag low-quality documents.

Uses only the DataFrame API. Lines are counted by hash with map-side partial aggregation, so neither
a very large host nor a line that appears on every page causes partition skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.rows import fingerprint, materialize_for_join, sanitize_text
from starmart.llm.text_measures import TEXT_METRICS, count_words, compute_text_metrics
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and quality filtering.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents and in
    more than ``line_percent`` percent of them. The percentage protects short lines that recur by
    chance as a host grows, and leaves lines shared by a few near duplicates to deduplication.

    Regardless of percentage, a line is also boilerplate if it appears with at least
    ``long_line_words`` words in more than ``long_line_documents`` of a host's documents, so footers
    are still detected on large hosts.
    """

    line_documents: int = 3
    line_percent: float = 1.0
    min_words: int = 10
    max_repeat_percent: int = 20
    min_remaining_percent: int = 20
    long_line_documents: int = 20
    long_line_words: int = 3


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text metrics, the text with boilerplate removed, and a ``kept`` flag.

    ``base_failed`` is true if the original text has too few words or too much repetition.
    ``clean_text`` is the text without boilerplate lines, and ``n_removed_lines`` and
    ``n_removed_words`` count what was removed. ``depleted`` is true if removal leaves less than the
    minimum number or percentage of words. A document is kept if neither flag is set.

    Lines are compared by their lowercased letters, with all numbers treated as equal. Lines with no
    letters or numbers are never removed. Identical texts within a host count once, so duplicates do
    not turn each other into boilerplate. A null host is treated as its own host, and a null text is
    treated as empty and fails. Texts are never truncated. All rows are preserved, including
    duplicates and regardless of id, and existing columns with the same names as the added ones are
    replaced. Empty input yields empty output.
    """
    text = sanitize_text("text")
    document_key = fingerprint(col(host).isNull(), host, text).alias("document")
    lines_df = documents.select(
        xxhash64(host).alias("host"), document_key, _hash_lines(text).alias("lines")
    )
    with ScratchSpace(documents.sparkSession, "line-counts") as scratch:
        lines_df = scratch.store(lines_df.dropDuplicates(["document"]))
        boilerplate_df = scratch.store(_find_boilerplate_lines(lines_df, limits))
        removals_df = materialize_for_join(
            _collect_line_removals(lines_df, boilerplate_df),
            ScratchSpace(documents.sparkSession, "line-removals"),
            row_bytes=80 + 4 * size("places"),
        )

    # Use a generator so metrics are evaluated once; a filter on the flags would recompute a plain column.
    metrics_df = documents.select(
        struct("*").alias("row"),
        document_key,
        inline(array(compute_text_metrics(text))),
    )
    n_words = col("n_words")
    n_removed = coalesce("removed_words", lit(0))
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | too_repetitive
    min_remaining = greatest(
        lit(limits.min_words), limits.min_remaining_percent * n_words / 100
    )
    depleted = (n_removed > 0) & (n_words - n_removed < min_remaining)
    new_columns = {
        **{name: col(name) for name in TEXT_METRICS},
        "base_failed": base_failed,
        "kept": ~(base_failed | depleted),
        "depleted": depleted,
        "n_removed_lines": coalesce(array_size("places"), lit(0)).cast("bigint"),
        "n_removed_words": n_removed,
        "clean_text": _remove_lines(sanitize_text("row.text"), col("places")),
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in documents.columns
        if name.lower() not in new_columns
    }
    return lookup_join(metrics_df, removals_df, "document").select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | new_columns).items()
        )
    )


def _hash_lines(text: Column) -> Column:
    """Return the index, hash and word count of each line that contains letters or numbers."""

    def build_line_struct(line: Column, index: Column) -> Column:
        alphanumeric = regexp_replace(lower(line), r"[^a-z\p{L}\p{M}\p{N}]+", "")
        normalized = regexp_replace(alphanumeric, "[0-9]+", "0")
        return struct(
            index.alias("place"),
            xxhash64(normalized).alias("line"),
            count_words(line).alias("words"),
        )

    line_structs = transform(split(text, "\n"), build_line_struct)
    return F.filter(line_structs, lambda item: item["line"] != xxhash64(lit("")))


def _find_boilerplate_lines(
    lines_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return a ``key`` struct of host and line hash for each boilerplate line."""
    host_counts_df = lines_df.groupBy("host").agg(count("*").alias("host_documents"))
    long_hashes = F.filter(
        "lines", lambda item: item["words"] >= limits.long_line_words
    )["line"]
    # Deduplicate line hashes within each document, placing those of long lines first.
    hashes_df = lines_df.select(
        "host",
        size(array_distinct(long_hashes)).alias("n_long"),
        concat(
            array_distinct(long_hashes), array_except("lines.line", long_hashes)
        ).alias("hashes"),
    )
    exceeds_long_count = col("long_count") > limits.long_line_documents
    exceeds_count = col("count") > limits.line_documents
    line_counts_df = (
        hashes_df.select(
            "host", "n_long", posexplode_outer("hashes").alias("rank", "line")
        )
        .groupBy("host", "line")
        .agg(
            count("line").alias("count"), expr("count_if(rank < n_long) as long_count")
        )
        .where(exceeds_long_count | exceeds_count)
    )
    exceeds_percent = 100 * col("count") > limits.line_percent * col("host_documents")
    key = struct("host", "line").alias("key")
    return (
        lookup_join(line_counts_df, host_counts_df, "host", "inner")
        .where(exceeds_long_count | exceeds_percent)
        .select(key)
    )


def _collect_line_removals(lines_df: DataFrame, boilerplate_df: DataFrame) -> DataFrame:
    exploded_df = lines_df.select("host", "document", inline("lines"))
    keyed_df = exploded_df.select(
        struct("host", "line").alias("key"), "document", "place", "words"
    )
    return (
        lookup_join(keyed_df, boilerplate_df, "key", "inner")
        .groupBy("document")
        .agg(
            collect_list("place").alias("places"), F.sum("words").alias("removed_words")
        )
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    clean_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(line_indices.isNull(), text).otherwise(clean_text)
