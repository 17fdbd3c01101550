"""License detection by looking up the digest of a text's canonical form.

Canonicalization is modelled on the SPDX matching guidelines: anything that does not affect a
license's meaning is removed, and the rest must match exactly. One changed word prevents a match.

The first pass looks up every text, paragraph and line, and records the lines that start with the
prefix of a full license. Only texts with such lines are parsed again, to look up the passage with
that license's length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from starmart.llm.known_licenses import iter_known_license_texts
from starmart.llm.rows import fingerprint, materialize_for_join, sanitize_text
from starmart.operators.frames import records_frame
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace

# Maps spelling variants to their canonical forms, both without spaces or punctuation.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Require a copyright symbol, year or placeholder, because wrapped license text can have lines that
# begin with "copyright notice". The match ends at the end of the line or where license terms begin.
_COPYRIGHT_PATTERN = (
    r"(?s)^[^\p{L}\p{N}©(]*+(?:copyright\s*+(?:©|\(c\)|\d{4}|[<\[{])|©|\(c\)\s*+\d{4})"
    r".*?(?=all rights reserved|(?:licen[sc]ed|released|distributed) under|permission (?:is|to)|\z)"
)
_LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-h]|i{1,3})[.)]\s(?=.*\p{L})"
# Strip the article, or "under a GPL" would match "under AGPL" once whitespace is removed.
_ARTICLE_PATTERN = r"under(\W++)(?:an?|the)\b"
_NON_ALPHANUMERIC_PATTERN = r"[^a-z0-9\p{L}\p{N}]+"
_RIGHTS_RESERVED = "allrightsreserved"

# A canonical text of at least this length counts as a full license and is indexed by its prefix.
_MIN_FULL_LICENSE_CHARS = 128
_PREFIX_CHARS = 32


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, detected ``licenses`` and ``is_license_text`` flag.

    The entire text is looked up. Within other content, a notice matches if it is a whole paragraph
    or line, and a full license if it starts at the beginning of a line. ``licenses`` holds the
    sorted ids of all matches, and ``is_license_text`` is true if the entire text matches.
    ``canonical_digest`` is the SHA-256 of the canonical text. Matching ignores case, whitespace,
    punctuation, list markers, copyright statements and spelling variants. "All rights reserved" is
    reported only if no other license matches.

    ``catalogue`` has the columns ``license_id`` and ``text``, and defaults to the built-in license
    texts. Rows with a null id or an empty canonical text are ignored. If several ids share a
    canonical text, the smallest is used.

    Texts are never truncated. Null or empty text has no licenses. Null ids are treated like any
    other id, and rows are deduplicated on id and text. Other columns are ignored, and empty input
    produces empty output.
    """
    if catalogue is None:
        catalogue = built_in_catalogue(documents.sparkSession)
    scratch = ScratchSpace(documents.sparkSession, "licenses")
    license_digests = scratch.store(compute_license_digests(catalogue))
    text = sanitize_text("text")
    texts = documents.select(
        "doc_id", fingerprint(text).alias("version"), text.alias("text")
    )
    matches, metrics = scratch.store_measured(
        _match_passages(texts, license_digests), opened=count_if(size("openings") > 0)
    )
    granted = col("granted")
    if metrics["opened"]:
        prefix_matches = (
            matches.where("size(openings) > 0").select("version", "openings").distinct()
        )
        prefix_matches = materialize_for_join(
            prefix_matches, scratch, 64 + 4 * _PREFIX_CHARS * size("openings")
        )
        embedded = _find_embedded_licenses(
            lookup_join(texts, prefix_matches, "version", "inner"), license_digests
        )
        matches = lookup_join(matches, embedded, "version")
        granted = coalesce(array_union(granted, "enclosed"), granted)
    licenses = sort_array(when(size(granted) > 0, granted).otherwise(col("stated")))
    return matches.select(
        "doc_id", licenses.alias("licenses"), "is_license_text", "canonical_digest"
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    records = (
        {"license_id": license_id, "text": text}
        for license_id, text in iter_known_license_texts()
    )
    return records_frame(spark, records, "license_id string, text string")


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return one row per distinct canonical ``digest`` in the catalogue, with its ``license_id``.

    Full licenses also get their prefix as ``opening``, and as ``outline`` a regex that matches
    passages with the same prefix, suffix and length.
    """
    parsed = catalogue.select("license_id", _paragraphs(sanitize_text("text")))
    normalized = parsed.select(
        "license_id",
        _normalize_spelling(_join_lines(flatten("paragraphs"))).alias("wording"),
    )
    valid_entries = normalized.where("license_id is not null and wording != ''")
    canonical_text = col("wording")
    affix_length = lit(_PREFIX_CHARS)
    prefix = when(
        length(canonical_text) >= _MIN_FULL_LICENSE_CHARS,
        left(canonical_text, affix_length),
    )
    wildcard = format_string(".{%d}", length(canonical_text) - 2 * affix_length)
    pattern = concat(prefix, wildcard, right(canonical_text, affix_length))
    return (
        valid_entries.groupBy(canonical_text)
        .agg(F.min("license_id").alias("license_id"))
        .select(
            _digest(canonical_text),
            "license_id",
            prefix.alias("opening"),
            pattern.alias("outline"),
        )
    )


def _match_passages(texts: DataFrame, license_digests: DataFrame) -> DataFrame:
    """Match passages against known digests and prefixes, returning one row per id and text.

    ``stated`` holds all matched licenses, ``granted`` those other than "All rights reserved", and
    ``openings`` the matched full-license prefixes. A prefix is shorter than a digest, so the two
    cannot collide and can share one join key.
    """
    lines = flatten("paragraphs")
    passages = concat(
        array(_join_lines(lines)), transform("paragraphs", _join_lines), lines
    )
    digests = transform(
        array_distinct(passages), lambda passage: _digest(_normalize_spelling(passage))
    )
    candidates = texts.select("doc_id", "version", _paragraphs(col("text"))).select(
        "doc_id",
        "version",
        posexplode(concat(digests, _passage_prefixes(lines))).alias("place", "key"),
    )
    prefixes = (
        license_digests.where("opening is not null")
        .selectExpr("opening as key", "opening")
        .distinct()
    )
    lookup_keys = license_digests.selectExpr("digest as key", "license_id")
    lookup_keys = lookup_keys.unionByName(prefixes, allowMissingColumns=True)

    is_entire_text = col("place") == 0
    license_id = col("license_id")
    grants_rights = col("key") != _digest(lit(_RIGHTS_RESERVED))
    return (
        lookup_join(candidates, lookup_keys, "key")
        .where(is_entire_text | isnotnull(license_id) | isnotnull("opening"))
        .groupBy("doc_id", "version")
        .agg(
            collect_set(license_id).alias("stated"),
            collect_set(when(grants_rights, license_id)).alias("granted"),
            sort_array(collect_set("opening")).alias("openings"),
            bool_or(is_entire_text & isnotnull(license_id)).alias("is_license_text"),
            F.max(when(is_entire_text, col("key"))).alias("canonical_digest"),
        )
    )


def _find_embedded_licenses(texts: DataFrame, license_digests: DataFrame) -> DataFrame:
    """Find the full licenses that start at each text's ``openings`` and span any number of lines."""
    patterns = license_digests.groupBy("opening").agg(
        collect_set("outline").alias("outlines")
    )
    canonical_text = _normalize_spelling(_join_lines(flatten("paragraphs"))).alias(
        "wording"
    )
    candidates = (
        texts.select("version", "openings", _paragraphs(col("text")))
        .select("version", "openings", canonical_text)
        .select("version", "wording", explode("openings").alias("opening"))
    )
    extracted = transform(
        "outlines", lambda pattern: regexp_extract_all("wording", pattern, 0)
    )
    passages = (
        lookup_join(candidates, patterns, "opening", "inner")
        .select("version", explode(flatten(extracted)).alias("passage"))
        .select("version", _digest(col("passage")))
    )
    matches = lookup_join(
        passages, license_digests.select("digest", "license_id"), "digest", "inner"
    )
    return matches.groupBy("version").agg(collect_set("license_id").alias("enclosed"))


def _passage_prefixes(lines: Column) -> Column:
    """Return the canonical prefix of the passage that starts at each line.

    Extra characters are read because spelling normalization may shorten the text.
    """
    delimited = concat(lit("\n"), array_join(array_remove(lines, ""), "\n"))
    lookaheads = regexp_extract_all(
        delimited, lit(rf"\n(?=((?:.\n?+){{{2 * _PREFIX_CHARS}}}))"), 1
    )
    return transform(
        lookaheads,
        lambda prefix: _normalize_spelling(replace(prefix, lit("\n"))).substr(
            1, _PREFIX_CHARS
        ),
    )


def _paragraphs(text: Column) -> Column:
    """Split text into paragraphs of normalized lines that contain only letters and digits.

    The result is wrapped in a generator (``explode``) so that Spark evaluates it only once.
    """

    def normalize_line(line: Column) -> Column:
        stripped = regexp_replace(
            regexp_replace(line, _COPYRIGHT_PATTERN, ""), _LIST_MARKER_PATTERN, ""
        )
        return regexp_replace(stripped, _NON_ALPHANUMERIC_PATTERN, "")

    normalized = regexp_replace(lower(text), _ARTICLE_PATTERN, "under$1")
    normalized = replace(normalized, lit("&"), lit("and"))
    paragraphs = split(normalized, r"\n[^\p{L}\p{N}\n]*+\n")
    lines = transform(
        paragraphs, lambda lines: transform(split(lines, "\n"), normalize_line)
    )
    return explode(array(lines)).alias("paragraphs")


def _join_lines(lines: Column) -> Column:
    """Concatenate lines into one passage.

    If there is other text, "All rights reserved" is dropped as part of the copyright statement.
    """
    other_text = array_join(array_remove(lines, _RIGHTS_RESERVED), "")
    return when(other_text != "", other_text).otherwise(array_max(lines))


def _normalize_spelling(text: Column) -> Column:
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _digest(text: Column) -> Column:
    return sha2(text, 256).alias("digest")
