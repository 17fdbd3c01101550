"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. A single scan computes each document's shingle set digest and LSH band keys. Documents with
   identical sets are reduced to one representative for the remaining steps.
2. Documents that share a band key (a *bucket*) are candidates. Full shingle sets are stored only
   for candidates.
3. Each candidate is compared with the most central document in its buckets. This resolves a
   cluster of near duplicates of any size in linear time.
4. In buckets that still contain unconnected documents, those are compared with all others in tiles
   of bounded size. Bucket size is not capped. This is the only quadratic step, in the number of
   documents that are similar enough to share buckets but too different to be linked.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    struct,
)

from starmart.llm.components import find_connected_components
from starmart.llm.ragged import RaggedArray, matrix_to_ragged
from starmart.llm.rows import deduplicate_by_id, materialize_for_join, sanitize_text
from starmart.llm.sketches import (
    compute_band_keys,
    min_bands_required,
    merge_similar_sets,
    build_shingle_sets,
)
from starmart.llm.tasks import add_computed_columns
from starmart.llm.tiles import TILE_COLUMNS, assign_tiles
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace, materialize

# Capacity of a tile slice, in documents and in shingles. Either one can fill the slice.
_SLICE_DOCUMENTS = 512
_SHINGLES_PER_SLICE = 500_000


def find_near_duplicates(
    documents: DataFrame,
    *,
    percent: int = 80,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``percent`` percent. Every link is verified on the full sets, and the false negative rate for a
    pair exactly at the threshold is about ``miss_rate``. ``component_id`` is the smallest id in the
    connected component, and the document with that id is marked ``kept``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Texts are never truncated. A
    text with too few words forms a single shingle; a null or blank text has no shingles or links.
    Rows with the same id are deduplicated to the one with the minimum text. A row with a null id
    has no links and a null ``component_id``, and is kept. Other columns are ignored, and empty
    input yields empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = documents.select(col("doc_id").cast("bigint").alias("node"), "text")
    texts = deduplicate_by_id(texts, "node")
    signature_fn = partial(
        _compute_signatures, shingle_words, min_bands_required(percent / 100, miss_rate)
    )
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"

    with ScratchSpace(documents.sparkSession, "near-copies") as scratch:
        signatures = scratch.store(
            add_computed_columns(
                texts, sanitize_text("text"), signature_fn, schema
            ).drop("text")
        )
        comparable = signatures.where("n_shingles > 0 and node is not null")
        exact_duplicates = scratch.store(_find_exact_duplicates(comparable))
        collisions = scratch.store(
            _find_bucket_collisions(
                comparable.join(exact_duplicates, "node", "left_anti")
            )
        )
        candidates = materialize_for_join(collisions.select("node"), scratch)
        sets = scratch.store(
            _compute_shingle_sets(
                texts.join(candidates, "node", "left_semi"), shingle_words
            )
        )

        verify = partial(
            _verify_candidates, sets=sets, percent=percent, scratch=scratch
        )
        leader_edges = scratch.store(
            verify(
                _build_candidate_groups(collisions, every_group=False),
                among_visitors=False,
            )
        )
        labelled = collisions.join(leader_edges.toDF("node", "leader"), "node", "left")
        labelled = labelled.withColumn("label", coalesce("leader", "label"))
        remaining_edges = verify(
            _build_candidate_groups(labelled, every_group=True), among_visitors=True
        )

        edges = exact_duplicates.union(
            leader_edges.union(remaining_edges).select("node", "label.node")
        )
        result = signatures.join(
            find_connected_components(edges, scratch), "node", "left"
        ).select(
            col("node").alias("doc_id"),
            "n_shingles",
            coalesce("component_id", "node").alias("component_id"),
            isnull("component_id").alias("kept"),
        )
        return materialize(result, "near-copies")


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated by id, with all columns."""
    duplicate_ids = (
        find_near_duplicates(documents, **options).where("not kept").select("doc_id")
    )
    duplicate_ids = materialize_for_join(
        duplicate_ids, ScratchSpace(documents.sparkSession, "surplus-copies")
    )
    other_columns = [
        f"`{name}`" for name in documents.columns if name not in ("doc_id", "text")
    ]
    deduplicated = deduplicate_by_id(
        documents.select("doc_id", "text", *other_columns), "doc_id"
    )
    result = deduplicated.join(duplicate_ids, "doc_id", "left_anti")
    return result.select(*(f"`{name}`" for name in documents.columns))


def _compute_signatures(shingle_words: int, bands: int, texts: pa.Array) -> list:
    sets = build_shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(sets.values[start:end])
        for start, end in pairwise(sets.offsets)
    ]
    return [
        sets.lengths,
        pa.array(digests),
        matrix_to_ragged(compute_band_keys(sets, bands)).to_lists(),
    ]


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        return [build_shingle_sets(batch, shingle_words).to_bytes()]

    return add_computed_columns(
        texts, sanitize_text("text"), shingle_batch, "shingles binary"
    ).drop("text")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate document to the smallest id that has an identical shingle set."""
    digest_groups = signatures.groupBy("digest").agg(
        F.min("node").alias("first"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        signatures, digest_groups.where("copies > 1"), "digest", "inner"
    )
    return duplicates.where("node != first").select("node", "first")


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the documents that share buckets, with those buckets and an initial ``label``.

    A label identifies a document and sorts by its centrality, the total size of its shared buckets.
    Among many variants of a text, the one closest to the original ranks highest.
    """
    entries = signatures.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    label = struct(F.sum("count").alias("centrality"), "node")
    return (
        lookup_join(entries, shared_buckets, "bucket", "inner")
        .groupBy("node", "n_shingles")
        .agg(collect_list("bucket").alias("buckets"), label.alias("label"))
    )


def _build_candidate_groups(labelled: DataFrame, *, every_group: bool) -> DataFrame:
    """Assign the documents in buckets with more than one label to comparison groups.

    Buckets with the same highest label form one group, so a document joins a group only once,
    however many bands they share. Documents with that label are the group's hosts and the rest are
    visitors. A visitor joins all of its buckets' groups if ``every_group`` is set, and otherwise
    only the one with the highest label.
    """
    entries = labelled.select(
        "node", "n_shingles", "label", explode("buckets").alias("bucket")
    )
    mixed_buckets = (
        entries.groupBy("bucket")
        .agg(F.max("label").alias("top"), F.min("label").alias("bottom"))
        .where("top != bottom")
    )
    groups = collect_set("top.node") if every_group else array(F.max("top")["node"])
    load = 1 / _SLICE_DOCUMENTS + col("n_shingles") / _SHINGLES_PER_SLICE
    return (
        lookup_join(entries, mixed_buckets, "bucket", "inner")
        .groupBy("node", "label", load.alias("load"), expr("label = top").alias("host"))
        .agg(explode(groups).alias("group"))
    )


def _verify_candidates(
    meetings: DataFrame,
    sets: DataFrame,
    percent: int,
    scratch: ScratchSpace,
    among_visitors: bool,
) -> DataFrame:
    """Return each ``node`` verified as connected to a higher ``label``, along with that label."""
    tiles = assign_tiles(
        scratch.store(meetings), scratch, among_visitors=among_visitors
    )
    # All documents in a tile are compared, so tiles pairing a visitor slice with itself are redundant.
    members = tiles.where("low_slice != high_slice").join(sets, "node")

    def compare_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].combine_chunks()
        label_fields = np.column_stack(labels.flatten())
        _, first_indices, ranks = np.unique(
            label_fields, axis=0, return_index=True, return_inverse=True
        )
        shingles = RaggedArray.from_bytes(tile["shingles"].combine_chunks(), np.uint64)
        merged_ranks = merge_similar_sets(shingles, ranks, percent)
        result = pa.table(
            {"node": tile["node"], "label": labels.take(first_indices[merged_ranks])}
        )
        return result.filter(merged_ranks != ranks)

    return members.groupBy(*TILE_COLUMNS).applyInArrow(
        compare_tile, members.select("node", "label").schema
    )
