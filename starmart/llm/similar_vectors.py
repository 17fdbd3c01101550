"""Cluster near-duplicate embeddings by cosine similarity, using locality-sensitive hashing (LSH).

1. Identical vectors are deduplicated into one *point*, stored with its binary codes and correction
   factors.
2. Each LSH band uses a few bits of the code as a bucket key. Larger inputs use more bits to keep
   buckets small, and more bands to maintain recall.
3. Only codes are shuffled, once per *bundle* of bands. The bits shared by a bundle's bands form a
   partition key, or *cell*; the task that processes a cell splits it into each band's buckets.
4. A pair is pruned if the upper confidence bound of its estimated cosine is below the threshold.
5. Full vectors are joined back for the remaining candidates, which are verified in double
   precision. A pair is counted in its first matching band, and tasks emit only aggregated counts.

Skewed cells are compared in tiles and never truncated. Points within half the threshold angle of
a dense cluster's center form a *clique*: the triangle inequality guarantees that they are all
linked, so their links are counted without pairwise comparison.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    greatest,
    hypot,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from starmart.llm import vector_codes
from starmart.llm.components import find_connected_components
from starmart.llm.ragged import lists_to_matrix, matrix_to_ragged
from starmart.llm.rows import fingerprint, deduplicate_by_id, materialize_for_join
from starmart.llm.tasks import add_computed_columns
from starmart.llm.tiles import TILE_COLUMNS, assign_tiles
from starmart.llm.vector_tiles import ROUNDING_TOLERANCE, TileSearch
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace, materialize

# Minimum bits in the cell key, so that even a table that would fit in one cell is partitioned.
_MIN_CELL_BITS = 3
# Slice capacity, in buckets, for non-host points in dense clusters: every pair may be a candidate.
_DENSE_BUCKET_FACTOR = 16
# Hosts cost an extra shuffled copy of non-hosts, worthwhile only for a clique above this share of a cell.
_HOST_SIZE_RATIO = 1 / 8


def find_similar_vectors(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    deviations: float = 4.0,
    bucket_size: int = 512,
    cell_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Vectors are linked if their
    cosine is at least ``threshold``, with no false positives. A pair exactly at the threshold
    shares a bucket with probability ``recall``; more similar pairs are more likely to. The
    confidence bound is ``deviations`` standard deviations above the estimate. ``component_id`` is
    the smallest id in the connected component, and the vector with that id is marked ``kept``.
    A bucket holds about ``bucket_size`` vectors and a cell about ``cell_values`` vector elements.
    A task holds at most about four cells of data.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate ids are reduced to the row that sorts
    first. A row with a null id has no links and a null ``component_id``, and is kept. Other
    columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    df = vectors_df.select(col("vec_id").cast("bigint"), "embedding")
    df = deduplicate_by_id(df, "vec_id")
    is_valid = expr("""vec_id is not null and exists(embedding, x -> x != 0)
           and forall(embedding, x -> abs(x) < double('infinity'))""")
    df = df.withColumn("digest", when(is_valid, fingerprint("embedding")))

    with ScratchSpace(vectors_df.sparkSession, "similar-vectors") as scratch:
        metric_exprs = {"points": count("*"), "values": F.sum(_point_size())}
        points, metrics = scratch.store_measured(_points(df, seed), **metric_exprs)
        band_bits = _count_split_bits(metrics["points"], bucket_size)
        cell_bits = min(
            band_bits,
            max(_MIN_CELL_BITS, _count_split_bits(metrics["values"] or 0, cell_values)),
        )
        cell_masks, band_masks = vector_codes.generate_band_masks(
            band_bits, cell_bits, threshold, recall, seed
        )
        search = TileSearch(
            threshold, deviations, band_masks, seed, block_size=2 * bucket_size
        )

        dense_points = scratch.store(_find_dense_clusters(points, search, scratch))
        members = _assign_to_cells(
            points, dense_points, cell_masks, _HOST_SIZE_RATIO * cell_values, scratch
        )
        density_load = (
            (col("crowded") & ~col("host")).cast("int")
            / _DENSE_BUCKET_FACTOR
            / bucket_size
        )
        members = members.withColumn(
            "load", _point_size() / (2 * cell_values) + density_load
        )
        matches = scratch.store(_compare_tiles(points, members, search, scratch))
        matches = matches.unionByName(_clique_links(dense_points))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = find_connected_components(matches.select("node", "root"), scratch)
        point_results = points.join(link_counts, "node", "left").join(
            components, "node", "left"
        )

        component_id = coalesce("component_id", "node", "vec_id")
        n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        result = lookup_join(
            df.select("vec_id", "digest"), point_results, "digest"
        ).select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result, "similar-vectors")


def _count_split_bits(total_size: int, target_size: int) -> int:
    return math.ceil(math.log2(max(1, total_size / target_size)))


def _point_size() -> Column:
    """Estimate a point's memory footprint. Even very short vectors have full-length codes."""
    return greatest("dimensions", lit(vector_codes.BUCKET_BITS // 4))


def _explode_masks(points: DataFrame, masks: np.ndarray) -> DataFrame:
    """Return one row per point and mask, with a ``group`` key derived from the masked code bits."""
    mask_array = from_json(lit(str(masks.tolist())), "array<array<bigint>>")
    exploded = points.select("*", posexplode(mask_array).alias("bundle", "mask"))
    masked_words = [
        expr(f"code[{word}] & mask[{word}]") for word in range(masks.shape[1])
    ]
    group_key = struct("bundle", "dimensions", xxhash64(*masked_words).alias("key"))
    return exploded.withColumn("group", group_key).drop("bundle", "mask")


def _points(df: DataFrame, seed: int) -> DataFrame:
    distinct_df = (
        df.where("digest is not null")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("dimensions", size("embedding"))
    )
    schema_ddl = "code array<bigint>, factors array<double>"
    return add_computed_columns(
        distinct_df, col("embedding"), partial(_encode, seed), schema_ddl
    )


def _encode(seed: int, embeddings: pa.Array) -> list[pa.Array]:
    lengths = embeddings.value_lengths().to_numpy()
    length_groups = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
    encoded = [
        vector_codes.encode(lists_to_matrix(embeddings.take(rows)), seed)
        for rows in length_groups
    ]
    original_order = np.argsort(np.concatenate(length_groups))
    return [
        pa.concat_arrays([matrix_to_ragged(part).to_lists() for part in parts]).take(
            original_order
        )
        for parts in zip(*encoded)
    ]


def _find_dense_clusters(
    points: DataFrame, search: TileSearch, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``node`` in a dense cluster, with the center as its ``clique`` if close enough.

    Dense clusters are detected as oversized buckets in the first band of each bundle. The center
    is the point whose oversized buckets have the largest total size. A point far from its center
    uses its own id as its clique, which other points may share.
    """
    entries = _explode_masks(points, search.masks[:, 0]).select("node", "group")
    dense_buckets = scratch.store(
        entries.groupBy("group").count().where(f"count > {search.block_size}")
    )
    members = (
        lookup_join(entries, dense_buckets, "group", "inner")
        .groupBy("node")
        .agg(collect_list("group").alias("groups"), F.sum("count").alias("centrality"))
    )
    rank = struct("centrality", "node").alias("rank")
    ranked = scratch.store(members).select(
        "node", rank, explode("groups").alias("group")
    )
    bucket_centers = ranked.groupBy("group").agg(F.max("rank").alias("centre"))
    assignments = (
        lookup_join(ranked, bucket_centers, "group")
        .groupBy("node")
        .agg(F.max("centre").node.alias("clique"))
    )
    assignments = materialize_for_join(assignments, scratch, 24)
    center_ids = materialize_for_join(assignments.select("clique").distinct(), scratch)

    norm = aggregate("embedding", lit(0.0), hypot).alias("length")
    candidates = points.join(assignments, "node").select(
        "node", "clique", "embedding", norm, "copies"
    )
    centers = points.withColumnRenamed("node", "clique").join(
        center_ids, "clique", "left_semi"
    )
    centers = centers.select("clique", "embedding", norm).toDF(
        "clique", "centre", "centre_length"
    )
    products = expr(
        "zip_with(embedding, centre, (x, y) -> x / length * (y / centre_length))"
    )
    cosine = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    half_angle_cosine = math.sqrt((1 + search.threshold) / 2) + ROUNDING_TOLERANCE
    clique = when(cosine >= half_angle_cosine, col("clique")).otherwise(col("node"))
    joined = lookup_join(candidates, centers, "clique", "inner")
    return joined.select("node", clique.alias("clique"), "copies")


def _clique_links(cliques: DataFrame) -> DataFrame:
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    return lookup_join(cliques, clique_sizes, "clique").selectExpr(
        "node", "size - copies as links", "clique as root"
    )


def _assign_to_cells(
    points: DataFrame,
    dense_points: DataFrame,
    cell_masks: np.ndarray,
    host_threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replicate each point's codes to every cell it belongs to.

    Members of a cell's largest clique are flagged as ``host`` if the clique has more than
    ``host_threshold`` vector elements in that cell.
    """
    codes = points.select("node", "dimensions", "code", "factors")
    codes = codes.join(
        dense_points.selectExpr("node", "clique", "true as crowded"), "node", "left"
    )
    entries = _explode_masks(codes, cell_masks)
    cliques = entries.where("clique is not null").groupBy("group", "clique")
    large_cliques = cliques.agg(F.sum(_point_size()).alias("size")).where(
        col("size") > host_threshold
    )
    largest_clique = F.max(struct("size", "clique"))["clique"]
    hosts = scratch.store(
        large_cliques.groupBy("group").agg(largest_clique.alias("host"))
    )
    return lookup_join(entries, hosts, "group").withColumns(
        {
            "host": coalesce(expr("clique = host"), lit(False)),
            "clique": coalesce("clique", "node"),
            "crowded": isnotnull("crowded"),
        }
    )


def _compare_tiles(
    points: DataFrame, members: DataFrame, search: TileSearch, scratch: ScratchSpace
) -> DataFrame:
    """Find links between points in different cliques, aggregated per tile."""
    tiles = assign_tiles(members, scratch).drop("dimensions", "crowded")
    schema = tiles.select("node", "clique", "slice", *TILE_COLUMNS).schema
    candidates = tiles.groupBy(*TILE_COLUMNS).applyInArrow(
        lambda tile: search.screen(tile), schema
    )
    return (
        points.drop("digest", "dimensions")
        .join(materialize_for_join(candidates, scratch, 96), "node")
        .groupBy(*TILE_COLUMNS)
        .applyInArrow(
            lambda tile: search.confirm(tile), "node bigint, links bigint, root bigint"
        )
    )
