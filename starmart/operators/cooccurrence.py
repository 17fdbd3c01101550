"""Exact co-occurrence counts for frequent item pairs in market baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starmart.concurrency import run_concurrently
from starmart.functions.numbers import null_to_zero
from starmart.operators.frames import measure, spread
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    items_df: DataFrame, min_support: int, block_size: int = 1000
) -> DataFrame:
    """Find item pairs that share at least ``min_support`` baskets.

    ``items_df`` must contain distinct ``(basket, item)`` rows. The result has ``item_a < item_b``
    and their shared basket count, ``together``. ``baskets_a`` and ``baskets_b`` count each item's
    baskets, and ``lift`` is the ratio of observed co-occurrences to those expected by chance.

    Items in fewer than ``min_support`` baskets cannot be in a frequent pair and are pruned first.
    Pairs for baskets of up to ``block_size`` items are then generated within each partition and
    partially aggregated before the shuffle.

    A larger basket would yield far more pairs than can be frequent, so the prefix filter of
    Chaudhuri, Ganti and Kaushik (ICDE 2006) is applied: candidate generation skips each item's
    ``min_support - 1`` largest such baskets. A frequent pair is still generated from the smallest
    basket it shares, and the skipped baskets are then checked for the candidate pairs only.

    ``items_df`` is read several times, so pass a materialized table.
    """
    basket_sizes_df = items_df.groupBy("basket").agg(count("*").alias("size"))
    is_large = col("size") > block_size
    basket_sizes_df, get_basket_counts = measure(
        basket_sizes_df, {"all": count("*"), "large": count_if(is_large)}
    )
    large_baskets_df, support_df = run_concurrently(
        items_df.sparkSession,
        lambda: materialize(basket_sizes_df.where(is_large), "large-baskets"),
        lambda: materialize(items_df.groupBy("item").count(), "supports"),
    )

    support_df = support_df.where(col("count") >= min_support)
    items_df = lookup_join(items_df, support_df, "item", "semi")
    if get_basket_counts()["large"]:
        pairs_df = _count_with_large_baskets(
            items_df, large_baskets_df, min_support - 1, block_size
        )
    else:
        pairs_df = _count_pairs(_generate_block_pairs(items_df, ["basket"]))
    pairs_df = pairs_df.where(col("together") >= min_support)

    pairs_df = lookup_join(pairs_df, support_df.toDF("item_a", "baskets_a"), "item_a")
    pairs_df = lookup_join(pairs_df, support_df.toDF("item_b", "baskets_b"), "item_b")
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("together").cast("double") * get_basket_counts()["all"] / support_product
    return pairs_df.select(
        *_PAIR_COLUMNS, "together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_with_large_baskets(
    items_df: DataFrame, large_baskets_df: DataFrame, skip_count: int, block_size: int
) -> DataFrame:
    small_basket_items_df = lookup_join(items_df, large_baskets_df, "basket", "anti")
    large_basket_items_df = lookup_join(items_df, large_baskets_df, "basket", "inner")
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    skipped_df = large_basket_items_df.withColumn(
        "place", row_number().over(size_window)
    )
    skipped_df = skipped_df.where(col("place") <= skip_count).select("basket", "item")
    prefix_df = large_basket_items_df.join(skipped_df, ["basket", "item"], "anti")

    pairs_df = _generate_block_pairs(small_basket_items_df, ["basket"]).union(
        _generate_tiled_pairs(prefix_df, block_size)
    )
    candidates_df = materialize(_count_pairs(pairs_df), "pairs")

    skipped_by_item_df = skipped_df.groupBy("item").agg(collect_list("basket"))
    to_verify_df = lookup_join(
        candidates_df, skipped_by_item_df.toDF("item_a", "skipped_a"), "item_a"
    )
    to_verify_df = lookup_join(
        to_verify_df, skipped_by_item_df.toDF("item_b", "skipped_b"), "item_b"
    )
    skipped_baskets = array_distinct(
        flatten(array_compact(array("skipped_a", "skipped_b")))
    )
    pair_baskets_df = to_verify_df.select(
        *_PAIR_COLUMNS, explode(skipped_baskets).alias("basket")
    )
    membership_df = large_basket_items_df.select(
        struct("basket", "item").alias("entry")
    )
    for item_column in _PAIR_COLUMNS:
        keyed_df = pair_baskets_df.withColumn(
            "entry", struct("basket", col(item_column).alias("item"))
        )
        pair_baskets_df = lookup_join(keyed_df, membership_df, "entry", "semi")
    skipped_counts_df = _count_pairs(pair_baskets_df).withColumnRenamed(
        "together", "late"
    )
    return candidates_df.join(skipped_counts_df, _PAIR_COLUMNS, "left").select(
        *_PAIR_COLUMNS, (col("together") + null_to_zero("late")).alias("together")
    )


def _generate_tiled_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for baskets of any size, distributing pairs of blocks across tasks."""
    block_counts_df = items_df.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    items_df = lookup_join(items_df, block_counts_df, "basket").withColumn(
        "block", pmod(xxhash64("item"), "blocks")
    )
    blocks_df = items_df.groupBy("basket", "blocks", "block").agg(
        collect_list("item").alias("items")
    )
    replicated_df = blocks_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_key = ["basket", "block", "other"]
    left_df = replicated_df.where("block < other").select(*tile_key, "items")
    right_df = replicated_df.where("block > other").select(
        "basket", "other", "block", "items"
    )
    tiles_df = spread(left_df, *tile_key).join(
        spread(right_df.toDF(*tile_key, "guests"), *tile_key), tile_key
    )
    cross_pairs_df = tiles_df.select(explode("items").alias("host"), "guests")
    cross_pairs_df = cross_pairs_df.select("host", explode("guests").alias("guest"))
    ordered_pairs_df = cross_pairs_df.select(
        least("host", "guest"), greatest("host", "guest")
    )
    return _generate_block_pairs(items_df, ["basket", "block"]).union(ordered_pairs_df)


def _generate_block_pairs(items_df: DataFrame, block_key: list[str]) -> DataFrame:
    """Generate all item pairs within each block. Blocks must be small."""
    sorted_items = sort_array(collect_list("item")).alias("items")
    blocks_df = spread(items_df, *block_key).groupBy(*block_key).agg(sorted_items)
    exploded_df = blocks_df.select(
        "items", posexplode("items").alias("place", "item_a")
    )
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    return exploded_df.select("item_a", explode(remaining_items).alias("item_b"))


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("together"))
