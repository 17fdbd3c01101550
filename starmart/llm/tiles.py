"""Split all-pairs comparisons within groups into bounded tasks, without materializing the pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace

TILE_COLUMNS = ("group", "low_slice", "high_slice")


def assign_tiles(
    members: DataFrame, scratch: ScratchSpace, *, among_visitors: bool = True
) -> DataFrame:
    """Replicate each member to every tile it belongs to, adding ``slice`` and ``TILE_COLUMNS``.

    Members have a ``group``, a ``node`` id, a ``load`` and a ``host`` flag. Hosts are known to be
    linked, so they are never compared with each other. Hosts and non-hosts (visitors) are
    hash-partitioned separately into slices with a total load of about 1. A tile is a pair of
    slices or a single non-host slice, so each non-host is compared with every other member in
    exactly one tile. If ``among_visitors`` is false, only tiles with hosts are generated, and
    every group must contain a host.
    """
    is_host = col("host")

    def count_slices(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)))

    slice_counts = members.groupBy("group").agg(
        count_slices(~is_host).alias("near"), count_slices(is_host).alias("far")
    )
    # Most groups have a single non-host slice. Omit them to keep the lookup table small.
    joined = lookup_join(
        members, scratch.store(slice_counts.where("near != 1 or far != 0")), "group"
    )
    non_host_slices = coalesce("near", lit(1))
    host_slices = coalesce("far", lit(0))

    node_hash = xxhash64("node")
    slice_id = when(is_host, non_host_slices + pmod(node_hash, host_slices)).otherwise(
        pmod(node_hash, non_host_slices)
    )
    start = when(is_host | lit(among_visitors), 0).otherwise(non_host_slices)
    end = when(is_host, non_host_slices).otherwise(non_host_slices + host_slices)
    replicated = joined.where(non_host_slices > 0).select(
        *members.columns,
        slice_id.alias("slice"),
        explode(sequence(start, end - 1)).alias("other")
    )
    return replicated.withColumns(
        {"low_slice": least("slice", "other"), "high_slice": greatest("slice", "other")}
    ).drop("other", "load", "host")
