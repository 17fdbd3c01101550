"""The playlist dimension and its weighted bridge table to the track dimension.

A track can be on many playlists, so summing sales through the bridge double-counts them.
Each track's weights sum to 1, so weighted sums count every sale exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.functions.numbers import null_to_zero
from starmart.model import shop
from starmart.model.spec import MONEY_TOTAL
from starmart.model.star import BRIDGE, PLAYLIST, TRACK
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.frames import have_same_rows
from starmart.operators.joins import lookup_join
from starmart.plans.star import Star
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import TableFolder, Tables
from starmart.warehouse.load import load_dimensions, read_key_map


def load_playlists(source: Tables, warehouse: TableFolder) -> None:
    """Insert new playlists and rebuild the bridge from the source's playlist-track pairs.

    Pairs whose playlist or track is not in the warehouse are dropped. Adding a pair changes the
    weight of every pair for that track, so the bridge is overwritten in full. The write is skipped
    if the bridge is already up to date.
    """
    load_dimensions(source, warehouse, [PLAYLIST])
    pairs = deduplicate_by_key(source[shop.PLAYLIST_TRACK.name], shop.PLAYLIST_TRACK)
    for dimension in (PLAYLIST, TRACK):
        pairs = lookup_join(
            pairs, read_key_map(warehouse, dimension), dimension.natural_key, "inner"
        )
    with ScratchSpace(warehouse.spark, "bridge") as scratch:
        pairs = scratch.store(pairs.select(*BRIDGE.key))
        weights = pairs.groupBy(TRACK.key).agg((1 / count("*")).alias("weight"))
        bridge = lookup_join(pairs, weights, TRACK.key, "inner")
        if BRIDGE.name not in warehouse or not have_same_rows(
            warehouse[BRIDGE.name], bridge
        ):
            warehouse.replace(BRIDGE.name, bridge)


def playlist_revenue(warehouse: Tables, star: Star) -> DataFrame:
    """Return each stored playlist with its track count, full revenue and allocated revenue.

    ``star`` must use the warehouse's track keys. Sales are aggregated per track before the join
    to the bridge, which avoids fanning out each sale across its playlists.
    """
    yearly_sales = star.track_years(TRACK.key)
    revenue = yearly_sales.groupBy(TRACK.key).agg(
        F.sum("total_amount").alias("revenue")
    )
    playlist_totals = (
        lookup_join(warehouse[BRIDGE.name], revenue, TRACK.key)
        .groupBy(PLAYLIST.key)
        .agg(
            count("*").alias("tracks"),
            F.sum("revenue").alias("whole"),
            F.sum(col("weight") * col("revenue")).alias("share"),
        )
    )
    playlists = warehouse[PLAYLIST.table.name].join(
        playlist_totals, PLAYLIST.key, "left"
    )
    return playlists.select(
        "playlist_id",
        PLAYLIST.key,
        "playlist_name",
        null_to_zero("tracks").alias("track_count"),
        null_to_zero("whole").cast(MONEY_TOTAL).alias("full_revenue"),
        null_to_zero("share").alias("allocated_revenue"),
    )
