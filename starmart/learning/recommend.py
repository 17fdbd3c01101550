"""Artist recommendations based on a customer's favorite genre and on global popularity.

Artists are ranked by their share of buyers, both per genre and globally (the ``chart`` column
identifies the ranking). An artist's score for a customer is the greater of the global share and
the share in the customer's favorite genre, the latter weighted by their loyalty to that genre.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
)

from starmart.model import shop
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.frames import repeat_rows
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.plans.star import SourceStar, join_sales
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

# Weight of the favorite genre relative to global popularity for a fully loyal customer.
_GENRE_WEIGHT = 2.0
# Pseudocount of purchases in other genres, used to smooth the loyalty estimate.
_SMOOTHING = 5


def get_purchases_before(source: Tables, year: int) -> DataFrame:
    """Return the customer, artist and raw genre id of sales before ``year`` that have an artist."""
    star = SourceStar(source)
    track_genres = deduplicate_by_key(source["track"], shop.TRACK, ["genre_id"])
    tracks = (
        star.tracks("artist_id")
        .where("artist_id is not null")
        .join(track_genres, "track_id")
    )
    orders = star.orders("customer_id", "sale_date").where(F.year("sale_date") < year)
    return join_sales(
        star.lines(), orders, tracks, ["customer_id", "artist_id", "genre_id"]
    )


def recommend(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's ``top_k`` artists among those purchased only by other customers.

    ``purchases`` has one row per sale, with ``customer_id``, ``artist_id`` and a nullable
    ``genre_id``. For a customer who has purchased n artists, the best new ones are within the
    first ``top_k + n`` entries of their two rankings. The result is therefore exact without a
    cross join of customers and artists.
    """
    purchase_counts = purchases.groupBy("customer_id", "artist_id", "genre_id").count()
    purchase_counts = materialize(purchase_counts, "bought")
    purchased_artists = purchase_counts.select("customer_id", "artist_id").distinct()
    entries = _build_ranking_entries(purchase_counts, purchased_artists)
    ranking_stats = entries.groupBy("chart").agg(
        F.min("entry_no").alias("first_entry"),
        count("*").alias("length"),
        F.sum("buyers").alias("all_buyers"),
    )

    candidate_ranges = lookup_join(
        _build_ranking_weights(purchase_counts, purchased_artists),
        ranking_stats,
        "chart",
    ).select(
        "customer_id",
        "first_entry",
        (col("weight") / col("all_buyers")).alias("per_buyer"),
        least(col("owned") + top_k, "length").alias("places"),
    )
    candidates = repeat_rows(candidate_ranges, "places", "place").select(
        "customer_id",
        "per_buyer",
        (col("first_entry") + col("place")).alias("entry_no"),
    )
    scores = (
        lookup_join(candidates, entries.drop("chart"), "entry_no")
        .groupBy("customer_id", "artist_id")
        .agg(F.max(col("per_buyer") * col("buyers")).alias("score"))
        .join(purchased_artists, ["customer_id", "artist_id"], "anti")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "artist_id")
    ranked = scores.withColumn("pick_rank", row_number().over(rank_window))
    return ranked.where(col("pick_rank") <= top_k).select(
        "customer_id", "pick_rank", "artist_id"
    )


def _build_ranking_entries(
    purchase_counts: DataFrame, purchased_artists: DataFrame
) -> DataFrame:
    """Return the entries of all rankings, numbered so that each ranking is a contiguous range."""
    genre_buyers = purchase_counts.where("genre_id is not null").select(
        _ranking_key("genre_id"), "artist_id"
    )
    buyers = genre_buyers.union(
        purchased_artists.select(_ranking_key(None), "artist_id")
    )
    entries = buyers.groupBy("chart", "artist_id").agg(count("*").alias("buyers"))
    return number_rows(
        entries.orderBy("chart", desc("buyers"), "artist_id"), "entry_no"
    ).rows


def _build_ranking_weights(
    purchase_counts: DataFrame, purchased_artists: DataFrame
) -> DataFrame:
    """Return each customer's rankings with their weight and purchased-artist count (``owned``)."""
    genre_counts = (
        purchase_counts.where("genre_id is not null")
        .groupBy("customer_id", "genre_id")
        .sum("count")
    )
    genre_counts = genre_counts.toDF("customer_id", "genre_id", "lines")
    preferences = genre_counts.groupBy("customer_id").agg(
        F.max(struct("lines", "genre_id"))["genre_id"].alias("favourite"),
        (F.max("lines") / (F.sum("lines") + _SMOOTHING)).alias("loyalty"),
    )
    artist_counts = purchased_artists.groupBy("customer_id").agg(
        count("*").alias("owned")
    )
    global_ranking = struct(_ranking_key(None), lit(1.0).alias("weight"))
    genre_ranking = struct(
        _ranking_key("favourite"), (_GENRE_WEIGHT * col("loyalty")).alias("weight")
    )
    profiles = artist_counts.join(preferences, "customer_id", "left")
    return profiles.select(
        "customer_id", "owned", inline(array(global_ranking, genre_ranking))
    ).dropna()


def _ranking_key(genre_column: str | None) -> Column:
    """Return the key of a genre's ranking, or of the global ranking if no column is given."""
    return (col(genre_column).cast("string") if genre_column else lit("overall")).alias(
        "chart"
    )
