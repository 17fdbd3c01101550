"""Track genre inference by plurality vote among tracks from the same album or artist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    row_number,
    struct,
    transform,
    when,
)

from starmart.model import shop
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.joins import flag_matches, lookup_join
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

_LABEL_COLUMN = "known_genre_id"


def infer_genres(source: Tables) -> DataFrame:
    """Predict each track's genre as the most frequent genre among its album's other tracks.

    If none is labeled, fall back to the artist's other tracks, then to the whole catalog.
    Excluding a track's own vote avoids label leakage when measuring accuracy on labeled tracks.
    The exclusion can only promote the runner-up, so each group keeps just its top two genres.
    """
    tracks = deduplicate_by_key(source["track"], shop.TRACK, ["album_id", "genre_id"])
    tracks = flag_matches(
        tracks, "genre_id", source["genre"].select("genre_id"), "labelled"
    )
    tracks = lookup_join(
        tracks,
        deduplicate_by_key(source["album"], shop.ALBUM, ["artist_id"]),
        "album_id",
    )
    label = when(col("labelled"), col("genre_id")).alias(_LABEL_COLUMN)
    tracks = materialize(
        tracks.select("track_id", "album_id", "artist_id", label), "tracks"
    )
    labeled_tracks = tracks.where(isnotnull(_LABEL_COLUMN))
    top_genres = collect_list(struct("count", _LABEL_COLUMN))

    predictions = []
    for group_key in ("album_id", "artist_id"):
        rank_window = Window.partitionBy(group_key).orderBy(
            desc("count"), _LABEL_COLUMN
        )
        vote_counts = labeled_tracks.groupBy(group_key, _LABEL_COLUMN).count()
        top_two = vote_counts.withColumn("place", row_number().over(rank_window)).where(
            "place <= 2"
        )
        tracks = lookup_join(
            tracks,
            top_two.groupBy(group_key).agg(top_genres.alias(f"by_{group_key}")),
            group_key,
        )
        predictions.append(_leave_one_out_vote(col(f"by_{group_key}")))
    global_top_two = (
        labeled_tracks.groupBy(_LABEL_COLUMN)
        .count()
        .orderBy(desc("count"), _LABEL_COLUMN)
        .limit(2)
    )
    tracks = tracks.withColumn("overall", global_top_two.agg(top_genres).scalar())
    predictions.append(_leave_one_out_vote(col("overall")))
    return tracks.select(
        "track_id", _LABEL_COLUMN, coalesce(*predictions).alias("predicted_genre_id")
    )


def _leave_one_out_vote(top_genres: Column) -> Column:
    """Return the top genre after excluding the row's own vote, breaking ties by lowest id."""

    def build_sort_key(candidate: Column) -> Column:
        own_vote = candidate[_LABEL_COLUMN].eqNullSafe(col(_LABEL_COLUMN)).cast("int")
        votes = candidate["count"] - own_vote
        sort_key = struct(
            (-votes).alias("order"), candidate[_LABEL_COLUMN].alias("genre_id")
        )
        return when(votes > 0, sort_key)

    return array_min(transform(top_genres, build_sort_key))["genre_id"]
