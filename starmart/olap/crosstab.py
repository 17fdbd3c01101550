"""Pivot the sales cube into a crosstab with one row per day, for spreadsheet export."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starmart.functions.numbers import money_sum_or_zero
from starmart.olap.cube import CALENDAR_COLUMNS

OTHER_GENRES = "other_genres"


def genre_crosstab(cube_df: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return daily revenue, with one column per listed genre and one for all other genres."""
    genre = col("genre_name")
    conditions = {re.sub(r"\W+", "_", name.lower()): genre == name for name in genres}
    if len(conditions) < len(genres) or not conditions.keys().isdisjoint(
        ["", OTHER_GENRES, *CALENDAR_COLUMNS]
    ):
        raise ValueError(f"the genres {list(genres)} do not give distinct column names")
    conditions[OTHER_GENRES] = ~genre.isin(*genres)
    totals = [
        money_sum_or_zero(when(condition, col("total_amount"))).alias(name)
        for name, condition in conditions.items()
    ]
    return cube_df.groupBy(*CALENDAR_COLUMNS).agg(*totals).orderBy(*CALENDAR_COLUMNS)
