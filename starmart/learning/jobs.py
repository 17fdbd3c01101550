"""Jobs that train models on a source extract and return their predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.learning import customers, forecast, genres, recommend
from starmart.model.shop import EXTRACT_TIME
from starmart.plans.star import open_star
from starmart.sources.tables import shop_tables

# The last full year in the extracts. Models are trained on earlier sales and evaluated on this year.
_HELD_OUT_YEAR = EXTRACT_TIME.year - 1


def forecast_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = _HELD_OUT_YEAR,
    history_start: date | None = None,
) -> DataFrame:
    """Forecast a year's daily revenue from trend and seasonality, alongside the actuals."""
    return forecast.forecast_year(open_star(spark, source_dir), year, history_start)


def predict_repeat_buyers(
    spark: SparkSession, source_dir: str, *, year: int = _HELD_OUT_YEAR
) -> DataFrame:
    """Predict from purchase history which customers will buy again in the given year."""
    return customers.repeat_buyers(shop_tables(spark, source_dir), year)


def segment_customers(
    spark: SparkSession,
    source_dir: str,
    *,
    before: date = EXTRACT_TIME.date(),
    segments: int = 5,
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    return customers.cluster_customers(shop_tables(spark, source_dir), before, segments)


def recommend_artists(
    spark: SparkSession, source_dir: str, *, year: int = _HELD_OUT_YEAR, picks: int = 10
) -> DataFrame:
    """Recommend new artists to each customer based on purchases before the given year."""
    purchases = recommend.get_purchases_before(shop_tables(spark, source_dir), year)
    return recommend.recommend(purchases, picks)


def infer_track_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each track's genre to impute missing values that exclude sales from the cube."""
    return genres.infer_genres(shop_tables(spark, source_dir))
