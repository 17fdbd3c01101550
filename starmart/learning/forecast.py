"""Daily revenue forecasting with a linear trend and weekly and yearly seasonality."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    datediff,
    lit,
    sin,
    stddev_pop,
    when,
)

from starmart.functions.numbers import money_sum_or_zero, null_to_zero
from starmart.learning.fitting import feature_vector, linear_score
from starmart.model.spec import MONEY_TOTAL
from starmart.plans.star import Star
from starmart.sources.scratch import ScratchSpace

_DAYS_PER_YEAR = 365.25
_FOURIER_ORDERS = (1, 2, 3)
# Ridge penalty as a fraction of daily revenue's standard deviation. Stabilizes short-history fits.
_REG_PARAM = 0.01


def forecast_year(
    star: Star, year: int, history_start: date | None = None
) -> DataFrame:
    """Return actual and predicted revenue for each day of ``year``, trained on earlier dates.

    Training data begins at ``history_start`` (default: the first sale date), and days without sales
    are filled with 0. Set it explicitly if a mistyped date could add decades of zeros.
    """
    year_start = date(year, 1, 1)
    daily_revenue = (
        star.sales("sale_date", "total_amount")
        .where(F.year("sale_date") <= year)
        .groupBy("sale_date")
        .agg(money_sum_or_zero("total_amount").alias("revenue"))
    )
    scratch = ScratchSpace(daily_revenue.sparkSession, "forecast")
    daily_revenue, sales_metrics = scratch.store_measured(
        daily_revenue, first_day=F.min("sale_date")
    )
    start_date = min(
        history_start or sales_metrics["first_day"] or year_start, year_start
    )
    is_past = col("sale_date") < year_start
    filled_df, history_metrics = scratch.store_measured(
        _fill_missing_dates(daily_revenue, start_date, date(year, 12, 31)).orderBy(
            "sale_date"
        ),
        spread=stddev_pop(when(is_past, col("actual_revenue"))),
    )
    if history_metrics["spread"] is None:
        return filled_df.withColumn("predicted_revenue", lit(0.0))

    features = _build_time_features(col("sale_date"), year_start)
    estimator = LinearRegression(
        labelCol="actual_revenue",
        solver="normal",
        regParam=_REG_PARAM * history_metrics["spread"],
    )
    model = estimator.fit(
        filled_df.where(is_past).select("actual_revenue", feature_vector(features))
    )
    forecast = linear_score(features, model)
    return filled_df.where(~is_past).withColumn("predicted_revenue", forecast)


def _fill_missing_dates(
    daily_revenue: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    day_offsets = daily_revenue.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = day_offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("sale_date")
    )
    return date_spine.join(daily_revenue, "sale_date", "left").select(
        "sale_date", null_to_zero("revenue").cast(MONEY_TOTAL).alias("actual_revenue")
    )


def _build_time_features(date_col: Column, origin: date) -> list[Column]:
    """Build trend, weekday and Fourier features, with interactions so yearly seasonality can grow."""
    elapsed_years = datediff(date_col, lit(origin)) / _DAYS_PER_YEAR
    weekday_terms = [
        (F.weekday(date_col) == weekday).cast("double") - 1 / 7 for weekday in range(7)
    ]
    fourier_terms = [
        trig_fn(2 * math.pi * n * elapsed_years)
        for n in _FOURIER_ORDERS
        for trig_fn in (sin, cos)
    ]
    return [
        elapsed_years,
        *weekday_terms,
        *fourier_terms,
        *(elapsed_years * term for term in fourier_terms[:2]),
    ]
