"""Repeat-purchase prediction and customer segmentation from purchase history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from starmart.functions.numbers import money_sum_or_zero
from starmart.learning.fitting import linear_score, nearest_centroid, aggregate_to_grid
from starmart.plans.star import SourceStar
from starmart.sources.scratch import ScratchSpace, materialize
from starmart.sources.tables import Tables

_BEHAVIOR_FEATURES = [
    "log_orders",
    "log_recent_orders",
    "log_days_quiet",
    "log_days_known",
]
# Grid steps: natural-log units for behavior features, standard deviations for segmentation.
_BEHAVIOR_GRID_STEP = 0.25
_SEGMENT_GRID_STEP = 0.1


def repeat_buyers(source: Tables, year: int) -> DataFrame:
    """Return each prior customer's probability of buying in ``year`` and the actual outcome.

    The model is trained on the same task for the previous year, whose labels are known, so no
    data from the target year leaks into training.
    """
    orders = (
        SourceStar(source).sales("invoice_id", "customer_id", "sale_date").distinct()
    )
    yearly_orders = orders.where(F.year("sale_date") <= year).groupBy(
        "customer_id", F.year("sale_date").alias("year")
    )
    yearly_orders = yearly_orders.agg(
        count("*").alias("orders"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    yearly_orders = materialize(yearly_orders, "customer-years")
    training_df = _build_behavior_features(yearly_orders, year - 1).withColumn(
        "label", col("bought_again").cast("double")
    )
    scoring_df = _build_behavior_features(yearly_orders, year)
    output_columns = ["customer_id", "order_count", "last_order", "bought_again"]

    with ScratchSpace(yearly_orders.sparkSession, "habits") as scratch:
        cells, cell_count = aggregate_to_grid(
            training_df, _BEHAVIOR_FEATURES, _BEHAVIOR_GRID_STEP, scratch, "label"
        )
        if not cell_count:
            return scoring_df.select(
                *output_columns, lit(0.5).alias("repeat_probability")
            )
        model = LogisticRegression(
            family="binomial", weightCol="weight", regParam=0.001
        ).fit(cells)
    log_odds = linear_score(list(map(col, _BEHAVIOR_FEATURES)), model)
    return scoring_df.select(
        *output_columns, (1 / (1 + exp(-log_odds))).alias("repeat_probability")
    )


def cluster_customers(
    source: Tables, cutoff_date: date, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM) before ``cutoff_date``."""
    orders = (
        SourceStar(source)
        .sales("invoice_id", "customer_id", "sale_date", "total_amount")
        .where(col("sale_date") < cutoff_date)
        .groupBy("invoice_id", "customer_id", "sale_date")
        .agg(F.sum("total_amount").alias("value"))
    )
    buyers = orders.groupBy("customer_id").agg(
        datediff(lit(cutoff_date), F.max("sale_date")).alias("recency_days"),
        count("*").alias("order_count"),
        money_sum_or_zero("value").alias("spending"),
    )
    features = {
        "recency": col("recency_days"),
        "frequency": log("order_count"),
        "value": log1p(greatest("spending", lit(0))),
    }
    stat_exprs = {
        name: array(avg(feature), stddev_pop(feature))
        for name, feature in features.items()
    }
    buyers = materialize(buyers, "buyers")
    feature_stats = buyers.agg(
        *(expr.alias(name) for name, expr in stat_exprs.items())
    ).first()
    standardized_df = buyers.withColumns(
        {
            name: (feature - mean) / stddev if stddev else lit(0.0)
            for (name, feature), (mean, stddev) in zip(features.items(), feature_stats)
        }
    )

    with ScratchSpace(buyers.sparkSession, "segments") as scratch:
        cells, cell_count = aggregate_to_grid(
            standardized_df, list(features), _SEGMENT_GRID_STEP, scratch
        )
        if cell_count < 2:
            return buyers.withColumn("segment_id", lit(0))
        model = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", tol=_SEGMENT_GRID_STEP / 10
        ).fit(cells)
    segment = nearest_centroid(list(map(col, features)), model.clusterCenters())
    return standardized_df.select(*buyers.columns, segment.alias("segment_id"))


def _build_behavior_features(yearly_orders: DataFrame, year: int) -> DataFrame:
    """Build each prior customer's features as of the start of ``year`` and label repeat buyers."""
    year_start = lit(date(year, 1, 1))
    is_past = col("year") < year
    customers = yearly_orders.groupBy("customer_id").agg(
        F.sum(when(is_past, col("orders"))).alias("order_count"),
        F.sum(when(col("year") == year - 1, col("orders")).otherwise(0)).alias(
            "recent"
        ),
        F.min("first_day").alias("first_order"),
        F.max(when(is_past, col("last_day"))).alias("last_order"),
        bool_or(col("year") == year).alias("bought_again"),
    )
    features = [
        log("order_count"),
        log1p("recent"),
        log(datediff(year_start, "last_order")),
        log(datediff(year_start, "first_order")),
    ]
    return customers.where("order_count > 0").withColumns(
        dict(zip(_BEHAVIOR_FEATURES, features))
    )
