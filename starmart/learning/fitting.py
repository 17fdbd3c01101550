"""Helpers for building bounded-size training sets and scoring models as column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, lit, struct

from starmart.sources.scratch import ScratchSpace


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features)).alias("features")


def linear_score(
    features: Sequence[Column], model: LinearRegressionModel | LogisticRegressionModel
) -> Column:
    """Return a fitted model's linear predictor as a native expression that Spark can compile."""
    weights = model.coefficients.toArray().tolist()
    terms = (feature * weight for feature, weight in zip(features, weights))
    return sum(terms, lit(model.intercept))


def nearest_centroid(
    features: Sequence[Column], centroids: Iterable[Iterable[float]]
) -> Column:
    """Return the index of the nearest centroid."""

    def squared_distance(centroid: Iterable[float]) -> Column:
        return sum(
            (feature - float(coordinate)) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(index).alias("position")
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))["position"]


def aggregate_to_grid(
    df: DataFrame,
    features: Sequence[str],
    step: float,
    scratch: ScratchSpace,
    *labels: str
) -> tuple[DataFrame, int]:
    """Bin features on a grid; return one row per non-empty cell and label, and the row count.

    Every input row contributes to its cell's ``weight``. An iterative estimator then scans a few
    thousand cells instead of all customers, in the same order on every run.
    """
    binned_features = [
        (F.round(col(name) / step) * step).alias(name) for name in features
    ]
    cells = df.groupBy(*binned_features, *labels).agg(count("*").alias("weight"))
    stored_cells, metrics = scratch.store_measured(
        cells.orderBy(*features, *labels), cells=count("*")
    )
    return (
        stored_cells.select(feature_vector(features), *labels, "weight"),
        metrics["cells"],
    )
