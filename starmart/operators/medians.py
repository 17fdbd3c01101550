"""Exact medians for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, struct

from starmart.sources.scratch import materialize

# Amounts have two decimal places, so a bucket holds at most 100,000 distinct values.
_BUCKET_WIDTH = 1000


def describe_amounts(
    df: DataFrame, group_columns: Sequence[str], amount_column: str
) -> DataFrame:
    """Return ``count``, ``mean``, exact ``median`` and ``largest`` of a non-null amount per group.

    Spark's built-in ``median`` holds a whole group in memory. This counts amounts per value and
    per bucket instead. The bucket counts locate the buckets containing the median, and only their
    values are sorted. A null grouping key is treated like any other value.
    """
    value_counts = df.groupBy(*group_columns, col(amount_column).alias("value")).count()
    bucket = floor(col("value") / _BUCKET_WIDTH).alias("band")
    values = value_counts.select(
        struct(*group_columns).alias("group"), bucket, "value", "count"
    )
    values = materialize(values, "amounts")

    group_window = Window.partitionBy("group")
    buckets = values.groupBy("group", "band").agg(
        F.sum("count").alias("size"),
        F.sum(col("value") * col("count")).alias("sum"),
        F.max("value").alias("largest"),
    )
    buckets = buckets.withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("band")) - col("size"),
            "total": F.sum("size").over(group_window),
            "sum": F.sum("sum").over(group_window),
            "largest": F.max("largest").over(group_window),
        }
    )
    # A range contains a middle value unless more than half of the group lies on one side of it.
    contains_median = "2 * before <= total and 2 * (before + size) >= total"
    bucket_window = Window.partitionBy("group", "band").orderBy("value")
    candidates = values.join(
        buckets.where(contains_median), ["group", "band"]
    ).withColumns(
        {
            "before": col("before") + F.sum("count").over(bucket_window) - col("count"),
            "size": col("count"),
        }
    )
    middle_values = candidates.where(contains_median).groupBy(
        "group", "total", "sum", "largest"
    )
    return middle_values.agg(avg("value").alias("median")).select(
        "group.*",
        col("total").alias("count"),
        (col("sum").cast("double") / col("total")).alias("mean"),
        col("median").cast("double"),
        "largest",
    )
