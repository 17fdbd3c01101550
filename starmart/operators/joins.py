"""Many-to-one joins that stay eligible for skew handling by adaptive query execution (AQE).

Spark splits a skewed partition of a shuffle join only if both inputs come directly from a
shuffle and no downstream step relies on the join's partitioning. A lookup table that was just
deduplicated or aggregated by the join key violates the first condition, and a downstream
aggregation by that key violates the second. In both cases Spark silently sends every row of a hot
key to one task. The joins in this module prevent both cases.

No broadcast hints are used here: Spark broadcasts a side automatically if it is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit

# Maximum row count at which callers may broadcast an id-only DataFrame, after counting it.
BROADCAST_IDS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame whose join key may be heavily skewed to a lookup table with unique keys."""
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup_df, key), key, how), key
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in ``keys_df``.

    A left outer or anti join cannot broadcast its left side, so even a few rows there would
    shuffle the whole table. This semi join can broadcast a small ``keys_df`` and only scan ``df``.
    """
    return df.join(
        keys_df.select(*key_columns).distinct(), list(key_columns), "left_semi"
    )


def flag_matches(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add a ``flag`` for whether ``column`` is in ``ids``, a single column of non-unique values."""
    distinct_ids = ids.toDF(column).distinct().withColumn(flag, lit(True))
    return lookup_join(df, distinct_ids, column).select(
        *df.columns, isnotnull(flag).alias(flag)
    )


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Wrap the key in a no-op expression so the optimizer loses track of its partitioning."""
    return df.withColumn(key, greatest(key, key))
