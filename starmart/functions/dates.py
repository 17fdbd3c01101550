"""Date and time expressions. Only the current time depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    localtimestamp,
    month,
    quarter,
    when,
    year,
)

from starmart.model.spec import TIMESTAMP


def to_local_timestamp(now: datetime | None) -> Column:
    """Convert a wall-clock time to a timestamp without time zone; ``None`` is the current local time."""
    if now is None:
        return localtimestamp()
    return lit(now.isoformat()).cast(TIMESTAMP)


def local_now(spark: SparkSession) -> datetime:
    """Read the current time in the session time zone once, so all steps of a job can share it."""
    return spark.sql("values (1)").select(to_local_timestamp(None)).first()[0]


def clamp_timestamp(timestamp: Column, upper_bound: Column) -> Column:
    """Cap a timestamp at ``upper_bound``. Unlike ``least``, this preserves nulls."""
    return when(timestamp > upper_bound, upper_bound).otherwise(timestamp)


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "sale_day": dayofmonth(date_col),
        "sale_month": month(date_col),
        "sale_year": year(date_col),
        "sale_quarter": quarter(date_col),
    }
