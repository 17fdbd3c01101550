"""Ad hoc aggregate queries built from caller-supplied Spark SQL expressions."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.model.star import SALE_COLUMNS
from starmart.plans.star import Star

_TOTAL_SALES = "cast(sum(total_amount) as decimal(20,2)) as total_sales"


class RequestError(ValueError):
    """Raised when a request is malformed or references something that does not exist."""


@dataclass(frozen=True)
class Request:
    """The select, group-by and filter expressions of an aggregate query over sales.

    Each item is one Spark SQL expression over fact columns or dimension attributes. Filters are
    combined with AND and parsed separately, so an ``or`` in one cannot affect the others.
    Expressions can call any function in the session, so accept them from trusted callers only.
    """

    select: Sequence[str]
    group_by: Sequence[str]
    filters: Sequence[str] = ()

    def __post_init__(self) -> None:
        for clause in fields(self):
            expressions = getattr(self, clause.name)
            is_list = isinstance(expressions, (list, tuple))
            if not is_list or not all(
                isinstance(expr, str) and expr.strip() for expr in expressions
            ):
                raise RequestError(
                    f"{clause.name} must be a list of expressions, not {expressions!r}"
                )

    @property
    def columns(self) -> list[str]:
        """The star schema columns named in the request. Only these need to be joined."""
        sql_text = " ".join([*self.select, *self.group_by, *self.filters])
        tokens = set(re.findall(r"\w+", sql_text.lower()))
        return [name for name in SALE_COLUMNS if name in tokens]


def build_sales_request(*columns: str, filters: Sequence[str] = ()) -> Request:
    """Build a request for total sales grouped by the given columns."""
    return Request([*columns, _TOTAL_SALES], columns, filters)


def build_quarter_sales_request(year: int, quarter: int) -> Request:
    """Build a request for total sales per day of one quarter."""
    period_filters = [f"sale_year = {year:d}", f"sale_quarter = {quarter:d}"]
    return build_sales_request("date_key", "sale_date", filters=period_filters)


# Multi-unit or premium-priced purchases of album tracks, per genre and media type.
LARGER_PURCHASES_REQUEST = Request(
    select=[
        "genre_key",
        "media_type_key",
        _TOTAL_SALES,
        "max(unit_price) as top_price",
        "count(distinct customer_id) as buyers",
    ],
    group_by=["genre_key", "media_type_key"],
    filters=["quantity >= 2 or unit_price > 1.50", "album_key is not null"],
)


def run_request(star: Star, request: Request) -> DataFrame:
    """Return the selected expressions per group, followed by the sales count as ``line_count``."""
    return _aggregate_request(star, request).drop(*_group_aliases(request))


def count_series(star: Star, request: Request) -> DataFrame:
    """Return stacked bar chart data: sales and group counts per value of the first grouping."""
    if not request.group_by:
        raise RequestError("a series needs at least one grouping")
    category = col(_group_aliases(request)[0]).alias(request.group_by[0].strip())
    return (
        _aggregate_request(star, request)
        .groupBy(category)
        .agg(F.sum("line_count").alias("line_count"), F.count("*").alias("group_count"))
    )


def _aggregate_request(star: Star, request: Request) -> DataFrame:
    """Return the request's result, preceded by its grouping columns under internal aliases."""
    try:
        sales_df = star.sales(*request.columns)
        for condition in request.filters:
            sales_df = sales_df.where(F.expr(condition))
        exprs_with_aliases = zip(request.group_by, _group_aliases(request))
        group_columns = [
            F.expr(expr).alias(alias) for expr, alias in exprs_with_aliases
        ]
        result_df = sales_df.groupBy(*group_columns).agg(
            *map(F.expr, request.select), F.count("*").alias("line_count")
        )
    except AnalysisException as error:
        cause = error.getMessage().strip().splitlines()[0]
        raise RequestError(f"invalid request: {cause}") from error
    duplicate_columns = [
        name for name, count in Counter(result_df.columns).items() if count > 1
    ]
    if duplicate_columns:
        raise RequestError(
            f"the result would have several columns named {', '.join(duplicate_columns)}"
        )
    return result_df


def _group_aliases(request: Request) -> list[str]:
    return [f"_group_{position}" for position in range(len(request.group_by))]
