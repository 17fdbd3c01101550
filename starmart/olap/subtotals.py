"""Cube subtotals at every roll-up and drill-down level, with exact distinct buyer counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    equal_null,
    grouping,
    isnotnull,
    lag,
    lit,
    when,
)

from starmart.functions.numbers import money_sum_or_zero
from starmart.functions.rows import any_of, first_matching_label
from starmart.olap.cube import get_cube_sales
from starmart.operators.frames import spread
from starmart.plans.star import Star

_PERIOD_COLUMNS = ["sale_year", "sale_quarter", "sale_month"]
_CELL_COLUMNS = [*_PERIOD_COLUMNS, "genre_name"]

# Eight grouping sets: all time, year, quarter and month, each overall and per genre.
_GROUPING_SETS = [
    genre + _PERIOD_COLUMNS[:depth]
    for genre in ([], ["genre_name"])
    for depth in range(4)
]


def compute_subtotals(star: Star) -> DataFrame:
    """Compute revenue, sales count and distinct buyers at each time level, per genre and overall.

    The time levels are all time, year, quarter and month. A distinct count over eight grouping
    sets would shuffle every customer's purchases eight times. Instead, each customer's cells (one
    per genre and month) are sorted, and the customer is counted only in their first cell within
    each subtotal. This makes the buyer count additive like the other measures.
    """
    sets_by_flag = {
        f"first_{index}": grouping_set
        for index, grouping_set in enumerate(_GROUPING_SETS)
    }
    sum_exprs = [
        money_sum_or_zero("total_amount").alias("total_amount"),
        F.sum("line_count").alias("line_count"),
    ]
    sales_df = get_cube_sales(star, *_CELL_COLUMNS, "customer_key", "total_amount")
    # Sales are clustered by track, so map-side aggregation would keep nearly every row in memory.
    customer_cells_df = (
        spread(sales_df, *_CELL_COLUMNS, "customer_key")
        .withColumn("line_count", lit(1))
        .groupBy(*_CELL_COLUMNS, "customer_key")
        .agg(*sum_exprs)
    )
    cells_df = (
        spread(customer_cells_df, "customer_key")
        .withColumns(
            {
                flag: _is_first_customer_cell(grouping_set)
                for flag, grouping_set in sets_by_flag.items()
            }
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(*sum_exprs, *(count_if(flag).alias(flag) for flag in sets_by_flag))
    )
    buyer_count = coalesce(
        *(
            when(_is_grouping_level(grouping_set), F.sum(flag))
            for flag, grouping_set in sets_by_flag.items()
        )
    )
    subtotals_df = cells_df.groupingSets(_GROUPING_SETS, *_CELL_COLUMNS).agg(
        *sum_exprs, buyer_count.alias("buyers")
    )
    time_level_cases = (
        (name.removeprefix("sale_"), isnotnull(name))
        for name in reversed(_PERIOD_COLUMNS)
    )
    return subtotals_df.select(
        first_matching_label(time_level_cases, otherwise="all").alias("time_level"), "*"
    )


def _is_first_customer_cell(grouping_set: list[str]) -> Column:
    """Return whether a cell is the customer's first within its group of the grouping set."""
    window = Window.partitionBy("customer_key").orderBy(
        *dict.fromkeys(grouping_set + _PERIOD_COLUMNS)
    )
    group_columns = ["customer_key", *grouping_set]
    return any_of(~equal_null(name, lag(name).over(window)) for name in group_columns)


def _is_grouping_level(grouping_set: list[str]) -> Column:
    return ~any_of(
        grouping(name) == int(name in grouping_set) for name in _CELL_COLUMNS
    )
