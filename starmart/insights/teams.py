"""Management hierarchy queries over the ``reports_to`` adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.numbers import null_to_zero
from starmart.model import shop
from starmart.model.spec import MONEY_TOTAL
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.hierarchy import resolve_chains, sum_subtrees
from starmart.plans.star import SourceStar
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables


def resolve_management_chains(source: Tables) -> DataFrame:
    """Return the status, root and depth of each employee's management chain."""
    chains = resolve_chains(_get_reporting_edges(source))
    return chains.toDF("employee_id", "chain_status", "top_id", "chain_depth")


def compute_team_revenue(source: Tables) -> DataFrame:
    """Return each employee's own revenue and the size and revenue of the team they lead."""
    employee_revenue = (
        SourceStar(source)
        .sales("employee_id", "total_amount")
        .groupBy(col("employee_id").alias("id"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    employees = _get_reporting_edges(source).join(employee_revenue, "id", "left")
    employees = employees.withColumn(
        "own_revenue", null_to_zero("revenue").cast(MONEY_TOTAL)
    ).drop("revenue")
    employees = materialize(employees, "staff")
    measures = {"team_size": lit(1).cast("bigint"), "team_revenue": col("own_revenue")}
    team_totals = sum_subtrees(employees.withColumns(measures), list(measures))
    results = employees.join(team_totals, "id").withColumnRenamed("id", "employee_id")
    return results.select("employee_id", "own_revenue", *measures)


def _get_reporting_edges(source: Tables) -> DataFrame:
    return deduplicate_by_key(source["employee"], shop.EMPLOYEE, ["reports_to"]).toDF(
        "id", "parent"
    )
