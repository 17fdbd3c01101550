"""Filter and aggregate a stored cube without rereading the underlying sales."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starmart.functions.numbers import money_sum_or_zero
from starmart.olap.cube import CUBE
from starmart.olap.requests import RequestError
from starmart.operators.frames import union_all


@dataclass(frozen=True)
class CubeRequest:
    """A cube query: the dimension columns to group by and the members to filter on per column."""

    group_by: Sequence[str] = ()
    members: Mapping[str, Sequence[int | str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not isinstance(self.members, Mapping):
            raise RequestError(
                f"members must map coordinates to lists, not be {self.members!r}"
            )
        for label, items in (("group_by", self.group_by), *self.members.items()):
            if not isinstance(items, (list, tuple)):
                raise RequestError(f"{label} must be a list, not {items!r}")
        for name in (*self.group_by, *self.members):
            if name not in CUBE.key:
                raise RequestError(
                    f"unknown coordinate {name!r}; use one of {', '.join(CUBE.key)}"
                )


def query_cube(cube_df: DataFrame, request: CubeRequest) -> DataFrame:
    """Return the count and total of matching cells per group, or no rows if none match."""
    for name, members in request.members.items():
        cube_df = cube_df.where(col(name).isin(list(members)))
    aggregated_df = cube_df.groupBy(*dict.fromkeys(request.group_by)).agg(
        count("*").alias("cell_count"),
        money_sum_or_zero("total_amount").alias("total_amount"),
    )
    return aggregated_df.where("cell_count > 0")


def run_cube_queries(
    cube_df: DataFrame, requests: Mapping[str, CubeRequest]
) -> DataFrame:
    """Run the named requests and union their results, with every column any of them groups by.

    A dimension column is null in the rows of a request that does not group by it.
    """
    group_columns = {name for request in requests.values() for name in request.group_by}
    output_fields = [
        cube_field for cube_field in CUBE.fields if cube_field.name in group_columns
    ]

    def run_query(name: str, request: CubeRequest) -> DataFrame:
        dimension_columns = (
            (
                cube_field.name
                if cube_field.name in request.group_by
                else lit(None).cast(cube_field.data_type).alias(cube_field.name)
            )
            for cube_field in output_fields
        )
        label = lit(name).alias("request_name")
        return query_cube(cube_df, request).select(
            label, *dimension_columns, "cell_count", "total_amount"
        )

    return union_all(run_query(name, request) for name, request in requests.items())
