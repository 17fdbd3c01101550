from decimal import Decimal

import pytest

from starmart.olap.cube import CUBE
from starmart.olap.jobs import query_stored_cube
from starmart.olap.requests import RequestError
from starmart.sources.tables import TableFolder
from tests.support import get_executed_plan, create_dataframe, collect_sorted_rows

CUBE_CELLS = [
    (2022, 4, 12, 31, "Rock", "Tape", "Duo", Decimal("1.00")),
    (2023, 1, 2, 3, "ROCK", "Tape", "Duo", Decimal("8.00")),
    (2023, 1, 2, 3, "Rock", "Tape", "Duo", Decimal("2.00")),
    (2023, 1, 2, 4, "Rock", "Tape", "Duo", Decimal("0.00")),
    (2023, 3, 7, 3, "Jazz", "Disc", "Trio", Decimal("-4.00")),
]


@pytest.fixture(scope="module")
def cube_dir(spark, tmp_path_factory):
    folder = TableFolder(spark, str(tmp_path_factory.mktemp("cube")), [CUBE])
    folder.replace(CUBE.name, create_dataframe(spark, CUBE, CUBE_CELLS))
    return folder.root


def run_cube_query(spark, folder, **query):
    return query_stored_cube(spark, folder, questions={"only": query}).drop(
        "request_name"
    )


def test_roll_up_dice_and_drill_down_need_only_stored_cube(spark, cube_dir):
    assert collect_sorted_rows(query_stored_cube(spark, cube_dir)) == [
        ("dice", None, 1, None, "Rock", "Tape", None, 2, 2),
        ("drill_down", None, None, 2, None, None, "Duo", 2, 2),
        ("roll_up", 2022, None, None, None, "Tape", None, 1, 1),
        ("roll_up", 2023, None, None, None, "Disc", None, 1, -4),
        ("roll_up", 2023, None, None, None, "Tape", None, 3, 10),
    ]


def test_every_dimension_supports_grouping_and_filtering(spark, cube_dir):
    *dimension_values, amount = CUBE_CELLS[2]
    members = {name: [member] for name, member in zip(CUBE.key, dimension_values)}
    result_df = run_cube_query(spark, cube_dir, group_by=CUBE.key, members=members)
    assert collect_sorted_rows(result_df) == [(*dimension_values, 1, amount)]
    assert "PartitionFilters: [isnotnull(sale_year" in get_executed_plan(result_df)


def test_ungrouped_query_returns_grand_total_unless_no_cells_match(spark, cube_dir):
    assert collect_sorted_rows(run_cube_query(spark, cube_dir)) == [(5, 7)]
    assert (
        collect_sorted_rows(
            run_cube_query(spark, cube_dir, members={"genre_name": ["rock"]})
        )
        == []
    )
    assert (
        collect_sorted_rows(run_cube_query(spark, cube_dir, members={"sale_day": []}))
        == []
    )


@pytest.mark.parametrize(
    ("question", "complaint"),
    [
        ({"group_by": ["country"]}, "unknown coordinate 'country'"),
        ({"members": {"total_amount": [1]}}, "unknown coordinate 'total_amount'"),
        ({"members": {"genre_name": "Rock"}}, "genre_name must be a list"),
        ({"members": ["Rock"]}, "members must map"),
        ({"group_by": "sale_year"}, "group_by must be a list"),
    ],
)
def test_invalid_query_is_rejected_before_reading_data(
    spark, tmp_path, question, complaint
):
    with pytest.raises(RequestError, match=complaint):
        run_cube_query(spark, str(tmp_path), **question)
