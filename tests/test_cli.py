from datetime import datetime
from pathlib import Path

import pytest

from starmart import cli
from starmart.olap.requests import Request
from tests.support import sort_rows, query_rows, read_raw_rows


def parse_args(*arguments):
    return cli.build_parser().parse_args(arguments)


def test_options_are_parsed_to_job_parameter_types():
    dice_args = parse_args(
        "olap_dice", "data", "--genres", "Dune Pop", "Jazz", "--quarters", "3", "4"
    )
    assert (dice_args.year, dice_args.genres, dice_args.quarters) == (
        2023,
        ["Dune Pop", "Jazz"],
        [3, 4],
    )
    run_args = parse_args(
        "nightly_warehouse_run", "data", "--now", "2026-02-03T04:05", "--reset"
    )
    assert (run_args.now, run_args.reset, run_args.target_dir) == (
        datetime(2026, 2, 3, 4, 5),
        True,
        None,
    )
    request_json = '{"select": ["city"], "group_by": ["city"]}'
    query_args = parse_args("olap_adhoc_query", "data", "--request", request_json)
    assert query_args.request == Request(["city"], ["city"])


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "data"],
        ["catch_up_dates", "data"],
        ["olap_roll_up", "data", "--year", "last"],
        ["olap_adhoc_query", "data", "--request", '{"select": "city"}'],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        parse_args(*arguments)
    assert "usage: starmart" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.JOBS if f"| `{name}` |" not in readme] == []


def test_result_is_printed_or_written_without_overwriting(
    spark, sample_dir, tmp_path, capsys
):
    cli.main(["olap_roll_up", sample_dir, "--year", "2022"])
    assert "sale_quarter" in capsys.readouterr().out

    arguments = [
        "olap_roll_up",
        sample_dir,
        "--output",
        str(tmp_path / "out"),
        "--format",
        "csv",
    ]
    cli.main(arguments)
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 4
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_split_dimension_accepts_any_dimension(spark, sample_dir, tmp_path):
    options = [
        "--dimension",
        "dim_employee",
        "--columns",
        "job_title",
        "--new-table",
        "role",
    ]
    cli.main(["split_dimension", sample_dir, *options, "--target-dir", str(tmp_path)])
    titles_by_role_id = {
        row["role_id"]: row["job_title"] for row in read_raw_rows(tmp_path, "role")
    }
    actual = [
        (e["employee_id"], titles_by_role_id[e["role_id"]])
        for e in read_raw_rows(tmp_path, "dim_employee")
    ]
    expected = query_rows(sample_dir, "SELECT employee_id, job_title FROM employees")
    assert sort_rows(actual) == sort_rows(expected)
