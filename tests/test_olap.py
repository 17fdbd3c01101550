import csv
import gzip
import json
import logging
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starmart.olap import cube, jobs, requests, summary, wide_export
from starmart.olap.requests import Request, RequestError
from starmart.plans.star import open_star
from starmart.sources.tables import output_tables
from starmart.warehouse.jobs import warehouse_initial_load
from tests.support import create_dataframe, collect_sorted_rows, write_extract

# (sale date, track ID, amount). Track 1 is rock, 2 is jazz, 3 has no genre and 4 has no album.
SALES = [
    (datetime(2023, 1, 5), 1, 2),
    (datetime(2023, 1, 6), 2, 3),
    (datetime(2023, 4, 1), 1, 5),
    (datetime(2023, 4, 2), 3, 7),
    (datetime(2023, 4, 3), 4, 11),
    (datetime(2022, 12, 31), 1, 13),
]
SMALL_SHOP_EXTRACT = {
    "artist": [(1, "A")],
    "album": [(1, "X", 1)],
    "genre": [(10, "Rock"), (20, "Jazz")],
    "media_type": [(1, "Audio")],
    "track": [
        (1, "a", 1, 1, 10),
        (2, "b", 1, 1, 20),
        (3, "c", 1, 1, None),
        (4, "d", None, 1, 10),
    ],
    "store_customer": [(1,)],
    "invoice": [
        (invoice_id, 1, sale_date) for invoice_id, (sale_date, _, _) in enumerate(SALES)
    ],
    "invoice_line": [
        (sale_id, sale_id, track_id, Decimal(amount), 1)
        for sale_id, (_, track_id, amount) in enumerate(SALES)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("small-shop"), SMALL_SHOP_EXTRACT)


@pytest.fixture
def star(spark, folder):
    return open_star(spark, folder)


@pytest.mark.parametrize(
    ("job", "amounts"),
    [(jobs.olap_wide_frame, [2, 3, 5, 7, 13]), (jobs.build_sales_cube, [2, 3, 5, 13])],
)
def test_sales_without_album_are_excluded_and_logged(
    spark, folder, caplog, job, amounts
):
    with caplog.at_level(logging.INFO, "starmart"):
        assert collect_sorted_rows(job(spark, folder), "total_amount") == list(
            zip(amounts)
        )
    assert "leaves out 1 sales without an album" in caplog.text


@pytest.mark.parametrize("job", [jobs.olap_wide_frame, jobs.build_sales_cube])
@pytest.mark.parametrize("column", ["track_id", "unit_price"])
def test_error_names_missing_key_or_measure_column(
    spark, folder, tmp_path, job, column
):
    invalid_dir = write_extract(tmp_path, SMALL_SHOP_EXTRACT)
    lines_df = spark.read.parquet(f"{folder}/invoice_line.parquet").drop(column)
    lines_df.write.mode("overwrite").parquet(f"{invalid_dir}/invoice_line.parquet")
    with pytest.raises(ValueError, match=f"invoice_line lacks the columns: {column}"):
        job(spark, invalid_dir)


def test_slice_cube_by_year_and_genre(spark, folder):
    cube_df = jobs.build_sales_cube(spark, folder)
    rock_df = cube.slice_cube(cube_df, 2023, "Rock")
    assert collect_sorted_rows(rock_df) == [(1, 1, 5, 2), (1, 1, 6, 0), (2, 4, 1, 5)]
    assert collect_sorted_rows(cube.slice_cube(cube_df, 2022, "Jazz")) == [
        (4, 12, 31, 0)
    ]
    assert collect_sorted_rows(cube.slice_cube(cube_df, 2023, "Polka")) == []
    assert collect_sorted_rows(cube.slice_cube(cube_df, 1999, "Rock")) == []


@pytest.mark.parametrize("store", [jobs.build_sales_cube, warehouse_initial_load])
def test_slice_prunes_partitions_by_year(spark, folder, tmp_path, request, store):
    store(spark, folder, target_dir=str(tmp_path))
    plans = request.getfixturevalue("stored_plans")
    assert collect_sorted_rows(jobs.olap_slice(spark, str(tmp_path), year=2022)) == [
        (4, 12, 31, 13)
    ]
    assert re.search(r"PartitionFilters: \[[^]]*sale_year#\d+ = 2022", plans[0])


@pytest.mark.parametrize("job", [jobs.export_cube_crosstab, jobs.export_cube_wide_csv])
def test_exports_accept_stored_cube(spark, folder, tmp_path, job):
    jobs.build_sales_cube(spark, folder, target_dir=str(tmp_path))
    assert collect_sorted_rows(job(spark, str(tmp_path))) == collect_sorted_rows(
        job(spark, folder)
    )


def test_overflowing_sale_without_album_is_excluded_without_error(spark, tmp_path):
    lines = [(1, 1, 4, Decimal("99999999.99"), 1000), (2, 1, 1, Decimal(2), 1)]
    overflow_dir = write_extract(
        tmp_path, {**SMALL_SHOP_EXTRACT, "invoice_line": lines}
    )
    assert collect_sorted_rows(
        jobs.olap_wide_frame(spark, overflow_dir), "invoice_line_id"
    ) == [(2,)]


def test_request_on_extract_can_reference_sales_key(star):
    request = Request(["count(distinct sales_key)", "max(sales_key)"], [])
    assert collect_sorted_rows(requests.run_request(star, request)) == [(6, 6, 6)]


def test_dice_drill_down_and_roll_up_apply_parameters(star):
    diced_df = cube.dice(star, 2023, ["Rock", "Jazz"], [1, 2])
    assert diced_df.collect() == [("Jazz", 1, 3), ("Rock", 1, 2), ("Rock", 2, 5)]
    assert collect_sorted_rows(cube.dice(star, 2022, ["Rock"], [4])) == [
        ("Rock", 4, 13)
    ]
    assert collect_sorted_rows(cube.drill_down(star, 2023, "Jazz")) == [(1, 3)]
    assert cube.drill_down(star, 2023, "Rock").collect() == [(1, 2), (4, 5)]
    assert cube.roll_up(star, 2023).collect() == [(1, 5), (2, 12)]


def test_or_condition_is_scoped_to_its_filter(star):
    filters = ["unit_price = 2 or unit_price = 13", "sale_year = 2022"]
    request = Request(["sum(total_amount)"], [], filters)
    assert collect_sorted_rows(requests.run_request(star, request)) == [(13, 1)]


def test_request_supports_grouping_expressions_and_optional_filters(star):
    request = Request(
        ["UPPER(Genre_Name) as genre", "max(unit_price)"], ["upper(genre_name)"]
    )
    result_df = requests.run_request(star, request)
    assert result_df.columns == ["genre", "max(unit_price)", "line_count"]
    assert collect_sorted_rows(result_df) == [
        ("JAZZ", 3, 1),
        ("ROCK", 13, 4),
        (None, 7, 1),
    ]
    assert collect_sorted_rows(requests.run_request(star, Request([], []))) == [(6,)]


def test_count_series_aggregates_by_first_grouping_column(star):
    series_df = requests.count_series(star, Request([], ["sale_year", "genre_name"]))
    assert collect_sorted_rows(series_df, "sale_year", "line_count", "group_count") == [
        (2022, 1, 1),
        (2023, 5, 3),
    ]
    with pytest.raises(RequestError, match="at least one grouping"):
        requests.count_series(star, Request([], []))


@pytest.mark.parametrize(
    "parts",
    [
        ("genre_key", []),
        ([""], []),
        ([7], []),
        (["no_such_column"], []),
        (["quantity"], ["genre_key"]),
        (["sum(quantity"], []),
        (["sum(quantity) as line_count"], []),
        ([], [], ["quantity > 9) or (true"]),
        ([], [], ["quantity"]),
    ],
)
def test_malformed_requests_are_rejected(star, parts):
    with pytest.raises(RequestError):
        requests.run_request(star, Request(*parts))


def test_adhoc_query_writes_json_records_with_null_fields(spark, folder, tmp_path):
    request = requests.build_sales_request(
        "genre_key", filters=["unit_price in (3, 7)"]
    )
    jobs.olap_adhoc_query(spark, folder, request=request, target_dir=str(tmp_path))
    files = tmp_path.glob("answer.json/*.json")
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert [json.loads(line) for line in sorted(lines)] == [
        {"genre_key": 2, "total_sales": 3, "line_count": 1},
        {"genre_key": None, "total_sales": 7, "line_count": 1},
    ]


def test_crosstab_pivots_given_genres_and_overwrites_previous_export(
    spark, folder, tmp_path
):
    jobs.export_cube_crosstab(spark, folder, target_dir=str(tmp_path))
    jobs.export_cube_crosstab(
        spark, folder, genres=["Jazz", "Hip Hop"], target_dir=str(tmp_path)
    )
    [file] = tmp_path.glob("genre_crosstab.csv/*.csv")
    assert file.read_text().splitlines() == [
        "sale_year,sale_quarter,sale_month,sale_day,jazz,hip_hop,other_genres",
        "2022,4,12,31,0.00,0.00,13.00",
        "2023,1,1,5,0.00,0.00,2.00",
        "2023,1,1,6,3.00,0.00,0.00",
        "2023,2,4,1,0.00,0.00,5.00",
    ]
    with pytest.raises(ValueError, match="distinct column names"):
        jobs.export_cube_crosstab(spark, folder, genres=["Rock", "ROCK"])


@pytest.mark.parametrize("sheet_width", [None, 4, 1])
def test_wide_export_contains_all_cube_cells(spark, awkward_dir, tmp_path, sheet_width):
    cube_df = jobs.build_sales_cube(spark, awkward_dir)
    wide_export.export_wide(cube_df, output_tables(spark, str(tmp_path)), sheet_width)

    exported = []
    for path in tmp_path.glob("sales_cube.csv/sheet=*/year=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header[:4] == cube.CALENDAR_COLUMNS
        assert (
            len(header) <= 4 + sheet_width if sheet_width else "sheet=0" in path.parts
        )
        days = [tuple(map(int, row[:4])) for row in rows]
        assert days == sorted(days)
        for day, row in zip(days, rows):
            for label, amount in zip(header[4:], row[4:], strict=True):
                exported.append((day, tuple(json.loads(label)), Decimal(amount)))

    cell_amounts = {(row[:4], row[4:7]): row[7] for row in collect_sorted_rows(cube_df)}
    days, pivot_keys = map(set, zip(*cell_amounts))
    expected = [
        (day, key, cell_amounts.get((day, key), 0))
        for day in days
        for key in pivot_keys
    ]
    assert sorted(exported) == sorted(expected)


def test_wide_export_splits_year_across_tasks(spark, tmp_path):
    dates = [date(2023, 1, 1) + timedelta(n) for n in range(365)]
    days = [(day.year, (day.month + 2) // 3, day.month, day.day) for day in dates]
    pivot_keys = [("Rock", "MP3", f"{n:04}") for n in range(2500)]
    cell_amounts = {
        (days[n % 364], key): Decimal(n + 1) for n, key in enumerate(pivot_keys)
    }
    cell_amounts |= {(days[-1], pivot_keys[n]): Decimal(-1) for n in (1023, 2048)}
    fields = [f"{name} int" for name in cube.CALENDAR_COLUMNS] + [
        f"{name} string" for name in cube.CATALOG_COLUMNS
    ]
    schema = ", ".join([*fields, "total_amount decimal(20,2)"])
    cube_df = create_dataframe(
        spark,
        schema,
        [(*day, *key, amount) for (day, key), amount in cell_amounts.items()],
    )
    wide_export.export_wide(cube_df, output_tables(spark, str(tmp_path)))

    paths = list(tmp_path.glob("sales_cube.csv/sheet=0/year=2023/*.csv"))
    day_ranges = []
    assert len({path.name.split("-")[1] for path in paths}) > 1
    for path in paths:
        header, *rows = csv.reader(path.read_text().splitlines())
        assert header[:4] == cube.CALENDAR_COLUMNS
        assert [tuple(json.loads(label)) for label in header[4:]] == pivot_keys
        day_ranges.append([tuple(map(int, row[:4])) for row in rows])
        for day, row in zip(day_ranges[-1], rows):
            assert list(map(Decimal, row[4:])) == [
                cell_amounts.get((day, key), 0) for key in pivot_keys
            ]
    assert sorted(day_ranges) == [
        days[start : start + 31] for start in range(0, 365, 31)
    ]


@pytest.mark.parametrize(("compression", "suffix"), [(None, "csv.gz"), ("none", "csv")])
def test_export_over_spreadsheet_column_limit_is_compressed_by_default(
    spark, tmp_path, compression, suffix
):
    width = 17_000
    cube_df = spark.range(width).selectExpr(
        *("2023 as sale_year", "1 as sale_quarter", "1 as sale_month"),
        "int(id % 2 + 1) as sale_day",
        *("'Rock' as genre_name", "'MP3' as media_type_name"),
        "format_string('%05d', id) as artist_name",
        "cast(id + 1 as decimal(20,2)) as total_amount",
    )
    daily_stats_df = wide_export.export_wide(
        cube_df, output_tables(spark, str(tmp_path)), None, compression
    )
    assert (
        collect_sorted_rows(daily_stats_df, "column_count", "filled_cells")
        == [(width, width // 2)] * 2
    )

    (path,) = tmp_path.glob(f"sales_cube.csv/sheet=0/year=2023/*.{suffix}")
    with (open if compression else gzip.open)(path, "rt", newline="") as file:
        header, *rows = csv.reader(file)
    assert [json.loads(label)[2] for label in header[4:]] == [
        f"{n:05}" for n in range(width)
    ]
    expected = [[n + 1 if n % 2 == day else 0 for n in range(width)] for day in (0, 1)]
    assert [list(map(Decimal, row[4:])) for row in rows] == expected


def test_summary_batch_merge_is_idempotent(spark, tmp_path):
    def merge_and_collect(batch_id, *sales):
        key_schema = (
            "sale_year int, sale_quarter int, genre_name string, artist_name string"
        )
        rows = [(2023, quarter, "Rock", "A", amount) for quarter, amount in sales]
        summary.merge_batch(
            summary_table,
            batch_id,
            create_dataframe(spark, f"{key_schema}, total_amount int", rows),
        )
        return collect_sorted_rows(
            summary_table.latest(),
            "sale_quarter",
            "line_count",
            "total_amount",
            "last_batch",
        )

    summary_table = summary.open_summary(spark, str(tmp_path))
    assert merge_and_collect(1, (1, 5), (2, None)) == [(1, 1, 5, 1), (2, 1, 0, 1)]
    expected = [(1, 2, 3, 3), (2, 1, 0, 1), (4, 1, 9, 3)]
    assert merge_and_collect(3, (1, -2), (4, 9)) == expected
    rewritten_partitions = sorted(
        path.name for path in tmp_path.glob("version=3/sale_year=*/*")
    )
    assert rewritten_partitions == ["sale_quarter=1", "sale_quarter=4"]
    assert (
        merge_and_collect(3, (1, -2), (4, 9))
        == merge_and_collect(1, (1, 5), (2, None))
        == expected
    )
    with pytest.raises(ValueError, match="batch 2 cannot follow batch 3"):
        merge_and_collect(2, (1, 1))
