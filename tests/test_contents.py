import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.model import star
from starmart.olap.cube import CUBE
from starmart.quality.jobs import profile_folder, profile_stored_tables
from starmart.sources.tables import TableFolder
from tests.support import (
    create_dataframe,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
    read_stored_rows,
)

PROFILE_COLUMNS = [
    "column_name",
    "row_count",
    "null_count",
    "longest_text",
    "is_candidate_key",
]


def write_table(folder, table_name, columns):
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), folder / f"{table_name}.parquet")
    return str(folder)


def test_auxiliary_table_profile_matches_reference_implementation(
    spark, sample_dir, tmp_path
):
    profile_df = profile_stored_tables(spark, sample_dir, target_dir=str(tmp_path))
    table_names = {row["table_name"] for row in read_raw_rows(tmp_path, "sample_rows")}
    expected = []
    for name in table_names:
        columns = pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for position, (column, values) in enumerate(columns.items(), 1):
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            is_key = 0 < len(values) == len(set(values) - {None})
            stats = len(values), values.count(None), max_length, is_key
            expected.append((name, position, column, *stats))
    assert collect_sorted_rows(
        profile_df, "table_name", "column_position", *PROFILE_COLUMNS
    ) == sort_rows(expected)
    assert len(table_names) == 8 and len(read_raw_rows(tmp_path, "sample_rows")) == 40


def test_profile_compares_values_exactly_regardless_of_column_name(spark, tmp_path):
    columns = {
        "a.b `c`": ["", " ", "\U0001f3b8\U0001f3b8"],
        "count": [-(2**63), 2**63 - 1, 0],
        "hash": [1, 9, 9],
        "lists": [[1], [1, None], []],
        "maps": pa.array(
            [[("k", 1)], [("k", 2)], [("k", 1)]], pa.map_(pa.string(), pa.int8())
        ),
        "nans": [math.nan, -math.nan, 1.0],
        "no_text": pa.array([None] * 3, pa.string()),
        "one_nan": [math.nan, 0.0, 1.0],
        "row": [1, None, 3],
        "value": ["é", "é", "É"],
        "zeros": [0.0, -0.0, 1.0],
    }
    profile_df = profile_folder(spark, write_table(tmp_path, "odd", columns))
    assert collect_sorted_rows(profile_df, *PROFILE_COLUMNS) == [
        ("a.b `c`", 3, 0, 2, True),
        ("count", 3, 0, None, True),
        ("hash", 3, 0, None, False),
        ("lists", 3, 0, None, True),
        ("maps", 3, 0, None, False),
        ("nans", 3, 0, None, False),
        ("no_text", 3, 3, None, False),
        ("one_nan", 3, 0, None, True),
        ("row", 3, 1, None, False),
        ("value", 3, 0, 2, True),
        ("zeros", 3, 0, None, False),
    ]


def test_profiles_empty_and_partitioned_tables(spark, tmp_path):
    write_table(tmp_path, "plain", {"id": pa.array([], pa.int32())})
    folder = TableFolder(spark, str(tmp_path), [star.FACT, CUBE])
    folder.ensure(CUBE.name)
    folder.append(
        star.FACT.name,
        create_dataframe(spark, star.FACT, [{"sales_key": 1, "sale_year": 2023}]),
    )
    profile_df = profile_folder(spark, folder.root).where(
        "column_name in ('id', 'sale_year')"
    )
    assert collect_sorted_rows(
        profile_df, "table_name", "data_type", *PROFILE_COLUMNS
    ) == [
        ("fact_sales", "int", "sale_year", 1, 0, None, True),
        ("plain", "int", "id", 0, 0, None, False),
        ("sales_cube", "int", "sale_year", 0, 0, None, False),
    ]
    assert collect_sorted_rows(
        profile_folder(spark, folder.root, prefix="pl"), "table_name"
    ) == [("plain",)]


def test_sampling_is_independent_of_row_order(spark, tmp_path):
    for label, ids in (("up", range(50)), ("down", range(49, -1, -1))):
        source_dir = write_table(tmp_path / label, "ids", {"the id": list(ids)})
        profile_folder(spark, source_dir, target_dir=str(tmp_path / f"{label}-samples"))
    samples = read_stored_rows(tmp_path / "up-samples", "sample_rows")
    assert samples == read_stored_rows(tmp_path / "down-samples", "sample_rows")
    assert len({json.loads(row_json)["the id"] for _, row_json in samples}) == 5


def test_missing_or_corrupt_table_raises_error(spark, tmp_path):
    folder = write_table(tmp_path, "good", {"id": [1]})
    with pytest.raises(FileNotFoundError, match="table absent"):
        profile_folder(spark, folder, names=["good", "absent"])
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged.parquet").write_text("this is not a Parquet file")
    with pytest.raises(ValueError, match="table damaged"):
        profile_folder(spark, folder)
