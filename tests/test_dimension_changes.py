from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from starmart.model import shop, star
from starmart.sources.tables import output_tables
from starmart.warehouse import changes, reshape
from tests.support import create_dataframe, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_upsert_preserves_surrogate_keys_and_recovers_from_failed_merge(
    spark, tmp_path
):
    dim_table = changes.open_upserted_dimension(spark, str(tmp_path), star.ARTIST)
    changes.upsert(
        dim_table,
        create_dataframe(spark, shop.ARTIST, [(20, "Old"), (40, "Gone")]),
        star.ARTIST,
    )
    updates_df = create_dataframe(
        spark, shop.ARTIST, [(30, "C"), (20, None), (10, "A")]
    )

    with pytest.raises(PySparkException):
        failing_df = updates_df.withColumn(
            "artist_name", raise_error("stopped").cast("string")
        )
        changes.upsert(dim_table, failing_df, star.ARTIST)
    assert collect_sorted_rows(dim_table.latest(), "artist_name") == [
        ("Gone",),
        ("Old",),
    ]

    merged_rows = collect_sorted_rows(
        changes.upsert(dim_table, updates_df, star.ARTIST)
    )
    assert merged_rows == [
        (10, 3, "A", "inserted"),
        (20, 1, None, "updated"),
        (30, 4, "C", "inserted"),
        (40, 2, "Gone", "retained"),
    ]
    rerun_df = changes.upsert(dim_table, updates_df, star.ARTIST).drop("merge_action")
    assert collect_sorted_rows(rerun_df) == [row[:3] for row in merged_rows]


@pytest.fixture
def record(spark, tmp_path):
    history_table = changes.open_history(spark, str(tmp_path), star.ARTIST)

    def apply_extract(effective_date, *rows):
        extract_df = create_dataframe(spark, shop.ARTIST, rows)
        return collect_sorted_rows(
            changes.record_history(
                history_table, extract_df, star.ARTIST, effective_date
            )
        )

    return apply_extract


def test_scd2_history_tracks_updates_deletes_and_reinserts(record):
    record(JANUARY, (1, "A"), (2, None), (3, None))
    february_history = record(FEBRUARY, (1, "B"), (3, None))
    assert record(FEBRUARY, (1, "B"), (3, None)) == february_history
    assert record(MARCH, (1, "A"), (2, None), (3, None)) == [
        (1, JANUARY, FEBRUARY, False, "A"),
        (1, FEBRUARY, MARCH, False, "B"),
        (1, MARCH, None, True, "A"),
        (2, JANUARY, FEBRUARY, False, None),
        (2, MARCH, None, True, None),
        (3, JANUARY, None, True, None),
    ]
    with pytest.raises(ValueError, match="later than 2025-02-01"):
        record(FEBRUARY, (1, "C"))


def test_same_day_extract_overwrites_previous_extract(record):
    record(JANUARY, (1, "Typo"), (2, "Mistake"))
    assert record(JANUARY, (1, "Right")) == [(1, JANUARY, None, True, "Right")]


def test_as_of_join_matches_version_valid_on_row_date(spark):
    versions = [(1, JANUARY, FEBRUARY, "Early"), (1, MARCH, None, "Late")]
    schema = "artist_id bigint, valid_from date, valid_to date, artist_name string"
    days = [date(2024, 12, 31), JANUARY, FEBRUARY, MARCH, None]
    events_df = create_dataframe(
        spark, "artist_id bigint, day date", [(1, day) for day in days]
    )
    history_df = create_dataframe(spark, schema, versions)
    joined_df = changes.join_as_of(
        events_df, "day", history_df, star.ARTIST, ["artist_name"]
    )
    assert [name for *_, name in collect_sorted_rows(joined_df)] == [
        None,
        "Early",
        None,
        "Late",
        None,
    ]


def test_identical_extracts_have_no_drift(spark):
    artists_df = create_dataframe(spark, shop.ARTIST, [(1, None), (2, "")])
    assert changes.detect_drift(artists_df, artists_df, star.ARTIST).count() == 0


@pytest.fixture
def dimensions(spark):
    people = [
        (1, 7, "Kim", "Oslo"),
        (2, 8, "Lee", None, "Oslo"),
        (3, 9, "Max"),
        (4, 5, "Sam"),
    ]
    schema = (
        "person_key bigint, person_id bigint, name string, city string, country string"
    )
    return {
        "dim_person": create_dataframe(spark, schema, people),
        "dim_pet": create_dataframe(
            spark, "pet_key bigint, name string, person_key bigint", []
        ),
        "dim_tiny": create_dataframe(spark, "tiny_key bigint, label string", []),
    }


@pytest.mark.parametrize("chain", [["dim_person", "place"], ["place", "dim_person"]])
def test_denormalize_reverses_normalize(spark, dimensions, chain):
    target = output_tables(spark)
    original_df = dimensions["dim_person"]
    target.replace("place", spark.range(50))
    reshape.normalize_dimension(
        dimensions, "dim_person", ["city", "country"], "place", target
    )
    assert target["dim_person"].columns == [
        "person_key",
        "person_id",
        "name",
        "place_id",
    ]
    assert collect_sorted_rows(target["place"]) == [
        (1, None, None),
        (2, None, "Oslo"),
        (3, "Oslo", None),
    ]

    denormalized_df = reshape.denormalize_dimensions(target, chain, "dim_whole", target)
    assert denormalized_df.columns[0] == "person_key"
    assert collect_sorted_rows(
        denormalized_df, *original_df.columns
    ) == collect_sorted_rows(original_df)


@pytest.mark.parametrize(
    ("dimension", "columns", "new_table", "message"),
    [
        ("dim_tiny", ["label"], "new", "too few columns"),
        ("dim_person", ["planet"], "new", "lacks the columns: planet"),
        ("dim_person", ["city", "person_id"], "new", "cannot be moved: person_id"),
        ("dim_person", [], "new", "name each column"),
        ("dim_person", ["city"], "person", "is taken"),
    ],
)
def test_normalize_rejects_invalid_arguments(
    spark, dimensions, dimension, columns, new_table, message
):
    target = output_tables(spark)
    with pytest.raises(ValueError, match=message):
        reshape.normalize_dimension(dimensions, dimension, columns, new_table, target)
    assert not list(target)


@pytest.mark.parametrize(
    ("chain", "message"),
    [
        (["dim_pet", "dim_person"], "clash with earlier ones: name$"),
        (["dim_person", "dim_tiny"], "shares no key"),
        (["dim_person"], "at least two"),
        (["dim_person", "new"], "one of the dimensions"),
    ],
)
def test_denormalize_rejects_invalid_arguments(spark, dimensions, chain, message):
    with pytest.raises(ValueError, match=message):
        reshape.denormalize_dimensions(dimensions, chain, "new", output_tables(spark))
