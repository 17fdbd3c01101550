import math
import random
import re
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions.dates import clamp_timestamp, to_local_timestamp
from starmart.functions.numbers import as_money, whole_number
from starmart.functions.text import fit, standardize_spelling, tidy, valid_email
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import create_dataframe, plain_email, plain_tidy, settings


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_dataframe(spark, f"place int, value {data_type}", enumerate(values))
    results = dict(df.select("place", column_fn(F.col("value"))).collect())
    return [results[index] for index in range(len(values))]


def test_tidy_trims_and_title_cases_text(spark):
    cases = {
        "  AC/DC ": "Ac/Dc",
        "let's go": "Let'S Go",
        "d'ARO 3rd": "D'Aro 3Rd",
        "USA": "Usa",
        "\tsão  paulo\n": "São  Paulo",
        "ßa": "Ssa",
        "ΟΔΟΣ ΣΟΣ": "Οδος Σος",
        "e\u0301e": "E\u0301E",
        "aカb": "AカB",
        "Fine As It Is": "Fine As It Is",
        "   ": "",
        "": None,
        None: None,
    }
    assert apply_column_function(spark, tidy, list(cases)) == list(cases.values())


def test_tidy_matches_python_reference_on_random_text(spark):
    rng = random.Random(3)
    alphabet = (
        "aabZZ  \0\t\n\x1c\x85 \u3000\u200b'-3ßﬁǆİıŉ\u02bcNéЖжカª\u0301\U0001f3b8"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(20_000)),
    ]
    assert apply_column_function(spark, tidy, texts) == list(map(plain_tidy, texts))


def test_tidy_matches_python_reference_on_all_unicode_3_2_cased_letters(spark):
    """Spark may use a newer Unicode version, with uppercase letters that are unassigned in Python's."""
    characters = map(chr, range(sys.maxunicode + 1))
    letters = [
        c for c in characters if unicodedata.ucd_3_2_0.category(c) in ("Lu", "Ll", "Lt")
    ]
    texts = [f"{letter}{letter} x{letter}x" for letter in letters]
    for text, actual in zip(texts, apply_column_function(spark, tidy, texts)):
        is_unassigned_in_python = unicodedata.category(actual[0]) == "Cn"
        assert (
            text[0] + actual[1:] if is_unassigned_in_python else actual
        ) == plain_tidy(text)


def test_text_functions_handle_long_strings(spark):
    texts = [
        "Word " * 100_000 + "End",
        "a" + " " * 500_000 + "b ",
        "a@" + "b" * 500_000 + ".c",
    ]
    assert apply_column_function(spark, tidy, texts) == list(map(plain_tidy, texts))
    assert apply_column_function(spark, valid_email, texts) == list(
        map(plain_email, texts)
    )


def test_valid_email(spark):
    # All addresses are synthetic.
    cases = {
        " A@B.Example\n": "a@b.example",
        "a@b.example@c": "a@b.example@c",
        "a b@c.example": "a b@c.example",
        "É@b.example": "é@b.example",
        "@a@b.example": None,
        "a@b": None,
        "a@b. ": None,
        " ": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, valid_email, list(cases)) == list(
        cases.values()
    )


def test_fit_truncates_by_code_points(spark):
    texts = ["\U0001f3b8" * 4, "abc", " a", None]
    assert apply_column_function(spark, lambda col: fit(col, 3), texts) == [
        "\U0001f3b8" * 3,
        "abc",
        " a",
        None,
    ]


def test_standardize_spelling_replaces_only_exact_matches(spark):
    actual = apply_column_function(
        spark,
        lambda col: standardize_spelling(col, {"US": "USA"}),
        ["US", "us", "US ", None],
    )
    assert actual == ["USA", "us", "US ", None]


def test_whole_number_on_known_cases(spark):
    cases = {
        "00742": 742,
        " 3.7 ": 3,
        "-3.7": -3,
        "+.5e1": 5,
        "5.": 5,
        "1.23E+04": 12300,
        "0.99999999999999999999999": 0,
        "999999999999999.999": 999999999999999,
        "0e99999999999999999999": 0,
        "7e-99999999999999999999": 0,
        "0" * 500 + "1": 1,
        **dict.fromkeys(["1e15", "-1e15", "1e99999999999999999999"]),
        **dict.fromkeys(["NaN", "Infinity", "1d", "0x1"]),
        **dict.fromkeys(
            ["", " ", ".", "e5", "1e", "1.2.3", "1\n", "\t1", "١٢", "1 2", None]
        ),
    }
    assert apply_column_function(spark, whole_number, list(cases)) == list(
        cases.values()
    )


def test_whole_number_matches_exact_arithmetic(spark):
    def parse_exact(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        value = Fraction(Decimal(text))
        return math.trunc(value) if abs(value) < 10**15 else None

    rng = random.Random(5)
    texts = [
        "".join(rng.choices("00119.eE+- ", k=rng.randrange(7))) for _ in range(20_000)
    ]
    assert apply_column_function(spark, whole_number, texts) == list(
        map(parse_exact, texts)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_as_money_fails_on_overflow(spark, ansi):
    max_amount = Decimal("99999999.99")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(
            spark, as_money, [max_amount, None], "decimal(21,2)"
        ) == [max_amount, None]
        with pytest.raises(PySparkException, match="amount 100000000.00 does not fit"):
            apply_column_function(
                spark, as_money, [Decimal("100000000.00")], "decimal(21,2)"
            )


def test_clamp_timestamp_handles_dst_gap_in_session_time_zone(spark):
    now = datetime(2023, 9, 24, 2, 30)
    earlier = datetime(2020, 1, 1)
    timestamps = [datetime(2023, 9, 24, 2, 30, 0, 1), now, earlier, None]
    clamped = apply_column_function(
        spark,
        lambda col: clamp_timestamp(col, to_local_timestamp(now)),
        timestamps,
        "timestamp_ntz",
    )
    assert clamped == [now, now, earlier, None]
