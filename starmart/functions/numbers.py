"""Money arithmetic and lenient number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    rpad,
    trim,
    when,
)

from starmart.model.spec import MONEY, MONEY_TOTAL

# Captures sign, integer part, fraction and exponent. Requires a digit before the exponent.
_NUMBER_PATTERN = (
    r"\A([+-]?+)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?+[0-9]++))?\z"
)
_MAX_INTEGER_DIGITS = 15


def line_amount() -> Column:
    """Return quantity times unit price, in a type too wide to overflow. Null if either is null."""
    return col("quantity") * col("unit_price")


def as_money(amount: Column) -> Column:
    """Cast an amount to the stored money type, failing on overflow regardless of ANSI mode."""
    narrowed = amount.try_cast(MONEY)
    message = format_string(f"amount %s does not fit {MONEY.simpleString()}", amount)
    return when(amount.isNotNull(), coalesce(narrowed, raise_error(message)))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls. The result is null if all amounts are null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts, treating nulls as 0."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def whole_number(text: Column) -> Column:
    """Parse text as a number and truncate it toward zero. Invalid input returns null, never an error.

    The decimal point is shifted within the digit string because casting to a float would round
    ``0.99999999999999999`` to 1. Magnitudes of 10^15 or more return null.
    """
    trimmed = trim(text)
    sign, integer_part, fraction, exponent = (
        regexp_extract(trimmed, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    num_integer_digits = (
        length(digits) - length(fraction) + null_to_zero(exponent.try_cast("double"))
    )
    value = concat(sign, rpad(digits, num_integer_digits.cast("int"), "0")).cast(
        "bigint"
    )
    return when(
        trimmed.rlike(_NUMBER_PATTERN),
        when((digits == "") | (num_integer_digits <= 0), lit(0)).when(
            num_integer_digits <= _MAX_INTEGER_DIGITS, value
        ),
    )
