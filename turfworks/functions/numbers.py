"""Column expressions for numbers and numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    when,
)

from turfworks.functions.arrays import bind

# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = (
    r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]{1,18}))?\z"
)


def is_finite(number: Column | str) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input.

    Spark orders NaN above infinity, so two comparisons suffice and both push down to a Parquet scan.
    """
    number = col(number) if isinstance(number, str) else number
    return (number > float("-inf")) & (number < float("inf"))


def is_decimal(text: Column) -> Column:
    """Return whether the string is a decimal number with an optional exponent (false for null)."""
    return text.isNotNull() & text.rlike(_DECIMAL_PATTERN)


def decimals_equal(left: Column, right: Column) -> Column:
    """Return whether both strings are numerically equal decimals. Exact at any precision."""
    return (
        is_decimal(left)
        & is_decimal(right)
        & (_normalise_decimal(left) == _normalise_decimal(right))
    )


def _normalise_decimal(text: Column) -> Column:
    """Return a decimal's canonical form: sign, significant digits and decimal point position."""
    sign, integer, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, i) for i in range(1, 5)
    )

    def format_canonical(digits: Column) -> Column:
        point_offset = coalesce(exponent.try_cast("long"), lit(0)) + length(digits)
        return when(digits == "", "0").otherwise(
            concat_ws(
                " ",
                (sign == "-").cast("string"),
                rtrim(digits, lit("0")),
                (point_offset - length(fraction)).cast("string"),
            )
        )

    return bind(ltrim(concat(integer, fraction), lit("0")), format_canonical)
