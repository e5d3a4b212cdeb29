"""Column expressions for strings."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    equal_null,
    get,
    isnotnull,
    lit,
    lower,
    replace,
    split,
    substring_index,
)

_CAPITAL = r"[\p{Lu}\p{Lt}]"
_SMALL = r"\p{Ll}"
_CASED = r"\p{LC}"


def fold_case(text: Column | str) -> Column:
    """Lowercase a string for comparison, unifying both Greek sigmas so substrings still match."""
    return replace(lower(text), lit("ς"), lit("σ"))


def contains_any(
    text: Column | str, substrings: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return whether the string contains any of a few literal substrings (false for null)."""
    if ignore_case:
        conditions = [
            contains(fold_case(text), fold_case(lit(substring)))
            for substring in substrings
        ]
    else:
        conditions = [contains(text, lit(substring)) for substring in substrings]
    return isnotnull(text) & reduce(or_, conditions, lit(False))


def before_hyphen(text: Column | str) -> Column:
    """Return the substring before the first hyphen, or the whole string if there is none."""
    return substring_index(text, "-", 1)


def hyphen_segment(text: Column | str, index: int) -> Column:
    """Return the hyphen-delimited segment at the 0-based ``index``, or null if out of range."""
    return get(split(text, "-", index + 2), index)


def blank_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def is_upper(text: Column) -> Column:
    """Return whether the string has at least one cased letter and no lowercase letters."""
    return ~text.rlike(_SMALL) & text.rlike(_CAPITAL)


def is_title(text: Column) -> Column:
    """Return whether the string is in title case.

    It must contain cased letters, and each run of them must be one capital followed only by lowercase.
    """
    return text.rlike(_CAPITAL) & ~text.rlike(
        f"(?<!{_CASED}){_SMALL}|{_CASED}{_CAPITAL}"
    )
