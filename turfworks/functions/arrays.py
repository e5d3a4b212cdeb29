"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    sort_array,
    transform,
    try_element_at,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions across lambda functions.
    """
    return transform(array(value), func)[0]


def last_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that matches the predicate, or null if none does."""
    return try_element_at(F.filter(items, predicate), lit(-1))


def join_sorted(items: Column | str, separator: str) -> Column:
    """Join the non-null elements into a string in ascending order. Strings sort by code point."""
    return array_join(sort_array(items).cast("array<string>"), separator)
