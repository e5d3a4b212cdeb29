"""Approximate distinct counts using theta sketches, which ignore input order and duplicates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# Counts are exact up to 2**13 distinct values, with a standard error of 1.1% beyond that.
_LOG_SIZE = 13


def sketch_agg(value: Column | str) -> Column:
    """Aggregate the non-null values into a theta sketch of at most 64 KiB."""
    return theta_sketch_agg(when(isnotnull(value), xxhash64(value)), _LOG_SIZE)


def approx_distinct(value: Column | str) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return theta_sketch_estimate(sketch_agg(value))


def approx_distinct_in(sketches: Column | str) -> Column:
    """Estimate the number of distinct values in the union of a group's sketches."""
    return theta_sketch_estimate(theta_union_agg(sketches, _LOG_SIZE))
