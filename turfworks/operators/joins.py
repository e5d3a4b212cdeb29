"""Skew-tolerant joins that broadcast a table only after measuring its size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    length,
    lit,
    octet_length,
    position,
    sequence,
    struct,
    substr,
    xxhash64,
)

from turfworks.functions.text import fold_case
from turfworks.plans.scratch import materialise_and_measure
from turfworks.plans.shaping import with_column_once

# Session config: the maximum measured size, in bytes, of a table that gets an explicit broadcast hint.
BROADCAST_BYTES_CONF = "spark.turfworks.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024**2
_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    df: DataFrame, dimension_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions of ``df``.

    Spark splits a skewed join only if both inputs come directly from their own shuffles and nothing
    downstream relies on its partitioning. Aggregating the dimension by the join key just before the
    join, or the result just after it, silently disables this. Adding one bit of the key's hash to the
    join keys leaves the result unchanged but forces dedicated shuffles. Spark still broadcasts a
    dimension that it measures as small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_bit = (
        xxhash64(
            *(col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys)
        )
        < 0
    )
    return (
        df.withColumn("_key_bit", hash_bit)
        .join(dimension_df.withColumn("_key_bit", hash_bit), [*keys, "_key_bit"], how)
        .drop("_key_bit")
    )


def with_membership_flag(
    df: DataFrame, key_col: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a flag for whether ``key_col`` is in ``lookup_df``, a single-column table of distinct values."""
    flags_df = lookup_df.toDF(key_col).withColumn(flag_col, lit(True))
    return lookup_join(df, flags_df, key_col).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and add a broadcast hint if its size is within the threshold."""
    materialised_df, size_bytes = materialise_and_measure(df, _total_bytes(df))
    return (
        broadcast(materialised_df)
        if _fits_broadcast(df.sparkSession, size_bytes)
        else materialised_df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Measure the DataFrame and return whether it is small enough to collect and broadcast."""
    return _fits_broadcast(df.sparkSession, df.agg(_total_bytes(df)).first()[0])


def contains_join(
    df: DataFrame, text_col: str, patterns_df: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each row to every pattern row where ``text_col`` contains ``pattern_col``, ignoring case.

    Patterns are literal; null and empty ones match nothing. A pair appears once however often the
    pattern occurs. The two DataFrames must not share column names.

    To avoid a cross join, this equi-joins on the text's character n-grams for each pattern length.
    A small pattern table is broadcast, so ``df`` is not shuffled. With a large one, n-grams are
    generated for distinct texts only, and each row is shuffled once.
    """
    keyed_df = patterns_df.filter(col(pattern_col) != "").withColumn(
        "_piece", fold_case(pattern_col)
    )
    metrics = struct(collect_set(length("_piece")), _total_bytes(keyed_df))
    keyed_df, (lengths, size_bytes) = materialise_and_measure(keyed_df, metrics)
    if _fits_broadcast(df.sparkSession, size_bytes):
        occurrences_df = _explode_substrings(df, text_col, lengths).join(
            broadcast(keyed_df), "_piece"
        )
        return _keep_first_occurrences(occurrences_df, fold_case(pattern_col)).drop(
            "_piece"
        )
    ngrams_df = _keep_first_occurrences(
        _explode_substrings(df.select(text_col).distinct(), text_col, lengths),
        col("_piece"),
    )
    matches_df = lookup_join(ngrams_df, keyed_df, "_piece", "inner").drop("_piece")
    return lookup_join(df, matches_df, text_col, "inner")


def _explode_substrings(df: DataFrame, text_col: str, lengths: list[int]) -> DataFrame:
    """Explode case-folded text (``_folded``) into n-grams (``_piece``) of the given lengths, with their ``_start``."""
    last_start = col("_size") - col("_length") + 1
    positions_df = (
        with_column_once(df, "_folded", fold_case(text_col))
        .withColumn("_size", length("_folded"))
        .withColumn("_length", explode(lit(sorted(lengths)).cast("array<int>")))
        .filter(last_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
    )
    ngrams_df = with_column_once(
        positions_df, "_piece", substr("_folded", "_start", "_length")
    )
    return ngrams_df.drop("_size", "_length")


def _keep_first_occurrences(ngrams_df: DataFrame, ngram: Column) -> DataFrame:
    return ngrams_df.filter(position(ngram, "_folded") == col("_start")).drop(
        "_folded", "_start"
    )


def _total_bytes(df: DataFrame) -> Column:
    return F.sum(octet_length(struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES)


def _fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    return (size_bytes or 0) <= int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
