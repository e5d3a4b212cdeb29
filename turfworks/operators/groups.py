"""First, last and top-N row selection that reduces data map-side, before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``order`` value for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the maximum ``order`` value for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order, F.max)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key. Each task shuffles at most ``n`` rows per key."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def rank_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the global top ``n`` rows, ranked from 1. Only those rows end up in a single partition."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*order, *value_cols)).alias("_row")
    )
    return selected_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
