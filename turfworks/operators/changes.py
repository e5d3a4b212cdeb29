"""Apply inserts, updates and deletes to table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from turfworks.operators.joins import lookup_join


def apply_updates(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates_df``, including null values.

    ``updates_df`` must have one row per key. Keys missing from the target are ignored.
    """
    update_cols = [name for name in updates_df.columns if name not in keys]
    joined_df = target_df.join(
        updates_df.select(*keys, struct(*update_cols).alias("_new")), list(keys), "left"
    )
    new_row = col("_new")
    assignments = {
        name: when(new_row.isNotNull(), new_row[name]).otherwise(col(name))
        for name in update_cols
    }
    return joined_df.withColumns(assignments).select(*target_df.columns)


def apply_inserts(
    target_df: DataFrame, inserts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows whose key is not in the target, filling missing columns with null."""
    new_rows_df = inserts_df.join(target_df, list(keys), "left_anti")
    return target_df.unionByName(new_rows_df, allowMissingColumns=True).select(
        *target_df.columns
    )


def append_new_export_rows(
    existing_df: DataFrame | None, export_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows, if any, plus the exported rows with new keys."""
    return (
        export_df
        if existing_df is None
        else apply_inserts(existing_df, export_df, keys)
    )


def apply_deletes(
    target_df: DataFrame, deletes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows whose key is in ``deletes_df``."""
    return lookup_join(target_df, deletes_df, keys, "left_anti").select(
        *target_df.columns
    )


def filter_unlogged_rows(
    df: DataFrame, log_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the log, using null-safe key comparison.

    The first key should be non-null and increase over time. The log scan is pruned to that key's
    min/max range in ``df``, so the cost scales with the input rather than the log's full history.
    """
    if log_df is None:
        return df
    leading_key = col(keys[0])
    bounds = df.agg(
        F.min(leading_key).cast("string"), F.max(leading_key).cast("string")
    ).first()
    min_key, max_key = (
        lit(bound).cast(df.schema[keys[0]].dataType) for bound in bounds
    )
    logged_keys_df = log_df.filter(leading_key.between(min_key, max_key)).select(
        struct(*keys).alias("_logged")
    )
    return df.join(logged_keys_df, struct(*keys) == col("_logged"), "left_anti")
