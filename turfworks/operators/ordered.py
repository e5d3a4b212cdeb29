"""Skew-tolerant row numbering and bounded window functions for groups of any size.

A Spark window processes each group in one task. This module estimates group sizes first, and splits
any group larger than the target partition size into ordered slices that are processed in parallel.

As in Spark's range partitioning, sizes and slice boundaries are estimated from a small sample. They
only affect how work is distributed: every row is processed, and results are the same for any boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from turfworks.plans.scratch import materialise_and_measure
from turfworks.plans.shaping import (
    repartition_by_keys,
    get_partition_count,
    with_column_once,
)

# Session config: groups of up to about this many rows are never sliced.
MAX_UNSLICED_ROWS_CONF = "spark.turfworks.wholeGroupRows"
_DEFAULT_MAX_UNSLICED_ROWS = 100_000

# These are per shuffle partition regardless of data volume, so they bound the size of the
# samples, slice boundaries and slice offsets, and therefore of every broadcast below.
_SAMPLES_PER_PARTITION = 64
_SLICES_PER_PARTITION = 8

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class BoundedWindowColumns:
    """Window columns that read at most ``before`` preceding rows and ``after`` following rows."""

    columns: Callable[[WindowSpec], dict[str, Column]]
    before: int = 0
    after: int = 0


@dataclass(frozen=True)
class SizedGroups:
    """Rows split into normal-sized and oversized groups.

    ``sliced`` holds the rows of oversized groups, if any, with a ``SLICE_COLUMN`` index that
    follows the sort order. Each slice has about ``slice_rows`` rows.
    """

    whole: DataFrame
    sliced: DataFrame | None = None
    slice_rows: int = 0


def with_ordered_group_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bounded_window: BoundedWindowColumns | None = None,
    aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a zero-based ``position``, ``group_size``, and optional window and aggregate columns to each row.

    ``order`` sorts ascending and must be unique within a group. Without keys, all rows form one group.
    ``aggs`` are aggregates over the whole group and may reference ``position`` and ``group_size``.
    ``df`` is read more than once, so materialise it first if it is expensive to compute.
    """
    if not keys:
        single_group_df = with_column_once(df, "_all", lit(True))
        return with_ordered_group_columns(
            single_group_df, ["_all"], order, bounded_window, aggs
        ).drop("_all")

    groups = slice_oversized_groups(df, keys, order)
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_df = groups.whole.withColumns(
        {
            "position": row_number().over(window).cast("long") - 1,
            "group_size": F.count("*").over(unbounded_window),
            **(bounded_window.columns(window) if bounded_window else {}),
        }
    )
    if aggs:
        result_df = result_df.withColumns(
            {name: agg.over(unbounded_window) for name, agg in aggs.items()}
        )
    if groups.sliced is None:
        return result_df
    oversized_df = numbered_df = _number_slices(groups.sliced, keys, order)
    if bounded_window:
        oversized_df = _apply_window_in_blocks(
            oversized_df, keys, bounded_window, groups.slice_rows
        )
    if aggs:
        group_key = struct(*keys)
        agg_df = numbered_df.groupBy(group_key.alias("_group")).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        oversized_df = oversized_df.withColumn("_group", group_key).join(
            broadcast(agg_df), "_group"
        )
    return result_df.unionByName(oversized_df.select(*result_df.columns))


def slice_oversized_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SizedGroups:
    """Find groups that exceed the target rows per shuffle partition and split them into ordered slices."""
    spark = df.sparkSession
    max_unsliced_rows = int(
        spark.conf.get(MAX_UNSLICED_ROWS_CONF, str(_DEFAULT_MAX_UNSLICED_ROWS))
    )
    keyed_df = df.withColumns({"_key_hash": xxhash64(*keys), "_place": struct(*order)})

    sample_df, sample_interval = _sample_by_hash(keyed_df, order, max_unsliced_rows)
    sample_counts = (
        sample_df.groupBy("_key_hash")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    total_rows, largest_group_rows = (
        sample_interval * (count or 0) for count in sample_counts
    )
    partition_rows = max(max_unsliced_rows, total_rows // get_partition_count(spark))
    if largest_group_rows <= partition_rows:
        return SizedGroups(df)

    slice_rows = max(partition_rows // _SLICES_PER_PARTITION, 1)
    bounds_df, max_bounds = materialise_and_measure(
        _cuts(keyed_df, order, partition_rows, slice_rows), F.max(size("_cuts"))
    )
    sliced_df = keyed_df.join(broadcast(bounds_df), "_key_hash").withColumn(
        SLICE_COLUMN, lit(0)
    )
    # Binary search for the number of slice boundaries at or before each row.
    for bit in reversed(range((max_bounds or 0).bit_length())):
        candidate = col(SLICE_COLUMN) + 2**bit
        is_at_or_after = try_element_at("_cuts", candidate) <= col("_place")
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, when(is_at_or_after, candidate).otherwise(col(SLICE_COLUMN))
        )
    unsliced_df = keyed_df.join(broadcast(bounds_df), "_key_hash", "left_anti")
    return SizedGroups(
        unsliced_df.select(*df.columns),
        sliced_df.select(*df.columns, SLICE_COLUMN),
        slice_rows,
    )


def _sample_by_hash(
    keyed_df: DataFrame, order: Sequence[str], partition_rows: int
) -> tuple[DataFrame, int]:
    """Return a hash sample dense enough to detect groups of ``partition_rows`` rows, and its sampling interval."""
    sample_interval = max(partition_rows // _SAMPLES_PER_PARTITION, 1)
    return (
        keyed_df.filter(pmod(xxhash64("_key_hash", *order), lit(sample_interval)) == 0),
        sample_interval,
    )


def _cuts(
    keyed_df: DataFrame, order: Sequence[str], partition_rows: int, slice_rows: int
) -> DataFrame:
    """Return the sorted lower bounds of the slices of each oversized group."""
    sample_df, sample_interval = _sample_by_hash(keyed_df, order, partition_rows)
    samples_per_slice = max(slice_rows // sample_interval, 1)
    return (
        sample_df.groupBy("_key_hash")
        .agg(sort_array(collect_list("_place")).alias("_places"))
        .filter(size("_places") > partition_rows // sample_interval)
        .select(
            "_key_hash",
            F.filter("_places", lambda _, i: i % samples_per_slice == 0).alias("_cuts"),
        )
    )


def _number_slices(
    sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number the rows within each slice, then offset them by the row count of the preceding slices."""
    group_window = Window.partitionBy(*keys)
    slice_id = struct(*keys, SLICE_COLUMN)
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"))
        .select(
            slice_id.alias("_slice_id"),
            (
                F.sum("_rows").over(group_window.orderBy(SLICE_COLUMN)) - col("_rows")
            ).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    slice_row_number = row_number().over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    )
    return (
        repartition_by_keys(sliced_df, *keys, SLICE_COLUMN)
        .withColumns({"_slice_id": slice_id, "_within": slice_row_number})
        .join(broadcast(offsets_df), "_slice_id")
        .withColumn("position", col("_offset") + col("_within") - 1)
    )


def _apply_window_in_blocks(
    numbered_df: DataFrame,
    keys: Sequence[str],
    bounded_window: BoundedWindowColumns,
    block_rows: int,
) -> DataFrame:
    """Evaluate the window over fixed-size blocks, each padded with the rows it needs from adjacent blocks."""

    def get_block_index(offset: int) -> Column:
        return expr(f"greatest(position + {offset}, 0) div {block_rows}")

    block_indices = sequence(
        get_block_index(-bounded_window.after), get_block_index(bounded_window.before)
    )
    window = Window.partitionBy(*keys, "_block").orderBy("position")
    return (
        repartition_by_keys(
            numbered_df.withColumn("_block", explode(block_indices)), *keys, "_block"
        )
        .withColumns(bounded_window.columns(window))
        .filter(col("_block") == get_block_index(0))
    )
