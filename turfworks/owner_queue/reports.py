"""Reports on queue activity."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    lag,
    lead,
    lit,
    when,
)

from turfworks.functions.clock import is_off_peak
from turfworks.operators.joins import lookup_join
from turfworks.operators.ordered import BoundedWindowColumns, with_ordered_group_columns
from turfworks.owner_queue.folder import file_mode
from turfworks.plans.scratch import materialise


def build_owner_history(
    well_formed_lines: DataFrame, locations: DataFrame
) -> DataFrame:
    """Number each known location's deduplicated lines in order and add the previous and next owners."""

    def get_adjacent_owners(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_owner_id": coalesce(
                lag("owner_id").over(window), "first_owner_id"
            ),
            "next_owner_id": lead("owner_id").over(window),
        }

    first_owners = locations.select(
        "location_id", col("owner_id").alias("first_owner_id")
    )
    lines = well_formed_lines.drop("file_name").distinct()
    lines = materialise(lookup_join(lines, first_owners, "location_id", "inner"))
    window_columns = BoundedWindowColumns(get_adjacent_owners, before=1, after=1)
    return with_ordered_group_columns(
        lines, ["location_id"], ["queued_at", "seq"], window_columns
    ).select(
        "seq",
        "location_id",
        (col("position") + 1).alias("change_no"),
        "owner_id",
        "previous_owner_id",
        "next_owner_id",
        equal_null("owner_id", "previous_owner_id").alias("is_noop"),
    )


def summarise_daily_load(lines: DataFrame) -> DataFrame:
    """Count files, changes and owner writes per day, split by peak and off-peak hours."""
    counts_per_file = (
        lines.filter(file_mode() != "unknown")
        .groupBy(
            col("queued_at").cast("date").alias("queue_date"),
            is_off_peak("queued_at").alias("off_peak"),
            "file_name",
        )
        .agg(count_distinct("seq").alias("changes"))
    )
    writes_per_change = when(file_mode() == "reset", 2).otherwise(1)
    return counts_per_file.groupBy("queue_date", "off_peak").agg(
        count("*").alias("file_count"),
        F.sum("changes").alias("change_count"),
        F.sum(col("changes") * writes_per_change).alias("write_count"),
    )


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Convert each line to a ledger entry for :func:`total_ledger` to aggregate."""
    is_incomplete = col("location_id").isNull() | col("owner_id").isNull()
    return lines.select(
        "file_name",
        lit(1).alias("row_count"),
        is_incomplete.cast("int").alias("incomplete_count"),
        col("seq").alias("first_seq"),
        col("seq").alias("last_seq"),
    )


def total_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries to one row per file."""
    return entries.groupBy("file_name").agg(
        file_mode().alias("file_mode"),
        F.sum("row_count").alias("row_count"),
        F.sum("incomplete_count").alias("incomplete_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
