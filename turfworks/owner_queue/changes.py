"""Validate queued lines and apply them to the location table.

A line has ``seq``, ``file_name``, ``queued_at``, ``location_id`` and ``owner_id``. A location's
latest line by ``LINE_ORDER`` takes precedence, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, struct, when

from turfworks.functions.text import is_distinct_from
from turfworks.operators.groups import last_per_key
from turfworks.operators.joins import lookup_join, with_membership_flag
from turfworks.owner_queue.folder import LINE_ORDER, file_mode

# Temporary owner that a reset assigns to a location before writing the actual owner.
PLACEHOLDER_OWNER = "PLACEHOLDER"


def validate_lines(
    lines: DataFrame, locations: DataFrame, users: DataFrame | None
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid lines.

    ``locations`` must have one row per location. Without ``users``, any non-null owner is accepted.
    """
    flagged = with_membership_flag(
        lines, "location_id", locations.select("location_id"), "has_location"
    )
    if users is None:
        flagged = flagged.withColumn("has_owner", col("owner_id").isNotNull())
    else:
        flagged = with_membership_flag(
            flagged, "owner_id", users.select("user_id"), "has_owner"
        )
    reason = (
        when(file_mode() == "unknown", "unknown_file")
        .when(col("location_id").isNull() | ~col("has_owner"), "malformed")
        .when(~col("has_location"), "not_found")
    )
    return flagged.select(*lines.columns, reason.alias("reason"))


def filter_well_formed_lines(lines: DataFrame, users: DataFrame | None) -> DataFrame:
    """Return the lines that :func:`validate_lines` would accept, assuming their location exists.

    This lets callers that already join to the locations aggregate the lines before that join.
    """
    candidates = lines.filter(file_mode() != "unknown").dropna(
        subset=["location_id", "owner_id"]
    )
    if users is None:
        return candidates
    return lookup_join(
        candidates,
        users.select(col("user_id").alias("owner_id")),
        "owner_id",
        "left_semi",
    )


def expand_resets(lines: DataFrame, placeholder: str = PLACEHOLDER_OWNER) -> DataFrame:
    """Explode lines into owner writes numbered by ``step_no``: one per plain line, two per reset."""
    reset_owners = when(file_mode() == "reset", array(lit(placeholder), "owner_id"))
    writes = posexplode(reset_owners.otherwise(array("owner_id"))).alias(
        "step_no", "owner_id"
    )
    other_columns = [name for name in lines.columns if name != "owner_id"]
    return lines.select(*other_columns, writes).withColumn(
        "step_no", col("step_no") + 1
    )


def get_final_writes(writes: DataFrame) -> DataFrame:
    """Return the last write for each location."""
    order_columns = [*LINE_ORDER, "step_no"]
    return last_per_key(
        writes.select("location_id", "owner_id", *order_columns),
        ["location_id"],
        order_columns,
    )


def compact_lines(lines: DataFrame) -> DataFrame:
    """Return each location's latest line, with its total number of lines as ``queued_count``."""
    return (
        lines.groupBy("location_id")
        .agg(
            F.max(struct("queued_at", "seq", "owner_id")).alias("winner"),
            count("*").alias("queued_count"),
        )
        .select("location_id", "winner.*", "queued_count")
    )


def get_net_changes(locations: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Return the owner changes from compacted lines, excluding stale updates and no-ops."""
    return (
        _join_latest_lines(locations, latest_lines)
        .filter(
            _is_newer_than_applied() & is_distinct_from("owner_id", "winner.owner_id")
        )
        .select(
            "location_id",
            col("owner_id").alias("old_owner_id"),
            col("winner.owner_id").alias("new_owner_id"),
            col("winner.seq").alias("last_seq"),
            "winner.queued_count",
        )
    )


def merge_owner_updates(locations: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Merge the latest lines, one per location, into the location table.

    The table stores the sort key of the last applied line in ``last_seq`` and the other ``last_*``
    columns, so a late-arriving file never overwrites a newer change.
    """
    source_columns = {
        "owner_id": "owner_id",
        **{f"last_{name}": name for name in LINE_ORDER},
    }
    merged_columns = {
        name: when(_is_newer_than_applied(), col("winner")[source]).otherwise(col(name))
        for name, source in source_columns.items()
    }
    return (
        _join_latest_lines(locations, latest_lines)
        .withColumns(merged_columns)
        .drop("winner")
    )


def _join_latest_lines(locations: DataFrame, latest_lines: DataFrame) -> DataFrame:
    line_structs = _add_missing_order_columns(latest_lines, "").select(
        "location_id", struct("*").alias("winner")
    )
    return _add_missing_order_columns(locations, "last_").join(
        line_structs, "location_id", "left"
    )


def _add_missing_order_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Add any missing ``LINE_ORDER`` columns, named with ``prefix``, as typed nulls."""
    nulls = {
        prefix + name: lit(None).cast(data_type)
        for name, data_type in LINE_ORDER.items()
    }
    return df.select(
        "*",
        *(null.alias(name) for name, null in nulls.items() if name not in df.columns),
    )


def _is_newer_than_applied() -> Column:
    last_applied = struct(*(col(f"last_{name}").alias(name) for name in LINE_ORDER))
    return struct(*(f"winner.{name}" for name in LINE_ORDER)) > last_applied
