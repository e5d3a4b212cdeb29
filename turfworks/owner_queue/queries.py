"""Queue queries over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.crm.accounts import get_location_ids, locations
from turfworks.owner_queue.changes import filter_well_formed_lines
from turfworks.owner_queue.jobs import apply_backlog, quarantine_lines
from turfworks.owner_queue.reports import summarise_daily_load, build_owner_history
from turfworks.sources.store import create_scratch_run
from turfworks.sources.tables import read_table, read_tables

_INPUT_TABLES = ("owner_queue", "account_links", "crm_users")


def queue_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queued changes that fail validation, each with its rejection reason."""
    lines, links, users = read_tables(spark, folder, *_INPUT_TABLES)
    _, rejected = quarantine_lines(
        lines.distinct(), get_location_ids(links), users, create_scratch_run(spark)
    )
    return rejected.select("seq", "file_name", "location_id", "owner_id", "reason")


def queue_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimal set of owner updates equivalent to applying the whole backlog."""
    lines, links, users = read_tables(spark, folder, *_INPUT_TABLES)
    return apply_backlog(
        lines, locations(links, "owner_id"), users, create_scratch_run(spark)
    )


def location_owner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's owner history, for tracing back-and-forth reassignments."""
    lines, links, users = read_tables(spark, folder, *_INPUT_TABLES)
    return build_owner_history(
        filter_well_formed_lines(lines, users), locations(links, "owner_id")
    )


def queue_off_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count queued writes per day, split by peak and off-peak hours."""
    return summarise_daily_load(read_table(spark, folder, "owner_queue"))
