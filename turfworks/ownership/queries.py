"""Ownership queries over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.crm.accounts import build_location_table, locations, update_link_owners
from turfworks.crm.territories import SkillCatalogue, TerritoryTables
from turfworks.owner_queue.changes import compact_lines, filter_well_formed_lines
from turfworks.ownership import postal, reports
from turfworks.ownership.jobs import realign, reload_owners
from turfworks.ownership.realign import (
    get_blocked_locations,
    is_owner_changed,
    get_target_owners,
)
from turfworks.plans.scratch import create_scratch_folder
from turfworks.sources.store import create_scratch_run
from turfworks.sources.tables import read_table, read_tables


def realign_changed_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return commercial locations whose owner differs from the territory's rep for their vertical."""
    return realign(
        *_read_inputs(spark, folder),
        create_scratch_run(spark),
        create_scratch_folder(spark, "queue")
    )


def realign_all_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target owner of every eligible location, changed or not, for a full reload."""
    return realign(
        *_read_inputs(spark, folder), create_scratch_run(spark), changed_only=False
    )


def realign_and_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a full realignment through the queue and return each location's old and new owner."""
    queue_folder = create_scratch_folder(spark, "queue")
    return reload_owners(
        *_read_inputs(spark, folder), create_scratch_run(spark), queue_folder
    )


def realign_after_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the owner changes that would still be needed after applying the queue's backlog."""
    links, tables = _read_inputs(spark, folder)
    lines, users = read_tables(spark, folder, "owner_queue", "crm_users")
    latest_lines = compact_lines(filter_well_formed_lines(lines, users))
    return get_target_owners(update_link_owners(links, latest_lines), tables).filter(
        is_owner_changed()
    )


def realign_blocked_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return locations in a territory that realignment cannot assign an owner to, with the reason."""
    return get_blocked_locations(*_read_inputs(spark, folder))


def contested_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return locations that overlapping territories would assign to different owners."""
    return reports.find_contested_locations(
        get_target_owners(*_read_inputs(spark, folder))
    )


def owner_workload_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the locations each rep owns, gains and loses in a full realignment."""
    links, tables = _read_inputs(spark, folder)
    return reports.compute_workload_shift(
        locations(links, "owner_id"), get_target_owners(links, tables)
    )


def location_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flat location table from the site records nested in account links."""
    links = read_table(spark, folder, "account_links")
    return create_scratch_run(spark).write("locations", build_location_table(links))


def location_territory_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each location's territory and general rep by the location's own zip."""
    links, tables = _read_inputs(spark, folder)
    locations_with_rep = postal.with_territory_rep(
        locations(links, "postal_code"), "postal_code", tables
    )
    return locations_with_rep.select(
        "location_id", "zip_match", "territory_id", "territory_rep"
    )


def link_territory_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each account link to every mapped zip contained in its postal code."""
    return postal.match_mappings(
        *read_tables(spark, folder, "account_links", "postal_mappings")
    )


def unmapped_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postal codes on account links that match no territory."""
    return postal.find_unmapped_postal_codes(*_read_inputs(spark, folder))


def territory_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cheaply estimate the number of distinct locations and accounts in each territory's zips."""
    return postal.estimate_reach(*_read_inputs(spark, folder))


def territory_skill_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's location skill owners and its missing or unowned skills."""
    return reports.summarise_skill_coverage(
        read_table(spark, folder, "territories"), SkillCatalogue.read(spark, folder)
    )


def _read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, TerritoryTables]:
    return read_table(spark, folder, "account_links"), TerritoryTables.read(
        spark, folder
    )
