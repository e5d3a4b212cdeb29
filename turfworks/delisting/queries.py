"""Delisting queries over a folder of exported tables. Jobs run against a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.crm.territories import TerritoryTables
from turfworks.delisting import jobs, reports
from turfworks.delisting.scope import Delisting
from turfworks.sources.store import create_scratch_run
from turfworks.sources.tables import read_table, read_tables

# Default delisting previewed by these queries.
EXAMPLE = Delisting(
    national_numbers=("N0000001", "N0000002"),
    manager_id="U000000001",
    site_names=("Brindlemart", "Quorvane"),
)


def national_account_delisting(
    spark: SparkSession, folder: str, delisting: Delisting = EXAMPLE
) -> DataFrame:
    """Return the links in a delisting's scope, each with its site's territory rep."""
    links, users = read_tables(spark, folder, "account_links", "crm_users")
    tables = TerritoryTables.read(spark, folder)
    return jobs.delist(delisting, links, users, tables, create_scratch_run(spark))


def delist_billing_reclassify(
    spark: SparkSession, folder: str, delisting: Delisting = EXAMPLE
) -> DataFrame:
    """Return the billing table with the delisted accounts reclassified as commercial."""
    links = read_table(spark, folder, "account_links")
    billing = jobs.reclassify_billing(
        delisting.scope(links), links, create_scratch_run(spark)
    )
    return billing.withColumnRenamed("business_type", "new_type")


def delist_team_removal(
    spark: SparkSession, folder: str, delisting: Delisting = EXAMPLE
) -> DataFrame:
    """Return the team memberships left after removing the manager from the delisted accounts."""
    links, users = read_tables(spark, folder, "account_links", "crm_users")
    scope = delisting.scope(links)
    return jobs.remove_from_teams(
        scope, delisting.manager_id, users, create_scratch_run(spark)
    )


def delist_realign(
    spark: SparkSession, folder: str, delisting: Delisting = EXAMPLE
) -> DataFrame:
    """Return the owner changes needed to realign the territories affected by a delisting."""
    links = read_table(spark, folder, "account_links")
    tables = TerritoryTables.read(spark, folder)
    return jobs.realign_delisted(delisting, links, tables, create_scratch_run(spark))


def delist_departed_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the delisting impact for each inactive national account manager."""
    return reports.summarise_departure_impact(
        *read_tables(spark, folder, "crm_users", "account_links")
    )


def national_account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each national account's size, business types and main owner."""
    return reports.profile_accounts(read_table(spark, folder, "account_links"))
