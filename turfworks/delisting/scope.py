"""Select the links, billing accounts, team memberships and territories affected by a delisting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from turfworks.crm.accounts import NATIONAL_ACCOUNT
from turfworks.crm.territories import TerritoryTables
from turfworks.functions.text import before_hyphen, contains_any
from turfworks.operators.joins import lookup_join


@dataclass(frozen=True)
class Delisting:
    """Delisting criteria: the account's national numbers, its manager and the manager's site names."""

    national_numbers: Sequence[str]
    manager_id: str
    site_names: Sequence[str] = ()

    def scope(self, links: DataFrame) -> DataFrame:
        """Return links with a listed national number, or a manager-owned site matching a listed name."""
        matches_site_name = contains_any(
            "site.site_name", self.site_names, ignore_case=True
        )
        scoped_links = links.filter(
            col("national_number").isin(list(self.national_numbers))
            | ((col("site.owner_id") == self.manager_id) & matches_site_name)
        )
        return scoped_links.select(
            "link_id",
            "account_id",
            "billing_id",
            "location_id",
            "business_type",
            col("site.postal_code").alias("site_postal_code"),
        )


def get_national_billing_ids(scope: DataFrame) -> DataFrame:
    """Return the billing ids to reclassify: those with the national business type on an in-scope link."""
    is_national = (col("business_type") == NATIONAL_ACCOUNT) & col(
        "billing_id"
    ).isNotNull()
    return scope.filter(is_national).select("billing_id").distinct()


def ended_memberships(scope: DataFrame, manager_id: str) -> DataFrame:
    """Return the manager's ``(user_id, account_id)`` membership key for each account in scope."""
    return scope.select(lit(manager_id).alias("user_id"), "account_id").distinct()


def get_affected_territory_ids(scope: DataFrame, tables: TerritoryTables) -> DataFrame:
    """Return the ids of the territories mapped to the zip of any site in scope."""
    zips = scope.select(
        before_hyphen("site_postal_code").alias("postal_code")
    ).distinct()
    matched_mappings = lookup_join(
        tables.location_mappings(), zips, "postal_code", "left_semi"
    )
    return matched_mappings.select("territory_id").distinct()
