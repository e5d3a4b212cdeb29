"""Flatten locations, billing accounts and account teams from the nested CRM export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    struct,
    when,
)

from turfworks.operators.groups import first_per_key
from turfworks.operators.joins import lookup_join, with_membership_flag
from turfworks.sources.store import TableStore

# Business types of billing accounts.
COMMERCIAL = "Commercial"
NATIONAL_ACCOUNT = "National Account"


def locations(links: DataFrame, *site_fields: str) -> DataFrame:
    """Return one row per location, with the given site fields from its first link."""
    sites = _filter_links_with_location(links).select(
        "location_id", "link_id", *(f"site.{f}" for f in site_fields)
    )
    return first_per_key(sites, ["location_id"], ["link_id"]).drop("link_id")


def get_location_ids(links: DataFrame) -> DataFrame:
    """Return the distinct non-null location ids."""
    return _filter_links_with_location(links).select("location_id").distinct()


def build_location_table(links: DataFrame) -> DataFrame:
    """Return each location's first site record with its distinct link and owner counts."""
    counts = (
        _filter_links_with_location(links)
        .groupBy("location_id", "site.owner_id")
        .agg(count_distinct("link_id").alias("links"))
        .groupBy("location_id")
        .agg(F.sum("links").alias("link_count"), count("owner_id").alias("owner_count"))
    )
    return locations(links, *links.schema["site"].dataType.names).join(
        counts, "location_id"
    )


def billing_accounts(links: DataFrame) -> DataFrame:
    """Return ``(billing_id, business_type)``, taking the type from each account's first link."""
    billing_links = links.dropna(subset="billing_id").select(
        "billing_id", "link_id", "business_type"
    )
    return first_per_key(billing_links, ["billing_id"], ["link_id"]).drop("link_id")


def update_link_owners(links: DataFrame, owners: DataFrame) -> DataFrame:
    """Apply the ``(location_id, owner_id)`` updates in ``owners`` to the links' site records."""
    updates = owners.select("location_id", col("owner_id").alias("new_owner_id"))
    fields = {name: col("site")[name] for name in links.schema["site"].dataType.names}
    fields["owner_id"] = coalesce("new_owner_id", fields["owner_id"])
    site = struct(*(value.alias(name) for name, value in fields.items()))
    return (
        lookup_join(links, updates, "location_id")
        .withColumn("site", site)
        .drop("new_owner_id")
    )


def reclassify_as_commercial(df: DataFrame, billing_ids: DataFrame) -> DataFrame:
    """Set rows matching ``billing_ids`` (must be distinct) to commercial and flag them ``reclassified``."""
    flagged = with_membership_flag(df, "billing_id", billing_ids, "reclassified")
    new_type = when(col("reclassified"), COMMERCIAL).otherwise(col("business_type"))
    return flagged.withColumn("business_type", new_type)


def get_current_links(links: DataFrame, store: TableStore) -> DataFrame:
    """Return the exported links updated with the owner changes and delistings in the store."""
    stored_locations = store.latest("locations")
    stored_billing = store.latest("billing_accounts")
    if stored_locations is not None and "last_seq" in stored_locations.columns:
        links = update_link_owners(
            links, stored_locations.filter(col("last_seq").isNotNull())
        )
    if stored_billing is not None:
        delisted_ids = stored_billing.filter("reclassified").select("billing_id")
        links = reclassify_as_commercial(links, delisted_ids).drop("reclassified")
    return links


def team_members(users: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, account_id)`` account team memberships."""
    account_id = explode(array_distinct("team_accounts")).alias("account_id")
    return users.select("user_id", account_id).filter(col("account_id").isNotNull())


def _filter_links_with_location(links: DataFrame) -> DataFrame:
    return links.filter(col("location_id").isNotNull())
