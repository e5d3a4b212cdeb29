"""Profile and impact reports for assessing national accounts before delisting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, struct, when

from turfworks.crm.accounts import NATIONAL_ACCOUNT, team_members
from turfworks.functions.arrays import join_sorted
from turfworks.operators.joins import lookup_join

# The job title of users who manage national accounts.
MANAGER_TITLE = "National Account Manager"


def profile_accounts(links: DataFrame) -> DataFrame:
    """Return the counts, business types and owner with the most links for each national number."""
    national_links = _filter_national_links(links)
    counts = national_links.groupBy("national_number").agg(
        count_distinct("location_id").alias("location_count"),
        count_distinct("billing_id").alias("billing_count"),
    )
    owner_sort_key = when(
        col("owner_id").isNotNull(), struct(-col("links"), "owner_id")
    )
    link_stats = (
        national_links.groupBy("national_number", "site.owner_id")
        .agg(count_distinct("link_id").alias("links"))
        .groupBy("national_number")
        .agg(
            F.sum("links").alias("link_count"),
            F.min(owner_sort_key).owner_id.alias("main_owner_id"),
        )
    )
    business_types = national_links.groupBy("national_number").agg(
        join_sorted(collect_set("business_type"), "|").alias("business_types")
    )
    return (
        link_stats.join(counts, "national_number")
        .join(business_types, "national_number")
        .select(
            "national_number",
            "link_count",
            "location_count",
            "billing_count",
            "business_types",
            "main_owner_id",
        )
    )


def summarise_departure_impact(
    users: DataFrame, links: DataFrame, job_title: str = MANAGER_TITLE
) -> DataFrame:
    """Count the records affected by delisting each inactive manager's national accounts.

    Many managers may share one very large account. To avoid join fan-out, managers are joined to
    link counts pre-aggregated by national number instead of to the individual links.
    """
    managers = users.filter(~col("is_active") & (col("job_title") == job_title))
    numbers_by_account = (
        _filter_national_links(links).select("account_id", "national_number").distinct()
    )
    memberships = lookup_join(
        numbers_by_account, team_members(managers), "account_id", "inner"
    )
    numbers_by_manager = memberships.select("user_id", "national_number").distinct()

    link_counts = (
        _filter_national_links(links)
        .groupBy("national_number")
        .agg(count_distinct("link_id").alias("links"))
    )
    aggregates = [
        lookup_join(numbers_by_manager, link_counts, "national_number", "inner")
        .groupBy("user_id")
        .agg(count("*").alias("number_count"), F.sum("links").alias("link_count")),
        lookup_join(
            _count_accounts_by_billing_class(links),
            numbers_by_manager,
            "national_number",
            "inner",
        )
        .select("user_id", "class", "accounts")
        .distinct()
        .groupBy("user_id")
        .agg(F.sum("accounts").alias("billing_count")),
        memberships.groupBy("user_id").agg(
            count_distinct("account_id").alias("membership_count")
        ),
    ]
    summary = managers.select("user_id")
    for aggregate in aggregates:
        summary = summary.join(aggregate, "user_id", "left")
    return summary.fillna(0).withColumnRenamed("user_id", "manager_id")


def _count_accounts_by_billing_class(links: DataFrame) -> DataFrame:
    """Pre-aggregate national billing accounts into ``(national_number, class, accounts)`` counts.

    Accounts with the same national numbers form an equivalence class: any scope includes all or
    none of them. The minimum and maximum number uniquely identify a class with up to two numbers;
    an account with more gets its own class.
    """
    billing_numbers = (
        _filter_national_links(links)
        .filter(
            (col("business_type") == NATIONAL_ACCOUNT) & col("billing_id").isNotNull()
        )
        .select("billing_id", "national_number")
        .distinct()
    )
    class_keys = billing_numbers.groupBy("billing_id").agg(
        _billing_class_key().alias("class")
    )
    return (
        lookup_join(billing_numbers, class_keys, "billing_id", "inner")
        .groupBy("national_number", "class")
        .agg(count("*").alias("accounts"))
    )


def _billing_class_key() -> Column:
    return struct(
        F.min("national_number").alias("smallest"),
        F.max("national_number").alias("greatest"),
        when(count("*") > 2, col("billing_id")).alias("only_member"),
    )


def _filter_national_links(links: DataFrame) -> DataFrame:
    return links.filter(col("national_number").isNotNull())
