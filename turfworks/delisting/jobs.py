"""Idempotent jobs that apply a delisting to a store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from turfworks.crm.accounts import (
    billing_accounts,
    reclassify_as_commercial,
    team_members,
)
from turfworks.crm.territories import TerritoryTables
from turfworks.delisting.scope import (
    Delisting,
    ended_memberships,
    get_national_billing_ids,
    get_affected_territory_ids,
)
from turfworks.operators.changes import apply_deletes, append_new_export_rows
from turfworks.operators.joins import lookup_join
from turfworks.ownership.jobs import realign
from turfworks.ownership.postal import with_territory_rep
from turfworks.ownership.realign import VERTICAL_SKILLS, VerticalSkills
from turfworks.plans.scratch import materialise
from turfworks.plans.shaping import run_concurrently
from turfworks.sources.store import Run


def delist(
    delisting: Delisting,
    links: DataFrame,
    users: DataFrame,
    tables: TerritoryTables,
    run: Run,
) -> DataFrame:
    """Update billing accounts and teams, and return the in-scope links with their territory reps."""
    scoped_links = delisting.scope(links).distinct()
    output_cols = [name for name in scoped_links.columns if name != "site_postal_code"]
    with_reps = with_territory_rep(scoped_links, "site_postal_code", tables)
    scope = run.write(
        "delisted_links", with_reps.select(*output_cols, "zip_match", "territory_rep")
    )
    run_concurrently(
        run.store.spark,
        lambda: reclassify_billing(scope, links, run),
        lambda: remove_from_teams(scope, delisting.manager_id, users, run),
    )
    return scope


def reclassify_billing(scope: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Reclassify in-scope national accounts as commercial, then write and return ``billing_accounts``.

    ``old_type`` preserves the type an account had when first stored. ``reclassified`` stays true
    once any delisting has set it.
    """
    exported = billing_accounts(links).select(
        "billing_id",
        col("business_type").alias("old_type"),
        "business_type",
        lit(False).alias("reclassified"),
    )
    current = append_new_export_rows(
        run.before("billing_accounts"), exported, ["billing_id"]
    )
    updated = (
        reclassify_as_commercial(
            current.withColumnRenamed("reclassified", "earlier"),
            get_national_billing_ids(scope),
        )
        .withColumn("reclassified", col("reclassified") | col("earlier"))
        .drop("earlier")
    )
    return run.write("billing_accounts", updated)


def remove_from_teams(
    scope: DataFrame, manager_id: str, users: DataFrame, run: Run
) -> DataFrame:
    """Remove the manager from in-scope account teams, then write and return ``team_members``.

    Deletes are logged in ``ended_memberships`` so that a later export cannot restore the rows.
    """
    keys = ["user_id", "account_id"]
    current = append_new_export_rows(
        run.before("team_members"), team_members(users), keys
    )
    if (previous_deletes := run.history_before("ended_memberships")) is not None:
        current = apply_deletes(current, previous_deletes, keys)
    manager_memberships = current.filter(col("user_id") == manager_id)
    deletes = lookup_join(
        manager_memberships, ended_memberships(scope, manager_id), keys, "left_semi"
    )
    return run.write(
        "team_members",
        apply_deletes(current, run.write("ended_memberships", deletes), keys),
    )


def realign_delisted(
    delisting: Delisting,
    links: DataFrame,
    tables: TerritoryTables,
    run: Run,
    queue_folder: str | None = None,
    verticals: VerticalSkills = VERTICAL_SKILLS,
) -> DataFrame:
    """Realign every affected territory, treating the delisted accounts as commercial."""
    scope = delisting.scope(links)
    affected_ids = materialise(get_affected_territory_ids(scope, tables))
    updated_links = reclassify_as_commercial(links, get_national_billing_ids(scope))
    return realign(
        updated_links, tables.only(affected_ids), run, queue_folder, verticals=verticals
    )
