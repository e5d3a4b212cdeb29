"""Validate skill requests and apply them to skills and managers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    max_by,
    min_by,
    when,
)

from turfworks.alignment.requests import SKILL_HEADERS, is_skill_request
from turfworks.alignment.selectors import expand_selectors
from turfworks.crm.territories import TerritoryTables, default_skill_columns
from turfworks.functions.text import is_distinct_from
from turfworks.operators.joins import lookup_join, with_membership_flag


def validate_skill_requests(
    rows: DataFrame, tables: TerritoryTables, users: DataFrame
) -> DataFrame:
    """Return one row per skill request, with its ``territory_id``, ``skill_codes`` and validation ``outcome``."""
    requests = rows.filter(is_skill_request()).select("seq", *SKILL_HEADERS)
    resolved = lookup_join(requests, tables.ids_by_name("territory"), "territory")
    resolved = with_membership_flag(
        resolved, "employee_add", users.select("user_id"), "is_user"
    )
    outcome = (
        when(col("territory_id").isNull(), "unknown_territory")
        .when(~col("is_user"), "unknown_employee")
        .when(col("selector_kind") == "invalid", "bad_selector")
        .when(col("selector_kind") == "manager", "manager_change")
        .otherwise("skill_change")
    )
    return expand_selectors(resolved, tables.catalogue).select(
        *requests.columns, "territory_id", "skill_codes", outcome.alias("outcome")
    )


def is_accepted() -> Column:
    """Return whether a request passed validation."""
    return col("outcome").isin("skill_change", "manager_change")


def assign_skills(validated: DataFrame, tables: TerritoryTables) -> DataFrame:
    """Return the skill table with the requests upserted and a ``change_kind`` of added, reassigned or kept.

    If applied sequentially, a territory's first request would backfill its missing skills and each later
    one would overwrite the codes it selects. Each skill therefore depends on only two requests, found in
    a single aggregation: the territory's first request and the latest one that selects the code.
    """
    seq_if_selected = when(array_contains("skill_codes", col("skill_code")), col("seq"))
    requested_skills = (
        validated.filter(col("outcome") == "skill_change")
        .withColumn("skill_code", explode(tables.catalogue.all_skills()))
        .groupBy("territory_id", "skill_code")
        .agg(
            min_by("employee_add", "seq").alias("first_employee"),
            max_by("employee_add", seq_if_selected).alias("chosen_employee"),
        )
    )
    current_skills = tables.current_skills()
    is_new = col("entry_no").isNull()
    new_owner = coalesce(
        "chosen_employee", when(is_new, col("first_employee")), "owner_id"
    )
    change_kind = (
        when(is_new, "added")
        .when(is_distinct_from(new_owner, "owner_id"), "reassigned")
        .otherwise("kept")
    )
    defaults = {
        name: when(is_new, value).otherwise(col(name))
        for name, value in default_skill_columns().items()
    }
    return (
        current_skills.join(requested_skills, ["territory_id", "skill_code"], "full")
        .withColumns({**defaults, "owner_id": new_owner, "change_kind": change_kind})
        .select(*current_skills.columns, "change_kind")
    )


def get_latest_manager_changes(validated: DataFrame) -> DataFrame:
    """Return ``(territory_id, owner_id, request_seq)`` from each territory's latest manager request."""
    return (
        validated.filter(col("outcome") == "manager_change")
        .groupBy("territory_id")
        .agg(
            max_by("employee_add", "seq").alias("owner_id"),
            F.max("seq").alias("request_seq"),
        )
    )
