"""Resolve the target owner of every location in every territory in a single query plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, lit, min_by, when

from turfworks.crm.accounts import COMMERCIAL
from turfworks.crm.territories import (
    BANKING,
    EDUCATION,
    GENERAL_REP,
    GOVERNMENT,
    LOCATION_OBJECT,
    TerritoryTables,
)
from turfworks.functions.text import contains_any, is_distinct_from
from turfworks.operators.joins import lookup_join
from turfworks.ownership.postal import join_territories

VerticalSkills = Mapping[str, int | None]

# Maps each vertical market to a skill code. None excludes a vertical from realignment, and
# unlisted verticals default to the general rep.
VERTICAL_SKILLS: VerticalSkills = {
    "Banking": BANKING,
    "Education": EDUCATION,
    "Government": GOVERNMENT,
    "Federal": None,
}

OWNER_COLUMNS = [
    "territory_id",
    "location_id",
    "skill_code",
    "old_owner_id",
    "new_owner_id",
]


def resolve_owners(
    links: DataFrame,
    tables: TerritoryTables,
    verticals: VerticalSkills = VERTICAL_SKILLS,
) -> DataFrame:
    """Return one row per territory and owned location in it, with ``OWNER_COLUMNS`` and a ``reason``.

    ``reason`` is null if an owner can be assigned. Otherwise it is 'not_commercial' (at least one of
    the pair's links is not commercial), 'barred_vertical' or 'no_skill_owner'.
    """
    return _resolve_matched_owners(
        _match_links_to_territories(links, tables), tables, verticals
    )


def get_target_owners(
    links: DataFrame,
    tables: TerritoryTables,
    verticals: VerticalSkills = VERTICAL_SKILLS,
) -> DataFrame:
    """Return the territory-location pairs that have a target owner, even if it is unchanged."""
    resolved = resolve_owners(links, tables, verticals)
    return resolved.filter(col("reason").isNull()).select(*OWNER_COLUMNS)


def get_blocked_locations(
    links: DataFrame,
    tables: TerritoryTables,
    verticals: VerticalSkills = VERTICAL_SKILLS,
) -> DataFrame:
    """Return unassignable territory-location pairs with the reason and total and non-commercial link counts."""
    link_counts = [
        count("*").alias("link_count"),
        count_if(~col("commercial")).alias("failing_count"),
    ]
    return (
        _resolve_matched_owners(
            _match_links_to_territories(links, tables).distinct(),
            tables,
            verticals,
            link_counts,
        )
        .filter(col("reason").isNotNull())
        .select("territory_id", "location_id", "reason", "link_count", "failing_count")
    )


def is_owner_changed() -> Column:
    """Return a null-safe predicate that is true when the new owner differs from the old one."""
    return is_distinct_from("old_owner_id", "new_owner_id")


def _match_links_to_territories(links: DataFrame, tables: TerritoryTables) -> DataFrame:
    links_with_owner = links.filter(
        col("location_id").isNotNull() & col("site.owner_id").isNotNull()
    )
    projected_links = links_with_owner.select(
        "link_id",
        "location_id",
        "postal_code",
        "site.vertical",
        col("site.owner_id").alias("old_owner_id"),
        contains_any("business_type", [COMMERCIAL]).alias("commercial"),
    )
    return join_territories(projected_links, tables).drop("postal_code")


def _resolve_matched_owners(
    matched_links: DataFrame,
    tables: TerritoryTables,
    verticals: VerticalSkills,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    territory_locations = matched_links.groupBy("territory_id", "location_id").agg(
        bool_and("commercial").alias("all_commercial"),
        min_by(_map_vertical_to_skill(col("vertical"), verticals), "link_id").alias(
            "skill_code"
        ),
        min_by("old_owner_id", "link_id").alias("old_owner_id"),
        *extra_aggregates,
    )
    skill_owners = tables.skill_owners(
        contains_any("skill_objects", [LOCATION_OBJECT], ignore_case=True)
    )
    reason = (
        when(~col("all_commercial"), "not_commercial")
        .when(col("skill_code").isNull(), "barred_vertical")
        .when(col("new_owner_id").isNull(), "no_skill_owner")
    )
    return (
        lookup_join(territory_locations, skill_owners, ["territory_id", "skill_code"])
        .withColumnRenamed("owner_id", "new_owner_id")
        .withColumn("reason", reason)
        .drop("all_commercial")
    )


def _map_vertical_to_skill(vertical: Column, verticals: VerticalSkills) -> Column:
    skill = lit(GENERAL_REP)
    for name, code in verticals.items():
        skill = when(vertical == name, code).otherwise(skill)
    return skill
