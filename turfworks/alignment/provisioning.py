"""Provision missing territories, using an existing territory in the same town as a template."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from turfworks.crm.territories import (
    LOCATION_TERRITORY,
    TerritoryTables,
    default_skill_columns,
)
from turfworks.functions.text import before_hyphen
from turfworks.operators.changes import apply_inserts
from turfworks.operators.joins import contains_join, lookup_join
from turfworks.operators.ordered import with_ordered_group_columns

# The business unit a template must have, the fields copied from it, and the region for new territories.
TEMPLATE_BUSINESS_UNIT = "Security"
COPIED_FIELDS = [
    "object_type",
    "district",
    "area_code",
    "area_name",
    "business_unit",
    "sales_channel",
    "country",
    "local_market_code",
    "local_market",
]
NEW_REGION = "NA"

# Generated ids start above this offset to avoid collisions with CRM-assigned ids in later exports.
GENERATED_ID_OFFSET = 10**15


def find_templates(towns: DataFrame, territories: DataFrame) -> DataFrame:
    """Add ``template_id`` to each ``town``: the lowest eligible territory id whose name contains the town code."""
    eligible = territories.filter(
        (col("business_unit") == TEMPLATE_BUSINESS_UNIT)
        & (col("object_type") == LOCATION_TERRITORY)
    ).select("territory_id", "territory_name")
    towns_with_code = towns.withColumn("town_code", before_hyphen("town"))
    templates = (
        contains_join(
            eligible,
            "territory_name",
            towns_with_code.select("town_code").distinct(),
            "town_code",
        )
        .groupBy("town_code")
        .agg(F.min("territory_id").alias("template_id"))
    )
    return lookup_join(towns_with_code, templates, "town_code").drop("town_code")


def copy_templates(towns: DataFrame, tables: TerritoryTables) -> DataFrame:
    """Build a new territory row, including ``template_id``, for each town that has a template.

    Each territory inherits its template's manager. Ids are assigned in name order, so they are deterministic.
    """
    ranked_towns = with_ordered_group_columns(
        towns.filter(col("template_id").isNotNull()), [], ["town"]
    )
    templates = tables.territories.withColumnRenamed("territory_id", "template_id")
    return lookup_join(ranked_towns, templates, "template_id", "inner").select(
        _allocate_territory_id(col("position"), tables).alias("territory_id"),
        col("town").alias("territory_name"),
        "template_id",
        "owner_id",
        *COPIED_FIELDS,
        lit(NEW_REGION).alias("global_region"),
    )


def insert_territories(
    new_territories: DataFrame, tables: TerritoryTables
) -> TerritoryTables:
    """Return the tables with the new territories inserted, each with all skills active and unassigned."""
    new_skills = new_territories.select(
        "territory_id", explode(tables.catalogue.all_skills()).alias("skill_code")
    ).withColumns(default_skill_columns())
    return replace(
        tables,
        territories=apply_inserts(
            tables.territories, new_territories, ["territory_id"]
        ),
        skills=apply_inserts(tables.skills, new_skills, ["territory_id", "skill_code"]),
    )


def _allocate_territory_id(position: Column, tables: TerritoryTables) -> Column:
    """Generate an id outside the range in use, including ids referenced only by orphaned mappings."""
    used_ids = tables.territories.select("territory_id").union(
        tables.mappings.select("territory_id")
    )
    bounds = used_ids.agg(F.min("territory_id"), F.max("territory_id")).first()
    min_id, max_id = (bound or 0 for bound in bounds)
    can_allocate_above = max_id < 2**62 or max_id < -min_id
    if can_allocate_above:
        return lit(max(max_id, GENERATED_ID_OFFSET)) + position + 1
    return lit(min_id) - position - 1
