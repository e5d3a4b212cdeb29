"""Checks to run before a realignment is queued."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    max_by,
    posexplode,
    size,
)

from turfworks.crm.territories import (
    BANKING,
    EDUCATION,
    GENERAL_REP,
    GOVERNMENT,
    SkillCatalogue,
)
from turfworks.functions.arrays import last_where, join_sorted
from turfworks.functions.text import is_distinct_from


def summarise_skill_coverage(
    territories: DataFrame, catalogue: SkillCatalogue = SkillCatalogue()
) -> DataFrame:
    """Return each exported territory's location skill owners and missing or unowned skills, without a shuffle."""

    def get_skill_entry(code: Column | int) -> Column:
        return last_where("skills", lambda skill: skill.skill_code == code)

    skill_codes = catalogue.all_skills()
    missing_codes = array_except(skill_codes, coalesce("skills.skill_code", array()))
    codes_without_owner = F.filter(
        skill_codes, lambda code: get_skill_entry(code).owner_id.isNull()
    )
    return territories.select(
        "territory_id",
        get_skill_entry(BANKING).owner_id.alias("banking_owner"),
        get_skill_entry(EDUCATION).owner_id.alias("education_owner"),
        get_skill_entry(GOVERNMENT).owner_id.alias("government_owner"),
        get_skill_entry(GENERAL_REP).owner_id.alias("rep_owner"),
        join_sorted(missing_codes, ",").alias("missing_codes"),
        join_sorted(array_except(codes_without_owner, missing_codes), ",").alias(
            "unowned_codes"
        ),
    )


def find_contested_locations(target_owners: DataFrame) -> DataFrame:
    """Return locations with conflicting target owners across territories."""
    return (
        target_owners.groupBy("location_id")
        .agg(
            count("*").alias("territory_count"),
            collect_set("new_owner_id").alias("rivals"),
        )
        .filter(size("rivals") > 1)
        .select(
            "location_id",
            "territory_count",
            size("rivals").cast("long").alias("owner_count"),
            join_sorted("rivals", ",").alias("owners"),
        )
    )


def compute_workload_shift(locations: DataFrame, target_owners: DataFrame) -> DataFrame:
    """Count each owner's locations before and after applying the target owners, with gains and losses."""
    final_owners = target_owners.groupBy("location_id").agg(
        max_by("new_owner_id", "territory_id").alias("new_owner_id")
    )
    old_owner = col("owner_id")
    new_owner = coalesce("new_owner_id", "owner_id")
    assignments = locations.join(final_owners, "location_id", "left").select(
        is_distinct_from(old_owner, new_owner).alias("moved"),
        posexplode(array(old_owner, new_owner)).alias("side", "owner_id"),
    )
    is_before = col("side") == 0
    is_after = col("side") == 1
    return (
        assignments.filter(col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            count_if(is_before).alias("locations_before"),
            count_if(is_after).alias("locations_after"),
            count_if(is_after & col("moved")).alias("gained"),
            count_if(is_before & col("moved")).alias("lost"),
        )
    )
