"""Match account links and locations to territories by postal code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, max_by

from turfworks.crm.territories import GENERAL_REP, TerritoryTables
from turfworks.functions.sketches import approx_distinct_in, sketch_agg
from turfworks.functions.text import before_hyphen
from turfworks.operators.joins import contains_join, lookup_join


def match_mappings(links: DataFrame, mappings: DataFrame) -> DataFrame:
    """Join each link to every mapping whose code is a substring of the link's free-form postal code."""
    mapping_codes = mappings.select(
        "mapping_id", col("postal_code").alias("matched_code"), "territory_id"
    )
    link_codes = links.select("link_id", "postal_code").distinct()
    return contains_join(
        link_codes, "postal_code", mapping_codes, "matched_code"
    ).select("link_id", *mapping_codes.columns)


def join_territories(df: DataFrame, tables: TerritoryTables) -> DataFrame:
    """Join each row to the ``territory_id`` of every territory zip contained in its ``postal_code``."""
    return contains_join(
        df, "postal_code", _get_territory_zips(tables).distinct(), "zip"
    ).drop("zip")


def find_unmapped_postal_codes(links: DataFrame, tables: TerritoryTables) -> DataFrame:
    """Return postal codes that match no territory, with counts of the affected links and locations."""
    links_with_code = links.filter(col("postal_code").isNotNull())
    zips = _get_territory_zips(tables).select("zip").distinct()
    matched_codes = contains_join(
        links_with_code.select("postal_code").distinct(), "postal_code", zips, "zip"
    )
    return (
        lookup_join(links_with_code, matched_codes, "postal_code", "left_anti")
        .groupBy("postal_code")
        .agg(
            count_distinct("link_id").alias("link_count"),
            count_distinct("location_id").alias("location_count"),
        )
    )


def estimate_reach(links: DataFrame, tables: TerritoryTables) -> DataFrame:
    """Estimate the number of distinct locations and accounts in each territory.

    Links are pre-aggregated into sketches per zip, so only sketches are shuffled and links are not
    duplicated for every territory that shares a zip.
    """
    zips = _get_territory_zips(tables)
    projected_links = links.select("postal_code", "location_id", "account_id")
    zip_sketches = (
        contains_join(
            projected_links, "postal_code", zips.select("zip").distinct(), "zip"
        )
        .groupBy("zip")
        .agg(
            sketch_agg("location_id").alias("locations"),
            sketch_agg("account_id").alias("accounts"),
        )
    )
    return (
        lookup_join(zips, zip_sketches, "zip", "inner")
        .groupBy("territory_id")
        .agg(
            approx_distinct_in("locations").alias("approx_locations"),
            approx_distinct_in("accounts").alias("approx_accounts"),
        )
    )


def with_territory_rep(
    df: DataFrame, postal_code_column: str, tables: TerritoryTables
) -> DataFrame:
    """Add ``zip_match`` (the code without its ZIP+4 suffix), ``territory_id`` and ``territory_rep``.

    Unlike realignment, this requires an exact zip match and uses only the latest mapping for each zip.
    """
    reps = tables.skill_owners(col("skill_code") == GENERAL_REP).select(
        "territory_id", col("owner_id").alias("territory_rep")
    )
    zips = (
        tables.location_mappings()
        .groupBy(col("postal_code").alias("zip_match"))
        .agg(max_by("territory_id", "mapping_id").alias("territory_id"))
    )
    with_join_key = df.withColumn("zip_match", before_hyphen(postal_code_column))
    return lookup_join(
        with_join_key, lookup_join(zips, reps, "territory_id"), "zip_match"
    )


def _get_territory_zips(tables: TerritoryTables) -> DataFrame:
    return tables.live_mappings().select(
        col("postal_code").alias("zip"), "territory_id"
    )
