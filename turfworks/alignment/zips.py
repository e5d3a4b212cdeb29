"""Compute postal mapping changes from zip requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from turfworks.alignment.provisioning import find_templates
from turfworks.alignment.requests import is_zip_request
from turfworks.crm.territories import TerritoryTables
from turfworks.functions.codes import padded_zip
from turfworks.functions.text import is_distinct_from
from turfworks.operators.groups import last_per_key
from turfworks.operators.joins import lookup_join
from turfworks.plans.scratch import materialise

# Mappings of this business unit are never moved by a request.
EXCLUDED_BUSINESS_UNIT = "Fire"

REJECTED_OUTCOMES = ["unmapped", "no_template"]


def zip_requests(rows: DataFrame) -> DataFrame:
    """Return ``(seq, padded_zip, town)`` for each zip request; ``town`` is the target territory name."""
    return rows.filter(is_zip_request()).select(
        "seq", padded_zip("zip").alias("padded_zip"), "town"
    )


@dataclass(frozen=True)
class ZipPlan:
    """Zip requests matched to their postal mappings. Only the latest request for each zip is applied.

    ``addressed`` has one row per matched mapping, with its current ``territory_name``, the requested
    ``town`` and that territory's ``target_id``. ``missing_towns`` has the requested territories that
    do not exist, with their ``template_id`` where one was found.
    """

    requests: DataFrame
    addressed: DataFrame
    missing_towns: DataFrame

    @classmethod
    def make(cls, rows: DataFrame, tables: TerritoryTables) -> "ZipPlan":
        """Build a plan by matching the zip requests in ``rows`` against ``tables``."""
        requests = zip_requests(rows)
        targets = tables.ids_by_name("town").withColumnRenamed(
            "territory_id", "target_id"
        )
        latest_requests = lookup_join(
            last_per_key(requests, ["padded_zip"], ["seq"]), targets, "town"
        )
        eligible_mappings = (
            tables.location_mappings()
            .filter(is_distinct_from("business_unit", lit(EXCLUDED_BUSINESS_UNIT)))
            .select(
                "mapping_id", col("postal_code").alias("padded_zip"), "territory_name"
            )
        )
        matched_mappings = materialise(
            lookup_join(eligible_mappings, latest_requests, "padded_zip", "inner")
        )
        missing_towns = (
            matched_mappings.filter(col("target_id").isNull()).select("town").distinct()
        )
        return cls(
            requests,
            matched_mappings,
            materialise(find_templates(missing_towns, tables.territories)),
        )

    def moves(self, new_territories: DataFrame) -> DataFrame:
        """Return the mappings that change territory, with the new ``territory_id`` and old territory name."""
        new_ids = new_territories.select(
            col("territory_name").alias("town"), "territory_id"
        )
        return (
            lookup_join(
                self.addressed.filter(col("territory_name") != col("town")),
                new_ids,
                "town",
            )
            .select(
                "mapping_id",
                coalesce("target_id", "territory_id").alias("territory_id"),
                col("territory_name").alias("old_territory_name"),
            )
            .filter(col("territory_id").isNotNull())
        )

    def outcomes(self) -> DataFrame:
        """Return every request with its ``outcome`` and the number of mappings it moves (``moved_count``)."""
        latest_seqs = self.requests.groupBy("padded_zip").agg(
            F.max("seq").alias("last_seq")
        )
        mismatch_counts = self.addressed.groupBy("padded_zip").agg(
            count_if(col("territory_name") != col("town")).alias("misplaced")
        )
        no_template_flags = self.missing_towns.select(
            "town", col("template_id").isNull().alias("hopeless")
        )
        joined = lookup_join(
            self.requests,
            latest_seqs.join(mismatch_counts, "padded_zip", "left"),
            "padded_zip",
        )
        outcome = (
            when(col("seq") < col("last_seq"), "superseded")
            .when(col("misplaced").isNull(), "unmapped")
            .when(col("misplaced") == 0, "unchanged")
            .when(col("hopeless"), "no_template")
            .otherwise("moved")
        )
        return lookup_join(joined, no_template_flags, "town").select(
            *self.requests.columns,
            outcome.alias("outcome"),
            when(outcome == "moved", col("misplaced"))
            .otherwise(0)
            .alias("moved_count"),
        )
