"""Data quality reports for checking request sheets before they are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    max_by,
    size,
)

from turfworks.alignment.requests import split_requests
from turfworks.alignment.zips import zip_requests
from turfworks.functions.arrays import join_sorted


def find_conflicting_zips(rows: DataFrame) -> DataFrame:
    """Return the zips requested for more than one territory, with ``final_town`` from the latest request."""
    return (
        zip_requests(rows)
        .groupBy("padded_zip")
        .agg(
            count("*").alias("request_count"),
            collect_set("town").alias("rivals"),
            max_by("town", "seq").alias("final_town"),
        )
        .filter(size("rivals") > 1)
        .select(
            "padded_zip",
            "request_count",
            size("rivals").cast("long").alias("town_count"),
            join_sorted("rivals", "|").alias("towns"),
            "final_town",
        )
    )


def find_unknown_territory_names(rows: DataFrame, territories: DataFrame) -> DataFrame:
    """Return the requested territory names that match no territory, with request counts for each."""
    request_kind = col("request_kind")
    return (
        split_requests(rows)
        .groupBy(coalesce("territory", "town").alias("territory_name"))
        .agg(
            count_if(request_kind == "skill").alias("skill_requests"),
            count_if(request_kind == "zip").alias("zip_requests"),
            F.min("seq").alias("first_seq"),
        )
        .join(
            territories.select("territory_name").distinct(),
            "territory_name",
            "left_anti",
        )
    )
