"""Validate record values against the allowed values of each system's picklist fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, when

from turfworks.migration.mapping import explode_fields_by_side
from turfworks.migration.records import is_source, parse_records
from turfworks.operators.joins import broadcast_if_small, lookup_join
from turfworks.plans.shaping import spread

_OBJECT_KEY = ["crm_side", "object_name"]
_FIELD_KEY = [*_OBJECT_KEY, "field_name"]
_VALUE_KEY = [*_FIELD_KEY, "field_value"]


def derive_allowed_values(checked_mappings: DataFrame) -> DataFrame:
    """Derive allowed values from comparable mappings' rules: old values for the source, new for the target."""
    values = when(is_source(), col("picklist.old_value")).otherwise(
        col("picklist.new_value")
    )
    return (
        explode_fields_by_side(checked_mappings.filter("comparable"))
        .select(*_OBJECT_KEY, "field", explode(values))
        .toDF(*_VALUE_KEY)
    )


def parse_restricted_records(
    records: DataFrame, allowed_values: DataFrame
) -> DataFrame:
    """Parse records only for objects that have allowed values defined."""
    objects = broadcast_if_small(allowed_values.select(*_OBJECT_KEY).distinct())
    return parse_records(
        lookup_join(spread(records), objects, _OBJECT_KEY, "left_semi")
    )


def count_allowed_values(parsed: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Return each field's allowed and observed values, with an ``allowed`` flag and ``record_count``.

    ``allowed_values`` has columns ``crm_side``, ``object_name``, ``field_name`` and ``field_value``, and
    may contain duplicates. Nulls, empty strings and fields with no allowed values are excluded.
    """
    declared_values = _drop_blank_values(allowed_values)
    restricted_fields = broadcast_if_small(
        declared_values.select(*_FIELD_KEY).distinct()
    )
    observed_values = _drop_blank_values(
        parsed.select(*_OBJECT_KEY, explode("fields")).toDF(*_VALUE_KEY)
    )
    return (
        lookup_join(observed_values, restricted_fields, _FIELD_KEY, "left_semi")
        .withColumn("held", lit(True))
        .unionByName(declared_values.withColumn("held", lit(False)))
        .groupBy(*_VALUE_KEY)
        .agg(
            bool_or(~col("held")).alias("allowed"),
            count_if("held").alias("record_count"),
        )
    )


def _drop_blank_values(values: DataFrame) -> DataFrame:
    return values.select(*_VALUE_KEY).dropna().filter(col("field_value") != "")
