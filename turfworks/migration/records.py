"""Parse and profile source and target CRM records, independently of the field mapping."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    when,
)

from turfworks.functions.arrays import bind, last_where
from turfworks.functions.json import object_members, object_values
from turfworks.functions.numbers import is_decimal
from turfworks.functions.sketches import approx_distinct
from turfworks.operators.joins import lookup_join
from turfworks.plans.shaping import spread, with_column_once

# Loads up to this UTC timestamp were trial runs; the production migration came after it.
DEFAULT_CUTOFF = datetime(2019, 6, 12)

# The payload key that holds the CRM's own record metadata.
ENVELOPE_KEY = "attributes"

_JSON_TYPES = ["array", "boolean", "number", "object", "string"]
_FIELD_KEY = ["crm_side", "object_name", "field_name"]


def is_source() -> Column:
    """Return whether a record belongs to the source system."""
    return col("crm_side") == "source"


def is_loaded_after(cutoff: datetime = DEFAULT_CUTOFF) -> Column:
    """Return whether a record was loaded into the target system strictly after the cutoff."""
    if cutoff.tzinfo:
        cutoff = cutoff.astimezone(UTC).replace(tzinfo=None)
    is_after_cutoff = col("loaded_at") > lit(cutoff.isoformat()).cast("timestamp_ntz")
    return (col("crm_side") == "target") & is_after_cutoff


def parse_records(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` map and a ``readable`` flag. ``payload`` is set to null unless parsing fails."""
    return (
        with_column_once(records_df, "fields", object_values(col("payload")))
        .withColumn("readable", col("fields").isNotNull())
        .withColumn("payload", when(~is_readable(), col("payload")))
    )


def is_readable() -> Column:
    """Return whether a parsed or flattened record's payload was a valid JSON object."""
    return col("readable")


def flatten_records(
    records_df: DataFrame, column_specs: Mapping[str, tuple[Sequence[str], str]]
) -> DataFrame:
    """Add a ``readable`` flag and typed columns, each defined by a JSON key path and a SQL type.

    A missing value or a failed cast produces a null in that column only.
    """

    def extract_value(members: Column, path: Sequence[str]) -> Column:
        member = last_where(members, lambda entry: entry["name"] == path[0])
        if len(path) == 1:
            return member.value
        nested_object = when(member.kind == "object", member.value)
        return extract_value(bind(nested_object, object_members), path[1:])

    members = col("members")
    columns = {
        name: _strict_cast(extract_value(members, path), dtype)
        for name, (path, dtype) in column_specs.items()
    }
    return (
        with_column_once(spread(records_df), "members", object_members(col("payload")))
        .withColumns({"readable": members.isNotNull(), **columns})
        .drop("members")
    )


def describe_fields(records_df: DataFrame) -> DataFrame:
    """Return the record count, non-null count and observed JSON types per system, object and field."""
    observed_types = [
        when(bool_or(col("kind") == json_type), json_type) for json_type in _JSON_TYPES
    ]
    return (
        _explode_fields(records_df)
        .groupBy(*_FIELD_KEY)
        .agg(
            count("*").alias("record_count"),
            count("kind").alias("filled_count"),
            concat_ws(",", *observed_types).alias("json_types"),
        )
    )


def estimate_distinct_values(records_df: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of non-empty values per system, object and field."""
    value = when(col("value") != "", col("value"))
    return (
        _explode_fields(records_df)
        .groupBy(*_FIELD_KEY)
        .agg(
            count(value).alias("value_count"),
            approx_distinct(value).alias("approx_distinct"),
        )
    )


def find_coverage_issues(
    records_df: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return source records not migrated exactly once, and target records with no matching source record."""
    join_keys = ["object_name", "legacy_id"]
    source_df = records_df.filter(is_source()).select(
        "object_name", col("record_id").alias("legacy_id")
    )
    target_df = records_df.filter(is_loaded_after(cutoff)).select(
        "record_id", *join_keys
    )
    copy_count = coalesce("count", lit(0))
    source_issues_df = (
        source_df.join(target_df.groupBy(*join_keys).count(), join_keys, "left")
        .filter(copy_count != 1)
        .select(
            col("legacy_id").alias("record_id"),
            "object_name",
            when(copy_count == 0, "not_migrated")
            .otherwise("duplicated")
            .alias("finding"),
            copy_count.alias("copy_count"),
        )
    )
    target_issues_df = lookup_join(target_df, source_df, join_keys, "left_anti").select(
        "record_id",
        "object_name",
        when(col("legacy_id").isNull(), "no_legacy_id")
        .otherwise("orphan")
        .alias("finding"),
    )
    return source_issues_df.unionByName(target_issues_df, allowMissingColumns=True)


def _explode_fields(records_df: DataFrame) -> DataFrame:
    members = inline(object_members(col("payload"))).alias(
        "field_name", "kind", "value"
    )
    fields_df = spread(records_df).select("crm_side", "object_name", members)
    return fields_df.filter(col("field_name") != ENVELOPE_KEY)


def _strict_cast(value: Column, sql_type: str) -> Column:
    """Validate the format before casting, as Spark would read 'yes' as true and '2019' as a date."""

    def cast_if_valid(text: Column) -> Column:
        is_valid = {
            "string": lit(True),
            "boolean": text.isin("true", "false"),
            "date": text.rlike(r"\A\d{4}-\d\d-\d\d\z"),
            "timestamp": text.rlike(r"\A\d{4}-\d\d-\d\d[T ]\d"),
        }.get(sql_type.lower().removesuffix("_ntz"), is_decimal(text))
        return when(is_valid, text.try_cast(sql_type))

    return bind(value, cast_if_valid)
