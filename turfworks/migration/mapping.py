"""Use the mapping document to find comparable field pairs and translate picklist values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    flatten,
    lit,
    map_filter,
    map_keys,
    max_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from turfworks.functions.text import fold_case
from turfworks.migration.records import is_readable, is_source, parse_records
from turfworks.operators.joins import broadcast_if_small, lookup_join
from turfworks.operators.ordered import with_ordered_group_columns
from turfworks.plans.shaping import spread
from turfworks.sources.sheets import SheetFormat, parse_sheets, scan_sheets

# The ``decision`` value that marks a field for migration.
MIGRATE_ACTION = "KEEP"

PICKLIST_HEADINGS = {
    "field": "Field",
    "old_value": "Old Value",
    "new_value": "New Value",
}

GAP_COLUMNS = [
    "line_no",
    "object_name",
    "source_field",
    "target_field",
    "in_source",
    "in_target",
    "comparable",
]


def with_picklist_sheets(
    mappings: DataFrame, folder: str, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Append rules from ``<object>.csv`` sheets to the mappings' picklists, so they take precedence.

    Field names in these sheets are matched case-insensitively. Rules without a field are skipped.
    """
    scan = scan_sheets(mappings.sparkSession, folder, sheet_format)
    rules = (
        parse_sheets(scan, PICKLIST_HEADINGS, required=PICKLIST_HEADINGS)
        .all_rows()
        .groupBy(
            regexp_replace("file_name", r"(?i)\.csv\z", "").alias("target_object"),
            fold_case("field").alias("field"),
        )
        .agg(
            sort_array(collect_list(struct("line_no", "old_value", "new_value"))).alias(
                "rules"
            )
        )
    )
    sheet_rules = transform("rules", lambda rule: rule.dropFields("line_no"))
    return (
        mappings.withColumn("field", fold_case("source_field"))
        .join(rules, ["target_object", "field"], "left")
        .withColumn("picklist", flatten(array_compact(array("picklist", sheet_rules))))
        .select(*mappings.columns)
    )


def filter_mappings_in_scope(mappings: DataFrame) -> DataFrame:
    """Return mappings that migrate a field to a non-null target. Both sides use the target object name."""
    migrated_mappings = mappings.filter(col("decision") == MIGRATE_ACTION)
    return migrated_mappings.dropna(subset=["target_object", "target_field"]).select(
        "line_no",
        col("target_object").alias("object_name"),
        "source_field",
        "target_field",
        "source_type",
        "picklist",
    )


def parse_records_in_scope(
    records: DataFrame, scoped_mappings: DataFrame, value_filter: Column | None = None
) -> DataFrame:
    """Parse only the records of in-scope objects, and keep only their mapped fields.

    ``value_filter`` is a predicate on a mapping row and its ``crm_side``. Fields that fail it keep
    their key with a null value.
    """
    keep_value = lit(True) if value_filter is None else value_filter
    fields_by_object = (
        explode_fields_by_side(scoped_mappings)
        .groupBy("object_name", "crm_side")
        .agg(
            collect_set("field").alias("mapped"),
            collect_set(when(keep_value, col("field"))).alias("valued"),
        )
    )
    mapped_fields = map_filter("fields", lambda name, _: array_contains("mapped", name))
    pruned_fields = transform_values(
        mapped_fields, lambda name, value: when(array_contains("valued", name), value)
    )
    scoped_records = lookup_join(
        spread(records),
        broadcast_if_small(fields_by_object),
        ["object_name", "crm_side"],
        "inner",
    )
    return (
        parse_records(scoped_records)
        .withColumn("fields", pruned_fields)
        .drop("mapped", "valued")
    )


def check_mappings(scoped_mappings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Flag whether each mapping's field exists in each system, and whether the mapping is ``comparable``.

    For each source field, only the last mapping whose fields exist in both systems is comparable.
    """
    observed_fields = (
        parsed.select(
            "object_name", "crm_side", explode(map_keys("fields")).alias("field")
        )
        .distinct()
        .withColumn("present", lit(True))
    )
    presence_flags = [
        (count(when(col("crm_side") == side, col("present"))) > 0).alias(f"in_{side}")
        for side in ("source", "target")
    ]
    in_both = col("in_source") & col("in_target")
    field_window = Window.partitionBy("object_name", "source_field")
    last_line = F.max(when(in_both, col("line_no"))).over(field_window)
    return (
        explode_fields_by_side(scoped_mappings)
        .join(observed_fields, ["object_name", "crm_side", "field"], "left")
        .groupBy(*scoped_mappings.columns)
        .agg(*presence_flags)
        .withColumn("comparable", col("line_no").eqNullSafe(last_line))
    )


def get_latest_picklist_rules(scoped_mappings: DataFrame) -> DataFrame:
    """Return the last ``rule`` for each mapping line and ``old`` value, including null."""
    rules = scoped_mappings.select(
        "line_no", posexplode("picklist").alias("place", "rule")
    )
    return broadcast_if_small(
        rules.filter(col("rule").isNotNull())
        .groupBy(_rule_key(col("line_no"), col("rule.old_value")).alias("old"))
        .agg(max_by("rule", "place").alias("rule"))
    )


def translate(
    df: DataFrame, rules: DataFrame, line_no: Column, value: Column, output_col: str
) -> DataFrame:
    """Apply at most one of the mapping's rules to ``value``, adding ``output_col`` and ``rule_applied``."""
    rule = col("rule")
    joined = lookup_join(df.withColumn("old", _rule_key(line_no, value)), rules, "old")
    translated = when(rule.isNotNull(), rule.new_value).otherwise(value)
    return joined.withColumns(
        {output_col: translated, "rule_applied": rule.isNotNull()}
    ).drop("old", "rule")


def translate_picklists(
    parsed: DataFrame, checked_mappings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each source record's original and translated value for every comparable picklist field."""
    picklist_mappings = checked_mappings.filter(col("comparable") & has_rules()).select(
        "line_no", "object_name", "source_field"
    )
    values = lookup_join(
        parsed.filter(is_source() & is_readable()),
        picklist_mappings,
        "object_name",
        "inner",
    ).select(
        "record_id",
        "object_name",
        "source_field",
        "line_no",
        col("fields")[col("source_field")].alias("old_value"),
    )
    return translate(values, rules, col("line_no"), col("old_value"), "new_value").drop(
        "line_no"
    )


def has_rules() -> Column:
    """Return whether a mapping has any picklist rules."""
    return coalesce(size("picklist") > 0, lit(False))


def count_picklist_values(translations: DataFrame) -> DataFrame:
    """Return ``record_count`` and ``has_rule`` for each non-null value observed in each picklist field."""
    return (
        translations.filter(col("old_value").isNotNull())
        .groupBy("object_name", "source_field", "old_value")
        .agg(
            count("*").alias("record_count"), bool_or("rule_applied").alias("has_rule")
        )
    )


def rank_picklist_values(counts: DataFrame) -> DataFrame:
    """Add each value's 1-based ``frequency_rank`` within its field."""
    with_sort_key = counts.withColumn("commonest_first", -col("record_count"))
    ranked = with_ordered_group_columns(
        with_sort_key, ["object_name", "source_field"], ["commonest_first", "old_value"]
    )
    return ranked.select(*counts.columns, (col("position") + 1).alias("frequency_rank"))


def explode_fields_by_side(scoped_mappings: DataFrame) -> DataFrame:
    """Explode each mapping into one row per ``crm_side``, with that side's ``field`` name."""
    field_by_side = create_map(
        lit("source"), "source_field", lit("target"), "target_field"
    )
    return scoped_mappings.select(
        "*", explode(field_by_side).alias("crm_side", "field")
    )


def _rule_key(line_no: Column, value: Column) -> Column:
    """Build a null-safe join key. Null fields inside structs compare as equal."""
    return struct(line_no.cast("long").alias("line_no"), value.alias("value"))
