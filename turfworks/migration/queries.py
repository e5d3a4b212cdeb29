"""Migration queries over a folder of exported tables. Jobs run against a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from turfworks.migration import allowed, jobs, mapping, records
from turfworks.migration.compare import worst_field_pairs
from turfworks.plans.scratch import materialise
from turfworks.sources.store import create_scratch_run, create_scratch_store
from turfworks.sources.tables import read_table, read_tables, stream_table

# Campaign fields to flatten: output column -> (JSON key path, data type).
CAMPAIGN_COLUMNS = {
    "campaign_name": (["Name"], "string"),
    "start_date": (["StartDate"], "date"),
    "is_active": (["IsActive"], "boolean"),
    "actual_cost": (["ActualCost"], "decimal(18,2)"),
    "owner_alias": (["Owner", "Alias"], "string"),
}

# Campaign fields for manual review: source field -> column label.
CAMPAIGN_LABELS = {
    "Status": "status",
    "ActualCost": "actual_cost",
    "BudgetedCost": "budgeted_cost",
    "AmountAllOpportunities": "amount_all",
    "AmountWonOpportunities": "amount_won",
}


def migration_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return every value that differs between a source record and its target record."""
    return jobs.reconcile(*_read_inputs(spark, folder), create_scratch_run(spark))


def migration_top_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten field pairs with the most mismatches."""
    parsed, comparison = jobs.prepare(*_read_inputs(spark, folder))
    pairs = comparison.pair_records(parsed, parsed)
    return worst_field_pairs(comparison.mismatches(pairs))


def migration_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source and target values of campaign status and monetary fields side by side."""
    parsed, comparison = jobs.prepare(*_read_inputs(spark, folder), "Campaign")
    pairs = comparison.pair_records(parsed, parsed)
    return comparison.side_by_side(pairs, "Campaign", CAMPAIGN_LABELS)


def migration_mismatch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all loaded records and return the cumulative mismatch counts per field pair."""
    load_stream = stream_table(spark, folder, "migration_records")
    return jobs.track_mismatches(
        load_stream, *_read_inputs(spark, folder), create_scratch_store(spark)
    )


def migration_schema_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-scope mappings and whether their fields exist in each system."""
    raw_records, mappings = _read_inputs(spark, folder)
    scoped_mappings = mapping.filter_mappings_in_scope(mappings)
    return mapping.check_mappings(
        scoped_mappings,
        mapping.parse_records_in_scope(raw_records, scoped_mappings, lit(False)),
    ).select(*mapping.GAP_COLUMNS)


def picklist_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Translate source picklist values to their expected target values."""
    parsed, comparison = jobs.prepare(
        *_read_inputs(spark, folder), valued=records.is_source() & mapping.has_rules()
    )
    return mapping.translate_picklists(parsed, comparison.checked, comparison.rules)


def picklist_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each picklist field's observed values by frequency and flag whether each has a rule."""
    counts = mapping.count_picklist_values(picklist_translation(spark, folder))
    return mapping.rank_picklist_values(materialise(counts))


def migration_json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten source campaigns into typed columns, including the nested owner alias."""
    campaigns = _read_records(spark, folder).filter(
        records.is_source() & (col("object_name") == "Campaign")
    )
    return jobs.flatten(campaigns, CAMPAIGN_COLUMNS, create_scratch_run(spark))


def migration_incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the records loaded into the target system after the cutoff."""
    return jobs.extract_loaded_records(
        _read_records(spark, folder), create_scratch_run(spark)
    )


def migration_schema_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each object's fields in each system, reporting their types and populated counts."""
    return records.describe_fields(_read_records(spark, folder))


def migration_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return record counts for the allowed and observed values of each system's picklist fields."""
    parsed, comparison = jobs.prepare(
        *_read_inputs(spark, folder), valued=mapping.has_rules()
    )
    return allowed.count_allowed_values(
        parsed, allowed.derive_allowed_values(comparison.checked)
    )


def migration_distinct_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each field's cardinality as a cheap check for collapsed or truncated values."""
    return records.estimate_distinct_values(_read_records(spark, folder))


def migration_record_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that are unmigrated, duplicated in the target, or orphaned (no source record)."""
    return records.find_coverage_issues(_read_records(spark, folder))


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "migration_records")


def _read_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "migration_records", "field_mappings")
