"""Jobs that validate a migration and write the results to a table store."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from turfworks.migration.allowed import count_allowed_values, parse_restricted_records
from turfworks.migration.compare import (
    FIELD_PAIR_KEY,
    RecordComparison,
    count_mismatches,
    worst_field_pairs,
)
from turfworks.migration.mapping import (
    check_mappings,
    filter_mappings_in_scope,
    parse_records_in_scope,
    get_latest_picklist_rules,
)
from turfworks.migration.records import (
    DEFAULT_CUTOFF,
    flatten_records,
    is_loaded_after,
    is_readable,
)
from turfworks.operators.joins import broadcast_if_small
from turfworks.plans.scratch import materialise, memoise
from turfworks.plans.shaping import run_concurrently
from turfworks.sources.store import Run, TableStore
from turfworks.streaming.batches import maintain_table, merge_by

EXTRACT_COLUMNS = ("record_id", "object_name", "legacy_id", "load_date", "payload")


def prepare(
    records: DataFrame,
    mappings: DataFrame,
    object_name: str | None = None,
    valued: Column | None = None,
) -> tuple[DataFrame, RecordComparison]:
    """Parse the mapped fields of one or all objects exactly once and validate the mappings against them.

    ``valued`` selects the fields whose values are retained, as in ``parse_records_in_scope``.
    """
    scoped_mappings = filter_mappings_in_scope(mappings)
    if object_name is not None:
        records = records.filter(col("object_name") == object_name)
        scoped_mappings = scoped_mappings.filter(col("object_name") == object_name)
    parsed, rules = run_concurrently(
        records.sparkSession,
        lambda: materialise(parse_records_in_scope(records, scoped_mappings, valued)),
        lambda: get_latest_picklist_rules(scoped_mappings),
    )
    return parsed, RecordComparison(
        broadcast_if_small(check_mappings(scoped_mappings, parsed)), rules
    )


def reconcile(
    records: DataFrame,
    mappings: DataFrame,
    run: Run,
    object_name: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    null_is_blank: bool = True,
) -> DataFrame:
    """Reconcile one or all objects and return every mismatched value.

    Writes ``field_mismatches``, ``worst_field_pairs``, ``schema_gaps``, ``unreadable_records`` and
    a ``side_by_side_<object>`` table for each object.
    """
    parsed, comparison = prepare(records, mappings, object_name)
    comparison = replace(comparison, null_is_blank=null_is_blank)
    # Sort by object so that each per-object report can skip the other objects' row groups.
    pairs = materialise(
        comparison.pair_records(parsed, parsed, cutoff).sortWithinPartitions(
            "object_name"
        )
    )
    mismatches = run.write("field_mismatches", comparison.mismatches(pairs))
    reports = {
        "worst_field_pairs": worst_field_pairs(mismatches),
        "schema_gaps": comparison.checked.filter(
            ~(col("in_source") & col("in_target"))
        ),
        "unreadable_records": _unreadable(parsed),
    }
    for name, labels in comparison.column_labels().items():
        reports[f"side_by_side_{quote(name, safe='')}"] = comparison.side_by_side(
            pairs, name, labels
        )
    run.write_all(reports)
    return mismatches


def track_mismatches(
    load_stream: DataFrame,
    records: DataFrame,
    mappings: DataFrame,
    store: TableStore,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Reconcile a stream of loaded records, incrementally update ``mismatch_counts`` and return that table.

    The static ``records`` provide the source records and determine which field pairs are comparable.
    They are parsed lazily, when the first loaded record arrives.
    """
    prepare_once = memoise(lambda: prepare(records, mappings))

    def summarise_batch(batch: DataFrame, run: Run) -> DataFrame:
        parsed_batch = materialise(
            parse_records_in_scope(batch, filter_mappings_in_scope(mappings))
        )
        parsed, comparison = (
            prepare(records.limit(0), mappings)
            if parsed_batch.isEmpty()
            else prepare_once()
        )
        run.write("unreadable_records", _unreadable(parsed_batch))
        pairs = comparison.pair_records(parsed, parsed_batch, cutoff)
        return count_mismatches(comparison.compare_fields(pairs))

    def sum_counts(counts: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("compared_count", "mismatch_count")
        ]
        return counts.groupBy(*FIELD_PAIR_KEY).agg(*sums)

    stream = load_stream.filter(is_loaded_after(cutoff))
    return maintain_table(
        stream, store, "mismatch_counts", summarise_batch, merge_by(sum_counts)
    )


def audit_allowed_values(
    records: DataFrame, allowed_values: DataFrame, run: Run
) -> DataFrame:
    """Validate all records against a table of allowed values, then write and return ``field_value_counts``."""
    return run.write(
        "field_value_counts",
        count_allowed_values(
            parse_restricted_records(records, allowed_values), allowed_values
        ),
    )


def extract_loaded_records(
    records: DataFrame,
    run: Run,
    cutoff: datetime = DEFAULT_CUTOFF,
    objects: Sequence[str] | None = None,
    columns: Sequence[str] = EXTRACT_COLUMNS,
) -> DataFrame:
    """Write the records loaded after the cutoff as the ``loaded_records`` snapshot and return it."""
    loaded_records = records.filter(is_loaded_after(cutoff))
    if objects is not None:
        loaded_records = loaded_records.filter(col("object_name").isin(list(objects)))
    snapshot = loaded_records.withColumn("load_date", col("loaded_at").cast("date"))
    return run.write("loaded_records", snapshot.select(*columns))


def flatten(
    records: DataFrame, columns: Mapping[str, tuple[Sequence[str], str]], run: Run
) -> DataFrame:
    """Return all records as typed columns. Unreadable payloads are written to ``flat_records_rejected``."""
    unreadable_payload = when(~is_readable(), col("payload")).alias("payload")
    flattened = flatten_records(records, columns).select(
        "record_id", "readable", *columns, unreadable_payload
    )
    accepted, rejected = run.write_apart("flat_records", flattened, is_readable())
    return accepted.union(rejected).drop("payload")


def _unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~is_readable()).drop("fields", "readable")
