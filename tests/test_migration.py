"""Tests for the migration checks, using hand-crafted records."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import make_df, rows, run_sql, table
from turfworks.migration import jobs
from turfworks.migration.allowed import derive_allowed_values, count_allowed_values
from turfworks.migration.mapping import with_picklist_sheets
from turfworks.migration.queries import (
    CAMPAIGN_COLUMNS,
    migration_distinct_values_approx,
)
from turfworks.migration.sql import EXACT_DISTINCT_VALUES
from turfworks.sources.tables import ALL_SCHEMAS, stream_table

LOADED_AT = datetime(2019, 7, 1)


def source(record_id: int, payload: str | None, object_name: str = "Deal") -> dict:
    return {
        "record_id": record_id,
        "crm_side": "source",
        "object_name": object_name,
        "payload": payload,
    }


def make_target_record(
    legacy_id: int, payload: str | None, object_name: str = "Deal"
) -> dict:
    target_fields = {
        "crm_side": "target",
        "legacy_id": legacy_id,
        "loaded_at": LOADED_AT,
    }
    return source(100 + legacy_id, payload, object_name) | target_fields


@pytest.fixture
def mappings(spark):
    rules = [(None, "n/a"), ("a", "x"), ("a", "b"), ("b", "c")]
    picklist = [{"old_value": old, "new_value": new} for old, new in rules]
    mapping_rows = [
        ("Deal", "Id", "Id", "id", None),
        ("Deal", "Stage", "Phase", "picklist", picklist),
        ("Deal", "Sum", "Sum", "number", None),
        ("Deal", "sum", "sum", "text", None),
        ("Deal", "Gone", "Sum", "text", None),
        ("Note", "Text", "Text", "text", None),
    ]
    columns = (
        "target_object",
        "source_field",
        "target_field",
        "source_type",
        "picklist",
    )
    return table(
        spark,
        "field_mappings",
        (
            {"line_no": n, "decision": "KEEP", **dict(zip(columns, row, strict=True))}
            for n, row in enumerate(mapping_rows)
        ),
    )


@pytest.fixture
def records(spark):
    # All records are synthetic. The last target payload is deliberately truncated.
    return table(
        spark,
        "migration_records",
        [
            source(1, '{"Id":"1","Stage":"a","Sum":10000000,"sum":null}'),
            make_target_record(
                1, '{"Id":"101","Phase":"b","Sum":10000000.00,"sum":""}'
            ),
            source(2, '{"Sum":12345678901234567890.10,"sum":1}'),
            make_target_record(
                2, '{"Phase":"n/a","Sum":12345678901234567890.11,"sum":1.0}'
            ),
            source(3, '{"Text":"a"}', "Note"),
            make_target_record(3, '{"Text":"A"}', "Note"),
            source(4, '{"Stage":"z"}'),
            make_target_record(4, '{"Phase":"y'),
        ],
    )


def test_reconcile_maps_values_once_and_compares_raw_text(records, mappings, store):
    mismatches = jobs.reconcile(records, mappings, store.run("reconcile"))
    assert rows(
        mismatches, "source_id", "source_field", "source_value", "target_value"
    ) == [
        (2, "Sum", "12345678901234567890.10", "12345678901234567890.11"),
        (2, "sum", "1", "1.0"),
        (3, "Text", "a", "A"),
    ]
    assert rows(store.latest("schema_gaps"), "source_field", "in_source") == [
        ("Gone", False)
    ]
    assert rows(store.latest("unreadable_records"), "record_id", "payload") == [
        (104, '{"Phase":"y')
    ]
    assert rows(store.latest("worst_field_pairs"))[0] == (1, "Deal", "Sum", "Sum", 1)
    assert rows(store.latest("side_by_side_Note")) == [(3, 103, "a", "A")]
    assert rows(
        store.latest("side_by_side_Deal"),
        "Stage_source",
        "Sum_2_target",
        "sum_3_source",
    ) == [
        ("b", "10000000.00", ""),
        ("n/a", "12345678901234567890.11", "1"),
    ]


def test_prepare_materialises_only_mapped_objects_and_fields(spark, mappings):
    input_rows = [
        source(1, '{"Sum":1,"Secret":"x"}'),
        source(2, '{"Sum":1}', "Unmapped"),
        make_target_record(1, '{"Stage":"a"}'),
    ]
    parsed, _ = jobs.prepare(table(spark, "migration_records", input_rows), mappings)
    assert rows(spark.read.parquet(*parsed.inputFiles()), "record_id", "fields") == [
        (1, {"Sum": "1"}),
        (101, {}),
    ]


def test_idle_stream_does_not_scan_records(spark, records, mappings, store, tmp_path):
    (tmp_path / "migration_records.parquet").mkdir()
    failing_df = records.repartition(2).filter(
        "raise_error(CAST(spark_partition_id() AS STRING)) IS NULL"
    )
    for _ in range(2):
        stream_df = stream_table(spark, str(tmp_path), "migration_records")
        assert jobs.track_mismatches(stream_df, failing_df, mappings, store).isEmpty()


def test_allowed_values_are_derived_from_rules_and_counted_from_records(
    records, mappings
):
    parsed, comparison = jobs.prepare(records, mappings)
    assert rows(
        count_allowed_values(parsed, derive_allowed_values(comparison.checked)).drop(
            "object_name"
        )
    ) == [
        ("source", "Stage", "a", True, 1),
        ("source", "Stage", "b", True, 0),
        ("source", "Stage", "z", False, 1),
        ("target", "Phase", "b", True, 1),
        ("target", "Phase", "c", True, 0),
        ("target", "Phase", "n/a", True, 1),
        ("target", "Phase", "x", True, 0),
    ]


def test_audit_accepts_allowed_values_table(spark, store):
    values = [
        ("Sum", "1.0"),
        ("Sum", "1.0"),
        ("Sum", "2"),
        ("Stage", ""),
        ("Stage", None),
    ]
    allowed = make_df(
        spark,
        ALL_SCHEMAS["allowed_values"],
        [("source", "Deal", *value) for value in values],
    )
    payloads = [
        '{"Sum":2,"Sum":1.0,"Stage":"a"}',
        '{"Sum":1}',
        '{"Sum":""}',
        '{"sum":2}',
        "[2]",
        None,
    ]
    records = table(
        spark,
        "migration_records",
        (source(n, payload) for n, payload in enumerate(payloads)),
    )
    assert rows(jobs.audit_allowed_values(records, allowed, store.run("values"))) == [
        ("source", "Deal", "Sum", "1", False, 1),
        ("source", "Deal", "Sum", "1.0", True, 1),
        ("source", "Deal", "Sum", "2", True, 0),
    ]


def test_reconcile_can_distinguish_null_from_blank(records, mappings, store):
    mismatches = jobs.reconcile(
        records, mappings, store.run("reconcile"), "Deal", null_is_blank=False
    )
    assert rows(mismatches.filter("source_id = 1"), "source_value", "target_value") == [
        (None, "")
    ]


def test_reconcile_filters_by_object_and_cutoff(records, mappings, store):
    assert rows(
        jobs.reconcile(records, mappings, store.run("a"), "Note"), "source_id"
    ) == [(3,)]
    assert jobs.reconcile(
        records, mappings, store.run("b"), "Note", cutoff=LOADED_AT
    ).isEmpty()


def test_picklist_sheets_add_rules_in_line_order(mappings, tmp_path):
    lines = [
        "Old Value,Field,New Value",
        "a,STAGE,q",
        "x,,y",
        ",stage,",
        "1,Nowhere,2",
        "7,Gone,8",
    ]
    (tmp_path / "Deal.csv").write_text("\n".join(lines))
    picklists = dict(
        rows(with_picklist_sheets(mappings, str(tmp_path)), "source_field", "picklist")
    )
    assert picklists["Stage"][3:] == [("b", "c"), ("a", "q"), (None, None)]
    assert (picklists["Gone"], picklists["Text"]) == ([("7", "8")], [])


def test_mismatch_tracking_counts_each_file_exactly_once(
    spark, records, mappings, store, tmp_path
):
    def load_and_track(condition: str | None):
        if condition:
            writer = records.filter(condition).write.option("maxRecordsPerFile", 1)
            writer.mode("append").parquet(str(tmp_path / "migration_records.parquet"))
        stream_df = stream_table(
            spark, str(tmp_path), "migration_records", files_per_batch=1
        )
        return rows(
            jobs.track_mismatches(stream_df, records, mappings, store).drop(
                "target_field"
            )
        )

    assert load_and_track("record_id = 101")[1] == ("Deal", "Sum", 1, 0)
    expected = [("Deal", "Stage", 2, 0), ("Deal", "Sum", 2, 1), ("Deal", "sum", 2, 1)]
    assert load_and_track("record_id IN (102, 104)") == expected
    assert load_and_track(None) == expected
    assert rows(store.history("unreadable_records"), "record_id") == [(104,)]


def test_extract_loaded_records_is_idempotent(records, store):
    for _ in range(2):
        jobs.extract_loaded_records(
            records, store.run("extract"), objects=["Note"], columns=["load_date"]
        )
        assert rows(store.latest("loaded_records")) == [(LOADED_AT.date(),)]


def test_flatten_nulls_only_columns_with_invalid_values(spark, store):
    payloads = [
        '{"Name":" É ","StartDate":"2019-01-31","ActualCost":2.675,"Owner":{"Alias":"al"}}',
        '{"name":"x","StartDate":"2019","IsActive":"yes","ActualCost":1e30,"Owner":"{\\"Alias\\":1}"}',
        '{"IsActive":false,"ActualCost":"lots"}',
        '{"Name":"cut',
    ]
    campaigns = table(
        spark, "migration_records", (source(n, p) for n, p in enumerate(payloads))
    )
    assert rows(jobs.flatten(campaigns, CAMPAIGN_COLUMNS, store.run("flatten"))) == [
        (0, True, " É ", date(2019, 1, 31), None, Decimal("2.68"), "al"),
        (1, True, None, None, None, None, None),
        (2, True, None, None, False, None, None),
        (3, False, None, None, None, None, None),
    ]
    assert rows(store.latest("flat_records_rejected"), "payload") == [(payloads[3],)]


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, exact = run_sql(folder, EXACT_DISTINCT_VALUES)
    estimates = rows(migration_distinct_values_approx(spark, folder))
    for actual, expected in zip(estimates, sorted(exact), strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.03)
