"""Tests for draining the queue folder: routing, ordering, restarts and replays."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tests.support import make_df, rows, users
from turfworks.owner_queue.jobs import drain_queue, update_file_ledger, log_owner_writes
from turfworks.sources import files
from turfworks.sources.store import TableStore


@pytest.fixture
def queue(tmp_path) -> Path:
    (tmp_path / "queue").mkdir()
    return tmp_path / "queue"


@pytest.fixture
def known(spark):
    """Return reference DataFrames with three locations and three users."""
    locations = make_df(
        spark,
        "location_id BIGINT, owner_id STRING",
        [(1, "ann"), (2, None), (3, "ann")],
    )
    return locations, users(spark, "ann", "bob", "cy")


def drop(queue: Path, file_name: str, *lines: str) -> None:
    (queue / file_name).parent.mkdir(exist_ok=True)
    (queue / file_name).write_text(
        "\n".join(["location_id,owner_id,queued_at,seq", *lines])
    )


def owners(locations) -> list[tuple]:
    return rows(locations, "location_id", "owner_id", "last_seq")


def test_files_are_routed_by_name_and_bad_lines_are_quarantined(queue, known, store):
    drop(
        queue,
        "assoc_loc.csv",
        "1,bob,2019-08-01,1",
        "9,bob,2019-08-01,2",
        "x,bob,2019-08-01,3",
    )
    drop(queue, "reset.csv", "2,cy,2019-08-01,4", "3,ghost,2019-08-01,5")
    drop(queue, "notes.csv", "3,cy,2019-08-01,6")
    (queue / "SFDC_empty.csv").touch()
    updated_locations = drain_queue(str(queue), *known, store, files_per_batch=2)
    assert owners(updated_locations) == [(1, "bob", 1), (2, "cy", 4), (3, "ann", None)]
    assert rows(store.history("queue_lines_rejected"), "seq", "reason") == [
        (2, "not_found"),
        (3, "malformed"),
        (5, "malformed"),
        (6, "unknown_file"),
    ]
    malformed = store.history("queue_lines_rejected").filter("seq = 3")
    assert rows(malformed, "line_no", "line_text") == [(3, "x,bob,2019-08-01,3")]
    assert rows(store.history("applied_writes"), "seq", "step_no", "owner_id") == [
        (1, 1, "bob"),
        (4, 1, "PLACEHOLDER"),
        (4, 2, "cy"),
    ]


def test_batch_size_does_not_affect_two_column_files_with_same_timestamp(
    spark, queue, known, tmp_path
):
    timestamp = "2019-09-05_14-07-31"
    (queue / f"assoc_loc_b_{timestamp}.csv").write_text("0,1\n1,cy\n")
    (queue / f"assoc_loc_a_{timestamp}.csv").write_text("0,1\n2,cy\n2,bob\n1,bob\n")
    results = []
    for batch_size in (1, 2):
        store = TableStore(spark, str(tmp_path / f"store{batch_size}"))
        updated_locations = drain_queue(str(queue), *known, store, batch_size)
        ledger = update_file_ledger(str(queue), store, batch_size)
        log = log_owner_writes(str(queue), *known, store, batch_size)
        results.append((owners(updated_locations), rows(ledger), rows(log)))
    assert results[0] == results[1]
    assert results[0][0] == [(1, "cy", 1), (2, "bob", 2), (3, "ann", None)]


def test_locations_are_computed_once_and_only_when_files_are_pending(
    spark, queue, known, store
):
    locations, crm_users = known
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_locations = locations.filter(
        udf(lambda _: rows_read.add(1) is None, "boolean")("location_id")
    )
    for seq in (1, 2):
        drop(queue, f"assoc_loc_{seq}.csv", f"1,bob,2019-08-01,{seq}")
    for _ in range(2):
        drain_queue(
            str(queue), instrumented_locations, crm_users, store, files_per_batch=1
        )
        assert rows_read.value == 3


def test_late_arriving_file_does_not_overwrite_newer_change(queue, known, store):
    assert owners(drain_queue(str(queue), *known, store))[0] == (1, "ann", None)
    drop(queue, "assoc_loc_new.csv", "1,bob,2019-09-01,1")
    drain_queue(str(queue), *known, store)
    drop(queue, "assoc_loc_late.csv", "1,cy,2019-08-01,2", "3,cy,2019-08-01,3")
    os.utime(queue / "assoc_loc_late.csv", (1e9, 1e9))
    expected = [(1, "bob", 1), (2, None, None), (3, "cy", 3)]
    assert owners(drain_queue(str(queue), *known, store)) == expected
    versions = store.entries("locations")
    assert owners(drain_queue(str(queue), *known, store)) == expected
    assert store.entries("locations") == versions


def test_two_column_files_are_applied_in_timestamp_and_line_order(queue, known, store):
    (queue / "assoc_loc_2019-09-05_14-07-31.csv").write_text(
        "0,1\n1,cy\n1,bob\n2,bob\n2,cy\n2,bob\n"
    )
    (queue / "reset_2019-09-01_00-00-00.csv").write_text("0,1\n1,ann\n3,cy\n")
    updated_locations = drain_queue(str(queue), *known, store)
    assert rows(updated_locations, "location_id", "owner_id") == [
        (1, "bob"),
        (2, "bob"),
        (3, "cy"),
    ]


def test_new_locations_from_later_export_are_inserted(spark, queue, known, store):
    locations, crm_users = known
    drop(queue, "assoc_loc_1.csv", "1,bob,2019-08-01,1")
    drain_queue(str(queue), locations.filter("location_id = 1"), crm_users, store)
    drop(queue, "assoc_loc_2.csv", "2,cy,2019-08-02,2")
    updated_locations = drain_queue(str(queue), locations, crm_users, store)
    assert owners(updated_locations) == [(1, "bob", 1), (2, "cy", 2), (3, "ann", None)]


@pytest.mark.parametrize("table", ["queue_ledger_updates", "queue_ledger"])
def test_stream_counts_each_line_exactly_once_after_failure(
    queue, store, monkeypatch, table
):
    drop(queue, "reset.csv", "1,bob,2019-08-01,1", ",bob,2019-08-01,2")
    original_publish = files.publish

    def failing_publish(session, staged, target):
        if f"/{table}/" in target:
            raise OSError("lost")
        original_publish(session, staged, target)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(files, "publish", failing_publish)
        update_file_ledger(str(queue), store)
    drop(queue, "other.csv", "1,,2019-08-01,3")
    assert rows(update_file_ledger(str(queue), store)) == [
        ("other.csv", "unknown", 1, 1, 3, 3),
        ("reset.csv", "reset", 2, 1, 1, 2),
    ]


def test_redelivered_lines_are_deduplicated_across_runs(queue, known, store):
    line = "1,bob,2019-08-01 10:00:00.000001,1"
    for part, lines in enumerate([[line, line], [line, "2,cy,2019-08-01 11:00:00,2"]]):
        drop(queue, f"reset.csv/part-{part}.csv", *lines)
        writes = log_owner_writes(str(queue), *known, store)
        ledger = update_file_ledger(str(queue), store)
    assert rows(ledger) == [("reset.csv", "reset", 2, 0, 1, 2)]
    assert rows(writes, "seq", "step_no", "owner_id") == [
        (1, 1, "PLACEHOLDER"),
        (1, 2, "bob"),
        (2, 1, "PLACEHOLDER"),
        (2, 2, "cy"),
    ]
