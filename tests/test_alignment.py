"""Tests for request sheet processing from ingestion to the owner queue, including reruns and failure recovery."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    make_df,
    make_link,
    rows,
    table,
    territory,
    make_territory_tables,
    users,
)
from turfworks.alignment import jobs
from turfworks.alignment.audit import log_requests, read_request_logs
from turfworks.alignment.intake import ingest_new_sheets
from turfworks.alignment.provisioning import GENERATED_ID_OFFSET
from turfworks.alignment.selectors import expand_selectors
from turfworks.alignment.standing import track_standing_requests
from turfworks.alignment.streams import track_skill_assignments, track_zip_assignments
from turfworks.crm.territories import SkillCatalogue
from turfworks.owner_queue.folder import QUEUE_SCHEMA
from turfworks.sources import files
from turfworks.sources.csv import read_csv
from turfworks.sources.store import TableStore

MONDAY = datetime(2019, 9, 2, 8, 7, 26)
TUESDAY = datetime(2019, 9, 3, 9)
HEADER = "Territory,EmployeeAdd,SkillsReplace,Except,Code,Skill,,Zip,Town"


@pytest.fixture
def tables(spark):
    return make_territory_tables(
        spark,
        [
            territory(1, "0100-CC01", {6: "ann", 9: "ann"}, district="D1-North"),
            territory(2, "0200-CC01", {9: "bob"}),
        ],
        [("00501", 1), ("00502", 1), ("00503", 2), ("00504", 2)],
    )


@pytest.fixture
def staff(spark):
    return users(spark, "ann", "bob", "cy", "di")


def requests(spark, *records: dict):
    return table(
        spark,
        "request_rows",
        ({"seq": seq, **record} for seq, record in enumerate(records, 1)),
    )


def skill(
    territory_name: str, employee: str, selector: str, except_codes: str | None = None
) -> dict:
    return {
        "territory": territory_name,
        "employee_add": employee,
        "skills_replace": selector,
        "except_codes": except_codes,
    }


def test_except_codes_apply_only_when_selector_is_all(spark):
    cases = [
        ("all", "2,5"),
        ("7, 3,3", "3"),
        ("ALL", "x"),
        ("010", None),
        ("3,10", None),
    ]
    expanded_df = expand_selectors(
        requests(spark, *(skill("t", "e", *case) for case in cases))
    )
    assert rows(expanded_df, "seq", "selector_kind", "skill_codes") == [
        (1, "skills", [1, 3, 4, 6, 7, 8, 9]),
        (2, "skills", [3, 7]),
        (3, "skills", [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        (4, "manager", []),
        (5, "invalid", []),
    ]


def test_align_zips_applies_latest_request_per_zip_and_is_idempotent(
    spark, tables, store
):
    requests_df = requests(
        spark,
        {"zip": "501", "town": "0200-CC01"},
        {"zip": " 501", "town": "0100-CC01"},
        {"zip": "502", "town": "0100-CC09"},
        {"zip": "503", "town": "0999-CC01"},
        {"zip": "999", "town": "0100-CC77"},
    )
    moved_df = jobs.align_zips(requests_df, tables, store.run("zips", MONDAY)).filter(
        "moved"
    )
    assert rows(moved_df) == [(2, "00502", "0100-CC01", "0100-CC09", True)]
    assert rows(store.latest("zip_requests_rejected"), "seq", "outcome") == [
        (4, "no_template"),
        (5, "unmapped"),
    ]
    assert rows(store.latest("towns_without_template")) == [("0999-CC01",)]
    created_df = store.latest("territories").filter(
        f"territory_id > {GENERATED_ID_OFFSET}"
    )
    assert rows(created_df, "territory_name", "district", "global_region") == [
        ("0100-CC09", "D1-North", "NA")
    ]
    new_skills_df = store.latest("territory_skills").filter(
        f"territory_id > {GENERATED_ID_OFFSET}"
    )
    assert rows(new_skills_df, "skill_code", "owner_id", "skill_status") == [
        (code, None, "Active") for code in range(1, 10)
    ]

    state_tables = ("territories", "territory_skills", "postal_mappings")
    before = [rows(store.latest(name)) for name in state_tables]
    assert (
        jobs.align_zips(requests_df, tables, store.run("zips", TUESDAY))
        .filter("moved")
        .isEmpty()
    )
    assert [rows(store.latest(name)) for name in state_tables] == before


def test_generated_ids_do_not_collide_with_existing_ids(spark, store):
    max_id_tables = make_territory_tables(
        spark, [territory(2**63 - 1, "A-CC01")], [("00001", 2**63 - 1), ("2", 7)]
    )
    requests_df = requests(spark, {"zip": "1", "town": "a-CC02"})
    created_df = jobs.provision_territories(
        requests_df, max_id_tables, store.run("provision", MONDAY)
    )
    assert rows(created_df, "territory_id", "skill_count") == [(6, 9)]
    assert jobs.provision_territories(
        requests_df, max_id_tables, store.run("provision", TUESDAY)
    ).isEmpty()


def test_first_request_adds_missing_skills_and_later_requests_override(
    spark, tables, staff, store
):
    requests_df = requests(
        spark,
        skill("0100-CC01", "ghost", "ALL"),
        skill("0100-CC01", "cy", "9"),
        skill("0100-CC01", "di", "1,6"),
        skill("0100-CC01", "ann", "6"),
    )
    updated_df = jobs.update_skills(
        requests_df, tables, staff, store.run("skills", MONDAY)
    )
    assert rows(
        updated_df.filter("territory_id = 1"), "skill_code", "owner_id", "change_kind"
    ) == sorted(
        [(1, "di", "added"), (6, "ann", "kept"), (9, "cy", "reassigned")]
        + [(code, "cy", "added") for code in (2, 3, 4, 5, 7, 8)]
    )
    assert rows(store.latest("skill_requests_rejected"), "outcome") == [
        ("unknown_employee",)
    ]
    rerun_df = jobs.update_skills(
        requests_df, tables, staff, store.run("skills", TUESDAY)
    )
    assert rows(rerun_df) == [(*row[:-1], "kept") for row in rows(updated_df)]


def test_manager_request_updates_only_territory_owner(spark, tables, staff, store):
    requests_df = requests(
        spark, skill("0200-CC01", "cy", "10"), skill("0200-CC01", "di", " 10")
    )
    jobs.change_managers(requests_df, tables, staff, store.run("managers"))
    assert rows(store.latest("territories"), "territory_id", "owner_id") == [
        (1, "boss"),
        (2, "di"),
    ]
    assert store.latest("territory_skills") is None


def test_log_requests_skips_already_logged_requests(spark, store):
    first_request = {
        **skill("t", "e", "ALL"),
        "zip": "1",
        "town": "u",
        "dropped_at": MONDAY,
    }
    for batch in (
        [first_request],
        [first_request, {"territory": "t", "dropped_at": TUESDAY}],
    ):
        requests_df = requests(spark, *batch)
        log_requests(requests_df, requests_df.dropped_at, store.run("audit"))
    assert rows(
        read_request_logs(store), "seq", "request_kind", "run_stamp", "padded_zip"
    ) == [
        (1, "skill", "2019-09-02_08-07-26", None),
        (1, "zip", "2019-09-02_08-07-26", "00001"),
        (2, "skill", "2019-09-03_09-00-00", None),
    ]


class AlignmentHarness:
    """Runs the alignment job against an isolated sheet folder, queue folder and table store."""

    def __init__(self, spark, root: Path, tables, staff):
        self.sheets = root / "sheets"
        self.queue = root / "queue"
        self.sheets.mkdir(parents=True)
        self.store = TableStore(spark, str(root / "store"))
        links = [
            make_link(1, 11, "00501", "ann"),
            make_link(2, 12, "00502-1", "ann"),
            make_link(3, 13, "00503", "x"),
        ]
        self.inputs = tables, table(spark, "account_links", links), staff
        self.drop("b.csv", "0100-CC09,cy,9,,,,,502,0100-CC09", "0200-CC01,cy,1,,,,,,")
        self.drop(
            "a.csv",
            '0100-CC09,di,ALL,"1,2",1,Renewals,,501,0200-CC01',
            "0100-CC01,di,10,,,,,,",
        )
        (self.sheets / "c.csv").write_text("Territory,Zip\n0100-CC01,501\n")

    def drop(self, name: str, *lines: str) -> None:
        (self.sheets / name).write_text("\n".join([HEADER, *lines]))

    def align(self, run_time: datetime) -> list[tuple]:
        run = self.store.run("align", run_time)
        return rows(
            jobs.run_alignment(str(self.sheets), str(self.queue), *self.inputs, run)
        )

    def outputs(self) -> dict[str, list[tuple]]:
        spark = self.store.spark
        rows_by_table = {
            name: rows(self.store.history(name).drop("path", "modified_at"))
            for name in files.list_visible_names(spark, self.store.root)
        }
        return {
            **rows_by_table,
            "queue": rows(read_csv(spark, str(self.queue), QUEUE_SCHEMA)),
        }


def test_run_applies_zips_before_skills_and_ingests_each_sheet_once(
    spark, tmp_path, tables, staff
):
    harness = AlignmentHarness(spark, tmp_path, tables, staff)
    store = harness.store
    assert harness.align(MONDAY) == [("0100-CC09", 12, "ann", "cy")]
    assert os.listdir(harness.queue) == ["assoc_loc_align_2019-09-02_08-07-26.csv"]
    assert rows(store.latest("territories").filter("territory_id = 1"), "owner_id") == [
        ("di",)
    ]
    assert rows(
        store.latest("sheet_files").filter("reason IS NOT NULL"), "file_name"
    ) == [("c.csv",)]

    harness.drop("a.csv", "0200-CC01,di,9,,,,,,")
    assert harness.align(TUESDAY) == [
        ("0200-CC01", 11, "ann", "di"),
        ("0200-CC01", 13, "x", "di"),
    ]
    assert rows(store.history("skill_log").groupBy("run_stamp").count()) == [
        ("2019-09-02_08-07-26", 4),
        ("2019-09-03_09-00-00", 1),
    ]


def test_run_without_new_sheets_does_not_rewrite_tables(spark, tmp_path, tables, staff):
    harness = AlignmentHarness(spark, tmp_path, tables, staff)
    harness.sheets = tmp_path / "nothing handed in"
    harness.sheets.mkdir()
    assert harness.align(MONDAY) == harness.align(TUESDAY) == []
    assert harness.store.latest("territories") is None


def test_new_sheet_is_ingested_regardless_of_mtime(tmp_path, store):
    def write_and_ingest(name: str, mtime: float) -> list[tuple]:
        sheet = tmp_path / "sheets" / name
        sheet.parent.mkdir(exist_ok=True)
        sheet.write_text(f"{HEADER}\n,,,,,,,501,x\n")
        os.utime(sheet, (mtime, mtime))
        return rows(
            ingest_new_sheets(str(sheet.parent), store.run("intake")),
            "seq",
            "file_name",
        )

    assert write_and_ingest("a b.csv", mtime=1.5e9) == [(1, "a b.csv")]
    assert write_and_ingest("older.csv", mtime=1e9) == [(2, "older.csv")]
    assert write_and_ingest("newer.csv", mtime=1.6e9 + 0.123) == [(3, "newer.csv")]
    assert write_and_ingest("a b.csv", mtime=1.5e9) == []


def test_resumed_run_matches_uninterrupted_run(
    spark, tmp_path, tables, staff, monkeypatch
):
    baseline = AlignmentHarness(spark, tmp_path / "undisturbed", tables, staff)
    interrupted = AlignmentHarness(spark, tmp_path / "interrupted", tables, staff)
    expected = baseline.align(MONDAY)

    pending_failures = [
        "/request_rows/",
        "/skill_requests_rejected/",
        "/territory_skills/",
        "/zip_log/",
    ]
    original_publish = files.publish

    def failing_publish(session, staged, target):
        if pending_failures and pending_failures[0] in target:
            raise OSError(f"lost while writing {pending_failures.pop(0)}")
        original_publish(session, staged, target)

    monkeypatch.setattr(files, "publish", failing_publish)
    while pending_failures:
        with pytest.raises(OSError, match="lost"):
            interrupted.align(MONDAY)
        interrupted.drop("late.csv", "0200-CC01,di,9,,,,,,")
    with pytest.raises(RuntimeError, match="align_2019-09-02_08-07-26"):
        interrupted.align(TUESDAY)
    assert interrupted.align(MONDAY) == expected
    assert interrupted.outputs() == baseline.outputs()


def test_late_arriving_sheet_does_not_override_newer_request(
    tmp_path, tables, staff, store
):
    folder = tmp_path / "sheets"
    folder.mkdir()

    def write_and_track(name: str, *lines: str):
        (folder / name).write_text("\n".join([f"Seq,{HEADER}", *lines]))
        return (
            rows(track_zip_assignments(str(folder), tables, store, files_per_batch=1)),
            rows(
                track_skill_assignments(
                    str(folder), tables, staff, store, files_per_batch=1
                )
            ),
        )

    write_and_track("new.csv", "8,0100-CC01,cy,9,,,,,501,0200-CC01")
    (folder / "misnumbered.csv").write_text(
        f"Seq,{HEADER}\n9x,0100-CC01,ann,9,,,,,501,x\n,,,,,,,,222,B\n"
    )
    assignments = write_and_track(
        "old.csv", '2,0100-CC01,di,"6,9",,,,,501,x', "3,nowhere,di,1,,,,,7,x"
    )
    assert assignments == (
        [("00007", "x", 3, None, 1), ("00501", "0200-CC01", 8, 2, 2)],
        [(1, 6, "di", 2), (1, 9, "cy", 8)],
    )
    assert rows(track_zip_assignments(str(folder), tables, store)) == assignments[0]
    assert rows(store.history("tracked_skill_requests_rejected"), "outcome") == [
        ("unknown_territory",)
    ]
    assert set(rows(store.history("misnumbered_requests"), "line_no", "seq")) == {
        (1, "9x"),
        (2, None),
    }


def test_streaming_orders_wide_template_sheets_by_mtime(tmp_path, tables, staff, store):
    folder, padding = tmp_path / "sheets", "," * 291
    folder.mkdir()

    def write_and_track(name: str, mtime: float, *lines: str):
        (folder / name).write_text(
            "\n".join(padding + line for line in [HEADER, *lines])
        )
        os.utime(folder / name, (mtime, mtime))
        return (
            rows(track_zip_assignments(str(folder), tables, store)),
            rows(track_skill_assignments(str(folder), tables, staff, store)),
        )

    write_and_track("a.csv", 1.6e9, "0100-CC01,cy,9,,,,,501,0200-CC01")
    assert write_and_track(
        "b.csv", 1.5e9, "0100-CC01,bob,6,,,,,7,y", '0100-CC01,di,"6,9",,,,,501,x'
    ) == (
        [("00007", "y", 1, None, 1), ("00501", "0200-CC01", 1, 2, 2)],
        [(1, 6, "di", 2), (1, 9, "cy", 1)],
    )


def test_sheet_is_reingested_only_when_content_is_new(tmp_path, store):
    sheet = tmp_path / "sheets" / "a.csv"
    padding = "," * 291
    sheet.parent.mkdir()

    def write_and_ingest(town: str, mtime: float) -> list[tuple]:
        sheet.write_text(f"{padding}{HEADER}\n{padding},,,,,,,501,{town}\n")
        os.utime(sheet, (mtime, mtime))
        return rows(
            ingest_new_sheets(str(sheet.parent), store.run("intake")), "seq", "town"
        )

    assert write_and_ingest("x", 1.1e9) == [(1, "x")]
    assert write_and_ingest("x", 1.2e9) == []
    assert write_and_ingest("y", 1.3e9) == [(2, "y")]
    assert write_and_ingest("x", 1.4e9) == []


def test_manager_requests_rewrite_only_territories_table(
    spark, tmp_path, tables, staff
):
    harness = AlignmentHarness(spark, tmp_path, tables, staff)
    harness.sheets = tmp_path / "managers only"
    harness.sheets.mkdir()
    harness.drop("a.csv", "0100-CC01,di,10,,,,,,")
    harness.align(MONDAY)
    was_written = [
        bool(harness.store.entries(name))
        for name in ("territories", "territory_skills", "postal_mappings")
    ]
    assert was_written == [True, False, False]


def test_later_export_inserts_new_rows_without_reverting_updates(
    spark, tables, staff, store
):
    jobs.change_managers(
        requests(spark, skill("0200-CC01", "cy", "10")),
        tables,
        staff,
        store.run("first"),
    )
    later_export = make_territory_tables(
        spark, [territory(2, "0200-CC01"), territory(3, "0300-CC01")]
    )
    jobs.change_managers(
        requests(spark, skill("0300-CC01", "di", "10")),
        later_export,
        staff,
        store.run("second"),
    )
    assert rows(store.latest("territories"), "territory_id", "owner_id") == [
        (1, "boss"),
        (2, "cy"),
        (3, "di"),
    ]


def test_selector_code_can_map_to_multiple_skills(spark, tables, staff, store):
    catalogue_df = make_df(
        spark, "selector_code INT, skill_code INT", [(1, 21), (1, 22), (12, 9)]
    )
    tables = replace(tables, catalogue=SkillCatalogue.from_table(catalogue_df))
    skill_requests = [
        skill("0200-CC01", "cy", "ALL", "1"),
        skill("0200-CC01", "di", "1"),
        skill("0200-CC01", "di", "9"),
    ]
    skill_requests.append(skill("0200-CC01", "di", "13"))
    updated_df = jobs.update_skills(
        requests(spark, *skill_requests), tables, staff, store.run("skills")
    )
    assert rows(updated_df.filter("territory_id = 2"), "skill_code", "owner_id") == [
        (9, "cy"),
        (21, "di"),
        (22, "di"),
    ]
    assert rows(
        store.latest("skill_requests_rejected"), "skills_replace", "outcome"
    ) == [("13", "bad_selector")]


def test_staffing_adds_catalogue_skills_to_new_territories_and_is_idempotent(
    spark, tables, staff, store
):
    catalogue_df = make_df(
        spark,
        "selector_code INT, skill_code INT",
        [(2, 11), (2, 11), (5, 11), (9, 9), (9, 12)],
    )
    requests_df = requests(
        spark,
        skill("0100-CC09", "cy", "5") | {"zip": "502", "town": "0100-CC09"},
        skill("0100-CC01", "bob", "6"),
        skill("0100-CC01", "di", "ALL", "2,5"),
        skill("0200-CC01", "nobody", "ALL"),
    )
    first_run_rows = rows(
        jobs.staff_territories(
            requests_df, catalogue_df, tables, staff, store.run("staff", MONDAY)
        )
    )
    assert first_run_rows == [
        (1, "0100-CC01", 6, "ann", "Active", False),
        (1, "0100-CC01", 9, "di", "Active", False),
        (1, "0100-CC01", 11, "bob", "Active", True),
        (1, "0100-CC01", 12, "di", "Active", True),
        (1, "0100-CC09", 9, None, "Active", True),
        (1, "0100-CC09", 11, "cy", "Active", True),
        (1, "0100-CC09", 12, None, "Active", True),
        (2, "0200-CC01", 9, "bob", "Active", False),
    ]
    assert store.latest("territories").count() == 3
    assert rows(store.latest("skill_requests_rejected"), "outcome") == [
        ("unknown_employee",)
    ]
    rerun_rows = rows(
        jobs.staff_territories(
            requests_df, catalogue_df, tables, staff, store.run("staff", TUESDAY)
        )
    )
    assert {row[1:] for row in rerun_rows} == {
        (*row[1:-1], False) for row in first_run_rows
    }


def test_empty_catalogue_leaves_skills_unchanged(spark, tables, staff, store):
    catalogue_df = make_df(spark, "selector_code INT, skill_code INT", [])
    requests_df = requests(
        spark, skill("0100-CC01", "di", "ALL") | {"zip": "502", "town": "0100-CC09"}
    )
    skills_df = jobs.staff_territories(
        requests_df, catalogue_df, tables, staff, store.run("staff")
    )
    assert rows(skills_df, "owner_id", "added") == [
        ("ann", False),
        ("ann", False),
        ("bob", False),
    ]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_standing_requests_are_ordered_by_submission_time_file_name_and_line(
    spark, tmp_path, tables, staff, store, files_per_batch
):
    submission_times = [
        ("a.csv", TUESDAY),
        ("b.csv", TUESDAY),
        ("c.csv", TUESDAY),
        ("c.csv", MONDAY),
    ]
    submissions_df = make_df(
        spark, "file_name STRING, handed_in_at TIMESTAMP_NTZ", submission_times
    )
    folder = tmp_path / "sheets"

    def write_and_track(sheets: dict[str, list[str]]) -> list[tuple]:
        for name, lines in sheets.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_text("\n".join([HEADER, *lines]))
        return rows(
            track_standing_requests(
                str(folder),
                tables,
                staff,
                store,
                submissions_df,
                files_per_batch=files_per_batch,
            )
        )

    write_and_track(
        {
            "b.csv/part-2.csv": ["0100-CC01,cy,9,,,,,501,from b"],
            "a.csv": ["0100-CC01,di,10,,,,,501,x"],
        }
    )
    late_sheets = {
        "b.csv/part-1.csv": [",,,,,,,,", "gone,cy,9,,,,,,"],
        "c.csv": ['0100-CC01,bob,"6,9",,,,, 501,y'],
    }
    assert (
        write_and_track(late_sheets)
        == write_and_track({})
        == [
            ("manager", "0100-CC01", 0, "di", "a.csv", 1, 1),
            ("skill", "0100-CC01", 6, "bob", "c.csv", 1, 1),
            ("skill", "0100-CC01", 9, "cy", "b.csv", 3, 2),
            ("zip", "00501", 0, "from b", "b.csv", 3, 3),
        ]
    )
    assert rows(store.history("standing_skill_requests_rejected"), "outcome") == [
        ("unknown_territory",)
    ]
