"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from tests.support import make_df, make_link, mappings, rows, territory, write_tables
from turfworks.catalogue import discover_queries
from turfworks.cli import main
from turfworks.sources.csv import write_csv
from turfworks.sources.tables import ALL_SCHEMAS, read_table


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_imported_csv_can_be_queried(spark, tmp_path):
    (tmp_path / "roles.csv").write_text("Parent,Child\nold,a\nnew,a\n")
    csv_path, tables_dir, output_dir = (
        str(tmp_path / name) for name in ("roles.csv", "tables", "output")
    )
    column_args = ["--column", "child_role=Child", "parent_role=Parent"]
    main(
        [
            "import",
            "role_edges",
            "--sheets",
            csv_path,
            "--tables",
            tables_dir,
            *column_args,
        ]
    )
    main(["query", "role_parent_edges", "--tables", tables_dir, "--output", output_dir])
    assert rows(spark.read.parquet(output_dir)) == [("a", "new", 2, 2)]


def test_imported_titles_can_be_tagged(tmp_path, store):
    (tmp_path / "parses.csv").write_text(
        "Title,Names\n" + 'Zoë w/ Al,"Zoë, Al"\n' * 9, "latin-1"
    )
    source_args = ["--sheets", str(tmp_path / "parses.csv"), "--encoding", "latin-1"]
    column_args = ["--column", "event_title=Title", "artists=Names"]
    main(
        [
            "import",
            "event_titles",
            *source_args,
            "--tables",
            str(tmp_path),
            *column_args,
        ]
    )
    titles_path = str(tmp_path / "event_titles.parquet")
    model_path = str(tmp_path / "model")
    main(
        [
            "artists",
            "--titles",
            titles_path,
            "--model",
            model_path,
            "--store",
            store.root,
        ]
    )
    assert (
        rows(store.latest("extracted_artists"), "predicted_artists")
        == [("Zoë, Al",)] * 9
    )


def test_territory_commands_read_upstream_outputs(tmp_path, store):
    national_fields = {
        "business_type": "National Account",
        "national_number": "N1",
        "billing_id": 5,
    }
    tables_dir = write_tables(
        tmp_path,
        territories=[territory(1, "0100-CC04", {9: "ann"}, district="D1-North")],
        postal_mappings=mappings([("00501", 1)]),
        account_links=[
            make_link(1, 11, "00501", "ann"),
            make_link(2, 12, "00501", "boss", **national_fields),
        ],
        crm_users=[{"user_id": "bob"}],
    )
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "a.csv").write_text(
        "Territory,EmployeeAdd,SkillsReplace,Except,Zip,Town\nD1-CC01,bob,ALL,,,\n"
    )
    common_args = ["--tables", tables_dir, "--store", store.root]
    queue_args = [*common_args, "--queue", str(tmp_path / "queue")]
    main(["renumber", *common_args])
    main(["align", *queue_args, "--sheets", str(tmp_path / "sheets")])
    main(
        [
            "delist",
            *common_args,
            "--number",
            "N1",
            "--manager",
            "boss",
            "--realign-into",
            queue_args[-1],
        ]
    )
    main(["drain", *queue_args])
    assert rows(store.latest("locations"), "location_id", "owner_id") == [
        (11, "bob"),
        (12, "bob"),
    ]
    main(["realign", *queue_args])
    assert store.latest("realignments_accepted").isEmpty()


def test_realign_applies_vertical_routing_option(tmp_path, store):
    tables_dir = write_tables(
        tmp_path,
        territories=[territory(1, "North", {6: "banker", 9: "ann"})],
        postal_mappings=mappings([("00501", 1)]),
        account_links=[
            make_link(1, 11, "00501", "x", "Credit Union"),
            make_link(2, 12, "00501", "x", "Army"),
        ],
    )
    path_args = [
        "--tables",
        tables_dir,
        "--store",
        store.root,
        "--queue",
        str(tmp_path / "queue"),
    ]
    main(["realign", *path_args, "--vertical", "Credit Union=6", "Army="])
    assert rows(
        store.latest("realignments_accepted"), "location_id", "new_owner_id"
    ) == [(11, "banker")]


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (
            ["reconcile", "--object", "Contact", "--cutoff", "2019-06-01"],
            "side_by_side_Contact",
        ),
        (["managers", "--company-word", "guard"], "manager_level_counts"),
    ],
)
def test_audit_commands_write_reports(small_folder, store, arguments, table):
    main([*arguments, "--tables", small_folder, "--store", store.root])
    assert not store.latest(table).isEmpty()


@pytest.mark.parametrize(
    ("command", "folder", "tables"),
    [
        (
            "track-requests",
            "sheets",
            ["zip_assignments", "tracked_skill_requests_rejected"],
        ),
        (
            "track-standing",
            "sheets",
            ["standing_requests", "standing_skill_requests_rejected"],
        ),
        ("track-queue", "queue", ["queue_ledger"]),
        ("track-artists", "model", ["artist_log"]),
        ("track-form", None, ["player_form"]),
        ("track-mismatches", None, ["mismatch_counts"]),
    ],
)
def test_tracking_commands_populate_output_tables(
    small_folder, tmp_path, store, command, folder, tables
):
    csv_by_folder = {
        "sheets": "Seq,Territory,EmployeeAdd,SkillsReplace,Except,Zip,Town\n1,a,b,ALL,,501,c\n",
        "queue": "0,1\n1,ann\n",
    }
    for name, text in csv_by_folder.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(text)
    folder_args = [f"--{folder}", str(tmp_path / folder)] if folder else []
    main([command, "--tables", small_folder, "--store", store.root, *folder_args])
    assert not any(store.latest(table).isEmpty() for table in tables)


def test_model_commands_accept_csv_input(spark, small_folder, tmp_path, store):
    def export_csv(name: str) -> str:
        write_csv(read_table(spark, small_folder, name), str(tmp_path / name))
        return str(tmp_path / name)

    input_args = [
        "--games",
        export_csv("game_logs"),
        "--salaries",
        export_csv("slate_salaries"),
    ]
    lineup_args = ["--quota", "PG=1", "C=1", "--cap", "15000", "--trees", "2"]
    main(["lineups", *input_args, *lineup_args, "--store", store.root])
    totals = store.latest("slate_totals").collect()
    feasible_slates = [slate for slate in totals if slate.feasible]
    assert feasible_slates and all(
        slate.total_salary <= 15_000 for slate in feasible_slates
    )
    assert store.latest("rosters").count() == 2 * len(feasible_slates)
    assert store.latest("unfillable_slates").count() == len(totals) - len(
        feasible_slates
    )

    model_path = str(tmp_path / "model")
    main(
        [
            "artists",
            "--titles",
            export_csv("event_titles"),
            "--model",
            model_path,
            "--store",
            store.root,
        ]
    )
    titles_df = read_table(spark, small_folder, "event_titles")
    assert rows(store.latest("extracted_artists"), "title_id") == rows(
        titles_df, "title_id"
    )
    assert not store.latest("tagger_weights").isEmpty()


def test_forecast_supports_custom_schema_and_target(tmp_path, store):
    lines = (
        f"{n},Al,away,{n},{n % 7 + 1},{n % 7 + 2},{2 * (n % 7 + 1)}" for n in range(20)
    )
    (tmp_path / "log.csv").write_text(
        "\n".join(["seq,player_name,venue,ticket,F.G.%,position,goals", *lines])
    )
    experiment_args = [
        "--target",
        "goals",
        "--ignore",
        "ticket",
        "--overlapping-split",
        "--trees",
        "2",
    ]
    main(
        [
            "forecast",
            "--games",
            str(tmp_path / "log.csv"),
            "--store",
            store.root,
            *experiment_args,
        ]
    )
    assert rows(store.latest("statistic_screen"), "feature", "selected") == [
        ("F.G.%", True),
        ("position", True),
    ]
    assert rows(store.latest("game_predictions"), "seq", "actual", "in_training") == [
        (n, 2 * (n % 7 + 1), n >= 12) for n in range(10, 18)
    ]
    assert rows(store.latest("model_errors"), "player_name") == rows(
        store.latest("forecasts"), "player_name"
    )
    assert store.latest("game_logs_unreadable_cells").isEmpty()


def test_commands_read_skill_catalogue_and_allowed_values_tables(
    spark, tmp_path, store
):
    tables_dir = write_tables(
        tmp_path,
        territories=[territory(1, "North")],
        crm_users=[{"user_id": "bob"}],
        request_rows=[
            {
                "seq": 1,
                "territory": "North",
                "employee_add": "bob",
                "skills_replace": "2",
            }
        ],
    )
    for name, row in {
        "skill_catalogue": (2, 11),
        "allowed_values": ("source", "Deal", "Stage", "won"),
    }.items():
        make_df(spark, ALL_SCHEMAS[name], [row]).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    for command in ("staff", "values"):
        main([command, "--tables", tables_dir, "--store", store.root])
    assert rows(store.latest("territory_skills"), "skill_code", "owner_id") == [
        (11, "bob")
    ]
    assert rows(store.latest("field_value_counts"), "field_value", "record_count") == [
        ("won", 0)
    ]
