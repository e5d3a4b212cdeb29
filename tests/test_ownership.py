"""Tests for realignment, delisting and renumbering, using hand-crafted cases."""

import pytest

from tests.support import (
    get_executed_plan,
    make_df,
    make_link,
    rows,
    run_sql,
    table,
    territory,
    make_territory_tables,
)
from turfworks.crm.accounts import get_current_links, locations
from turfworks.crm.territories import TerritoryTables
from turfworks.delisting.jobs import delist, remove_from_teams
from turfworks.delisting.scope import Delisting
from turfworks.owner_queue.jobs import drain_queue
from turfworks.ownership.jobs import realign
from turfworks.ownership.queries import territory_reach_approx
from turfworks.ownership.realign import resolve_owners, get_target_owners
from turfworks.ownership.sql import EXACT_TERRITORY_REACH
from turfworks.renumbering.jobs import rename_territories
from turfworks.sources.tables import read_table


@pytest.fixture
def tables(spark):
    return make_territory_tables(
        spark,
        [
            territory(1, "North", {6: "banker", 9: "ann"}),
            territory(2, "South", {9: "bob"}),
        ],
        [("11111", 1), ("22222", 2)],
    )


@pytest.fixture
def links(spark):
    return table(
        spark,
        "account_links",
        [
            make_link(1, 10, "11111-0001", "old", "Banking"),
            make_link(
                2, 10, "11111", "other", "Retail", business_type="Small Commercial"
            ),
            make_link(3, 20, "11111", "old"),
            make_link(4, 20, "11111", "old", business_type=None),
            make_link(5, 30, "11111", "old", "Federal"),
            make_link(6, 40, "11111", "old", "Education"),
            make_link(7, 50, "11111 22222", "ann"),
            make_link(8, 60, "11111", None),
        ],
    )


def test_each_territory_location_pair_resolves_to_owner_or_reason(links, tables):
    resolved = resolve_owners(links, tables)
    assert rows(resolved, "territory_id", "location_id", "skill_code", "reason") == [
        (1, 10, 6, None),
        (1, 20, 9, "not_commercial"),
        (1, 30, None, "barred_vertical"),
        (1, 40, 7, "no_skill_owner"),
        (1, 50, 9, None),
        (2, 50, 9, None),
    ]


def test_vertical_routing_is_configurable(links, tables):
    owners = get_target_owners(links, tables, {"Education": 6, "Banking": None})
    assert rows(owners.filter("territory_id = 1"), "location_id", "new_owner_id") == [
        (30, "ann"),
        (40, "banker"),
        (50, "ann"),
    ]


def test_realign_updates_named_territories_and_rejects_pairs_without_owner(
    links, tables, store
):
    changes = realign(
        links, tables, store.run("realign"), territory_names=["North", "Nowhere"]
    )
    assert rows(changes) == [(1, 10, 6, "old", "banker")]
    assert rows(store.latest("realignments_rejected"), "location_id", "reason") == [
        (40, "no_skill_owner")
    ]


def test_realign_is_noop_after_queue_is_drained(links, tables, store, tmp_path):
    queue = str(tmp_path / "queue")
    realign(links, tables, store.run("realign"), queue, ["North"])
    drain_queue(queue, locations(links, "owner_id"), None, store)
    rerun_changes = realign(
        get_current_links(links, store), tables, store.run("realign"), queue, ["North"]
    )
    assert rerun_changes.isEmpty()


def test_realignment_plan_uses_equi_joins_and_column_pruning(spark, small_folder):
    account_links = read_table(spark, small_folder, "account_links")
    plan = get_executed_plan(
        get_target_owners(account_links, TerritoryTables.read(spark, small_folder))
    )
    assert plan.count("FileScan parquet [link_id") == 1
    for forbidden in ("NestedLoop", "Cartesian", "Python", "national_number"):
        assert forbidden not in plan


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_approx_territory_reach_is_close_to_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, exact = run_sql(folder, EXACT_TERRITORY_REACH)
    for actual, expected in zip(
        rows(territory_reach_approx(spark, folder)), sorted(exact), strict=True
    ):
        assert actual[0] == expected[0]
        assert actual[1:] == pytest.approx(expected[1:], rel=0.03)


def test_delistings_are_cumulative_and_idempotent(spark, tables, store):
    def make_national_link(n: int, national_number: str | None, site_name: str) -> dict:
        record = make_link(n, n, "22222-9", "boss", account_id=f"A{n}", billing_id=n)
        record["site"]["site_name"] = site_name
        return {
            **record,
            "business_type": "National Account",
            "national_number": national_number,
        }

    national_links = table(
        spark,
        "account_links",
        [
            make_national_link(1, "N1", "x"),
            make_national_link(2, None, "MEGAmart 2"),
            make_national_link(3, "N3", "y"),
        ],
    )
    teams = [
        {"user_id": user, "team_accounts": ["A1", "A2", "A3"]}
        for user in ("boss", "aide")
    ]

    def run_delisting(delisting: Delisting):
        scope = delist(
            delisting,
            national_links,
            table(spark, "crm_users", teams),
            tables,
            store.run("delist"),
        )
        return (
            rows(scope, "link_id", "zip_match", "territory_rep"),
            rows(
                store.latest("billing_accounts").filter("business_type = 'Commercial'"),
                "billing_id",
            ),
            rows(store.latest("team_members").filter("user_id = 'boss'"), "account_id"),
        )

    first_delisting = Delisting(["N1"], "boss", ["Megamart"])
    expected = [(1, "22222", "bob"), (2, "22222", "bob")], [(1,), (2,)], [("A3",)]
    assert run_delisting(first_delisting) == expected
    assert run_delisting(first_delisting) == expected
    assert rows(
        get_target_owners(get_current_links(national_links, store), tables),
        "location_id",
    ) == [(1,), (2,)]
    assert run_delisting(Delisting(["N3"], "boss"))[1:] == ([(1,), (2,), (3,)], [])
    assert store.latest("team_members").count() == 3


def test_district_renumbering_preserves_town_order(spark, store):
    names = [
        "0100-CC01",
        "0100-CC04",
        "0200-CC01",
        "0200-CC2",
        "0200-CC07",
        "0300-CC03",
    ]
    names += ["0300-Vacant", "0300-CCx"]
    records = [territory(n, name, district="D900-East") for n, name in enumerate(names)]
    records.append(territory(8, "D100-CC05", {9: "ann"}, district="D100-West"))
    before = table(spark, "territories", records)
    renamed = rename_territories(before, store.run("renumber"))
    assert [name for _, name in rows(renamed, "territory_id", "final_name")] == [
        *(f"D900-CC0{n}" for n in (4, 5, 1, 2, 3, 6)),
        "0300-Vacant",
        "0300-CCx",
        "D100-CC05",
    ]
    assert rows(store.latest("renumbering_rejected"), "territory_name") == [
        ("0300-CCx",)
    ]
    after = store.latest("territories")
    assert rows(after.drop("territory_name")) == rows(before.drop("territory_name"))


def test_later_export_adds_memberships_without_restoring_removed_ones(spark, store):
    def remove_membership(account_id: str, *exported_accounts: str) -> list[tuple]:
        crm_users = table(
            spark,
            "crm_users",
            [{"user_id": "boss", "team_accounts": exported_accounts}],
        )
        scope = make_df(spark, "account_id STRING", [(account_id,)])
        return rows(
            remove_from_teams(scope, "boss", crm_users, store.run("delist")),
            "account_id",
        )

    assert remove_membership("A1", "A1", "A2") == [("A2",)]
    assert remove_membership("A9", "A1", "A2", "A3") == [("A2",), ("A3",)]
    assert remove_membership("A2", "A1", "A2", "A3", "A9") == [("A3",), ("A9",)]
