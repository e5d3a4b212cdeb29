"""Tests comparing roster selection with a brute-force search."""

import subprocess
import sys
from collections import Counter, defaultdict
from itertools import chain, combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import spark_partition_id

from tests.support import make_df, read_records, rows, run_sql, table
from turfworks.lineup.knapsack import best_roster, compute_position_frontier
from turfworks.lineup.queries import best_lineups, lineup_picks
from turfworks.lineup.rosters import (
    POSITION_QUOTAS,
    SALARY_CAP,
    RosterRules,
    build_candidate_pool,
    select_best_rosters,
    prune_candidates,
)
from turfworks.lineup.sql import LINEUP_CANDIDATES

POOL_SCHEMA = "slate_id BIGINT, player_name STRING, roster_position STRING, salary INT, points DOUBLE"


def compute_optimal_score(players: list[tuple], quotas: dict, cap: int) -> float | None:
    """Return the best feasible roster score for ``(position, salary, points)`` players, or None if infeasible."""
    position_combinations = [
        combinations([player for player in players if player[0] == position], quota)
        for position, quota in quotas.items()
    ]
    rosters = ([*chain(*groups)] for groups in product(*position_combinations))
    feasible_rosters = (
        roster for roster in rosters if sum(player[1] for player in roster) <= cap
    )
    return max(
        (sum(player[2] for player in roster) for roster in feasible_rosters),
        default=None,
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    players=st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 12), st.integers(-5, 20)),
        min_size=1,
        max_size=14,
    ),
    quotas=st.tuples(st.integers(1, 3), st.integers(0, 2), st.integers(0, 1)),
    cap=st.integers(1, 120),
    unit=st.sampled_from([1, 3]),
)
def test_knapsack_finds_optimal_roster(players, quotas, cap, unit):
    players = [
        (position, salary * unit, points) for position, salary, points in players
    ]
    groups = [
        [player for player in players if player[0] == position]
        for position in range(len(quotas))
    ]
    frontiers = [
        compute_position_frontier(*np.array(group).reshape(-1, 3).T[1:], quota, cap)
        for group, quota in zip(groups, quotas)
    ]
    roster = [
        group[pick]
        for group, picks in zip(groups, best_roster(frontiers, quotas, cap))
        for pick in set(picks)
    ]
    total_points = sum(player[2] for player in roster) if roster else None
    assert total_points == compute_optimal_score(players, dict(enumerate(quotas)), cap)
    if roster:
        assert Counter(player[0] for player in roster) == Counter(
            dict(enumerate(quotas))
        )
        assert sum(player[1] for player in roster) <= cap


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"])
def test_each_slate_has_optimal_roster_or_is_marked_infeasible(spark, request, folder):
    folder = request.getfixturevalue(folder)
    candidates_by_slate = defaultdict(dict)
    for slate, name, *player in run_sql(folder, LINEUP_CANDIDATES)[1]:
        candidates_by_slate[slate][name] = tuple(player)
    slates = best_lineups(spark, folder).collect()
    expected_slate_ids = {
        record["slate_id"] for record in read_records(folder, "slate_salaries")
    }
    assert sorted(slate.slate_id for slate in slates) == sorted(expected_slate_ids)
    assert {slate.feasible for slate in slates} == {True, False}
    for slate in slates:
        optimal_score = compute_optimal_score(
            list(candidates_by_slate[slate.slate_id].values()),
            POSITION_QUOTAS,
            SALARY_CAP,
        )
        if optimal_score is None:
            assert slate[1:] == (False, None, None, None)
            continue
        roster = [
            candidates_by_slate[slate.slate_id][name]
            for name in set(slate.roster.split("|"))
        ]
        assert Counter(player[0] for player in roster) == POSITION_QUOTAS
        assert sum(player[1] for player in roster) == slate.total_salary <= SALARY_CAP
        assert (
            sum(player[2] for player in roster)
            == pytest.approx(optimal_score)
            == slate.total_points
        )


def test_picks_are_numbered_by_name_within_position(spark, awkward_folder):
    picks_by_slate_position = defaultdict(list)
    for slate, position, pick_no, name, *_ in rows(lineup_picks(spark, awkward_folder)):
        picks_by_slate_position[slate, position].append((pick_no, name))
    assert picks_by_slate_position
    for (_, position), picks in picks_by_slate_position.items():
        assert picks == [*enumerate(sorted(name for _, name in picks), 1)]
        assert len(picks) == POSITION_QUOTAS[position]


def test_salary_cap_is_inclusive_and_quotas_are_exact(spark):
    players = [
        ("g1", "G", 6, 10.0),
        ("g2", "G", 4, 8.0),
        ("c1", "C", 6, 9.0),
        ("c2", "C", 4, 5.0),
    ]
    pool_df = make_df(
        spark, POOL_SCHEMA, [(1, *player) for player in players] + [(2, *players[0])]
    )
    assert rows(
        select_best_rosters(pool_df, RosterRules({"G": 1, "C": 1}, cap=10))
    ) == [
        (1, "C", 1, "c1", 6, 9.0),
        (1, "G", 1, "g2", 4, 8.0),
    ]


def test_pruning_bounds_candidate_count_for_large_slate(spark):
    pool_df = make_df(
        spark,
        POOL_SCHEMA,
        [(1, f"p{n}", "C", 1 + n % 20, float(n)) for n in range(20_000)],
    )
    rules = RosterRules({"C": 2}, cap=10)
    assert prune_candidates(pool_df, rules).count() == 20
    assert (
        sum(points for (points,) in rows(select_best_rosters(pool_df, rules), "points"))
        == 2 * 19_980 + 8
    )


def test_slate_without_dominated_players_is_solved_exactly(spark):
    """Points are proportional to salary, so a roster that spends the full cap is optimal."""
    salaries = (
        np.random.default_rng(3)
        .choice(range(3_500, 12_000), 5_000, replace=False)
        .tolist()
    )
    players = [
        (1, f"p{n}", [*POSITION_QUOTAS][n % 5], salary, salary / 128)
        for n, salary in enumerate(salaries)
    ]
    pool_df = make_df(spark, POOL_SCHEMA, players)
    assert prune_candidates(pool_df).select(spark_partition_id()).distinct().count() > 1
    picks = select_best_rosters(pool_df).collect()
    assert Counter(pick.roster_position for pick in set(picks)) == POSITION_QUOTAS
    assert sum(pick.salary for pick in picks) == SALARY_CAP


def test_pruning_removes_players_dominated_at_least_quota_times(spark):
    points = {1: 5.0, 2: 5.0, 3: 5.0, 4: 9.0, 5: 6.0, 6: 6.0, 7: 1.0}
    pool_df = make_df(
        spark,
        POOL_SCHEMA,
        [(1, f"p{salary}", "C", salary, points[salary]) for salary in points],
    )
    assert rows(prune_candidates(pool_df, RosterRules({"C": 2})), "salary") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_candidate_pool_omits_excluded_players(spark):
    base_record = {"slate_id": 1, "roster_position": "C", "salary": 5}
    salaries_df = table(
        spark,
        "slate_salaries",
        [{**base_record, "seq": 1, "nickname": n} for n in "ab"],
    )
    points_df = make_df(
        spark, "player_name STRING, points DOUBLE", [("a", 1.0), ("b", 2.0)]
    )
    assert rows(
        build_candidate_pool(salaries_df, points_df, RosterRules(excluded=["b"])),
        "player_name",
    ) == [("a",)]


def test_pickled_solver_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; sys.modules['turfworks'] = None; "
        "solve, arguments = pickle.load(sys.stdin.buffer); print(solve(*arguments))"
    )
    task = best_roster, (
        [compute_position_frontier(np.array([5, 4]), np.array([1.0, 2.0]), 1, 9)],
        [1],
        9,
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), cwd=tmp_path
    )
    assert stdout.strip() == b"[[1]]"
