"""Select each slate's optimal roster from salary lists and player points."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    lit,
    pandas_udf,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from turfworks.forecast.games import SCORE_COLUMN, get_latest_games, filter_scored_games
from turfworks.functions.arrays import join_sorted
from turfworks.functions.text import is_distinct_from
from turfworks.lineup.knapsack import best_roster, compute_position_frontier
from turfworks.operators.groups import last_per_key, top_n_per_key
from turfworks.operators.joins import lookup_join
from turfworks.plans.shaping import repartition_by_keys

# Required players per position, the roster salary cap, and the injury status code for "out".
POSITION_QUOTAS = {"PG": 2, "SG": 2, "SF": 2, "PF": 2, "C": 1}
SALARY_CAP = 60_000
OUT_STATUS = "O"

_POSITION_KEY = ["slate_id", "roster_position"]


@dataclass(frozen=True)
class RosterRules:
    """Roster constraints: exact position quotas, an inclusive salary cap and excluded players."""

    quotas: Mapping[str, int] = field(default_factory=POSITION_QUOTAS.copy)
    cap: int = SALARY_CAP
    excluded: Sequence[str] = ()


def average_recent_points(games: DataFrame) -> DataFrame:
    """Return each player's mean score over their last ten games as ``(player_name, points)``."""
    latest_games = get_latest_games(filter_scored_games(games))
    return latest_games.groupBy("player_name").agg(avg(SCORE_COLUMN).alias("points"))


def build_candidate_pool(
    salaries: DataFrame, points: DataFrame, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Return each slate's eligible players and their points, using their latest listing on that slate."""
    listings = salaries.where(col("nickname").isNotNull()).select(
        "slate_id",
        col("nickname").alias("player_name"),
        "seq",
        "roster_position",
        "salary",
        "injury",
    )
    available = last_per_key(listings, ["slate_id", "player_name"], ["seq"]).where(
        col("roster_position").isin(list(rules.quotas))
        & (col("salary") > 0)
        & is_distinct_from("injury", lit(OUT_STATUS))
        & ~col("player_name").isin(list(rules.excluded))
    )
    return lookup_join(available, points, "player_name", "inner").select(
        "slate_id", "player_name", "roster_position", "salary", "points"
    )


def prune_candidates(
    candidates: DataFrame, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Drop candidates that are not needed to find an optimal roster.

    First keep the top N players per position and salary, where N is the largest quota. This leaves at
    most ``positions * largest quota * cap`` rows per slate, regardless of input size. Then drop
    dominated players: those for whom at least N others at their position cost no more and score no less.
    """
    max_quota = max(rules.quotas.values())
    rank_order = [desc("points"), "player_name"]
    affordable = candidates.where(col("salary") <= rules.cap)
    top_candidates = top_n_per_key(
        affordable, [*_POSITION_KEY, "salary"], rank_order, max_quota
    )

    salary_window = Window.partitionBy(*_POSITION_KEY).orderBy("salary", *rank_order)
    preceding_window = salary_window.rowsBetween(Window.unboundedPreceding, -1)
    max_unflagged_points = F.max(when(~col("kept"), col("points"))).over(
        preceding_window
    )
    flagged = repartition_by_keys(top_candidates, *_POSITION_KEY).withColumn(
        "kept", lit(False)
    )
    # Each pass flags the next Pareto layer: players who outscore every cheaper player not yet flagged.
    for _ in range(max_quota):
        is_non_dominated = coalesce(col("points") > max_unflagged_points, lit(True))
        flagged = flagged.withColumn("kept", col("kept") | is_non_dominated)
    return flagged.where("kept").drop("kept")


def select_best_rosters(
    candidates: DataFrame, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Return one row per player in each slate's optimal roster. Infeasible slates produce no rows.

    The Pareto frontiers of a slate's positions are computed in separate tasks. Only those frontiers,
    whose size is bounded by the salary cap, are shuffled to a single task.
    """
    quotas = {position: quota for position, quota in rules.quotas.items() if quota}
    cap = rules.cap

    @pandas_udf("array<double>")
    def compute_frontiers(
        positions: pd.Series, salaries: pd.Series, points: pd.Series
    ) -> pd.Series:
        groups = zip(salaries, points, positions.map(quotas), strict=True)
        return pd.Series([compute_position_frontier(*group, cap) for group in groups])

    @pandas_udf("array<array<int>>")
    def solve(positions: pd.Series, frontiers: pd.Series) -> pd.Series:
        slates = zip(positions, frontiers, strict=True)
        return pd.Series(
            [
                best_roster(slate_frontiers, [quotas[name] for name in names], cap)
                for names, slate_frontiers in slates
            ]
        )

    players = sort_array(
        collect_list(struct("roster_position", "player_name", "salary", "points"))
    )
    positions = sort_array(
        collect_list(struct("roster_position", "players", "frontier"))
    )
    selected_players = zip_with(
        "positions",
        "picks",
        lambda position, picks: transform(picks, lambda i: position.players[i]),
    )
    pick_no = row_number().over(
        Window.partitionBy(*_POSITION_KEY).orderBy("player_name")
    )
    frontiers = (
        prune_candidates(
            candidates.where(col("roster_position").isin(list(quotas))), rules
        )
        .groupBy(*_POSITION_KEY)
        .agg(players.alias("players"))
        .withColumn(
            "frontier",
            compute_frontiers("roster_position", "players.salary", "players.points"),
        )
    )
    return (
        repartition_by_keys(frontiers, "slate_id")
        .groupBy("slate_id")
        .agg(positions.alias("positions"))
        .where(size("positions") == len(quotas))
        .withColumn("picks", solve("positions.roster_position", "positions.frontier"))
        .select("slate_id", inline(flatten(selected_players)))
        .select(
            *_POSITION_KEY, pick_no.alias("pick_no"), "player_name", "salary", "points"
        )
    )


def summarise_slates(picks: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return one row per listed slate with a ``feasible`` flag and, if feasible, its roster and totals."""
    totals = picks.groupBy("slate_id").agg(
        F.sum("points").alias("total_points"),
        F.sum("salary").alias("total_salary"),
        join_sorted(collect_list("player_name"), "|").alias("roster"),
    )
    return (
        salaries.select("slate_id")
        .distinct()
        .join(totals, "slate_id", "left")
        .select(
            "slate_id", col("roster").isNotNull().alias("feasible"), *totals.columns[1:]
        )
    )
