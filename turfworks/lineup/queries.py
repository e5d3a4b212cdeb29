"""Lineup queries over a folder of exported tables. Players are valued by their recent average score."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.lineup.rosters import (
    RosterRules,
    build_candidate_pool,
    select_best_rosters,
    average_recent_points,
    summarise_slates,
)
from turfworks.sources.tables import read_table, read_tables


def lineup_candidates(
    spark: SparkSession, folder: str, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Return each slate's eligible players with their position, salary and points."""
    salaries, games = read_tables(spark, folder, "slate_salaries", "game_logs")
    return build_candidate_pool(salaries, average_recent_points(games), rules)


def lineup_picks(
    spark: SparkSession, folder: str, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Return one row per player in each slate's optimal roster, ready for contest entry."""
    return select_best_rosters(lineup_candidates(spark, folder, rules), rules)


def best_lineups(
    spark: SparkSession, folder: str, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Return each slate's highest-scoring feasible roster and its totals."""
    picks = lineup_picks(spark, folder, rules)
    return summarise_slates(picks, read_table(spark, folder, "slate_salaries"))
