"""Queries that each apply a vectorised user-defined function to a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.extensions.rules import (
    HIGHLIGHTS_SCHEMA,
    SEGMENT_SCHEMA,
    Stretch,
    list_artists,
    pad_punctuation,
)
from turfworks.forecast.games import filter_scored_games
from turfworks.operators.custom import SlicedRule, expand_rows, map_groups, map_values
from turfworks.sources.tables import read_table


def user_value_function(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a scalar function that pads each title's commas and parentheses with spaces."""
    titles = read_table(spark, folder, "event_titles")
    padded = map_values(
        titles,
        pad_punctuation,
        ["event_title"],
        "padded_title",
        "string",
        vectorised=True,
    )
    return padded.select("title_id", "padded_title")


def user_expanding_function(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a flat-map function that emits one row per name in each title's manually parsed artist list."""
    titles = read_table(spark, folder, "event_titles").select("title_id", "artists")
    return expand_rows(
        titles,
        list_artists,
        "title_id BIGINT, item_no INT, artist_name STRING",
        vectorised=True,
    )


def user_group_function(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a grouped function that finds each player's best game and longest streak of rising scores."""
    return map_groups(
        filter_scored_games(read_table(spark, folder, "game_logs")),
        keys=["player_name"],
        order=["seq"],
        rule=SlicedRule(
            summarise=lambda games: [Stretch.of_games(games)],
            schema=SEGMENT_SCHEMA,
            combine=lambda segments: [Stretch.of_stretches(segments).highlights()],
        ),
        schema=HIGHLIGHTS_SCHEMA,
        vectorised=True,
    )
