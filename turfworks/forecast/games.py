"""Game log loading and per-player transformations, with games ordered by ``seq``."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, col, desc, lit, when
from pyspark.sql.types import NumericType

from turfworks.functions.numbers import is_finite
from turfworks.operators.groups import top_n_per_key
from turfworks.operators.ordered import BoundedWindowColumns, with_ordered_group_columns
from turfworks.sources.cells import quoted_col
from turfworks.sources.csv import CsvFormat
from turfworks.sources.inputs import read_input
from turfworks.sources.store import Run

# The forecast target, and the box-score statistics that are candidate features.
SCORE_COLUMN = "fantasy_pts"
STATISTICS = [
    "mins",
    "pts",
    "fgm",
    "fga",
    "fg_pct",
    "fg3m",
    "fta",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "plus_minus",
]

# Window sizes for trailing means, in games.
WINDOW_SIZES = [1, 3, 5, 10]

# The percentage of a player's history used for training.
TRAINING_PERCENT = 80


def read_game_logs(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    run: Run | None = None,
) -> DataFrame:
    """Read game logs from CSV files with headers or from an imported table.

    An extra CSV column is read as numeric if any of its values is numeric.
    """
    return read_input(spark, path, "game_logs", csv_format, run, other_columns="DOUBLE")


def get_numeric_statistics(
    games: DataFrame, excluded: Collection[str] = (SCORE_COLUMN,)
) -> list[str]:
    """Return the names of all numeric columns except ``seq`` and those in ``excluded``."""
    numeric_cols = (
        field.name for field in games.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in ("seq", *excluded)]


def col_as_double(name: str) -> Column:
    """Cast a numeric column to double to avoid integer overflow in multiplication."""
    return quoted_col(name).cast("double")


def filter_scored_games(games: DataFrame) -> DataFrame:
    """Return ``(seq, player_name, fantasy_pts)`` for games with a non-null player and a finite score."""
    scored_games = games.filter(
        col("player_name").isNotNull() & is_finite(SCORE_COLUMN)
    )
    return scored_games.select("seq", "player_name", SCORE_COLUMN)


def get_latest_games(scored_games: DataFrame) -> DataFrame:
    """Return each player's last ten scored games."""
    return top_n_per_key(
        scored_games, ["player_name"], [desc("seq")], max(WINDOW_SIZES)
    )


def percent_of(count: Column, percent: int) -> Column:
    """Compute a percentage of ``count``, rounded down, using integer arithmetic."""
    return call_function("div", count * percent, lit(100))


def summarise_players(games: DataFrame) -> DataFrame:
    """Aggregate game counts, mean score and last game date for each player with a non-empty name."""
    score = when(is_finite(SCORE_COLUMN), col(SCORE_COLUMN))
    return (
        games.filter(col("player_name") != "")
        .groupBy("player_name")
        .agg(
            F.count("*").alias("game_count"),
            F.count(score).alias("scored_count"),
            avg(score).alias("mean_points"),
            F.max("game_date").alias("last_game_date"),
        )
    )


def compute_rolling_means(games: DataFrame) -> DataFrame:
    """Compute each player's rolling mean score for each window size, including the current game.

    A mean is null unless its window is full and all scores in it are finite.
    """
    score = when(is_finite(SCORE_COLUMN), col(SCORE_COLUMN))

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        frames = {
            window_size: window.rowsBetween(1 - window_size, 0)
            for window_size in WINDOW_SIZES
        }
        return {
            f"roll{window_size}": when(
                F.count(score).over(frame) == window_size, avg(score).over(frame)
            )
            for window_size, frame in frames.items()
        }

    player_games = games.filter(col("player_name").isNotNull()).select(
        "seq", "player_name", SCORE_COLUMN
    )
    rolling_means = with_ordered_group_columns(
        player_games,
        ["player_name"],
        ["seq"],
        BoundedWindowColumns(build_mean_columns, before=max(WINDOW_SIZES) - 1),
    )
    return rolling_means.select(
        "seq", "player_name", *(f"roll{window_size}" for window_size in WINDOW_SIZES)
    )


def train_test_flags(
    index: Column, size: Column, overlapping: bool
) -> tuple[Column, Column]:
    """Return ``(is_train, is_test)`` for the game at ``index`` in a history of ``size`` games.

    The overlapping split trains on the last 80% and tests on the first 80%. The chronological split
    tests on the last 20% and trains on the rest, so it is the one used for model evaluation.
    """
    train_size = percent_of(size, TRAINING_PERCENT)
    holdout_size = percent_of(size, 100 - TRAINING_PERCENT)
    return (
        (index >= size - train_size, index < size - holdout_size)
        if overlapping
        else (index < train_size, index >= train_size)
    )


def split_by_position(games: DataFrame) -> DataFrame:
    """Flag each scored game for the overlapping and chronological splits; see :func:`train_test_flags`."""
    index = col("position")
    size = col("group_size")
    overlap_train, overlap_test = train_test_flags(index, size, overlapping=True)
    _, chrono_test = train_test_flags(index, size, overlapping=False)
    return with_ordered_group_columns(
        filter_scored_games(games).drop(SCORE_COLUMN), ["player_name"], ["seq"]
    ).select(
        "seq",
        "player_name",
        index.alias("game_index"),
        size.alias("history_size"),
        overlap_train.alias("overlap_train"),
        overlap_test.alias("overlap_test"),
        chrono_test.alias("chrono_test"),
    )
