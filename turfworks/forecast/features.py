"""Feature selection and feature engineering for the forecast models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from turfworks.forecast.games import (
    SCORE_COLUMN,
    WINDOW_SIZES,
    STATISTICS,
    col_as_double,
    train_test_flags,
)
from turfworks.functions.numbers import is_finite
from turfworks.operators.ordered import BoundedWindowColumns, with_ordered_group_columns

# A statistic is selected if its univariate R-squared against the score exceeds this threshold.
MIN_R_SQUARED = 0.5

_SUMS_SCHEMA = "array<struct<feature: string, pair_count: bigint, xx: double, xy: double, yy: double>>"


def screen_statistics(
    games: DataFrame,
    statistics: Sequence[str] = STATISTICS,
    threshold: float = MIN_R_SQUARED,
    target: str = SCORE_COLUMN,
) -> DataFrame:
    """Fit a univariate, no-intercept regression of the target on each statistic in a single pass."""
    y = col_as_double(target)

    def build_regression_sums(statistic: str) -> Column:
        x = when(is_finite(col_as_double(statistic)), col_as_double(statistic))
        return struct(
            lit(statistic).alias("feature"),
            count(x).alias("pair_count"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            F.sum(when(x.isNotNull(), y * y)).alias("yy"),
        )

    slope = try_divide("xy", "xx")
    r_squared = slope * try_divide("xy", "yy")
    return (
        games.filter(is_finite(y))
        .agg(
            array(*map(build_regression_sums, statistics))
            .cast(_SUMS_SCHEMA)
            .alias("sums")
        )
        .select(inline("sums"))
        .select(
            "feature",
            "pair_count",
            slope.alias("coefficient"),
            r_squared.alias("r_squared"),
            coalesce(is_finite(r_squared) & (r_squared > threshold), lit(False)).alias(
                "selected"
            ),
        )
    )


def get_feature_names(statistics: Sequence[str] = ()) -> list[str]:
    """Return the feature column names of :func:`build_feature_table`.

    A statistic that is not a valid identifier, such as ``FG%``, is named by its index.
    """
    suffixes = (name if name.isidentifier() else i for i, name in enumerate(statistics))
    return [f"prev{window_size}" for window_size in WINDOW_SIZES] + [
        f"prev_{suffix}" for suffix in suffixes
    ]


def build_feature_table(
    games: DataFrame,
    statistics: Sequence[str] = (),
    required: Sequence[str] = STATISTICS,
    overlapping: bool = False,
    target: str = SCORE_COLUMN,
    player_means: bool = False,
) -> DataFrame:
    """Build the ``actual`` target, features, ``is_train`` and ``is_test`` for each valid game after a player's first ten.

    A game is valid if it has a player and its target and ``required`` statistics are finite. Features use earlier
    games only: the target's trailing means and the previous game's value of each of ``statistics``.
    With ``player_means``, drop players without training rows and add ``player_mean``, the mean training target.
    """
    warm_up = max(WINDOW_SIZES)
    feature_names = get_feature_names(statistics)
    statistic_cols = {
        f"statistic_{i}": col_as_double(name) for i, name in enumerate(statistics)
    }

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        means = [
            avg("actual").over(window.rowsBetween(-window_size, -1))
            for window_size in WINDOW_SIZES
        ]
        lags = [lag(name).over(window) for name in statistic_cols]
        return dict(zip(feature_names, means + lags, strict=True))

    is_valid = col("player_name").isNotNull()
    for name in (*required, target):
        is_valid &= is_finite(col_as_double(name))
    valid_games = games.filter(is_valid).select(
        "seq", "player_name", col_as_double(target), *statistic_cols.values()
    )
    valid_games = valid_games.toDF("seq", "player_name", "actual", *statistic_cols)
    index = col("position") - warm_up
    size = col("group_size") - warm_up
    is_train, is_test = train_test_flags(index, size, overlapping)
    player_aggs = (
        {"player_mean": avg(when((index >= 0) & is_train, col("actual")))}
        if player_means
        else {}
    )
    feature_table = (
        with_ordered_group_columns(
            valid_games,
            ["player_name"],
            ["seq"],
            BoundedWindowColumns(build_lag_features, before=warm_up),
            player_aggs,
        )
        .filter(index >= 0)
        .select(
            "seq",
            "player_name",
            "actual",
            *feature_names,
            is_train.alias("is_train"),
            is_test.alias("is_test"),
            *player_aggs,
        )
    )
    if not player_means:
        return feature_table
    return feature_table.filter(col("player_mean").isNotNull()).withColumn(
        "player_mean", F.round("player_mean", 6)
    )
