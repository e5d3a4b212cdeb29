"""Forecast queries over a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.forecast import reports
from turfworks.forecast.features import build_feature_table, screen_statistics
from turfworks.forecast.games import (
    split_by_position,
    read_game_logs,
    compute_rolling_means,
)
from turfworks.forecast.jobs import (
    ExperimentConfig,
    Experiment,
    forecast_players,
    track_form,
    write_predictions,
)
from turfworks.plans.scratch import materialise
from turfworks.sources.store import create_scratch_run, create_scratch_store
from turfworks.sources.tables import read_table, stream_table


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statistic's univariate R-squared against the fantasy score."""
    return screen_statistics(_read_games(spark, data_dir))


def player_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling mean score over windows of 1, 3, 5 and 10 games."""
    return compute_rolling_means(_read_games(spark, data_dir))


def player_positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each player's games for the overlapping and chronological train/test splits."""
    return split_by_position(_read_games(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's score with the trailing means of earlier games and a chronological test flag."""
    return build_feature_table(_read_games(spark, data_dir)).drop("is_train")


def player_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out games with one least-squares model per player."""
    return Experiment.prepare(_read_games(spark, data_dir)).linear()


def player_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out games with a random forest."""
    return Experiment.prepare(_read_games(spark, data_dir)).forest()


def forecast_game_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out game's actual score and both models' predictions, for plotting."""
    return Experiment.prepare(_read_games(spark, data_dir)).both().drop("in_training")


def forecast_overlap_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the last 80% of each player's history and predict the first 80%."""
    run = create_scratch_run(spark)
    forecast_players(
        read_game_logs(spark, f"{data_dir}/game_logs.parquet"),
        run,
        design=ExperimentConfig(overlapping=True),
    )
    column_renames = {"linear": "linear_predicted", "forest": "forest_predicted"}
    return run.written("game_predictions").withColumnsRenamed(column_renames)


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-player mean absolute error of the linear and random forest models."""
    experiment = Experiment.prepare(_read_games(spark, data_dir))
    return reports.model_errors(
        write_predictions(experiment, create_scratch_run(spark)), experiment.table
    )


def player_forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one next-game forecast per player, with a rank for the top ten."""
    predictions = Experiment.prepare(_read_games(spark, data_dir)).both()
    forecasts = materialise(reports.compute_player_forecasts(predictions))
    return forecasts.join(
        reports.top_forecasts(forecasts).drop("forecast"), "player_name", "left"
    )


def player_form_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all games as a stream and return each player's latest rolling means."""
    return track_form(
        stream_table(spark, data_dir, "game_logs"), create_scratch_store(spark)
    ).drop("recent")


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_logs")
