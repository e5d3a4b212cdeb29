"""End-to-end job that builds rosters from game logs and salary lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turfworks.forecast.forest import ForestSettings
from turfworks.forecast.games import read_game_logs
from turfworks.forecast.jobs import ExperimentConfig, forecast_players
from turfworks.lineup.rosters import (
    RosterRules,
    build_candidate_pool,
    select_best_rosters,
    summarise_slates,
)
from turfworks.sources.csv import CsvFormat
from turfworks.sources.inputs import read_input
from turfworks.sources.store import Run


def forecast_and_select_rosters(
    game_logs_path: str,
    salaries_path: str,
    run: Run,
    rules: RosterRules = RosterRules(),
    forest_settings: ForestSettings = ForestSettings(),
    experiment_config: ExperimentConfig = ExperimentConfig(),
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Forecast player scores from CSV game logs and return the optimal roster for each listed slate.

    Writes ``rosters``, ``slate_totals`` and ``unfillable_slates`` in addition to the forecast tables,
    and quarantines unparseable values from both inputs.
    """
    spark = run.store.spark
    games = read_game_logs(spark, game_logs_path, csv_format, run)
    salaries = read_input(spark, salaries_path, "slate_salaries", csv_format, run)
    forecasts = forecast_players(games, run, forest_settings, experiment_config)

    points = forecasts.select("player_name", col("forecast").alias("points"))
    picks = run.write(
        "rosters",
        select_best_rosters(build_candidate_pool(salaries, points, rules), rules),
    )
    totals = run.write("slate_totals", summarise_slates(picks, salaries))
    run.write("unfillable_slates", totals.filter(~col("feasible")).select("slate_id"))
    return picks
