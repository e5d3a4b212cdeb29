"""Jobs that forecast player scores and track each player's recent form."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from turfworks.forecast import reports
from turfworks.forecast.features import (
    MIN_R_SQUARED,
    get_feature_names,
    build_feature_table,
    screen_statistics,
)
from turfworks.forecast.forest import ForestSettings, fit_predict_forest
from turfworks.forecast.games import (
    SCORE_COLUMN,
    WINDOW_SIZES,
    STATISTICS,
    get_latest_games,
    get_numeric_statistics,
    filter_scored_games,
)
from turfworks.forecast.linear import fit_linear, predict_linear
from turfworks.plans.scratch import materialise
from turfworks.sources.store import Run, TableStore
from turfworks.streaming.batches import maintain_table, merge_by


@dataclass(frozen=True)
class ExperimentConfig:
    """Target, feature selection and train/test split settings for an experiment.

    ``statistics`` lists the candidate features and defaults to all numeric statistics that are not ``excluded``.
    A candidate is selected if its R-squared against ``target`` exceeds ``threshold``. A game must have finite
    values for the selected statistics and for any standard box-score statistics among the other candidates.
    An ``overlapping`` split leaks many training games into the test set, and so understates the errors.
    """

    statistics: Sequence[str] | None = None
    threshold: float = MIN_R_SQUARED
    overlapping: bool = False
    target: str = SCORE_COLUMN
    excluded: Sequence[str] = ()


@dataclass(frozen=True)
class Experiment:
    """Feature screening results and the feature table that both models are fitted on."""

    screen: DataFrame
    table: DataFrame
    features: list[str]

    @classmethod
    def prepare(
        cls, games: DataFrame, design: ExperimentConfig = ExperimentConfig()
    ) -> "Experiment":
        """Screen the statistics and build the feature table, materialising both for reuse."""
        statistics = design.statistics or get_numeric_statistics(
            games, (design.target, *design.excluded)
        )
        screening_results = materialise(
            screen_statistics(games, statistics, design.threshold, design.target)
        )
        selected = sorted(
            row.feature for row in screening_results.filter("selected").collect()
        )
        required = [
            name for name in statistics if name in STATISTICS or name in selected
        ]
        feature_table = build_feature_table(
            games,
            selected,
            required,
            design.overlapping,
            design.target,
            player_means=True,
        )
        return cls(
            screening_results, materialise(feature_table), get_feature_names(selected)
        )

    def linear(self) -> DataFrame:
        """Return ``(seq, player_name, actual, predicted)`` for the test games, using per-player linear models."""
        return _select_prediction_columns(
            self._with_linear(self.table.filter("is_test"))
        )

    def forest(self, settings: ForestSettings = ForestSettings()) -> DataFrame:
        """Return ``(seq, player_name, actual, predicted)`` for the test games, using the shared random forest."""
        return _select_prediction_columns(
            fit_predict_forest(self.table, self.features, settings)
        )

    def both(self, settings: ForestSettings = ForestSettings()) -> DataFrame:
        """Return the test games with ``linear`` and ``forest`` predictions and an ``in_training`` flag."""
        forest_predictions = fit_predict_forest(self.table, self.features, settings)
        return self._with_linear(
            forest_predictions.withColumnRenamed("predicted", "forest")
        ).select(
            "seq",
            "player_name",
            "actual",
            col("is_train").alias("in_training"),
            col("predicted").alias("linear"),
            "forest",
        )

    def _with_linear(self, test_df: DataFrame) -> DataFrame:
        models = fit_linear(self.table.filter("is_train"), self.features)
        return predict_linear(test_df, models, self.features)


def forecast_players(
    games: DataFrame,
    run: Run,
    settings: ForestSettings = ForestSettings(),
    design: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Fit both models and return one forecast per player with a long enough history.

    Writes ``statistic_screen``, ``game_predictions`` (by player, in game order), ``model_errors``,
    ``forecasts`` and ``top_forecasts``.
    """
    experiment = Experiment.prepare(games, design)
    predictions = write_predictions(experiment, run, settings)
    forecasts = run.write("forecasts", reports.compute_player_forecasts(predictions))
    run.write_all(
        {
            "statistic_screen": experiment.screen,
            "model_errors": reports.model_errors(predictions, experiment.table),
            "top_forecasts": reports.top_forecasts(forecasts),
        }
    )
    return forecasts


def write_predictions(
    experiment: Experiment, run: Run, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Write each player's actual and predicted scores, in game order, as ``game_predictions``."""
    if (existing := run.written("game_predictions")) is not None:
        return existing
    predictions = materialise(experiment.both(settings))
    return run.write("game_predictions", predictions.orderBy("player_name", "seq"))


def track_form(games: DataFrame, store: TableStore) -> DataFrame:
    """Incrementally aggregate a stream of games into ``player_form`` and return that table.

    A player's state is their game count and their ten ``recent`` games. It does not depend on
    the order in which the games arrive.
    """

    def aggregate_state(candidate_games: DataFrame, counts: DataFrame) -> DataFrame:
        newest_first = sort_array(collect_list(struct("seq", SCORE_COLUMN)), asc=False)
        recent_games = (
            get_latest_games(candidate_games)
            .groupBy("player_name")
            .agg(newest_first.alias("recent"))
        )
        totals = counts.groupBy("player_name").agg(
            F.sum("game_count").alias("game_count")
        )
        return totals.join(recent_games, "player_name")

    def aggregate_batch(batch: DataFrame, _: Run) -> DataFrame:
        return aggregate_state(batch, batch.withColumn("game_count", lit(1)))

    def merge_states(states: DataFrame) -> DataFrame:
        return aggregate_state(
            states.select("player_name", inline("recent")), states
        ).withColumns(
            {
                "last_seq": col("recent")[0].seq,
                **{
                    f"last{window_size}": _trailing_mean(window_size)
                    for window_size in WINDOW_SIZES
                },
            }
        )

    return maintain_table(
        filter_scored_games(games),
        store,
        "player_form",
        aggregate_batch,
        merge_by(merge_states),
    )


def _trailing_mean(window_size: int) -> Column:
    scores = F.slice(col("recent")[SCORE_COLUMN], 1, window_size)
    total = aggregate(scores, lit(0.0), lambda acc, score: acc + score)
    return when(size("recent") >= window_size, total / window_size)


def _select_prediction_columns(predictions: DataFrame) -> DataFrame:
    return predictions.select("seq", "player_name", "actual", "predicted")
