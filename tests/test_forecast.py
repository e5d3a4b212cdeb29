"""Test the forecast models against NumPy and a naive baseline, and test streaming player form updates."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, when

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    read_records,
    rows,
    run_sql,
    settings,
    write_tables,
)
from turfworks.forecast import histograms, linear, queries
from turfworks.forecast.forest import (
    MLLIB_FOREST_ROWS,
    ForestSettings,
    fit_predict_forest,
    get_subforest_sizes,
)
from turfworks.forecast.games import SCORE_COLUMN, STATISTICS, read_game_logs
from turfworks.forecast.jobs import (
    ExperimentConfig,
    Experiment,
    forecast_players,
    track_form,
)
from turfworks.forecast.linear import fit_linear
from turfworks.forecast.sql import FEATURE_SCREEN, FORECAST_FEATURES, PLAYER_FORM
from turfworks.sources.tables import read_table, stream_table


def predict_with_numpy(data_dir: str, overlapping: bool = False) -> list[tuple]:
    """Compute reference test-set predictions from the raw logs, using one pseudo-inverse per player."""
    selected_features = [
        row[0] for row in run_sql(data_dir, FEATURE_SCREEN)[1] if row[-1]
    ]
    histories = defaultdict(list)
    for game in sorted(
        read_records(data_dir, "game_logs"), key=lambda game: game["seq"]
    ):
        values = np.array(
            [game[name] for name in (*STATISTICS, SCORE_COLUMN)], dtype=float
        )
        if game["player_name"] is not None and np.isfinite(values).all():
            histories[game["player_name"]].append(game)

    predictions = []
    for player, games in histories.items():
        num_rows = len(games) - 10
        train_size = int(0.8 * num_rows)
        if train_size < 1:
            continue
        train, test = (
            (slice(-train_size, None), slice(num_rows - num_rows // 5))
            if overlapping
            else (slice(train_size), slice(train_size, None))
        )
        scores = np.array([game[SCORE_COLUMN] for game in games])
        x = np.array(
            [
                [scores[i - window_size : i].mean() for window_size in (1, 3, 5, 10)]
                + [games[i - 1][name] for name in selected_features]
                for i in range(10, len(games))
            ]
        )
        x = x - x[train].mean(axis=0)
        y = scores[10:][train]
        predicted = (
            x[test] @ np.linalg.pinv(x[train], rcond=1e-9) @ (y - y.mean()) + y.mean()
        )
        game_predictions = zip(games[10:][test], predicted.tolist(), strict=True)
        predictions += [
            (game["seq"], player, game[SCORE_COLUMN], value)
            for game, value in game_predictions
        ]
    return predictions


def test_linear_models_match_numpy(spark, medium_folder):
    result = queries.player_linear_forecast(spark, medium_folder).collect()
    assert_same_rows(result, predict_with_numpy(medium_folder), tolerance=1e-7)


def test_linear_models_match_numpy_when_history_spans_partitions(
    spark, awkward_folder, as_if_large
):
    result = queries.player_linear_forecast(spark, awkward_folder).collect()
    assert_same_rows(result, predict_with_numpy(awkward_folder), tolerance=1e-7)


def test_rank_deficient_fits_return_minimum_norm_coefficients(spark):
    games = [("single", 3.0, 4.0, 7.5)]
    games += [("constant", 0.1, 0.7, score) for score in (1.0, 2.0, 6.0)]
    games += [("collinear", x, x, 1 + 4 * x) for x in (1.0, 2.0, 5.0)]
    train_df = make_df(
        spark, "player_name STRING, a DOUBLE, b DOUBLE, actual DOUBLE", games
    )
    assert dict(fit_linear(train_df, ["a", "b"]).collect()) == {
        "single": pytest.approx([7.5, 0, 0]),
        "constant": pytest.approx([3, 0, 0]),
        "collinear": pytest.approx([1, 2, 2]),
    }


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory) -> str:
    """Write the edge-case game logs with a distinct score offset per player and return their directory."""
    games = generate_edge_case_tables(seed=8)["game_logs"]
    score_offsets = {
        name: 3 * n
        for n, name in enumerate(dict.fromkeys(game["player_name"] for game in games))
    }
    for game in games:
        if game[SCORE_COLUMN] is not None:
            game[SCORE_COLUMN] += score_offsets[game["player_name"]]
    return write_tables(tmp_path_factory.mktemp("league"), game_logs=games)


@pytest.fixture(scope="module")
def tested_games(spark, league) -> dict[str, list]:
    """Return each player's held-out games in order, with linear and forest predictions."""
    games_by_player = defaultdict(list)
    for game in sorted(queries.forecast_game_predictions(spark, league).collect()):
        games_by_player[game.player_name].append(game)
    return games_by_player


def test_forest_beats_mean_baseline_on_held_out_games(spark, league, tested_games):
    train_scores = [
        row[2] for row in run_sql(league, FORECAST_FEATURES)[1] if not row[-1]
    ]
    result = rows(queries.player_forest_forecast(spark, league))
    assert [row[:3] for row in result] == sorted(
        row[:3] for row in predict_with_numpy(league)
    )
    actual, predicted = np.array([row[2:] for row in result]).T
    assert min(train_scores) <= predicted.min() and predicted.max() <= max(train_scores)
    assert (
        np.abs(actual - predicted).mean()
        < 0.5 * np.abs(actual - fmean(train_scores)).mean()
    )
    assert predicted.tolist() == [
        game.forest for game in sorted(chain(*tested_games.values()))
    ]


def test_forest_beats_mean_baseline_on_typical_logs(spark, medium_folder):
    train_scores = [
        row[2] for row in run_sql(medium_folder, FORECAST_FEATURES)[1] if not row[-1]
    ]
    result = queries.player_forest_forecast(spark, medium_folder).collect()
    actual, predicted = np.array([row[2:] for row in result]).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.8 * np.abs(actual - fmean(train_scores)).mean()
    )


def test_both_models_train_on_overlapping_split(spark, medium_folder):
    result = queries.forecast_overlap_run(spark, medium_folder).collect()
    linear_predictions = [(*game[:3], game.linear_predicted) for game in result]
    assert_same_rows(
        linear_predictions,
        predict_with_numpy(medium_folder, overlapping=True),
        tolerance=1e-7,
    )
    histories = defaultdict(list)
    for seq, player, actual, *_ in sorted(run_sql(medium_folder, FORECAST_FEATURES)[1]):
        histories[player].append((seq, actual))
    train_scores = dict(
        game
        for games in histories.values()
        for game in games[len(games) - len(games) * 4 // 5 :]
    )
    assert all(game.in_training == (game.seq in train_scores) for game in result)
    for in_training in (False, True):
        actual, predicted = np.array(
            [
                (g.actual, g.forest_predicted)
                for g in result
                if g.in_training == in_training
            ]
        ).T
        assert min(train_scores.values()) <= predicted.min() and predicted.max() <= max(
            train_scores.values()
        )
        assert (
            np.abs(actual - predicted).mean()
            < 0.9 * np.abs(actual - fmean(train_scores.values())).mean()
        )


def test_players_are_ranked_by_mean_prediction(spark, league, tested_games):
    means = {
        player: fmean(game.forest for game in games)
        for player, games in tested_games.items()
    }
    ranks = dict(
        zip(sorted(means, key=means.get, reverse=True), range(1, 11), strict=False)
    )
    assert_same_rows(
        queries.player_forecast_ranking(spark, league).collect(),
        [
            (p, len(games), games[0].linear, means[p], ranks.get(p))
            for p, games in tested_games.items()
        ],
    )


def test_error_report_rounds_mae_to_two_decimals(spark, league, tested_games):
    def compute_mae(games: list, model: str) -> float:
        return round(fmean(abs(game.actual - game[model]) for game in games), 2)

    history_sizes = Counter(row[1] for row in run_sql(league, FORECAST_FEATURES)[1])
    assert_same_rows(
        queries.forecast_error_report(spark, league).collect(),
        [
            (
                player,
                history_sizes[player],
                len(games),
                compute_mae(games, "linear"),
                compute_mae(games, "forest"),
            )
            for player, games in tested_games.items()
        ],
    )


def test_the_forest_depends_on_the_seed_but_not_on_layout_or_test_scores(
    spark, small_folder
):
    experiment = Experiment.prepare(read_table(spark, small_folder, "game_logs"))

    def get_predictions(df, seed: int):
        settings = ForestSettings(trees=3, seed=seed)
        return rows(
            fit_predict_forest(df, experiment.features, settings), "seq", "predicted"
        )

    masked_label = when(col("is_test"), 0.0).otherwise(col("actual"))
    perturbed_df = experiment.table.withColumn("actual", masked_label).repartition(5)
    baseline = get_predictions(experiment.table, seed=1)
    assert get_predictions(perturbed_df, seed=1) == baseline
    assert get_predictions(experiment.table, seed=2) != baseline


def test_every_subforest_is_fitted_on_all_training_rows(
    spark, medium_folder, monkeypatch
):
    experiment = Experiment.prepare(read_table(spark, medium_folder, "game_logs"))
    fit_row_counts = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        fit_row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    experiment.forest(ForestSettings(trees=300, depth=1))
    train_size = experiment.table.filter("NOT is_test").count()
    assert train_size > 4_000 and fit_row_counts == [train_size] * 3


@pytest.fixture
def large_forest(spark, monkeypatch) -> Iterator[None]:
    """Treat every table as too large for MLlib, and fail the test if MLlib's fit is still called."""
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("MLlib was given a large table"),
    )
    with settings(spark, {MLLIB_FOREST_ROWS: "0"}):
        yield


def test_histogram_trees_match_exhaustive_split_search_on_full_bootstrap_sample(spark):
    rng = np.random.default_rng(3)
    block_size = 101
    seed = (5, 0)
    bins = rng.integers(0, 32, (3, block_size), dtype=np.uint8)
    scores = rng.normal(size=(3, block_size))
    serialized_blocks = [(n, bins[n].tobytes(), scores[n].tobytes()) for n in range(3)]
    blocks_df = spark.createDataFrame(
        serialized_blocks, "block INT, bins BINARY, scores BINARY"
    ).repartition(2)
    subforest = histograms._fit_subforest(
        blocks_df, feature_count=1, depth=3, trees=2, seed=seed
    )

    def predict_brute_force(
        x: np.ndarray, y: np.ndarray, value: int, depth: int
    ) -> float:
        if not depth or x.min() == x.max():
            return y.mean()
        split_errors = {
            c: sum(len(labels) * labels.var() for labels in (y[x <= c], y[x > c]))
            for c in np.unique(x)[:-1]
        }
        threshold = min(split_errors, key=split_errors.get)
        branch_mask = (x > threshold) == (value > threshold)
        return predict_brute_force(x[branch_mask], y[branch_mask], value, depth - 1)

    num_offsets = histograms._BOOTSTRAP_STARTS
    poisson_counts = np.random.default_rng([*seed, 1]).poisson(
        size=num_offsets + block_size
    )
    offsets_by_block = [
        np.random.default_rng([*seed, 2, n]).choice(num_offsets, 2, replace=False)
        for n in range(3)
    ]
    split_bitmasks = histograms._build_split_bitmasks(
        np.arange(32, dtype=np.uint8)[None]
    )
    for tree in range(2):
        weights = np.concatenate(
            [
                poisson_counts[offsets[tree] :][:block_size]
                for offsets in offsets_by_block
            ]
        )
        result = subforest.leaves[tree][
            histograms._nodes(
                split_bitmasks, [level[tree] for level in subforest.splits], 32
            )
        ]
        assert result == pytest.approx(
            [
                predict_brute_force(bins.repeat(weights), scores.repeat(weights), v, 3)
                for v in range(32)
            ]
        )


def test_histogram_forest_approximates_mllib_predictions(
    spark, medium_folder, monkeypatch, request
):
    experiment = Experiment.prepare(read_table(spark, medium_folder, "game_logs"))
    mllib_rows, reseeded_rows = (
        rows(experiment.forest(ForestSettings(trees=250, seed=seed))) for seed in (0, 1)
    )
    request.getfixturevalue("large_forest")
    monkeypatch.setattr(histograms, "_ROWS_PER_BLOCK", 1_500)
    monkeypatch.setattr(histograms, "_BLOCKS_PER_PARTITION", 2)
    result = rows(experiment.forest(ForestSettings(trees=250)))
    assert [row[:3] for row in result] == [row[:3] for row in mllib_rows]
    actual = np.array([row[2] for row in result])
    predicted, expected, reseeded = (
        np.array([row[3] for row in games])
        for games in (result, mllib_rows, reseeded_rows)
    )
    assert (
        np.abs(predicted - expected).mean() < 1.25 * np.abs(reseeded - expected).mean()
    )
    assert np.abs(actual - predicted).mean() < 1.01 * np.abs(actual - expected).mean()


def test_experiment_screens_any_numeric_column_and_supports_overlapping_splits(
    spark, tmp_path
):
    lines = (
        f"{n},Al,{n % 7 + 1},{(-1) ** n if n % 3 else ''},{2 * (n % 7 + 1)}"
        for n in range(20)
    )
    (tmp_path / "log.csv").write_text(
        "\n".join(["seq,player_name,touches,luck,fantasy_pts", *lines])
    )
    games_df = read_game_logs(spark, str(tmp_path))
    experiment = Experiment.prepare(games_df, ExperimentConfig(overlapping=True))
    assert rows(experiment.screen, "feature", "selected") == [
        ("luck", False),
        ("touches", True),
    ]
    assert rows(experiment.table.filter("is_train"), "seq") == [
        (n,) for n in range(12, 20)
    ]
    assert rows(experiment.linear(), "seq") == [(n,) for n in range(10, 18)]
    assert Experiment.prepare(
        games_df, ExperimentConfig(["luck"], threshold=0)
    ).features[4:] == ["prev_luck"]


@pytest.mark.parametrize("trees", [1, 7, 1000])
def test_subforest_sizes_are_balanced_and_sum_to_tree_count(trees):
    sizes = get_subforest_sizes(trees)
    assert sum(sizes) == trees and min(sizes) >= max(max(sizes) - 1, 1)


def test_reports_match_persisted_predictions(spark, small_folder, store):
    games_df = read_table(spark, small_folder, "game_logs")
    forecasts_df = forecast_players(
        games_df, store.run("forecast"), ForestSettings(trees=8)
    )
    games_by_player = defaultdict(list)
    for game in store.latest("game_predictions").collect():
        games_by_player[game.player_name].append(game)
    assert all(
        player_games == sorted(player_games)
        for player_games in games_by_player.values()
    )

    expected = [
        (
            player,
            len(player_games),
            player_games[0].linear,
            fmean(game.forest for game in player_games),
        )
        for player, player_games in games_by_player.items()
    ]
    assert_same_rows(forecasts_df.collect(), expected)
    top_players = [row[0] for row in sorted(expected, key=lambda row: -row[3])[:10]]
    assert rows(store.latest("top_forecasts"), "top_rank", "player_name") == [
        *enumerate(top_players, 1)
    ]

    player_names = [row[1] for row in run_sql(small_folder, FORECAST_FEATURES)[1]]
    errors = store.latest("model_errors").collect()
    assert len(errors) == len(games_by_player)
    for row in errors:
        assert row.history_size == player_names.count(row.player_name)
        for model in ("linear", "forest"):
            expected_mae = fmean(
                abs(game.actual - game[model])
                for game in games_by_player[row.player_name]
            )
            assert row[f"{model}_mae"] == pytest.approx(expected_mae, abs=0.00501)


def test_ranking_is_empty_without_training_rows(spark, empty_folder):
    assert queries.player_forecast_ranking(spark, empty_folder).isEmpty()


def test_form_does_not_depend_on_arrival_order_or_restarts(
    spark, awkward_folder, store, tmp_path
):
    games_df = read_table(spark, awkward_folder, "game_logs")
    for batch_df in (games_df.filter("seq % 2 = 0"), games_df.filter("seq % 2 <> 0")):
        batch_df.repartition(2).write.mode("append").parquet(
            str(tmp_path / "game_logs.parquet")
        )
        form_df = track_form(
            stream_table(spark, str(tmp_path), "game_logs", files_per_batch=1), store
        )
    assert len(store.entries("player_form_updates")) == 4
    assert_matches_sql(form_df.drop("recent"), awkward_folder, PLAYER_FORM)


def test_large_table_error_report_includes_every_player(spark, league, large_forest):
    result = queries.forecast_error_report(spark, league).collect()
    assert {row.player_name: row.test_count for row in result} == Counter(
        row[1] for row in predict_with_numpy(league)
    )
    assert all(0 < row.forest_mae < np.inf for row in result)


def test_both_models_predict_every_held_out_game_in_large_table(
    spark, league, large_forest
):
    train_scores = [
        row[2] for row in run_sql(league, FORECAST_FEATURES)[1] if not row[-1]
    ]
    result = queries.forecast_game_predictions(spark, league).collect()
    assert_same_rows(
        [game[:4] for game in result], predict_with_numpy(league), tolerance=1e-7
    )
    actual, predicted = np.array([(game.actual, game.forest) for game in result]).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.5 * np.abs(actual - fmean(train_scores)).mean()
    )


def test_players_are_ranked_in_large_table(spark, league, large_forest):
    result = sorted(
        queries.player_forecast_ranking(spark, league).collect(),
        key=lambda row: -row.forecast,
    )
    assert {row.player_name for row in result} == {
        row[1] for row in predict_with_numpy(league)
    }
    assert [row.top_rank for row in result] == [
        *range(1, 11),
        *[None] * (len(result) - 10),
    ]


def test_histogram_forest_predicts_seen_and_unseen_games_in_overlapping_split(
    spark, large_forest
):
    games = [(n, n % 2, 1.0, 10.0 + 30 * (n % 2), n >= 40, n < 160) for n in range(200)]
    schema = "seq BIGINT, home INT, player_mean DOUBLE, actual DOUBLE, is_train BOOLEAN, is_test BOOLEAN"
    predictions_df = fit_predict_forest(
        make_df(spark, schema, games), ["home"], ForestSettings(trees=5, depth=2)
    )
    assert_same_rows(
        rows(predictions_df, "seq", "predicted"),
        [(game[0], game[3]) for game in games[:160]],
    )


def test_histogram_forest_depends_on_seed_but_not_partitioning_or_test_scores(
    spark, small_folder, large_forest, monkeypatch
):
    monkeypatch.setattr(histograms, "_ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(histograms, "_BLOCKS_PER_PARTITION", 2)
    test_the_forest_depends_on_the_seed_but_not_on_layout_or_test_scores(
        spark, small_folder
    )


def traverse_tree(bins: np.ndarray, splits: list[np.ndarray]) -> np.ndarray:
    """Return each row's final node index by applying its current node's split at every level."""
    nodes = np.zeros(bins.shape[1], int)
    for level in splits:
        feature, threshold = np.divmod(level[nodes], 32)
        nodes += len(level) * (bins[feature, np.arange(len(nodes))] > threshold)
    return nodes


def compute_actual_and_expected_histograms(
    scores: np.ndarray, depth: int, is_last: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a random tree's five-feature histograms from `_compute_histograms` and a row-by-row reference."""
    rng = np.random.default_rng(depth)
    num_rows = len(scores)
    seed = (5, 0)
    bins = rng.integers(0, 32, (5, num_rows), dtype=np.uint8)
    splits = [rng.integers(0, 5 * 32, (1, 2**level)) for level in range(depth)]
    block = pa.record_batch(
        {"block": [0], "bins": [bins.tobytes()], "scores": [scores.tobytes()]}
    )
    (result,) = histograms._compute_histograms(
        iter([block]), splits, np.arange(5)[None], seed, is_last
    )

    num_offsets = histograms._BOOTSTRAP_STARTS
    (offset,) = np.random.default_rng([*seed, 2, 0]).choice(
        num_offsets, 1, replace=False
    )
    weights = np.random.default_rng([*seed, 1]).poisson(size=num_offsets + num_rows)[
        offset:
    ][:num_rows]
    expected = np.zeros((5, 2**depth, 32), complex)
    for histogram, feature_bins in zip(expected, bins, strict=True):
        np.add.at(
            histogram,
            (traverse_tree(bins, [level[0] for level in splits]), feature_bins),
            weights * (1 + 1j * scores),
        )
    return np.frombuffer(result["histogram"][0].as_py(), complex), expected.ravel()


@pytest.mark.parametrize("depth", [0, 4, 5, 9])
@pytest.mark.parametrize(("is_last", "tolerance"), [(False, 1e-6), (True, 1e-11)])
@pytest.mark.parametrize(
    ("level", "spread", "outlier"),
    [(20, 9, 0), (-1e9, 9, 0), (20, 9, 1e200), (0.1, 0, 0)],
)
def test_histograms_match_reference_across_score_distributions(
    depth, is_last, tolerance, level, spread, outlier
):
    scores = np.random.default_rng(1).normal(level, spread, 3_001)
    scores[:5] += outlier
    result, expected = compute_actual_and_expected_histograms(scores, depth, is_last)
    assert np.array_equal(result.real, expected.real)
    assert np.allclose(result.imag, expected.imag, rtol=1e-12, atol=tolerance)


def test_single_pass_computes_counts_and_sums_for_two_features(monkeypatch):
    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    compute_actual_and_expected_histograms(
        np.random.default_rng(1).normal(size=500), depth=3, is_last=False
    )
    assert len(calls) == 3


def test_coalescing_small_batches_preserves_row_predictions(monkeypatch):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 32, (3, 250), dtype=np.uint8)
    subforest = histograms.Subforest(
        [rng.integers(0, 3 * 32, (2, 2**level)) for level in range(7)],
        rng.random((2, 128)),
    )
    monkeypatch.setattr(histograms, "_ROWS_PER_VOTE", 100)
    batches = [
        *histograms._coalesce_batches(map(pa.array, np.split(np.arange(250), 25)))
    ]
    assert [len(batch) for batch in batches] == [100, 100, 50]
    result = np.concatenate(
        [
            histograms._sum_tree_predictions([subforest], bins[:, batch.to_numpy()])
            for batch in batches
        ]
    )
    expected = sum(
        subforest.leaves[tree][
            traverse_tree(bins, [level[tree] for level in subforest.splits])
        ]
        for tree in range(2)
    )
    assert np.array_equal(result, expected)


def test_bootstrap_sample_is_aggregated_with_row_weights(monkeypatch):
    captured_weights = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: captured_weights.append(args[1]) or original_bincount(*args),
    )
    result, expected = compute_actual_and_expected_histograms(
        np.random.default_rng(1).normal(size=500), depth=6, is_last=True
    )
    assert np.array_equal(result, expected)
    assert {len(weights) for weights in captured_weights} == {500}


def test_each_player_is_shuffled_as_one_row_and_factorised_once(monkeypatch):
    x = np.random.default_rng(2).normal(size=(40, 2))
    values = np.column_stack([np.ones(40), x, 3 + x @ [2, -1]])
    games = pa.record_batch(
        [["Al"] * 25 + ["Bo"] * 15, [*values]], schema=linear._ROWS_ARROW_SCHEMA
    )
    qr_row_counts, original_qr = [], np.linalg.qr
    monkeypatch.setattr(
        np.linalg,
        "qr",
        lambda block, mode: qr_row_counts.append(len(block))
        or original_qr(block, mode),
    )
    (factors,) = linear._compute_partial_factors(4, iter([games]))
    (models,) = linear._solve_player_models(4, iter([factors]))
    assert factors["player_name"].to_pylist() == ["Al", "Bo"] and qr_row_counts == [
        25,
        15,
    ]
    assert models["values"].to_pylist() == [pytest.approx([3, 2, -1])] * 2

    partial_factors = [
        next(linear._compute_partial_factors(4, iter([games[start : start + 2]])))
        for start in (0, 2)
    ]
    for batches in (
        partial_factors,
        pa.Table.from_batches(partial_factors).combine_chunks().to_batches(),
    ):
        (model,) = linear._solve_player_models(4, iter(batches))
        assert model["values"].to_pylist() == [pytest.approx([3, 2, -1])]


def test_features_and_player_means_require_one_shuffle(spark, league, monkeypatch):
    monkeypatch.setattr("turfworks.forecast.jobs.materialise", lambda df: df)
    plan = get_executed_plan(
        Experiment.prepare(read_table(spark, league, "game_logs")).table
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("overlapping", [False, True])
def test_player_means_use_training_games_for_long_and_short_histories(
    spark, as_if_large, overlapping
):
    players = ["Al"] * 150 + ["Bo"] * 15 + ["Cy"] * 11
    games = [
        (n, player, float(n % 5), n * n % 17 / 10) for n, player in enumerate(players)
    ]
    games_df = make_df(
        spark, "seq BIGINT, player_name STRING, mins DOUBLE, fantasy_pts DOUBLE", games
    )
    expected = []
    for player in ("Al", "Bo"):
        history = [game for game in games if game[1] == player][10:]
        train_size = len(history) * 4 // 5
        mean = fmean(
            game[3]
            for game in (history[-train_size:] if overlapping else history[:train_size])
        )
        expected += [(game[0], round(mean, 6)) for game in history]
    assert (
        rows(
            Experiment.prepare(
                games_df, ExperimentConfig(overlapping=overlapping)
            ).table,
            "seq",
            "player_mean",
        )
        == expected
    )
