"""Compare models that have a unique optimum with dense NumPy solutions on the same data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from chalkline.models import effects, linear, logistic, strengths
from chalkline.models.isotonic import recalibrate
from chalkline.plans import leagues, markets, modelling
from chalkline.schemas import FEATURES
from tests.builders import make_df, make_results
from tests.support import assert_same_rows, expected_result, rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_ridge_logistic(design, labels, penalty):
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + np.diag(penalty)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty * weights
        )
    return weights


def load_scaled_games(data_dir):
    games = (
        expected_result("scaled_features", data_dir)
        .to_pandas()
        .merge(expected_result("game_results", data_dir).to_pandas())
    )
    games = games.sort_values("game_id", ignore_index=True)
    return games, np.c_[np.ones(len(games)), games[list(FEATURES)]]


def collect_column(df, column):
    return [value for _, value in rows(df, "game_id", column)]


def one_hot(codes, teams):
    return (np.asarray(codes)[:, None] == np.asarray(teams, object)).astype(float)


def test_logistic_baseline(spark, data_dir):
    games, design = load_scaled_games(data_dir)
    is_train = games.split != "test"
    weights = fit_ridge_logistic(
        design[is_train], games.home_win[is_train], np.r_[0, np.ones(7)]
    )
    actual_df = modelling.logistic_baseline(spark, data_dir)
    assert collect_column(actual_df, "home_win_prob") == pytest.approx(
        sigmoid(design @ weights), abs=1e-9
    )


def test_margin_model(spark, data_dir):
    games, design = load_scaled_games(data_dir)
    is_train = (games.split != "test") & games.home_margin.notna()
    normal_matrix = design[is_train].T @ design[is_train] + np.diag(
        np.r_[0, np.ones(7)]
    )
    weights = np.linalg.solve(
        normal_matrix, design[is_train].T @ games.home_margin[is_train]
    )
    actual_df = modelling.margin_model(spark, data_dir)
    assert collect_column(actual_df, "predicted_margin") == pytest.approx(
        design @ weights, abs=1e-8
    )


def test_linear_models_handle_single_class_constant_margin_and_empty_input(spark):
    wins_df = make_df(
        spark, "x double, home_win int, home_margin int", [(1, 1, 3), (2, 1, 3)]
    )
    for train_df in (wins_df, wins_df.limit(0)):
        assert (
            rows(wins_df.select(logistic.fit_logistic(train_df, ["x"]).score()))
            == [(None,)] * 2
        )
    assert (
        rows(wins_df.select(linear.fit_margin(wins_df, ["x"]).score())) == [(3.0,)] * 2
    )
    assert (
        rows(wins_df.select(linear.fit_margin(wins_df.limit(0), ["x"]).score()))
        == [(None,)] * 2
    )


@pytest.mark.parametrize(
    ("tables", "group_limit"), [("sample_dir", 70), ("odd_dir", 1_000_000)]
)
def test_per_league_models(spark, request, limit_groups, tables, group_limit):
    data_dir = request.getfixturevalue(tables)
    games, design = load_scaled_games(data_dir)
    expected = np.empty(len(games))
    for league_id in set(games.league_id):
        in_league = games.league_id == league_id
        is_train = in_league & (games.split != "test")
        expected[in_league] = sigmoid(
            design[in_league]
            @ fit_ridge_logistic(design[is_train], games.home_win[is_train], np.ones(8))
        )
    limit_groups(group_limit)
    actual_df = modelling.per_league_models(spark, data_dir)
    assert collect_column(actual_df, "home_win_prob") == pytest.approx(
        expected, abs=1e-9
    )


def test_league_without_training_games_predicts_even_odds(spark):
    games_df = make_df(
        spark, "league_id bigint, x double, home_win int", [(1, 0.0, 1), (2, 5.0, 1)]
    )
    models = logistic.fit_league_models(games_df.where("league_id = 1"), ["x"])
    (_, single_class_prob), (_, unseen_league_prob) = rows(
        logistic.score_league_models(games_df, models, ["x"]),
        "league_id",
        "home_win_prob",
    )
    assert 0.5 < single_class_prob < 1 and unseen_league_prob == 0.5


def test_opponent_adjusted_epa(spark, data_dir):
    sides = (
        expected_result("game_sides", data_dir)
        .to_pandas()
        .merge(expected_result("stack_sides", data_dir).to_pandas())
    )
    expected = []
    for key, season in sides.groupby(["league_id", "season"]):
        teams, observed = sorted(set(season.team)), season.dropna(subset="epa_per_play")
        design, baseline = (
            np.c_[one_hot(observed.team, teams), one_hot(observed.opponent, teams)],
            observed.epa_per_play.mean(),
        )
        team_effects = np.linalg.solve(
            design.T @ design + np.eye(2 * len(teams)),
            design.T @ (observed.epa_per_play - baseline),
        )
        baseline = baseline if len(observed) else None
        expected += [
            (*key, team, baseline, *pair)
            for team, pair in zip(teams, team_effects.reshape(2, -1).T)
        ]
    assert rows(leagues.opponent_adjusted_epa(spark, data_dir)) == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]


def test_paired_strengths(spark, data_dir):
    expected = []
    for key, season in (
        expected_result("game_results", data_dir)
        .to_pandas()
        .groupby(["league_id", "season"])
    ):
        teams = sorted({*season.home_team, *season.away_team})
        design = np.c_[
            one_hot(season.home_team, teams) - one_hot(season.away_team, teams),
            np.ones(len(season)),
        ]
        *team_strengths, home_advantage = fit_ridge_logistic(
            design, season.home_win, np.ones(len(teams) + 1)
        )
        for team, num_games, strength in zip(
            teams, np.abs(design).sum(axis=0), team_strengths
        ):
            expected.append(
                (
                    *key,
                    team,
                    num_games,
                    1500 + 400 * strength / np.log(10),
                    sigmoid(home_advantage),
                )
            )
    assert rows(leagues.paired_strengths(spark, data_dir)) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


@pytest.mark.parametrize(
    "fit", [strengths.paired_strengths, strengths.opponent_adjusted_epa]
)
def test_oversized_season_matches_single_task_strengths(spark, limit_groups, fit):
    games_df = make_results(
        spark, [("A", "B", 7), ("B", "home", -3), ("C", "A", 0), ("D", "E", 10)]
    ).selectExpr(
        "*",
        "home_margin / 10 AS home_epa_per_play",
        "nullif(home_margin, 0) / -20 AS away_epa_per_play",
    )
    single_task_result = fit(games_df).toArrow()
    limit_groups(3)
    assert_same_rows(fit(games_df), single_task_result)


def reference_isotonic_fit(levels):
    """Return each level's isotonic fit: the max over starts of the min over ends of the pooled win rate."""
    cum_wins, cum_games = (
        np.r_[0, levels[column].cumsum()] for column in ("home_wins", "settled")
    )
    pooled_rates = (cum_wins[1:] - cum_wins[:-1, None]) / np.maximum(
        cum_games[1:] - cum_games[:-1, None], 1
    )
    return [pooled_rates[: i + 1, i:].min(axis=1).max() for i in range(len(levels))]


def assert_recalibrated(actual_df, settled):
    levels = settled.groupby(["forecaster", "home_prob"]).home_win.agg(
        settled="size", home_wins="sum"
    )
    rates = [
        rate
        for _, group in levels.groupby("forecaster")
        for rate in reference_isotonic_fit(group)
    ]
    expected = (
        levels.assign(rate=rates).reset_index().itertuples(index=False, name=None)
    )
    assert rows(actual_df) == [pytest.approx(row) for row in expected]


def test_recalibrated_forecasts(spark, data_dir):
    settled = expected_result("settled_forecasts", data_dir).to_pandas()
    assert_recalibrated(markets.recalibrate_forecasts(spark, data_dir), settled)


def test_oversized_forecaster_is_recalibrated_across_partitions(
    spark, limit_groups, configure
):
    limit_groups(50)
    configure("spark.sql.shuffle.partitions", 40)
    rng = np.random.default_rng(4)
    forecast_probs = rng.integers(0, 400, 900) / 400
    settled = pd.DataFrame(
        {
            "forecaster": rng.choice(["ash", "elm", "fir"], 900, p=[0.7, 0.27, 0.03]),
            "home_prob": forecast_probs,
            "home_win": (rng.random(900) < np.abs(forecast_probs - 0.3)).astype(int),
        }
    )
    forecasts_df = make_df(
        spark,
        "forecaster string, home_prob double, home_win int",
        settled.itertuples(index=False),
    )
    assert_recalibrated(recalibrate(forecasts_df, ["forecaster"]), settled)


@pytest.mark.parametrize("group_limit", [1_000_000, 1])
def test_fit_effects_raises_on_nan_label(spark, limit_groups, group_limit):
    limit_groups(group_limit)
    observed_df = make_df(
        spark, "league int, team string, y double", [(1, "A", np.nan), (1, "B", 1.0)]
    )
    with pytest.raises((FloatingPointError, PythonException), match="not finite"):
        effects.fit_effects(
            observed_df, ["league"], "y", {"team": 1}, effects.SQUARED_LOSS
        ).collect()
