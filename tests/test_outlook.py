"""Test Shapley attributions and standings projections against brute-force enumeration."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations, product
from math import prod

import numpy as np
import pytest

from chalkline.models import attribution
from chalkline.models.network import predict_probabilities
from chalkline.operators import projection
from chalkline.plans.dataset import Dataset
from chalkline.plans.upcoming import explain_predictions, project_standings
from chalkline.schemas import FEATURES
from tests.builders import NOON, make_df, make_random_network
from tests.support import expected_result, rows

FEATURE_PERMUTATIONS = np.array(list(permutations(range(7))))

STANDINGS_SCHEMA = (
    "league_id bigint, team string, wins bigint, losses bigint, ties bigint"
)
GAMES_SCHEMA = "league_id bigint, event_id string, home_team string, away_team string, home_win_prob double"
TEAMS = [(1, "A", 3, 1, 0), (1, "B", 2, 1, 2), (1, "C", 2, 2, 0), (1, "É", 0, 4, 0)]
TEAMS += [(1, "idle", 2, 1, 0), (2, "A", 1, 1, 0), (2, "B", 0, 0, 2), (2, "C", 0, 1, 0)]
TEAMS += [(3, "A", 0, 1, 0), (3, "B", 1, 0, 0)]
REMAINING_GAMES = [
    (1, "e1", "A", "B", 0.4),
    (1, "e2", "B", "A", 0.5),
    (1, "e3", "C", "A", 0.7),
]
REMAINING_GAMES += [
    (1, "e4", "É", "C", 0.1),
    (3, "e5", "A", "B", 1.0),
    (3, "e6", "B", "A", 0.0),
]


def brute_force_shapley(network, values):
    """Return each feature's marginal contribution, averaged over all feature permutations."""
    positions = np.argsort(FEATURE_PERMUTATIONS, axis=1)
    inputs = np.where(
        positions[:, None, :] < np.arange(8)[:, None], values, network.scaler.means
    )
    marginals = np.diff(
        predict_probabilities(network, inputs.reshape(-1, 7)).reshape(-1, 8)
    )
    return np.take_along_axis(marginals, positions, axis=1).mean(axis=0)


def brute_force_standings(teams, games):
    """Return each team's exact expected rank and first-place probability for one league."""
    expectations = defaultdict(lambda: np.zeros(2))
    for outcome in product(
        *([(home, p), (away, 1 - p)] for *_, home, away, p in games)
    ):
        added_wins, outcome_prob = Counter(team for team, _ in outcome), prod(
            p for _, p in outcome
        )
        points_per_game = {
            team: Fraction(2 * (wins + added_wins[team]) + ties)
            / (wins + losses + ties + sum(team in game[2:4] for game in games))
            for _, team, wins, losses, ties in teams
        }
        for team, points in points_per_game.items():
            rank = 1 + sum(other > points for other in points_per_game.values())
            tied_count = list(points_per_game.values()).count(points)
            expectations[team] += outcome_prob * np.array(
                [rank, (rank == 1) / tied_count]
            )
    return expectations


def assert_near_enumeration(projected_df, teams, games):
    estimate_cols = ["expected_wins", "mean_place", "first_prob"]
    actual = rows(
        projected_df, "league_id", "team", "wins", "remaining", *estimate_cols
    )
    assert [row[:3] for row in actual] == sorted(team[:3] for team in teams)
    for league in {team[0] for team in teams}:
        league_teams, league_games = (
            [r for r in records if r[0] == league] for records in (teams, games)
        )
        exact = brute_force_standings(league_teams, league_games)
        league_rows = [row[1:] for row in actual if row[0] == league]
        assert sum(row[-1] for row in league_rows) == pytest.approx(1, abs=1e-12)
        for team, wins, remaining, expected_wins, mean_place, first_prob in league_rows:
            win_probs = [
                g[4] if g[2] == team else 1 - g[4]
                for g in league_games
                if team in g[2:4]
            ]
            assert (remaining, expected_wins) == (
                len(win_probs),
                pytest.approx(wins + sum(win_probs)),
            )
            assert mean_place == pytest.approx(
                exact[team][0], abs=0.01 * len(league_rows)
            )
            assert first_prob == pytest.approx(exact[team][1], abs=0.02)


def test_contributions_match_brute_force_shapley_values(spark, odd_dir):
    actual = (
        explain_predictions(spark, odd_dir)
        .toPandas()
        .set_index(["event_id", "feature"])
    )
    events = (
        expected_result("matchup_features", odd_dir)
        .to_pandas()
        .set_index("event_id")[list(FEATURES)]
    )
    win_probs = (
        expected_result("predict_matchups", odd_dir)
        .to_pandas()
        .set_index("event_id")
        .home_win_prob
    )
    network = Dataset(spark, odd_dir).network
    (base_prob,) = predict_probabilities(network, np.array([network.scaler.means]))
    assert len(actual) == 7 * len(events) > 0
    for event_id, values in events.iterrows():
        event_rows = actual.loc[event_id].loc[list(FEATURES)]
        expected = [
            values,
            [base_prob] * 7,
            [win_probs[event_id]] * 7,
            brute_force_shapley(network, values.values),
        ]
        np.testing.assert_allclose(event_rows.to_numpy().T, expected, rtol=0, atol=1e-9)


def test_feature_at_mean_contributes_zero_and_plan_has_no_shuffle(spark, capsys):
    network = make_random_network(1)
    feature_exprs = [f"rand({n}) AS {name}" for n, name in enumerate(FEATURES)]
    feature_exprs[3] = f"{network.scaler.means[3]!r}D AS elo_diff"
    events = spark.range(0, 300, 1, 1).selectExpr("id", *feature_exprs)
    attributions_df = attribution.explain(events, network, "id")
    actual = attributions_df.toPandas()
    assert set(actual.contribution[actual.feature == "elo_diff"]) == {0.0}
    prob_deltas = (actual.home_win_prob - actual.base_prob).groupby(actual.id).first()
    assert list(actual.contribution.groupby(actual.id).sum()) == pytest.approx(
        list(prob_deltas), abs=1e-12
    )
    attributions_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_projections_approximate_enumeration_and_are_independent_of_partitioning(
    spark, monkeypatch, limit_groups
):
    def project(games=REMAINING_GAMES, **settings):
        tables = make_df(spark, STANDINGS_SCHEMA, TEAMS), make_df(
            spark, GAMES_SCHEMA, games
        )
        return projection.project_standings(*tables, **settings)

    single_task_df = project()
    assert_near_enumeration(single_task_df, TEAMS, REMAINING_GAMES)
    monkeypatch.setattr(projection, "_TASK_DRAWS", 9_000)
    assert rows(project(REMAINING_GAMES[::-1])) == rows(single_task_df)
    limit_groups(4)
    assert rows(project()) == rows(single_task_df)


def test_remaining_games_deduplicates_and_drops_invalid_matchups(spark):
    schema = GAMES_SCHEMA.replace("_team ", "_team_abbr ") + ", commence_time timestamp"
    events = [(1, "b", "A", "B", 0.1, NOON), (1, "B", "A", "B", 0.2, NOON)]
    events += [(1, "d", "A", "B", 0.3, None), (1, "c", "A", "B", 0.4, None)]
    events += [(1, "e", "B", "A", 0.5, NOON), (1, "f", "A", "A", 0.6, NOON)]
    events += [(1, "g", "A", None, 0.7, NOON), (2, "h", "A", "idle", 0.8, NOON)]
    games = projection.remaining_games(
        make_df(spark, schema, events), make_df(spark, STANDINGS_SCHEMA, TEAMS)
    )
    assert rows(games, "event_id", "home_win_prob") == [
        ("B", 0.2),
        ("c", 0.4),
        ("e", 0.5),
    ]


def load_current_seasons(odd_dir):
    """Return each league's latest standings and remaining games from the reference SQL."""
    standings = expected_result("league_standings", odd_dir).to_pandas()
    standings = standings[
        standings.season == standings.groupby("league_id").season.transform("max")
    ]
    teams = list(
        standings[["league_id", "team", "wins", "losses", "ties"]].itertuples(
            False, None
        )
    )
    team_keys = {team[:2] for team in teams}
    games = {}
    for game in (
        expected_result("predict_matchups", odd_dir).sort_by("event_id").to_pylist()
    ):
        league = game["league_id"]
        home = game["home_team_abbr"]
        away = game["away_team_abbr"]
        if home != away and {(league, home), (league, away)} <= team_keys:
            row = (league, game["event_id"], home, away, game["home_win_prob"])
            games.setdefault((league, home, away, game["commence_time"]), row)
    assert games
    return teams, list(games.values())


def test_job_projects_latest_season_per_league(spark, odd_dir):
    assert_near_enumeration(
        project_standings(spark, odd_dir), *load_current_seasons(odd_dir)
    )
