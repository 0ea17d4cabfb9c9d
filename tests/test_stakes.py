"""Compare game leverage with a brute-force enumeration of the other games' outcomes."""

import numpy as np
import pytest

from chalkline.operators import projection, stakes
from chalkline.plans.upcoming import compute_game_leverage
from tests.builders import make_df
from tests.support import rows
from tests.test_outlook import (
    GAMES_SCHEMA,
    REMAINING_GAMES,
    STANDINGS_SCHEMA,
    TEAMS,
    brute_force_standings,
    load_current_seasons,
)

PROBABILITY_COLUMNS = [
    "home_first_if_win",
    "away_first_if_loss",
    "home_first_if_loss",
    "away_first_if_win",
]


def assert_close_to_enumeration(actual, teams, games):
    actual = {
        event_id: values
        for event_id, *values in rows(actual, "event_id", "stake", *PROBABILITY_COLUMNS)
    }
    assert sorted(actual) == sorted(game[1] for game in games)
    for league, event_id, home, away, _ in games:
        standings = [team for team in teams if team[0] == league]
        other_games = [
            game for game in games if game[0] == league and game[1] != event_id
        ]
        if_home_win, if_home_loss = (
            brute_force_standings(
                standings, [*other_games, (league, "", home, away, p)]
            )
            for p in (1, 0)
        )
        expected_probs = [
            outcome[team][1]
            for outcome in (if_home_win, if_home_loss)
            for team in (home, away)
        ]
        leverage, *probs = actual[event_id]
        assert probs == pytest.approx(expected_probs, abs=0.02)
        assert (
            leverage == pytest.approx(np.dot(probs, [1, -1, -1, 1])) and leverage >= 0
        )


def test_leverage_approximates_enumeration_and_is_independent_of_partitioning(
    spark, monkeypatch, limit_groups
):
    # League 4 has a final with a home win probability of 1, and a game with no effect on first place.
    teams = TEAMS + [
        (4, "A", 5, 0, 0),
        (4, "B", 5, 0, 0),
        (4, "C", 0, 5, 0),
        (4, "D", 0, 5, 0),
    ]
    games = REMAINING_GAMES + [(4, "final", "A", "B", 1.0), (4, "idle", "C", "D", 0.5)]

    def compute_leverage():
        leverage_df = stakes.game_stakes(
            make_df(spark, STANDINGS_SCHEMA, teams), make_df(spark, GAMES_SCHEMA, games)
        )
        return spark.createDataFrame(leverage_df.toArrow())

    single_task_df = compute_leverage()
    assert_close_to_enumeration(single_task_df, teams, games)
    assert rows(single_task_df, "event_id", "stake")[-2:] == [("final", 2), ("idle", 0)]
    monkeypatch.setattr(projection, "_TASK_DRAWS", 9_000)
    assert rows(compute_leverage()) == rows(single_task_df)
    limit_groups(3)
    assert rows(compute_leverage()) == rows(single_task_df)


def test_job_computes_leverage_for_every_remaining_game(spark, odd_dir):
    assert_close_to_enumeration(
        compute_game_leverage(spark, odd_dir), *load_current_seasons(odd_dir)
    )
