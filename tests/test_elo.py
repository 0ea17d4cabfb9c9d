"""Tests for Elo ratings computed by single-task replay and by distributed iterative relaxation."""

import random

import pytest

from chalkline.operators import elo
from tests.builders import make_results
from tests.support import assert_same_rows, rows


def season(seed, teams, games):
    rng = random.Random(seed)
    team_codes = [f"T{i}" for i in range(teams)]
    return [
        (*rng.sample(team_codes, 2), rng.choice([-3, 0, 7, 7])) for _ in range(games)
    ]


def test_ratings_are_pregame_and_ties_count_as_home_losses(spark):
    games = make_results(
        spark,
        [("A", "B", 7), ("B", "A", -7), ("A", "B", 0), ("B", "A", 7), ("A", "B", 7)],
    )
    ratings = elo.elo_ratings(games)
    assert [
        row[1:] for row in rows(ratings, "game_id", "home_elo_pre", "away_elo_pre")
    ] == [
        (1500, 1500),
        pytest.approx((1491.849325, 1508.150675), abs=1e-6),
        pytest.approx((1519.543228, 1480.456772), abs=1e-6),
        pytest.approx((1493.366099, 1506.633901), abs=1e-6),
        pytest.approx((1498.111966, 1501.888034), abs=1e-6),
    ]
    assert rows(elo.team_ratings(ratings), "team", "rating")[0] == (
        "A",
        pytest.approx(1506.367816),
    )


def test_oversized_league_and_team_match_single_task_ratings(spark, limit_groups):
    results = season(1, teams=40, games=600)
    results[::3] = [("Everywhere", away, margin) for _, away, margin in results[::3]]
    games = make_results(spark, results)
    expected = elo.elo_ratings(games).toArrow()
    limit_groups(80)
    actual = elo.elo_ratings(games)
    assert_same_rows(actual, expected, tolerance=1e-12)
    assert elo.team_ratings(actual).selectExpr("avg(rating)").first()[
        0
    ] == pytest.approx(1500)


def test_long_history_with_few_teams_uses_block_replay_without_relaxation(
    spark, limit_groups, caplog
):
    games = make_results(
        spark, [("Retired", "T0", 7), *season(4, 32, 4000), ("T1", "Retired", 7)]
    )
    expected = elo.elo_ratings(games).toArrow()
    limit_groups(1000)
    with caplog.at_level("INFO", "chalkline"):
        assert_same_rows(elo.elo_ratings(games), expected, tolerance=1e-12)
    assert "sweep" not in caplog.text


@pytest.mark.parametrize("group_limit", [1_000_000, 30])
def test_resuming_from_stored_ratings_matches_full_replay(
    spark, limit_groups, group_limit
):
    games = make_results(spark, season(2, teams=12, games=60) + [("T1", "New", 3)])
    full_replay = elo.elo_ratings(games).checkpoint()
    limit_groups(group_limit)
    initial_ratings = elo.team_ratings(full_replay.filter("game_id < 'g0020'"))
    resumed = elo.elo_ratings(games.filter("game_id >= 'g0020'"), start=initial_ratings)
    assert_same_rows(resumed, full_replay.filter("game_id >= 'g0020'"))


def test_filtering_result_does_not_change_ratings(spark):
    ratings = elo.elo_ratings(make_results(spark, season(3, teams=4, games=30)))
    assert_same_rows(
        ratings.filter("home_team = 'T2'"),
        ratings.checkpoint().filter("home_team = 'T2'"),
    )
