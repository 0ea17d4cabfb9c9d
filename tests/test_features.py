"""Tests for box scores, team form, splits and serving features, using hand-computed cases."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chalkline.models.scaler import apply_scaler, fit_scaler
from chalkline.operators import features, form, games, serving, splits
from chalkline.operators.elo import Elo
from chalkline.operators.timelines import apply_team_history_transforms
from chalkline.plans.dataset import Dataset
from chalkline.runtime import GROUP_LIMIT_SETTING
from chalkline.schemas import DIFFERENCES, FEATURES, GAME_FEATURES
from tests.builders import OPENING_DAY, make_df, make_play, make_results, table
from tests.support import assert_same_rows, rows

TEAM_ROWS_SCHEMA = (
    "league_id bigint, team string, game_id string, game_date date, x double"
)


def test_penalised_snaps_are_excluded_only_from_play_count(spark):
    columns = "posteam play_type epa yards_gained interception fumble_lost pass_attempt rush_attempt"
    snaps = [
        (None, None, None, None, None, None, None, None),
        ("A", "pass", 0.5, 10, 0, 0, 1, 0),
        ("A", "no_play", -0.25, 0, 0, 0, 0, 0),
        ("A", "pass", -1.0, 2, 1, 1, 1, 0),
        ("A", None, float("nan"), None, None, None, None, None),
        ("B", "run", 0.0, 3, None, None, None, 1),
    ]
    plays = table(
        spark,
        "plays",
        [make_play(**dict(zip(columns.split(), snap))) for snap in snaps],
    )
    assert rows(games.team_game_stats(plays)) == [
        ("g1", "A", 2, -0.25, 4.0, 0.25, 1, 2, 0),
        ("g1", "B", 1, 0.0, 3.0, 0.0, 0, 0, 1),
    ]


def test_game_clock_order_determines_date_and_score(spark):
    next_day = OPENING_DAY + timedelta(days=1)
    plays = [
        make_play(
            game_seconds_remaining=-(2**31),
            game_date=next_day,
            home_score=10,
            away_score=1,
        ),
        make_play(game_seconds_remaining=2**31 - 1, home_score=20, away_score=-2),
        make_play(game_seconds_remaining=2**31 - 1, home_score=None, away_score=-3),
        make_play(game_seconds_remaining=None, home_score=5, away_score=None),
    ]
    actual = games.game_results(table(spark, "plays", plays))
    assert rows(actual, "game_date", "home_score", "away_score") == [(next_day, 5, -2)]


def test_ties_and_null_scores_are_home_losses_and_team_may_have_no_plays(spark):
    plays = [
        make_play(),
        make_play(game_id="g2", home_score=14),
        make_play(game_id="g3", away_score=None),
    ]
    box_scores = games.box_scores(table(spark, "plays", plays))
    assert rows(
        box_scores, "game_id", "home_margin", "home_win", "home_plays", "away_plays"
    ) == [
        ("g1", 7, 1, 1, None),
        ("g2", 0, 0, 1, None),
        ("g3", None, 0, 1, None),
    ]


def test_null_value_counts_toward_rolling_window_and_ewma_decay(spark):
    days = ["2024-09-08", "2024-09-15", "2024-09-19", "2024-10-06", "2025-09-07"]
    input_rows = [
        (1, "A", day, date.fromisoformat(day), x)
        for day, x in zip(days, [1, None, 3, 5, 0])
    ]
    team_games = form.rest_days(
        form.lagged_rolling_mean(
            make_df(spark, TEAM_ROWS_SCHEMA, input_rows), {"x": "x"}
        )
    )
    actual = rows(
        form.lagged_ewma(team_games, {"x": "x"}),
        "game_id",
        "rolling_x",
        "ewma_x_3",
        "ewma_x_7",
        "days_rest",
    )
    assert [row[1:] for row in actual] == [
        (None, None, None, 7),
        (1, 1, 1, 7),
        (1, 1, 1, 4),
        pytest.approx((2, 2.333333, 1.615385, 17)),
        pytest.approx((4, 3.666667, 2.461538, 336)),
    ]


@pytest.mark.parametrize(
    ("group_limit", "batch_rows", "window", "spans"),
    [
        (10_000, 7, 3, (3, 7)),
        (300, 100, 3, (3, 7)),
        (1_000_000, 10_000, 600, (1, 300)),
        (1_000, 100, 600, (1, 300)),
        (50, 100, 1_500, (2, 5_000)),
    ],
)
def test_form_matches_reference_implementation_on_long_history(
    spark, configure, group_limit, batch_rows, window, spans
):
    configure(GROUP_LIMIT_SETTING, group_limit)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(1)
    input_rows = []
    expected = []
    for team, num_games in {"A": 3, "B": 3000, "C": 1, "D": 40}.items():
        means, gap, history = dict.fromkeys(spans), 1, []
        for i in range(num_games):
            is_missing = rng.random() < 0.3 or 1000 < i < 2200
            x = None if is_missing else rng.gauss(0, 1)
            game_id = f"{team}{i:04d}"
            input_rows.append(
                (1, team, game_id, OPENING_DAY + timedelta(days=i // 2), x)
            )
            window_values = [value for value in history[-window:] if value is not None]
            rolling_mean = (
                sum(window_values) / len(window_values) if window_values else None
            )
            expected.append(
                (game_id, rolling_mean, 1 - i % 2 if i else 7, *means.values())
            )
            for span, mean in means.items() if x is not None else ():
                alpha = 2 / (span + 1)
                weight = (1 - alpha) ** gap
                means[span] = (
                    x
                    if mean is None
                    else (weight * mean + alpha * x) / (weight + alpha)
                )
            gap = gap + 1 if x is None else 1
            history.append(x)
    schema = "game_id string, rolling_x double, days_rest int"
    expected = make_df(
        spark, schema + "".join(f", ewma_x_{span} double" for span in spans), expected
    )
    team_games = make_df(spark, TEAM_ROWS_SCHEMA, input_rows).repartition(5)
    actual = apply_team_history_transforms(
        team_games,
        lambda df: form.lagged_ewma(df, {"x": "x"}, spans),
        lambda df: form.lagged_rolling_mean(df, {"x": "x"}, window),
        form.rest_days,
    )
    assert_same_rows(actual.select(*expected.columns), expected, tolerance=1e-14)
    predicate = "game_id > 'B2500'"
    assert_same_rows(
        actual.filter(predicate).select(*expected.columns), expected.filter(predicate)
    )


def test_difference_features_do_not_leak_from_same_game_later_games_or_other_leagues(
    spark, odd_dir
):
    plays = Dataset(spark, odd_dir).plays
    cutoff = "DATE'2024-12-28'"
    before = features.game_features(plays)
    assert dict(before.dtypes) == GAME_FEATURES
    modified_ids = [
        row.game_id
        for row in before.filter(f"league_id = 1 AND game_date >= {cutoff}").collect()
    ]
    is_modified = F.col("game_id").isin(modified_ids)
    overrides = {
        name: F.when(is_modified, 99).otherwise(F.col(name))
        for name in ("epa", "home_score")
    }
    after = features.game_features(plays.withColumns(overrides).repartition(7))

    def select_differences(df, condition):
        return df.filter(condition).select("game_id", *DIFFERENCES)

    unaffected = f"league_id != 1 OR game_date < {cutoff}"
    first_modified_id = min(
        rows(before.filter(f"NOT ({unaffected})"), "game_date", "game_id")
    )[1]
    unaffected += f" OR game_id = '{first_modified_id}'"
    assert_same_rows(
        select_differences(after, unaffected), select_differences(before, unaffected)
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            select_differences(after, "true"), select_differences(before, "true")
        )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (544, [("fit", 348), ("test", 109), ("validation", 87)]),
        (1, [("test", 1)]),
        (0, []),
    ],
)
def test_split_sizes_are_exact_when_games_share_a_date(spark, configure, count, sizes):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    same_day_games = make_results(spark, [("A", "B", 1)] * count).withColumn(
        "game_date", F.lit(OPENING_DAY)
    )
    split_df = splits.time_split(same_day_games.repartition(3))
    assert rows(split_df.groupBy("split").count()) == sizes
    assert rows(split_df, "time_index", "game_id") == [
        (n, f"g{n:04d}") for n in range(count)
    ]


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(spark):
    df = make_df(spark, "a double, b double", [(1, 0.1), (2, 0.1), (3, 0.1)])
    scaled = rows(apply_scaler(df, fit_scaler(df, ["a", "b"])))
    assert scaled == [
        pytest.approx(row) for row in [(-1.224745, 0), (0, 0), (1.224745, 0)]
    ]
    assert (
        rows(apply_scaler(df, fit_scaler(df.limit(0), ["a", "b"])))
        == [(None, None)] * 3
    )


def test_serving_features_use_defaults_instead_of_null(spark):
    plays = [
        make_play(
            game_id=f"g{day}",
            game_date=OPENING_DAY + timedelta(days=day),
            away_team=away,
            epa=epa,
        )
        for day, away, epa in [(0, "B", 1.0), (10, "C", 3.0), (14, "C", 9.0)]
    ]
    history = serving.team_history(features.game_features(table(spark, "plays", plays)))
    fixtures = make_df(
        spark,
        "event_id int, league_id bigint, home_team_abbr string, away_team_abbr string",
        [(1, 1, "A", None), (2, 1, "A", "B"), (3, 2, "A", "B")],
    )
    unknown_team, new_team, other_league = sorted(
        serving.matchup_features(fixtures, serving.serving_profiles(history)).collect()
    )
    assert (unknown_team.home_has_history, unknown_team.away_has_history) == (
        True,
        False,
    )
    assert (unknown_team.epa_diff, unknown_team.rest_diff) == ((1 + 2) / 2, 4 - 7)
    assert (
        new_team.away_has_history and new_team.epa_diff == new_team.epa_diff_ewm_3 == 0
    )
    assert new_team.elo_diff == unknown_team.elo_diff > 0
    assert [other_league[name] for name in FEATURES] == [0] * 7


def test_game_features_accepts_custom_elo_parameters_and_window(spark):
    plays = [
        make_play(
            game_id=f"g{day}",
            game_date=OPENING_DAY + timedelta(days=day),
            epa=float(day),
        )
        for day in range(3)
    ]
    actual = features.game_features(
        table(spark, "plays", plays), Elo(40, 0), form_games=1
    )
    assert rows(actual, "home_rolling_epa") == [(None,), (0,), (1,)]
    assert rows(actual, "elo_diff")[:2] == [(0,), (40,)]
