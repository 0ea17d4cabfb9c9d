"""Build serving features for upcoming games from each team's stored history.

A profile averages the pre-game form of a team's last three games and takes rating and rest from
before its last game. It is therefore smoother than the training features and lags them by one game;
:func:`train_serve_skew` measures the difference.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import default_if_falsy, aliased_columns, utc_date
from chalkline.operators.elo import BASE_RATING
from chalkline.operators.features import feature_matrix, with_differences
from chalkline.operators.form import DEFAULT_REST_DAYS, FORM_GAMES
from chalkline.operators.ordered import as_of_join, over
from chalkline.operators.sides import pivot_sides, stack_sides
from chalkline.operators.skew import join_group_aggregate
from chalkline.operators.timelines import (
    apply_team_history_transforms,
    with_rolling_aggregates,
)
from chalkline.schemas import FEATURES, GAME_ORDER, PREGAME, SIDES, TEAM_KEY

# Maps each profile form column to the pre-game column it averages.
PROFILE_FORMS = {
    "form_epa": "rolling_epa",
    "form_success": "rolling_success",
    "form_turnovers": "rolling_turnovers",
    "form_ewma_3": "ewma_epa_3",
    "form_ewma_7": "ewma_epa_7",
}
PROFILE = (*PROFILE_FORMS, "elo", "days_rest")
PROFILE_INPUTS = (
    *TEAM_KEY,
    *GAME_ORDER,
    *PROFILE_FORMS.values(),
    "elo_pre",
    "days_rest",
)

# A night game starts on the UTC day after its game date, so history must end two days earlier.
CUTOFF_DAYS = 2


def team_history(features: DataFrame) -> DataFrame:
    """Unpivot game features into one row per team and game, with that team's pre-game values."""
    return stack_sides(features, ["league_id", *GAME_ORDER], ["team", *PREGAME])


def last_n_games(history: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Return each team's latest games (``recency`` 1 is newest). Only these rows are shuffled."""
    newest_first = over(TEAM_KEY, [f"{name} DESC" for name in GAME_ORDER])
    ranked = history.selectExpr("*", f"row_number() {newest_first} AS recency")
    return ranked.filter(f"recency <= {games}")


def recent_means(columns: Mapping[str, str]) -> list[Column]:
    """Build mean aggregates over :func:`last_n_games`; an all-null column yields null."""
    return aliased_columns(
        **{name: f"avg({column})" for name, column in columns.items()}
    )


def latest_values(columns: Mapping[str, str]) -> list[Column]:
    """Build aggregates over :func:`last_n_games` that take the latest value, even if null."""
    return aliased_columns(
        **{name: f"min_by({column}, recency)" for name, column in columns.items()}
    )


def serving_profiles(history: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Build one profile per team as of the end of the given history."""
    latest = latest_values(
        {"last_game_id": "game_id", "elo": "elo_pre", "days_rest": "days_rest"}
    )
    recent_by_team = last_n_games(history, games).groupBy(*TEAM_KEY)
    return _replace_zeros(recent_by_team.agg(*recent_means(PROFILE_FORMS), *latest))


def running_profiles(history: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Add the ``profile`` after each game, including the game count (a team history transform)."""
    means = {name: f"avg({column})" for name, column in PROFILE_FORMS.items()}
    profiles = with_rolling_aggregates(history, games - 1, 0, **means).selectExpr(
        f"struct({', '.join(history.columns)}) AS game",
        "game_no AS games",
        *PROFILE_FORMS,
        "elo_pre AS elo",
        "days_rest",
    )
    return _replace_zeros(profiles).select(
        "game.*", F.struct("games", *PROFILE).alias("profile")
    )


def matchup_features(fixtures: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add model features and flags for whether each side has history or falls back to defaults."""
    joined = fixtures
    for side in SIDES:
        side_profiles = profiles.selectExpr(
            "league_id",
            f"team AS {side}_team_abbr",
            f"struct({', '.join(PROFILE)}) AS {side}_profile",
        )
        joined = join_group_aggregate(
            joined, side_profiles, ["league_id", f"{side}_team_abbr"], "left"
        )
    flags = {f"{side}_has_history": f"{side}_profile IS NOT NULL" for side in SIDES}
    return joined.select(
        *fixtures.columns, *aliased_columns(**flags, **_profile_differences())
    )


def point_in_time_features(events: DataFrame, history: DataFrame) -> DataFrame:
    """Reconstruct point-in-time serving features for each event, using only earlier games."""
    with_cutoff = events.withColumn(
        "cutoff_date", F.date_sub(utc_date("commence_time"), CUTOFF_DAYS)
    )
    sides = stack_sides(
        with_cutoff, ["event_id", "league_id", "cutoff_date"], ["team_abbr"]
    )
    requests = sides.withColumnRenamed("team_abbr", "team")
    profiles = apply_team_history_transforms(
        history.select(*PROFILE_INPUTS), running_profiles
    )
    states = profiles.selectExpr(*TEAM_KEY, *GAME_ORDER, "profile")
    joined = as_of_join(
        requests, states, TEAM_KEY, ["cutoff_date", "event_id", "side"], GAME_ORDER
    )
    pivoted = pivot_sides(
        joined.select("*", "state.profile"), ["event_id", "cutoff_date"], ["profile"]
    )
    counts = {f"{side}_games": f"nvl({side}_profile.games, 0)" for side in SIDES}
    return pivoted.select(
        "event_id", "cutoff_date", *aliased_columns(**counts, **_profile_differences())
    )


def train_serve_skew(history: DataFrame) -> DataFrame:
    """Measure the gap between serving and training values per season and feature."""

    def lag_profile(df: DataFrame) -> DataFrame:
        return with_rolling_aggregates(
            df.withColumnRenamed("profile", "after"), 1, 1, profile="last(after)"
        )

    sides = history.select(*TEAM_KEY, *GAME_ORDER, "season", "side", *PREGAME)
    pregame_profiles = apply_team_history_transforms(
        sides, running_profiles, lag_profile
    )
    pivoted = pivot_sides(
        pregame_profiles, ["game_id", "season"], [*PREGAME, "profile"]
    )
    serving_exprs = _profile_differences()
    stack_args = ", ".join(
        f"'{name}', {serving_exprs[name]} - {name}" for name in FEATURES
    )
    gaps = feature_matrix(with_differences(pivoted)).selectExpr(
        "season", f"stack({len(FEATURES)}, {stack_args}) AS (feature, gap)"
    )
    return gaps.groupBy("season", "feature").agg(
        *aliased_columns(
            games="count(*)",
            mean_gap="avg(gap)",
            mean_abs_gap="avg(abs(gap))",
            max_abs_gap="max(abs(gap))",
        )
    )


def _replace_zeros(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {
            "elo": default_if_falsy("elo", BASE_RATING),
            "days_rest": default_if_falsy("days_rest", DEFAULT_REST_DAYS),
        }
    )


def _profile_differences() -> dict[str, str]:
    """Build SQL expressions for the model features from ``home_profile`` and ``away_profile``.

    A missing profile falls back to the defaults. A null form value makes that difference 0.
    """

    def build_diff_expr(
        field: str, default: float = 0, sides: tuple[str, ...] = SIDES
    ) -> str:
        first, second = (
            f"IF({side}_profile IS NULL, {default}, {side}_profile.{field})"
            for side in sides
        )
        return f"nvl(double({first} - {second}), 0)"

    return {
        "epa_diff": build_diff_expr("form_epa"),
        "success_diff": build_diff_expr("form_success"),
        "turnover_diff": build_diff_expr("form_turnovers", sides=("away", "home")),
        "elo_diff": build_diff_expr("elo", BASE_RATING),
        "epa_diff_ewm_3": build_diff_expr("form_ewma_3"),
        "epa_diff_ewm_7": build_diff_expr("form_ewma_7"),
        "rest_diff": build_diff_expr("days_rest", DEFAULT_REST_DAYS),
    }
