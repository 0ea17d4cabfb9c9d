"""Build the per-game feature table. A positive difference always favours the home team."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.operators import form
from chalkline.operators.elo import STANDARD_ELO, Elo
from chalkline.operators.games import box_scores
from chalkline.operators.sides import pivot_sides, stack_sides
from chalkline.operators.skew import (
    dispatch_by_group_size,
    join_group_aggregate,
    repartition_to_avoid_spill,
)
from chalkline.operators.timelines import apply_team_history_transforms
from chalkline.runtime import checkpoint_with_metric
from chalkline.schemas import (
    FEATURES,
    GAME_RESULTS,
    MEASURES,
    PREGAME,
    TEAM_KEY,
    both_sides,
)


def rolling_diffs(games: DataFrame) -> DataFrame:
    """Add the differences in rolling means (three games by default), null if either is null."""
    return games.selectExpr(
        "*",
        "home_rolling_epa - away_rolling_epa AS epa_diff",
        "home_rolling_success - away_rolling_success AS success_diff",
        "away_rolling_turnovers - home_rolling_turnovers AS turnover_diff",
    )


def ewma_diffs(games: DataFrame) -> DataFrame:
    """Add the differences in exponentially weighted moving averages, treating nulls as 0."""
    return games.selectExpr(
        "*",
        "nvl(home_ewma_epa_3, 0) - nvl(away_ewma_epa_3, 0) AS epa_diff_ewm_3",
        "nvl(home_ewma_epa_7, 0) - nvl(away_ewma_epa_7, 0) AS epa_diff_ewm_7",
        "nvl(home_ewma_success_3, 0) - nvl(away_ewma_success_3, 0) AS success_diff_ewm_3",
        "nvl(away_ewma_turnovers_3, 0) - nvl(home_ewma_turnovers_3, 0) AS turnover_diff_ewm_3",
    )


def rest_diff(games: DataFrame, default: int = form.DEFAULT_REST_DAYS) -> DataFrame:
    """Add the difference in rest days, using ``default`` for missing values."""
    return games.selectExpr(
        "*",
        f"nvl(home_days_rest, {default}) - nvl(away_days_rest, {default}) AS rest_diff",
    )


def elo_diff(games: DataFrame) -> DataFrame:
    """Add the difference in pre-game ratings, excluding home advantage."""
    return games.selectExpr("*", "home_elo_pre - away_elo_pre AS elo_diff")


def with_differences(games: DataFrame) -> DataFrame:
    """Add all nine differences between the two sides' pre-game features."""
    return elo_diff(rest_diff(ewma_diffs(rolling_diffs(games))))


def build_pregame_team_features(
    games: DataFrame,
    keep: Iterable[str] = GAME_RESULTS,
    elo: Elo = STANDARD_ELO,
    form_games: int = form.FORM_GAMES,
    measures: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Return two rows per box score, one per side, with that team's pre-game features.

    Each row retains its side's ``measures``, which must include the metrics used to compute form.
    """
    with_form = partial(form.pregame_form, games=form_games)
    games, game_count = checkpoint_with_metric(games)

    def to_team_rows(rated: DataFrame) -> DataFrame:
        return stack_sides(rated, keep, own=["team", *measures, "elo_pre"])

    def build_in_task(league_games: DataFrame) -> DataFrame:
        rated = elo.replay(
            repartition_to_avoid_spill(league_games, elo.keys, game_count)
        )
        return with_form(
            repartition_to_avoid_spill(to_team_rows(rated), TEAM_KEY, 2 * game_count)
        )

    # If a league fits in one task, so does each of its teams, so no per-team size check is needed.
    return dispatch_by_group_size(
        games,
        elo.keys,
        build_in_task,
        distributed=lambda league_games: apply_team_history_transforms(
            to_team_rows(elo.relax(league_games)), with_form
        ),
        total=game_count,
    )


def pivot_pregame_team_features(
    team_features: DataFrame, keep: Iterable[str] = GAME_RESULTS
) -> DataFrame:
    """Pivot the output of :func:`build_pregame_team_features` into the per-game feature table."""
    return with_differences(pivot_sides(team_features, keep, [*MEASURES, *PREGAME]))


def features_from_box_scores(
    games: DataFrame, elo: Elo = STANDARD_ELO, form_games: int = form.FORM_GAMES
) -> DataFrame:
    """Build the feature table from box scores, which must cover whole leagues.

    Extra columns are preserved. Rows are regrouped by league, then team, then game, so nothing is
    joined or computed twice.
    """
    passthrough_columns = [
        name for name in games.columns if name not in both_sides(*MEASURES)
    ]
    return pivot_pregame_team_features(
        build_pregame_team_features(games, passthrough_columns, elo, form_games),
        passthrough_columns,
    )


def features_by_league_settings(
    games: DataFrame, settings: DataFrame, form_games: int = form.FORM_GAMES
) -> DataFrame:
    """Build the feature table from box scores, using per-league ``k`` and ``home_advantage``.

    ``settings`` has at most one row per ``league_id``; missing values default to standard Elo.
    Every output row records the settings used to build it, including the window size as
    ``form_games``.
    """
    if form_games < 1:
        raise ValueError(f"Form needs a window of at least one game, not {form_games}")
    defaults = {"k": STANDARD_ELO.k, "home_advantage": STANDARD_ELO.home_advantage}
    elo = Elo(k="k", home_advantage="home_advantage", keys=["league_id", *defaults])
    with_settings = join_group_aggregate(
        games, settings.select(*elo.keys), ["league_id"], "left"
    )
    features = features_from_box_scores(with_settings.fillna(defaults), elo, form_games)
    return features.withColumn("form_games", F.lit(form_games))


def game_features(
    plays: DataFrame, elo: Elo = STANDARD_ELO, form_games: int = form.FORM_GAMES
) -> DataFrame:
    """Build one row per regular-season game: box score, label, form, rest, ratings and differences.

    ``elo`` configures the ratings, and ``form_games`` is the window size of the rolling means.
    """
    return features_from_box_scores(box_scores(plays), elo, form_games)


def feature_matrix(games: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cast the feature columns to double and fill nulls with 0."""
    return games.withColumns(
        {name: F.expr(f"nvl(double({name}), 0)") for name in features}
    )
