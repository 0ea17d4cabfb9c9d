"""Team strengths fitted jointly over a whole season, so they are independent of game order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.scoring import sigmoid
from chalkline.functions.values import aliased_columns
from chalkline.models.effects import LOG_LOSS, SQUARED_LOSS, fit_effects
from chalkline.operators.elo import BASE_RATING, RATING_SCALE
from chalkline.operators.league import SEASON_KEY
from chalkline.operators.sides import stack_sides
from chalkline.operators.skew import join_group_aggregate
from chalkline.runtime import checkpoint
from chalkline.schemas import both_sides

_TEAM_SEASON_KEY = [*SEASON_KEY, "team"]


def opponent_adjusted_epa(box_scores: DataFrame) -> DataFrame:
    """Decompose EPA per play into a season mean, an offense effect and an opposing defense effect.

    A lower ``defense`` is better. Effects with no observations default to 0.
    """
    team_games = checkpoint(
        stack_sides(box_scores, SEASON_KEY, ["team", "epa_per_play"], ["team"])
    )
    baselines = team_games.groupBy(*SEASON_KEY).agg(
        *aliased_columns(baseline="avg(epa_per_play)")
    )
    with_baseline = join_group_aggregate(team_games, baselines, SEASON_KEY)
    effects = fit_effects(
        with_baseline.filter("epa_per_play IS NOT NULL"),
        SEASON_KEY,
        label="epa_per_play - baseline",
        terms={"concat('o', team)": 1, "concat('d', opponent_team)": 1},
        loss=SQUARED_LOSS,
    )
    team_effects = effects.selectExpr(
        *SEASON_KEY,
        "substr(term, 2) AS team",
        "IF(startswith(term, 'o'), effect, 0) AS offense",
        "IF(startswith(term, 'd'), effect, 0) AS defense",
    )
    components = with_baseline.select(*_TEAM_SEASON_KEY, "baseline").unionByName(
        team_effects, allowMissingColumns=True
    )
    return components.groupBy(*_TEAM_SEASON_KEY).agg(
        *aliased_columns(
            baseline="max(baseline)",
            offense="nvl(sum(offense), 0)",
            defense="nvl(sum(defense), 0)",
        )
    )


def paired_strengths(games: DataFrame) -> DataFrame:
    """Fit Bradley-Terry strengths on the Elo scale and the home-win probability for equal teams."""
    games = checkpoint(games.select(*SEASON_KEY, *both_sides("team"), "home_win"))
    terms = {"concat('t', home_team)": 1, "concat('t', away_team)": -1, "'home'": 1}
    effects = checkpoint(fit_effects(games, SEASON_KEY, "home_win", terms, LOG_LOSS))
    ratings = effects.filter("term != 'home'").selectExpr(
        *SEASON_KEY,
        "substr(term, 2) AS team",
        f"{BASE_RATING} + {RATING_SCALE} * effect / ln(10) AS rating",
    )
    home_advantage = effects.filter("term = 'home'").select(
        *SEASON_KEY, *aliased_columns(even_home_prob=sigmoid("effect"))
    )
    game_counts = (
        stack_sides(games, SEASON_KEY, ["team"])
        .groupBy(*_TEAM_SEASON_KEY)
        .agg(*aliased_columns(games="count(*)"))
    )
    return game_counts.join(ratings, _TEAM_SEASON_KEY).join(
        home_advantage, list(SEASON_KEY)
    )
